"""Importance resampling: draw the documents that resemble a target set of texts most.

Runs of one to three words are hashed into buckets.  A document's weight is the log-likelihood
ratio of its runs under the target's and the corpus's bucket counts; Gumbel noise on the weights
turns the highest scores into a weighted draw without replacement.

The bucket hash is CRC-32, computed for all runs of a block at once.  A checksum is the XOR of
what each byte contributes, which depends only on the byte and its distance from the end of the
run, and of a constant for the run's length.  Runs that end with the same word share these
contributions.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import packs as P
from starweave.operators.keys import assign_surrogate_keys
from starweave.session import checkpoint_dir

BUCKETS = 10_000
RUN_WORDS = 3
#: Longest run whose bytes have their own row in the table; longer ones are folded in blocks.
TABLE_BYTES = 256
BLOCK_WORDS = 1 << 15
PACK_BYTES = 1 << 19
MIN_WORDS = 20
PERCENT = 5

# Bytes of words: digits, lower-case ASCII letters and everything beyond ASCII.
_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


class Runs(NamedTuple):
    """Bucket and document number of every run of words in a block."""

    bucket: np.ndarray
    doc: np.ndarray


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a checksum by distance from the end, and the checksum of n zero bytes."""
    constant = np.array([zlib.crc32(bytes(n)) for n in range(TABLE_BYTES + 1)], np.uint32)
    one = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ constant[1]
    rows = [one]
    for _ in range(TABLE_BYTES - 1):  # one more zero byte behind it
        rows.append((rows[-1] >> np.uint32(8)) ^ one[rows[-1] & np.uint32(255)])
    return np.concatenate(rows), constant


@cache
def _shift(blocks_log2: int) -> np.ndarray:
    """Effect of ``TABLE_BYTES << blocks_log2`` further bytes on each byte of a checksum."""
    if blocks_log2:
        half = _shift(blocks_log2 - 1)
        return np.stack([_shifted(row, half) for row in half])
    one = _tables()[0][:256]
    value = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(TABLE_BYTES):
        value = (value >> np.uint32(8)) ^ one[value & np.uint32(255)]
    return value


def _shifted(value: np.ndarray, by: np.ndarray) -> np.ndarray:
    parts = [by[k][value >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


def long_checksum(data: np.ndarray) -> int:
    """CRC-32 of a run of any length: checksums of blocks, folded in pairs from the end."""
    table, _ = _tables()
    blocks = np.zeros(-(-len(data) // TABLE_BYTES) * TABLE_BYTES, np.uint8)
    blocks[len(blocks) - len(data):] = data
    distance = np.arange(TABLE_BYTES - 1, -1, -1) * 256
    parts = np.bitwise_xor.reduce(table[distance + blocks.reshape(-1, TABLE_BYTES)], axis=1)
    level = 0
    while len(parts) > 1:
        if len(parts) % 2:
            parts = np.concatenate([np.zeros(1, np.uint32), parts])
        parts = _shifted(parts[::2], _shift(level)) ^ parts[1::2]
        level += 1
    return int(parts[0]) ^ _zeros_checksum(len(data))


@cache
def _zeros_checksum(n: int) -> int:
    value = 0
    while n:
        step = min(n, 1 << 20)
        value = zlib.crc32(bytes(step), value)
        n -= step
    return value


def word_spans(pack: P.Pack) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pack's words in lower case with one blank after each; their starts, ends and documents."""
    data = P._LOWER[pack.data]
    inside = _WORD[data]
    after = np.concatenate([[False], inside[:-1]]) & ~inside
    edge = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0) > 0)
    doc = np.searchsorted(pack.starts, edge, "right") - 1
    text = np.where(inside, data, np.uint8(32))[inside | after]
    end = np.flatnonzero(text == 32)
    return text, np.concatenate([[0], end[:-1] + 1])[:len(end)], end, doc


def runs_of(pack: P.Pack, buckets: int = BUCKETS) -> Iterator[Runs]:
    """Buckets of all runs of one to ``RUN_WORDS`` words inside one document, in blocks."""
    text, start, end, doc = word_spans(pack)
    first_word = np.searchsorted(doc, doc)
    for begin in range(0, len(end), BLOCK_WORDS):
        last = np.arange(begin, min(begin + BLOCK_WORDS, len(end)))
        first = np.maximum(last - RUN_WORDS + 1, first_word[last])
        sums = _checksums(text, start, end, first, last)
        for n, value in enumerate(sums, 1):
            real = last - first + 1 >= n
            yield Runs((value[real] % np.uint32(buckets)).astype(np.int64), doc[last[real]])


def _checksums(text: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray,
               last: np.ndarray) -> list[np.ndarray]:
    """CRC-32 of the runs of 1, 2, ... words that end with each word of ``last``, back to ``first``."""
    table, constant = _tables()
    size = end[last] - start[first]
    short = np.flatnonzero(size <= TABLE_BYTES)
    words = (last - first + 1)[short]
    stop = np.cumsum(size[short])
    away = np.repeat(stop, size[short]) - np.arange(stop[-1] if len(stop) else 0) - 1
    value = table[away * 256 + text[np.repeat(end[last[short]], size[short]) - 1 - away]]
    # One XOR for each word of a run; the sums over its last words are the shorter runs.
    owner = np.repeat(np.arange(len(short)), words)
    word = first[short][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(words) - words, words)
    part = np.bitwise_xor.reduceat(value, stop[owner] - (end[last[short]][owner] - start[word])) if len(owner) else value
    tail = np.cumsum(words) - 1
    sums, total = [], np.zeros(len(short), np.uint32)
    for n in range(RUN_WORDS):
        has = words > n
        total = total.copy()
        total[has] ^= part[tail[has] - n]
        found = np.zeros(len(last), np.uint32)
        found[short[has]] = total[has] ^ constant[(end[last[short]] - start[last[short] - n])[has]]
        sums.append(found)
    for i in np.flatnonzero(size > TABLE_BYTES).tolist():
        for n in range(last[i] - first[i] + 1):
            sums[n][i] = long_checksum(text[start[last[i] - n]:end[last[i]]])
    return sums


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[P.Pack]:
    return P.packs_of(batches, PACK_BYTES)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket.

    Every task adds its runs up, so the number of rows to sum depends on the number of tasks and
    buckets only.
    """
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for pack in _packed(batches):
            for runs in runs_of(pack, buckets):
                total += np.bincount(runs.bucket, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    rows = texts.select(F.lit(None).cast("long"), F.col(text_col).cast("string"))
    found = rows.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log-likelihood that one run of a bucket adds, with one count more in each bucket."""
    s, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float(b + 1) * s / (float(a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` of each row."""
    def weighed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packed(batches):
            n = len(pack.ids)
            words, features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for k, runs in enumerate(runs_of(pack, len(gains))):
                size = np.bincount(runs.doc, minlength=n)
                features += size
                if k % RUN_WORDS == 0:
                    words += size
                cut = np.flatnonzero(np.diff(runs.doc, prepend=-1))
                if len(cut):
                    weight[runs.doc[cut]] += np.add.reduceat(gains[runs.bucket], cut)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(pack.ids, mask=pack.ids == P.NO_ID), "n_words": words, "n_features": features,
                "weight": weight})

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return (rows.mapInArrow(weighed, "id long, n_words long, n_features long, weight long")
            .withColumnRenamed("id", id_col))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text", seed: int = 42, percent: int = PERCENT,
             min_words: int = MIN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, by likeness to ``target``.

    Returns one row for each input row: ``id_col``, ``n_features`` (runs of words), ``weight``,
    ``score`` (weight plus noise from ``seed`` and the id) and ``rank`` (1 for the highest score,
    ties by id; null if not drawn).  A null text has no words and weight 0; an empty target gives
    weights by the corpus alone.  Rows with equal ids get equal noise.  A row without an id has no
    score and isn't drawn.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_col, buckets))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / float(1 << 32)
    checkpoint_dir(docs.sparkSession)
    weighed = weigh(docs, gains, id_col, text_col).withColumn(  # stored, since sorting reads it twice
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))).checkpoint()
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    ranked, _ = assign_surrogate_keys(
        weighed.select("*", (~able).alias("_out"), (-F.col("score")).alias("_low")), "_rank", 0,
        order=["_out", "_low", id_col])
    drawn = ranked.where("NOT _out").count() * percent // 100
    rank = F.when(~F.col("_out") & (F.col("_rank") <= drawn), F.col("_rank"))
    return ranked.select(id_col, "n_features", "weight", "score", rank.alias("rank"))
