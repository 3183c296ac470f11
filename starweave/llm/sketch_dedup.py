"""Removal of word runs that an earlier document already holds, with a count-min prefilter.

Each pack of documents sends a sparse sketch of its word windows.  The sketches of a bucket
are added up; the sum never falls short of a window's true count, so a window that it
reports once is unique and needs no further work.  The second pass groups only the others,
by their full 64-bit code, and finds the smallest document id that holds each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm import packs as P

WINDOW_WORDS = 50
BUCKET_BYTES = 4 << 20
#: Odd factors: each gives one row of the sketch its own cells.
_ROWS = (0x9E3779B1, 0x85EBCA77)


def first_last(codes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, with the smallest and the largest id of each."""
    order = np.argsort(codes)
    codes, ids = codes[order], ids[order]
    cut = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    if not len(codes):
        return codes, ids, ids
    return codes[cut], np.minimum.reduceat(ids, cut), np.maximum.reduceat(ids, cut)


def add_sketches(messages: list[bytes]) -> list[bytes]:
    """Add partial sketches up; for each message, a bit per window: estimated more than once.

    A message holds a 32-bit value for each distinct window, from which every row of the
    sketch takes its cell, then a bit for each: found in two documents of the pack already.
    """
    sizes = [len(m) * 8 // 33 for m in messages]
    values = np.concatenate([np.frombuffer(m, np.uint32, n) for m, n in zip(messages, sizes, strict=True)])
    bits = max(10, int(4 * len(values)).bit_length())
    estimate = np.full(len(values), np.iinfo(np.int64).max)
    for factor in _ROWS:
        cell = (values * np.uint32(factor)) >> np.uint32(max(0, 32 - bits))
        estimate = np.minimum(estimate, np.bincount(cell)[cell] if len(cell) else 0)
    replies, at = [], 0
    for m, n in zip(messages, sizes, strict=True):
        twice = np.unpackbits(np.frombuffer(m, np.uint8, offset=4 * n), count=n)
        replies.append(np.packbits((estimate[at:at + n] > 1) | (twice > 0)).tobytes())
        at += n
    return replies


def smallest_ids(messages: list[bytes]) -> list[bytes]:
    """For each message of (code, smallest id, largest id): codes that a smaller id holds too."""
    parts = [np.frombuffer(m, np.int64).reshape(3, -1) for m in messages]
    codes = np.concatenate([p[0] for p in parts]).view(np.uint64)
    known, first, _ = first_last(codes, np.concatenate([p[1] for p in parts]))
    replies = []
    for p in parts:
        own = p[0].view(np.uint64)
        smallest = first[np.searchsorted(known, own)]
        late = smallest < p[2]
        replies.append(np.stack([p[0][late], smallest[late]]).tobytes())
    return replies


def _unique_windows(pack: P.Pack, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = P.words_of(pack)
    at, codes = P.word_windows(words, window)
    return first_last(codes, pack.ids[words.doc[at]])


def remove_repeated_runs(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                         text_col: str = "text", bucket_bytes: int = BUCKET_BYTES,
                         with_text: bool = False) -> DataFrame:
    """Remove each word inside a run of ``window`` words that a smaller id's text holds too.

    Returns one row for each input row: the id, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words joined by one space) and, if asked for, ``kept_text``.  A null or blank
    text has no words.  Rows that share an id don't remove each other's words; a row without
    an id ranks last.  Other columns are not read.
    """
    packs = P.write_packs(docs, id_col, text_col)
    buckets = P.bucket_count(packs, bucket_bytes)

    def sketch(pack: P.Pack, _: list) -> Iterator[tuple[int, bytes]]:
        codes, first, last = _unique_windows(pack, window)
        twice = first < last
        for bucket, part in P.by_bucket(codes, buckets):
            yield bucket, codes[part].astype(np.uint32).tobytes() + np.packbits(twice[part]).tobytes()

    def candidates(pack: P.Pack, answers: list[list[bytes]]) -> Iterator[tuple[int, bytes]]:
        codes, first, last = _unique_windows(pack, window)
        for (bucket, part), bits in zip(P.by_bucket(codes, buckets), answers[0], strict=True):
            some = np.unpackbits(np.frombuffer(bits, np.uint8), count=part.stop - part.start) > 0
            if some.any():
                yield bucket, np.stack([codes[part][some].view(np.int64), first[part][some],
                                        last[part][some]]).tobytes()

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pack, answers in P.read_packs(batches):
            words = P.words_of(pack)
            at, codes = P.word_windows(words, window)
            late = [np.frombuffer(a, np.int64).reshape(2, -1) for a in answers[-1]]
            known, smallest = np.concatenate(late, axis=1) if late else np.zeros((2, 0), np.int64)
            known = known.view(np.uint64)
            if len(known):
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                found = (known[place] == codes) & (smallest[place] < pack.ids[words.doc[at]])
                gone = P.covered(at[found], window, len(words.code))
            else:
                gone = np.zeros(len(words.code), bool)
            yield _rows(pack, words, gone)

    def _rows(pack: P.Pack, words: P.Words, gone: np.ndarray) -> pa.RecordBatch:
        n = len(pack.ids)
        cuts = np.searchsorted(words.doc, np.arange(n + 1))
        removed = np.bincount(words.doc[gone], minlength=n)
        data, texts = pack.data.tobytes(), []
        for i in range(n):
            text = data[pack.starts[i]:pack.ends[i]].split()
            if removed[i]:
                text = [w for w, g in zip(text, gone[cuts[i]:cuts[i + 1]].tolist(), strict=True) if not g]
            texts.append(b" ".join(text))
        out = {"id": pa.array(pack.ids, mask=pack.ids == P.NO_ID), "n_words": np.diff(cuts),
               "n_removed": removed, "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts]}
        if with_text:
            out["kept_text"] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_pydict(out)

    located = P.exchange(P.exchange(packs, sketch, add_sketches), candidates, smallest_ids)
    schema = "id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return located.mapInArrow(kept, schema).withColumn(id_col, F.col("id")).select(
        id_col, *[c.split()[0] for c in schema.split(", ")[1:]])
