"""Texts gathered into packs of a few MB, so that NumPy handles many documents at once.

``packs_of`` turns Arrow batches into packs inside a task.  ``write_packs`` stores them as a
table, and ``exchange`` lets every pack ask questions that only the whole corpus can answer:
messages go to buckets by key, each bucket answers them, and the answers return to their packs.
The stored table is bucketed by pack, so the texts themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import scratch_root

PACK_BYTES = 2 << 20
#: Up to so many ids (8 MB) go to every task that has to find their rows.
SENT_IDS = 1 << 20
#: A row without an id ranks after every other row.
NO_ID = np.iinfo(np.int64).max

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_powers: dict[int, np.ndarray] = {}
#: Folder of each table that ``stored`` wrote in this process.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Pack(NamedTuple):
    """Documents ``data[starts[i]:ends[i]]`` (UTF-8), one blank byte apart."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a pack in reading order: byte span, document number and 64-bit code."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    code: np.ndarray


def _pack(ids: list, texts: list[bytes]) -> Pack:
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64)
    known = np.array([NO_ID if i is None else i for i in ids], np.int64)
    return Pack(known, starts, ends, np.frombuffer(b"\n".join(texts) + b"\n", np.uint8))


def packs_of(batches: Iterable[pa.RecordBatch], pack_bytes: int = PACK_BYTES) -> Iterator[Pack]:
    """Packs of the (id, text) rows in ``batches``; a null text is an empty one."""
    ids: list = []
    texts: list[bytes] = []
    size = 0
    for batch in batches:
        column = batch.column(1).cast(pa.large_binary())
        for i, text in zip(batch.column(0).to_pylist(), column, strict=True):
            value = text.as_py() or b""
            ids.append(i)
            texts.append(value)
            size += len(value) + 64
            if size >= pack_bytes:
                yield _pack(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _pack(ids, texts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64, kept for the next pack of the task."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, PACK_BYTES) + 2, base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known


def span_codes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """64-bit code of each sequence ``values[start:end]``, the same wherever it stands."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power(base, n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(base, -1, 2**64), n)[start])


def words_of(pack: Pack, lower: bool = False) -> Words:
    """Words: runs of bytes other than ASCII space, tab, line feed, VT, FF and CR."""
    data = _LOWER[pack.data] if lower else pack.data
    blank = _BLANK[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], blank]).astype(np.int8)))
    start, end = edge[0::2], edge[1::2]
    code = span_codes(_BYTE_CODE[data], start, end, _BASE)
    return Words(start, end, np.searchsorted(pack.starts, start, "right") - 1, code)


def word_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and code of every run of ``size`` words inside one document."""
    at = np.arange(max(0, len(words.code) - size + 1))
    at = at[words.doc[at] == words.doc[at + size - 1]]
    return at, span_codes(words.code, at, at + size, _STEP)


def byte_windows(pack: Pack, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and code of every run of ``size`` bytes inside one document."""
    doc = np.repeat(np.arange(len(pack.ids)), pack.ends - pack.starts + 1)
    at = np.arange(max(0, len(pack.data) - size + 1))
    at = at[at + size <= pack.ends[doc[at]]]
    return at, span_codes(_BYTE_CODE[pack.data], at, at + size, _BASE)


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a run of ``size`` that starts at one of ``at``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change[:-1]) > 0


def by_bucket(key: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Buckets of sorted 64-bit keys, by their highest bits; ``buckets`` is a power of two."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    bucket = (key >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(key), np.int64)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(bucket[a]), slice(a, b)


def write_packs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                pack_bytes: int = PACK_BYTES, of: Callable[[Pack], Pack] = lambda pack: pack) -> DataFrame:
    """Store the texts as packs in the shared scratch folder, bucketed by pack.

    ``of`` may put something else than the texts into a pack's data.
    """
    spark = docs.sparkSession

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in map(of, packs_of(batches, pack_bytes)):
            yield pa.RecordBatch.from_pydict({name: [x.tobytes()] for name, x in p._asdict().items()})

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stored(rows.mapInArrow(packed, "ids binary, starts binary, ends binary, data binary")
                  .withColumn("pack_id", F.monotonically_increasing_id()), "pack_id")


def stored(rows: DataFrame, bucket_col: str | None = None) -> DataFrame:
    """``rows``, written to the shared scratch folder and read again; bucketed by a column if asked for.

    Joins and groupings on that column then need no shuffle.
    """
    spark = rows.sparkSession
    name = f"packs_{uuid.uuid4().hex}"
    path = scratch_root(spark, name)
    if bucket_col is None:
        rows.write.option("compression", "zstd").parquet(path)
        table = spark.read.schema(rows.schema).parquet(path)
        _folders[table] = path
        return table
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.write.format("parquet").option("compression", "zstd").bucketBy(buckets, bucket_col)
     .option("path", path).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; the name is needed no more
    _folders[table] = path
    return table


def stored_ids(rows: DataFrame, id_col: str) -> tuple[DataFrame, bool]:
    """Distinct ids of ``rows``, stored, and whether they are few enough to be sent to every task.

    A join with few ids leaves the rows on its other side, such as whole texts, where they are.
    """
    ids = stored(rows.select(id_col).distinct())
    few = ids.count() <= SENT_IDS
    return (F.broadcast(ids) if few else ids), few


def discard(table: DataFrame) -> None:
    """Remove the files of a table that ``stored`` returned, once no later plan reads it."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def bucket_count(packs: DataFrame, bucket_bytes: int) -> int:
    """A power of two, at least 64, so that a bucket answers for about ``bucket_bytes`` of text."""
    total = packs.agg(F.sum(F.length("data"))).first()[0] or 0
    return 1 << max(6, (int(total) // bucket_bytes).bit_length())


def read_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Pack, list[list[bytes]]]]:
    """Pack id, pack, and the answers of each exchange (in bucket order) of every stored pack."""
    for batch in batches:
        names = batch.schema.names
        for i in range(batch.num_rows):
            row = {c: batch.column(k)[i].as_py() for k, c in enumerate(names)}
            ids, starts, ends = (np.frombuffer(row[c], np.int64) for c in ("ids", "starts", "ends"))
            answers = [[a["message"] for a in row[c] or []] for c in names if c.startswith("answers")]
            yield row["pack_id"], Pack(ids, starts, ends, np.frombuffer(row["data"], np.uint8)), answers


def exchange(packs: DataFrame, ask: Callable[[Pack, list[list[bytes]]], Iterable[tuple[int, bytes]]],
             answer: Callable[[list[bytes]], Iterable[bytes]]) -> DataFrame:
    """``packs`` with one more column: the answers to what each pack asks the whole corpus.

    ``ask`` gives (bucket, message) pairs of one pack; ``answer`` gets all messages of a bucket
    and returns one reply for each.  There is one message for a pack and bucket at most, so a
    value that fills a third of the corpus weighs no more than once for each pack.
    """
    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack_id, pack, answers in read_packs(batches):
            if found := list(ask(pack, answers)):
                buckets, messages = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "pack_id": pa.array([pack_id] * len(found), pa.int64()),
                    "bucket": pa.array(buckets, pa.int32()),
                    "message": pa.array(messages, pa.binary())})

    def answered(rows: pa.Table) -> pa.Table:
        replies = answer(rows.column("message").to_pylist())
        return rows.set_column(2, "message", pa.array(replies, pa.binary()))

    schema = "pack_id long, bucket int, message binary"
    name = f"answers{sum(c.startswith('answers') for c in packs.columns)}"
    replies = stored(packs.mapInArrow(asked, schema).groupBy("bucket").applyInArrow(answered, schema))
    answers = replies.groupBy("pack_id").agg(F.sort_array(F.collect_list(F.struct("bucket", "message"))).alias(name))
    return packs.join(answers.hint("merge"), "pack_id", "left")
