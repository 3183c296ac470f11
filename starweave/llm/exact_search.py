"""Exact search for the vectors with the highest inner products, one term at a time.

Candidates are gathered in packs that hold a posting list for each component: who has a value
other than zero there, and which.  A pack of queries adds its weighted postings up in arrays with
one score for each candidate, picks the best of them by partition selection, and the packs'
winners are merged.  All candidates are scored; no index can miss one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 1024
#: Scores that are added up at once; they should fit into a core's cache.
BLOCK_SCORES = 1 << 17
_NEVER = np.iinfo(np.int64).min


def _packed(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Each batch of (id, vector) rows as one row: ids in order, sizes and scaled components."""
    for batch in batches:
        if batch.num_rows:
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            sizes = np.diff(batch.column(1).offsets.to_numpy()).astype(np.int64)
            values = np.floor(batch.column(1).flatten().to_numpy() * scale)
            if len(values) and np.abs(values).max() >= 1 << 62:
                raise OverflowError("a scaled component does not fit into 64 bits")
            yield pa.RecordBatch.from_pydict({
                "ids": [batch.column(0).to_numpy().tobytes()], "sizes": [sizes.tobytes()],
                "data": [values.astype(np.int64).tobytes()]})


def _unpacked(ids: bytes, sizes: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and row, component and value of everything that isn't zero, by component."""
    ids, sizes, values = (np.frombuffer(x, np.int64) for x in (ids, sizes, data))
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    return ids, row[order], term[order], values[order]


def _score_type(queries: np.ndarray, candidates: np.ndarray, terms: int) -> type:
    """The smallest integers that can't overflow; scores beyond 64 bits are an error."""
    bound = terms * int(max(queries.max(initial=0), -queries.min(initial=0))) * int(
        max(candidates.max(initial=0), -candidates.min(initial=0)))
    if bound >= 1 << 63:
        raise OverflowError("inner products of these vectors may not fit into 64 bits")
    return np.int32 if bound < 1 << 31 else np.int64


def best_of_pack(queries: tuple, candidates: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's ``k`` best candidates in the pack.

    Ties go to the smaller id.  A candidate with the query's own id doesn't count.
    """
    query_ids, query_row, query_term, weight = queries
    ids, row, term, value = candidates
    terms = int(max(query_term.max(initial=0), term.max(initial=0))) + 1
    kind = _score_type(weight, value, terms)
    weight, value = weight.astype(kind), value.astype(kind)
    lists, asked = (np.searchsorted(t, np.arange(terms + 1)) for t in (term, query_term))
    # A list that names most candidates is added as a whole, with zeros for the others.
    whole = {t: np.zeros(len(ids), kind) for t in np.flatnonzero(2 * np.diff(lists) > len(ids)).tolist()}
    for t, column in whole.items():
        column[row[lists[t]:lists[t + 1]]] = value[lists[t]:lists[t + 1]]
    found = []
    step = max(1, BLOCK_SCORES // len(ids))
    for begin in range(0, len(query_ids), step):
        block = query_ids[begin:begin + step]
        scores = np.zeros((len(block), len(ids)), kind)
        for t in np.flatnonzero(np.diff(lists) > 0).tolist():
            left, right = asked[t] + np.searchsorted(query_row[asked[t]:asked[t + 1]], [begin, begin + step])
            if t in whole:
                factor = np.zeros((len(block), 1), kind)
                factor[query_row[left:right] - begin, 0] = weight[left:right]
                scores += factor * whole[t]
            elif left < right:
                posting = slice(lists[t], lists[t + 1])
                scores[query_row[left:right, None] - begin, row[posting]] += weight[left:right, None] * value[posting]
        own = np.searchsorted(ids, block), np.searchsorted(ids, block, "right")
        for query, line, left, right in zip(block.tolist(), scores.astype(np.int64), *own, strict=True):
            line[left:right] = _NEVER
            least = np.partition(line, -k)[-k] if len(line) > k else _NEVER
            best = np.flatnonzero(line >= max(least, _NEVER + 1))
            best = best[np.argsort(-line[best], kind="stable")[:k]]
            found.append((np.full(len(best), query), ids[best], line[best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def nearest_by_product(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` candidates with the highest inner product with each query.

    Both tables hold an id and an array of numbers; ``floor(scale * x)`` stands for each component
    x, so that scores are exact integers.  A shorter array ends in zeros.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, with fewer rows where there are fewer candidates.
    Ties go to the smaller id.  Rows with a null id or array, or with a component that is null,
    infinite or not a number, take no part.  Scores that may not fit into 64 bits are an error.  Of
    several queries with one id the smallest array counts; each of several candidates with one
    id counts.  Other columns are not read.

    Every lane of candidates meets every pack of queries, so the queries are copied once for each
    lane and nothing is held by all tasks.
    """
    spark = candidates.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = "ids binary, sizes binary, data binary"

    def rows(table: DataFrame) -> DataFrame:
        sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")
                            ).where(F.col("id").isNotNull() & sound)

    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(batches, scale)

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, QUERY_ROWS):
                yield from _packed([batch.slice(begin, QUERY_ROWS)], scale)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                best = best_of_pack(_unpacked(pair["q_ids"], pair["q_sizes"], pair["q_data"]),
                                    _unpacked(pair["ids"], pair["sizes"], pair["data"]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query_id", "vec_id", "score"])

    asked = (rows(queries).groupBy("id").agg(F.min("v").alias("v")).mapInArrow(grouped, packed)
             .select(*[F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "data")],
                     F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")))
    packs = rows(candidates).mapInArrow(held, packed).withColumn(
        "lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    # A named number of partitions, since lanes are small but take long to score.
    best = packs.repartition(lanes, "lane").join(asked.repartition(lanes, "lane"), "lane").drop("lane").mapInArrow(scored, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
