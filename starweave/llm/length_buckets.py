"""Packing of documents into training batches by optimal length buckets.

Every document of a bucket is padded to the bucket's upper length.  Dynamic programming over
the histogram of all lengths chooses the boundaries that pad least.  Inside a bucket, batches
are filled up to a budget of (padded) tokens.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 12
BATCH_TOKENS = 65_536
#: Lengths are exact up to this value; above it they are rounded up by less than 1/512.
EXACT_LENGTH = 1024
#: Groups that number a bucket's documents in parallel.
GROUPS = 64


def word_count(text: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0))


def rounded_length(length: Column) -> Column:
    """``length``, rounded up to ten significant bits, so that there are few distinct values."""
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 9))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the total padding.

    ``lengths`` ascend.  cost(a, b) pads all of a+1..b to lengths[b]; the best split of the
    first b lengths into k buckets extends the best split of some shorter start into k - 1.
    """
    n = len(lengths)
    if not n:
        return []
    size = np.array(lengths, float)
    below = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    back = []
    for _ in range(min(buckets, n)):
        new, source = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0.0
        for b in range(1, n + 1):
            cost = best[:b] + size[b - 1] * (below[b] - below[:b])
            source[b] = int(np.argmin(cost))
            new[b] = cost[source[b]]
        best = new
        back.append(source)
    cuts, b = [], n
    for source in reversed(back):
        if b:
            cuts.append(lengths[b - 1])
            b = source[b]
    return cuts[::-1]


def pack_by_length(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS, groups: int = GROUPS, keep_columns: bool = False) -> DataFrame:
    """``id_col``, ``n_tokens``, ``padded_length`` and ``batch_id`` for each row of ``docs``.

    The rows of a batch share a bucket and together take at most ``batch_tokens`` padded
    tokens; a longer document has a batch of its own.  All batches of a bucket but its last are
    full.  Null lengths count as 0, and rows of length 0 share the smallest bucket.  Equal
    documents may be numbered either way round.  An empty table gives no rows.  With
    ``keep_columns``, all columns of ``docs`` come along, but for those that bear a new column's name.
    """
    new = ("n_tokens", "padded_length", "batch_id")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new] if keep_columns else [F.col(id_col)]
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens"),
                        F.struct(*kept).alias("row"))
    sized = sized.withColumn("rounded", rounded_length(F.greatest("n_tokens", F.lit(1))))
    histogram = sorted(tuple(r) for r in sized.groupBy("rounded").count().collect())
    bounds = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets) or [1]
    upper = reduce(lambda rest, b: F.when(F.col("rounded") <= b, b).otherwise(rest),
                   reversed(bounds[:-1]), F.lit(bounds[-1]))
    placed = sized.select("row", "id", "n_tokens", upper.cast("long").alias("padded_length"),
                          F.pmod(F.xxhash64("id", "n_tokens"), F.lit(groups)).alias("part"))
    # Rows before each part of a bucket: at most buckets * groups rows, safe to broadcast.
    before = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("padded_length", "part").count()
               .select("padded_length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("padded_length", "part").orderBy("n_tokens", "id")
    place = F.col("offset") + F.row_number().over(inside) - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_length")))
    return (placed.join(F.broadcast(offsets), ["padded_length", "part"])
            .withColumn("number", F.floor(place / room))
            .select("row.*", "n_tokens", "padded_length",
                    F.format_string("%d-%d", "padded_length", "number").alias("batch_id")))
