"""Surrogate keys: dense, unique integers above the highest key issued so far.

``row_number()`` over a global order runs in one task and
``monotonically_increasing_id()`` leaves gaps, so dense keys are assigned in
two distributed passes over a reliably checkpointed copy of the rows (whose
partitions are then fixed): count the rows of each partition, then number
each row as ``start + offset(partition) + position within partition``.  Only
one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def assign_surrogate_keys(df: DataFrame, key_col: str, start: int = 0,
                          order: Sequence[str] | None = None) -> tuple[DataFrame, int]:
    """Add ``key_col`` numbered ``start+1 .. start+n``; return it and ``start+n``.

    With ``order`` the numbers follow that order (rows range-partitioned and
    sorted within partitions first, so the result equals a global rank);
    without it which row receives which number is not defined.  The caller
    stores the returned high key, so numbers freed by deletions are never
    issued again.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if order:
        df = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    fixed = df.checkpoint(eager=True)
    counts = partition_counts(fixed)
    if not counts:
        return fixed.withColumn(key_col, F.lit(None).cast("long")), start
    offsets, running = partition_offsets(counts, start)
    keyed = fixed.select(*[F.col(c) for c in fixed.columns],
                         (dense_position(offsets) + 1).cast("long").alias(key_col))
    return keyed, running


def partition_counts(fixed: DataFrame, *flags: Column) -> dict[int, tuple[int, ...]]:
    """Rows per partition of a checkpointed frame, then rows per partition meeting each flag.

    One small row per partition reaches the driver.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count(F.when(f, F.lit(1))).alias(f"n{i}") for i, f in enumerate(flags)]
    rows = fixed.groupBy(F.spark_partition_id().alias("p")).agg(*aggs).collect()
    return {r["p"]: tuple(r[1:]) for r in rows} if flags else {r["p"]: r["n"] for r in rows}


def partition_offsets(counts: dict[int, int], start: int = 0) -> tuple[list[int], int]:
    """Running totals of ``counts`` before each partition, starting at ``start``; and the end."""
    offsets, running = [], start
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    return offsets, running


def dense_position(offsets: list[int]) -> Column:
    """``offsets[partition] + index of the row within its partition`` (0-based).

    The index comes from ``monotonically_increasing_id``, which numbers the
    rows reaching this projection in each partition from ``partition << 33``;
    applied after a filter it numbers only the rows that pass.
    """
    pid = F.spark_partition_id()
    within = F.monotonically_increasing_id() - (pid.cast("long") * F.lit(1 << 33))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return offset + within


def row_identity() -> Column:
    """A unique (not dense) bigint per row of one DataFrame computation.

    Used for fact-table keys, which are rebuilt in full and only need to be
    unique; it needs no extra pass over the data.
    """
    return (F.monotonically_increasing_id() + 1).cast("long")
