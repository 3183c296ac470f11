"""Ordered neighbours and as-of lookups within a key, without gathering a key in one task.

A window partitioned by a business key sends every row of that key to one
task, so one hot key (a staff member taking a third of all payments, a copy
edited all day) runs alone while the rest of the cluster waits.  Here rows
are numbered instead in one global ``(key, order...)`` sequence: they are
range-partitioned on the whole sort key, which gives a hot key as many
partitions as its size needs, and every row receives its dense position.
Questions about a row's neighbours then become equi-joins on positions,
which are unique integers and spread evenly whatever the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .keys import assign_surrogate_keys, dense_position, partition_counts, partition_offsets

POS = "_pos"


def number_in_order(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_pos``, its dense position (from 1) in ``(key, *order)`` order."""
    numbered, _ = assign_surrogate_keys(df, POS, 0, order=[key, *order])
    return numbered


def with_next(numbered: DataFrame, key: str, cols: Sequence[str], prefix: str = "_next_"
              ) -> DataFrame:
    """Attach ``cols`` of the next row of the same key as ``prefix + col``.

    ``prefix + "found"`` tells whether such a row exists; without one the
    attached columns are NULL.  The next row is found by joining position
    ``p + 1`` to ``p``.
    """
    following = numbered.select((F.col(POS) - 1).alias(POS), F.col(key).alias("_nb_key"),
                                F.lit(True).alias("_nb"),
                                *[F.col(c).alias(prefix + c) for c in cols])
    joined = numbered.join(following, POS, "left")
    found = F.coalesce(F.col("_nb"), F.lit(False)) & F.col("_nb_key").eqNullSafe(F.col(key))
    return joined.select(*[F.col(c) for c in numbered.columns],
                         *[F.when(found, F.col(prefix + c)).alias(prefix + c) for c in cols],
                         found.alias(prefix + "found"))


def latest_at_or_before(facts: DataFrame, fact_key: str, fact_ts: str, events: DataFrame,
                        event_key: str, event_ts: Column | str, tiebreak: str,
                        cols: Sequence[str]) -> DataFrame:
    """Attach to each fact the ``cols`` of its key's latest event at or before ``fact_ts``.

    The latest event has the greatest ``event_ts`` not after the fact's time,
    ties going to the greater ``tiebreak``; an event without a time never
    counts.  Facts without such an event get NULLs; every fact row is kept
    once.

    Facts and events are sorted together by (key, time, events first at equal
    times, tiebreak) and numbered densely.  The number of events before a fact
    is its position minus the number of facts before it; the last of those
    events is the one in force when it belongs to the fact's key.  Facts then
    join that event on its event rank, a unique integer, so a key with many
    events or many facts never lands in one task, and no fact is compared with
    more than one event.
    """
    spark = facts.sparkSession
    checkpoint_dir(spark)
    ts = F.col(event_ts) if isinstance(event_ts, str) else event_ts
    fact_cols = facts.columns
    fact_type = facts.select(F.struct(*fact_cols)).schema[0].dataType
    payload = events.filter(ts.isNotNull()).select(
        F.col(event_key).alias("_k"), ts.alias("_t"), F.lit(0).alias("_kind"),
        F.col(tiebreak).alias("_tie"), F.struct(*[F.col(c) for c in cols]).alias("_ev"),
        F.lit(None).cast(fact_type).alias("_fact"))
    rows = facts.select(F.col(fact_key).alias("_k"), F.col(fact_ts).alias("_t"),
                        F.lit(1).alias("_kind"), F.lit(None).cast(payload.schema["_tie"].dataType)
                        .alias("_tie"),
                        F.lit(None).cast(payload.schema["_ev"].dataType).alias("_ev"),
                        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    order = ["_k", "_t", "_kind", "_tie"]
    fixed = (payload.unionByName(rows).repartitionByRange(*[F.col(c) for c in order])
             .sortWithinPartitions(*order).checkpoint(eager=True))
    is_fact = F.col("_kind") == 1
    counts = partition_counts(fixed, is_fact)
    all_off, _ = partition_offsets({p: c[0] for p, c in counts.items()})
    fact_off, _ = partition_offsets({p: c[1] for p, c in counts.items()})
    event_off, _ = partition_offsets({p: c[0] - c[1] for p, c in counts.items()})

    placed = fixed.select("_k", "_kind", "_ev", "_fact", dense_position(all_off).alias("_p"))
    fact_rows = placed.filter(is_fact).select(
        "_k", "_fact", (F.col("_p") - dense_position(fact_off)).alias("_events_before"))
    event_rows = placed.filter(~is_fact).select(
        F.col("_k").alias("_ek"), "_ev", (dense_position(event_off) + 1).alias("_events_before"))
    matched = fact_rows.join(event_rows, "_events_before", "left")
    same = F.col("_ek").eqNullSafe(F.col("_k")) & F.col("_ek").isNotNull()
    return matched.select(*[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
                          *[F.when(same, F.col(f"_ev.{c}")).alias(c) for c in cols])


def running_max(df: DataFrame, order: Sequence[str], cols: Sequence[str], prefix: str = "_max_") -> DataFrame:
    """Attach to each row, as ``prefix + col``, the greatest value of ``cols`` up to and with it.

    NULLs don't count.  ``order`` should tell all rows apart.  Rows are range-partitioned on it, so
    a history of one or two names spreads over the cluster too: each partition finds its own running
    maximum and adds the greatest value of the partitions before it, of which there is one row each.
    """
    checkpoint_dir(df.sparkSession)
    fixed = (df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
             .checkpoint(eager=True))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    heads = fixed.groupBy("_slice").agg(*[F.max(c).alias(c) for c in cols]).select(
        "_slice", *[F.max(c).over(before).alias(f"_head_{c}") for c in cols])
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (fixed.join(heads, "_slice")
            .select(*df.columns, *[F.greatest(F.max(c).over(within), F.col(f"_head_{c}")).alias(prefix + c)
                                   for c in cols]))
