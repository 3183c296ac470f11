"""Replaying scheduled loads over source snapshots rebuilt from change logs.

A replay answers "what would the warehouse hold had the load run at these
times": before each run the source is its snapshot at the run time (the
image of each key's greatest ``edit_id`` among edits committed by then); the
run stages the snapshot rows changed at or after the previous run's time
(everything on the first run) and merges them into the dimension left by
the run before.

Instead of looping over runs, all runs are computed at once.  A key's
snapshot only changes at the runs where a newer edit becomes visible, so
each visible image covers a range of runs and is staged by those runs of the
range whose watermark its stamp reaches (normally just the first; none for an
edit committed after a run that had already passed its stamp).  The staged
rows of all runs then fold into the dimension in one pass per key
(:func:`starweave.operators.scd.scd2_apply` with the run as order).  The
work is a few shuffles by key, whatever the number of runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.keys import assign_surrogate_keys
from ..operators.lookups import count_at_most
from ..operators.scd import LOOKUP, scd2_apply
from ..operators.snapshots import edit_stamp
from ..sources.schemas import INVENTORY_ATTRS, STAFF_ATTRS
from . import rental

INVENTORY_IMAGE = ("film_id", "store_id", "last_update", "deleted")
STAFF_IMAGE = ("first_name", "last_name", "store_id", "deleted", "last_update")


def quarterly_runs(first: dt.datetime = dt.datetime(2015, 4, 1, 3),
                   last: dt.datetime = dt.datetime(2023, 1, 1, 3)) -> list[dt.datetime]:
    """Run times on the first day of each quarter, at ``first``'s time of day."""
    runs, year, month = [], first.year, first.month
    while True:
        run = first.replace(year=year, month=month)
        if run > last:
            return runs
        runs.append(run)
        month += 3
        if month > 12:
            year, month = year + 1, month - 12


def staged_batches(edits: DataFrame, key: str, image: Sequence[str],
                   runs: Sequence[dt.datetime]) -> DataFrame:
    """Every row that watermark extraction stages at ``runs``, with its run index.

    Returns ``key``, the ``image`` columns and ``_run`` (1 for the first run).
    Repeated deliveries of an edit count once.
    """
    runs = sorted(runs)
    n = len(runs)
    visible_at = count_at_most(F.col("committed_at"), runs, strict=True) + 1
    per_run = (edits.withColumn("_vis", visible_at).filter(F.col("_vis") <= n)
               .groupBy(key, "_vis").agg(F.max(F.struct("edit_id", *image)).alias("_img")))
    # After the partial aggregation a key has at most one row per run, so this
    # window never holds more than len(runs) rows of a key, however hot it is.
    w = Window.partitionBy(key).orderBy("_vis")
    running = per_run.select(
        key, "_vis",
        F.max("_img").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cur"))
    changes = running.select(
        key, "_vis", "_cur",
        F.lag(F.col("_cur.edit_id")).over(w).alias("_prev_edit"))
    segments = changes.filter(F.col("_prev_edit").isNull()
                              | (F.col("_cur.edit_id") != F.col("_prev_edit")))
    seg_end = F.coalesce(F.lead("_vis").over(w) - 1, F.lit(n))
    stamp = F.greatest(F.col("_cur.last_update"), F.col("_cur.deleted"))
    reach = count_at_most(stamp, runs) + 1
    spans = segments.select(key, "_cur", F.col("_vis").alias("_first"),
                            F.least(seg_end, reach).alias("_last"))
    staged = spans.filter(F.col("_last") >= F.col("_first")).select(
        key, "_cur", F.explode(F.sequence("_first", "_last")).alias("_run"))
    return staged.select(key, *[F.col(f"_cur.{c}").alias(c) for c in image], "_run")


def replay_inventory_history(edits: DataFrame, film: DataFrame, runs: Sequence[dt.datetime],
                             prior: DataFrame | None = None, start_key: int = 0
                             ) -> tuple[DataFrame, int, DataFrame]:
    """Type-2 inventory dimension after history-variant loads at ``runs``.

    Returns the dimension, its high key and the rows the last run staged.
    """
    batches = staged_batches(edits, "inventory_id", INVENTORY_IMAGE, runs)
    dim, high = rental.dim_inventory_history(prior, batches, film, start_key, order=["_run"])
    return dim, high, _last_batch(batches, runs)


def replay_staff_history(edits: DataFrame, store: DataFrame, address: DataFrame, city: DataFrame,
                         runs: Sequence[dt.datetime], prior: DataFrame | None = None,
                         start_key: int = 0) -> tuple[DataFrame, int, DataFrame]:
    """Type-2 staff dimension after history-variant loads at ``runs``."""
    batches = staged_batches(edits, "staff_id", STAFF_IMAGE, runs)
    dim, high = rental.dim_staff_history(prior, batches, store, address, city, start_key,
                                         order=["_run"])
    return dim, high, _last_batch(batches, runs)


def _last_batch(batches: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    return batches.filter(F.col("_run") == len(runs)).drop("_run")


def replay_inventory_current(edits: DataFrame, film: DataFrame, runs: Sequence[dt.datetime],
                             start_key: int = 0) -> tuple[DataFrame, int, DataFrame]:
    """Type-1 inventory dimension after current-variant loads at ``runs``, from empty.

    Per key, only changes that do something matter: deletions, and live rows
    whose film exists.  A live one inserts the key (with a new surrogate key)
    unless the previous effective change was also live, in which case it
    overwrites the attributes.  The key is present at the end when its last
    effective change is live.
    """
    batches = staged_batches(edits, "inventory_id", INVENTORY_IMAGE, runs)
    changes = rental.with_film(batches.select("inventory_id", "film_id", "deleted", "_run"), film)
    effective = changes.filter(F.col("deleted").isNotNull() | F.col(LOOKUP))
    # At most one staged row per key and run: the window is bounded by len(runs).
    w = Window.partitionBy("inventory_id").orderBy("_run")
    live = F.col("deleted").isNull()
    marked = effective.select(
        "inventory_id", "_run", "deleted", *INVENTORY_ATTRS,
        F.coalesce(F.lag(live).over(w), F.lit(False)).alias("_was_live"),
        F.lead(F.lit(True)).over(w).isNull().alias("_is_last"))
    inserts = marked.filter(live & ~F.col("_was_live")).select("inventory_id", "_run")
    keyed, high = assign_surrogate_keys(inserts, "inventory_pk", start_key,
                                        order=["_run", "inventory_id"])
    latest_key = keyed.groupBy("inventory_id").agg(
        F.max_by("inventory_pk", "_run").alias("inventory_pk"))
    final = marked.filter(F.col("_is_last") & live).join(latest_key, "inventory_id")
    dim = final.select("inventory_pk", "inventory_id", *INVENTORY_ATTRS)
    return dim, high, _last_batch(batches, runs)
