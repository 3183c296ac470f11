"""Point-in-time views rebuilt from change logs.

A change log holds one row per edit: the full row image just after the edit,
an ``edit_id`` that increases with edit time and the ``committed_at`` time
the edit became visible to readers.  Deliveries may repeat (same
``edit_id``) and commits may come late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .extract import ts_lit
from .sequence import latest_at_or_before, running_max


def edit_stamp() -> F.Column:
    """The time an edit claims: the later of ``last_update`` and ``deleted``."""
    return F.greatest(F.col("last_update"), F.col("deleted"))


def latest_images(edits: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the image of its greatest ``edit_id`` (repeated deliveries agree).

    ``max`` over a struct led by ``edit_id`` is a plain aggregation, so Spark
    combines partial results before the shuffle and a heavily edited key
    never gathers its edits in one place.
    """
    picked = edits.groupBy(key).agg(F.max(F.struct("edit_id", *columns)).alias("_img"))
    return picked.select(key, *[F.col(f"_img.{c}").alias(c) for c in columns])


def table_as_of(edits: DataFrame, key: str, columns: Sequence[str], at: dt.datetime) -> DataFrame:
    """The source table as readers saw it at ``at``: edits committed by then."""
    visible = edits.filter(F.col("committed_at") <= ts_lit(at))
    return latest_images(visible, key, columns)


def versions_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """Type-2 versions whose closed interval contains ``at``; ``is_active`` ignored."""
    return dim.filter(ts_lit(at).between(F.col("effective_date_from"), F.col("effective_date_to")))


def missed_edits(edits: DataFrame, key: str, runs: DataFrame) -> DataFrame:
    """Edits that watermark extraction never stages, given the run times in ``runs.run_ts``.

    An edit committed after a run whose time had already passed the edit's
    stamp is invisible to that run and filtered out by every later one.  For
    each edit committed by the last run, ``watermark`` is the greatest run
    time before its commit; the edit is missed when its stamp is older.
    Edits and runs are read in one order of time, edits first at equal times.
    """
    once = edits.dropDuplicates(["edit_id"]).select(
        "edit_id", key, "op", edit_stamp().alias("stamp"), "committed_at", F.col("committed_at").alias("_at"),
        F.lit(0).alias("_kind"))
    marks = runs.select("run_ts", F.col("run_ts").alias("_at"), F.lit(1).alias("_kind")).distinct()
    placed = running_max(once.unionByName(marks, allowMissingColumns=True), ["_at", "_kind", "edit_id"], ["run_ts"])
    last = runs.agg(F.max("run_ts")).first()[0]
    in_time = F.col("committed_at") <= F.lit(last).cast("timestamp_ntz")
    return (placed.filter((F.col("stamp") < F.col("_max_run_ts")) & in_time)
            .select("edit_id", key, "op", "stamp", "committed_at", F.col("_max_run_ts").alias("watermark")))


def attribute_as_of(facts: DataFrame, fact_key: str, ts: str, edits: DataFrame, key: str,
                    columns: Sequence[str]) -> DataFrame:
    """Attach to each fact row the edit of its key in force at ``ts``.

    The edit in force is the one with the greatest stamp at or before ``ts``
    (ties: greater ``edit_id``); ``edit_id`` and ``columns`` are attached,
    NULL for facts without an edit in force.  Repeated deliveries of an edit
    count once.  The lookup never gathers one key's facts or edits in a
    single task (see :func:`starweave.operators.sequence.latest_at_or_before`).
    """
    once = edits.dropDuplicates(["edit_id"])
    return latest_at_or_before(facts, fact_key, ts, once, key, edit_stamp(), "edit_id",
                               ["edit_id", *columns])
