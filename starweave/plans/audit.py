"""What watermark loads miss, and how to repair it.

A load stages the rows stamped since its watermark.  It never sees a row that
was removed outright, nor an edit that became visible only after a run had
passed its stamp, and facts without a match in a dimension drop out silently.
These jobs find such faults by comparing the warehouse with its source.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import CALENDAR_DAYS, CALENDAR_START
from ..operators import extract, snapshots
from ..operators.lookups import explain_lookup
from ..operators.sequence import running_max
from ..session import scratch_root
from ..sources.store import Warehouse
from ..sources.tables import SourceTables
from . import load, rental, replay
from .reloads import merge_inventory

DELTA_TABLES = ("staging.inventory", "staging.staff")


# --- dimension against source ------------------------------------------------------

def dimension_faults(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Copies whose open version and live source row name different films.

    ``fault`` tells why: ``removed`` (no source row), ``deleted``, ``missing``
    (no open version) or ``changed``.
    """
    opened = dim.filter(F.col("is_active") & (F.col("effective_date_to") == extract.ts_lit(extract.END_OF_TIME)))
    rows = source.select("inventory_id", F.col("deleted").isNotNull().alias("_deleted"),
                         F.when(F.col("deleted").isNull(), F.col("film_id")).alias("source_film_id"))
    both = opened.select("inventory_id", F.col("film_id").alias("open_film_id")).join(rows, "inventory_id", "full")
    fault = (F.when(F.col("_deleted").isNull(), "removed").when(F.col("_deleted"), "deleted")
             .when(F.col("open_film_id").isNull(), "missing").otherwise("changed"))
    return (both.filter(~F.col("open_film_id").eqNullSafe(F.col("source_film_id")))
            .select("inventory_id", "open_film_id", "source_film_id", fault.alias("fault")))


def _edits(changes: DataFrame) -> DataFrame:
    return changes.withColumnRenamed("change_id", "edit_id")


def _source_at(changes: DataFrame, at: dt.datetime) -> DataFrame:
    """The inventory source at ``at``, without removed rows."""
    rows = snapshots.table_as_of(_edits(changes), "inventory_id", (*replay.INVENTORY_IMAGE, "op"), at)
    return rows.filter("op <> 'remove'").drop("op")


def _replayed(spark: SparkSession, src: SourceTables, runs: Sequence[dt.datetime]) -> Warehouse:
    """A warehouse whose inventory dimension went through the loads at ``runs``."""
    batches = replay.staged_batches(_edits(src.read("inventory_changes")), "inventory_id",
                                    (*replay.INVENTORY_IMAGE, "op"), runs).filter("op <> 'remove'")
    dim, high = rental.dim_inventory_history(None, batches, src.read("film"), order=["_run"])
    wh = load.open_warehouse(spark, scratch_root(spark, "warehouse-audit"))
    txn = wh.begin(runs[-1])
    txn.write("core.dim_inventory", dim, high_key=high, key="inventory_id")
    txn.commit()
    return wh


def reconcile_dim_inventory(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """Copies that quarterly loads left different from the source, in either direction."""
    src, runs = SourceTables(spark, root), runs or replay.quarterly_runs()
    wh = _replayed(spark, src, runs)
    return dimension_faults(wh.read("core.dim_inventory"), _source_at(src.read("inventory_changes"), runs[-1]))


def repair_batch(faults: DataFrame, source: DataFrame, at: dt.datetime) -> DataFrame:
    """Source rows of faulty copies; a removed copy counts as deleted at ``at``."""
    rows = faults.select("inventory_id", "fault").join(source, "inventory_id", "left")
    removed = F.col("fault") == "removed"
    return rows.select("inventory_id", "film_id", "last_update",
                       F.when(removed, extract.ts_lit(at)).otherwise(F.col("deleted")).alias("deleted"))


def resync_dim_inventory(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """Merge the faulty copies once more; all versions of the repaired dimension.

    Copies without a fault keep their versions, and only key ranges with a
    fault are written.
    """
    src, runs = SourceTables(spark, root), runs or replay.quarterly_runs()
    wh, source = _replayed(spark, src, runs), _source_at(src.read("inventory_changes"), runs[-1])
    faults = dimension_faults(wh.read("core.dim_inventory"), source)
    return merge_inventory(wh, repair_batch(faults, source, runs[-1]).checkpoint(), src.read("film"))


# --- watermark log against the register of runs ----------------------------------------

def watermark_gaps(runs: DataFrame, watermarks: DataFrame, names: Sequence[str] = DELTA_TABLES) -> DataFrame:
    """Runs after which the next delta starts too early (``restage``) or too late (``skip``).

    It starts at the greatest watermark logged so far and should start at the
    time of the latest published run.  Both are running maxima over all runs.
    """
    logged = watermarks.groupBy("run_id").agg(
        *[F.max(F.when(F.col("table_name") == name, F.col("update_dt"))).alias(name) for name in names])
    due = runs.groupBy("run_id").agg(F.max(F.when(F.col("status") == "published", F.col("run_ts"))).alias("due"),
                                     F.lit(True).alias("registered"))
    plain = {name: f"w{i}" for i, name in enumerate(names)}
    both = due.join(logged.withColumnsRenamed(plain), "run_id", "full").filter(F.col("run_id").isNotNull())
    placed = running_max(both, ["run_id"], ["due", *plain.values()]).filter("registered")
    start = extract.ts_lit(extract.START_OF_TIME)
    each = F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(c).alias("logged"),
                 F.coalesce(f"_max_{c}", start).alias("next_watermark")) for name, c in plain.items()]))
    rows = placed.select("run_id", each.alias("e"), F.coalesce("_max_due", start).alias("due_watermark"))
    late = F.col("next_watermark") > F.col("due_watermark")
    return (rows.select("run_id", "e.*", "due_watermark").filter("next_watermark <> due_watermark")
            .withColumn("effect", F.when(late, "skip").otherwise("restage")))


def load_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose missing or misplaced watermark makes the next delta restage or skip rows."""
    src = SourceTables(spark, root)
    return watermark_gaps(src.read("load_runs"), src.read("run_watermarks"))


# --- facts that drop out ----------------------------------------------------------------

def lost_rows(payment: DataFrame, rentals: DataFrame, dim_inventory: DataFrame, dim_staff: DataFrame,
              first: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Payments and rentals without a row in the history facts, with the result of every lookup."""
    items = rentals.select("rental_id", "inventory_id", F.lit(True).alias("_rental"))
    pays = payment.select(F.lit("payment").alias("source"), F.col("payment_id").alias("row_id"), "rental_id",
                          F.col("payment_date").alias("happened_at"), "staff_id").join(items, "rental_id", "left")
    rents = rentals.select(F.lit("rental").alias("source"), F.col("rental_id").alias("row_id"), "rental_id",
                           F.col("rental_date").alias("happened_at"), "staff_id", "inventory_id",
                           F.lit(True).alias("_rental"))
    rows = pays.unionByName(rents)
    rows = explain_lookup(rows, dim_inventory, "inventory_id", "inventory_id", "happened_at", "item")
    rows = explain_lookup(rows, dim_staff, "staff_id", "staff_id", "happened_at", "staff")
    day = F.to_date("happened_at")
    inside = F.coalesce(day.between(F.lit(first), F.lit(first + dt.timedelta(days=days - 1))), F.lit(False))
    found = rows.select("source", "row_id", "happened_at",
                        F.when(F.col("_rental").isNull(), "no rental").otherwise(F.col("item")).alias("item"),
                        "staff", inside.alias("in_calendar"))
    return found.filter("item <> 'ok' OR staff <> 'ok' OR NOT in_calendar")


def lost_facts(spark: SparkSession, root: str) -> DataFrame:
    """What a first history load's facts leave out, and which lookups failed."""
    src = SourceTables(spark, root)
    items, _ = rental.dim_inventory_history(None, src.read("inventory"), src.read("film"))
    staff, _ = rental.dim_staff_history(None, src.read("staff"), src.read("store"), src.read("address"),
                                        src.read("city"))
    return lost_rows(src.read("payment"), src.read("rental"), items, staff)
