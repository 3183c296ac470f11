"""Loads on top of earlier loads: the second load and the merge of a small batch.

A warehouse is loaded again and again.  Every load merges what changed in the
source since the watermark of the one before into the dimensions that it left,
and replaces facts and marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract, snapshots
from ..session import scratch_root
from ..sources.store import PART_KEYS, Warehouse
from ..sources.tables import SourceTables
from . import load, rental
from .jobs import INVENTORY_COLUMNS, RUN_TS, STAFF_COLUMNS

FIRST_RUN = dt.datetime(2022, 8, 6)
BATCH_SINCE = dt.datetime(2023, 1, 1)


def new_warehouse(spark: SparkSession, purpose: str, variant: str) -> Warehouse:
    """An empty warehouse with its calendar, in a fresh folder."""
    wh = load.open_warehouse(spark, scratch_root(spark, f"warehouse-{purpose}"), variant)
    load.load_calendar(wh)
    return wh


def sources_at(src: SourceTables, at: dt.datetime, *, staff: bool = True) -> SourceTables:
    """The source with inventory, and staff if asked for, as readers saw them at ``at``."""
    tables = {"inventory": snapshots.table_as_of(src.read("inventory_edits"), "inventory_id", INVENTORY_COLUMNS, at)}
    if staff:
        tables["staff"] = snapshots.table_as_of(src.read("staff_edits"), "staff_id", STAFF_COLUMNS, at)
    return src.but(**tables)


def second_load_history(spark: SparkSession, root: str, first: dt.datetime = FIRST_RUN,
                        second: dt.datetime = RUN_TS) -> DataFrame:
    """Two history loads, the second over the changes since the first; its daily sales mart."""
    src, wh = SourceTables(spark, root), new_warehouse(spark, "second-history", "history")
    load.full_load(sources_at(src, first), wh, first, variant="history")
    return load.full_load(src, wh, second, variant="history").tables["report.sales_date"]


def second_load_current(spark: SparkSession, root: str, first: dt.datetime = FIRST_RUN,
                        second: dt.datetime = RUN_TS) -> DataFrame:
    """Two current-state loads, the second over the changes since the first; its film sales mart.

    A copy deleted in between takes its past revenue out of the mart.
    """
    src, wh = SourceTables(spark, root), new_warehouse(spark, "second-current", "current")
    load.full_load(sources_at(src, first, staff=False), wh, first, variant="current")
    return load.full_load(src, wh, second, variant="current").tables["report.sales_film"]


def merge_small_batch(spark: SparkSession, root: str, since: dt.datetime = BATCH_SINCE,
                      part_keys: int = PART_KEYS) -> DataFrame:
    """Merge the copies changed since ``since`` into the stored dimension of that time.

    The dimension is stored by ranges of ``part_keys`` copies; only ranges
    with copies of the batch are read and written.
    """
    src = SourceTables(spark, root)
    wh = Warehouse(spark, scratch_root(spark, "warehouse-merge"), part_keys)
    for batch in (sources_at(src, since, staff=False).read("inventory"),
                  extract.filter_changed(src.read("inventory"), since)):
        dim = merge_inventory(wh, batch, src.read("film"))
    return dim


def merge_inventory(wh: Warehouse, batch: DataFrame, film: DataFrame) -> DataFrame:
    """Merge a batch of inventory rows into the stored history dimension and publish it."""
    txn = wh.begin()
    dim = load.merge_into(txn, "core.dim_inventory", "inventory_id", batch,
                          lambda prior, rows, start: rental.dim_inventory_history(prior, rows, film, start))
    txn.commit()
    return dim
