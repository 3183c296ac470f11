"""Replays in one pass equal loads run one after another over rebuilt snapshots.

The brute-force side loops over the runs: it rebuilds the inventory source as
of each run from the change log, stages the rows changed since the previous
run and merges them into the dimension left by the run before.  The odd
tables carry repeated edit deliveries, deletes, restores and late commits.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.calendar import generate_calendar
from starweave.operators.extract import filter_changed
from starweave.operators.snapshots import table_as_of
from starweave.plans import jobs, rental, replay
from starweave.sources.schemas import INVENTORY_ATTRS
from starweave.sources.tables import SourceTables

RUNS = [dt.datetime(2016, 1, 1, 3), dt.datetime(2018, 7, 1, 3), dt.datetime(2020, 1, 1, 3),
        dt.datetime(2021, 4, 1, 3), dt.datetime(2022, 10, 1, 3), dt.datetime(2023, 1, 1, 3)]
IMAGE = ("film_id", "store_id", "last_update", "deleted")


@pytest.fixture(scope="module")
def sources(spark, odd):
    src = SourceTables(spark, odd)
    return src.read("inventory_edits"), src.read("film")


def _batches(spark, edits):
    for i, run in enumerate(RUNS):
        snap = table_as_of(edits, "inventory_id", IMAGE, run)
        batch = snap if i == 0 else filter_changed(snap, RUNS[i - 1])
        yield spark.createDataFrame(batch.collect(), batch.schema)


def _freeze(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


def test_history_replay_equals_successive_loads(spark, sources):
    edits, film = sources
    dim, high = None, 0
    for batch in _batches(spark, edits):
        dim, high = rental.dim_inventory_history(dim, batch, film, high)
        dim = _freeze(spark, dim)
    folded, folded_high, _ = replay.replay_inventory_history(edits, film, RUNS)
    cols = ["inventory_id", *INVENTORY_ATTRS, "effective_date_from", "effective_date_to", "is_active"]
    want = sorted(tuple(r) for r in dim.select(*cols).collect())
    got = sorted(tuple(r) for r in folded.select(*cols).collect())
    assert got == want
    assert folded_high == high
    assert folded.select("inventory_pk").distinct().count() == folded.count()


def test_current_replay_equals_successive_loads(spark, sources):
    edits, film = sources
    dim, high = None, 0
    for batch in _batches(spark, edits):
        dim, high = rental.dim_inventory_current(dim, batch, film, high)
        dim = _freeze(spark, dim)
    folded, _, _ = replay.replay_inventory_current(edits, film, RUNS)
    cols = ["inventory_id", *INVENTORY_ATTRS]
    want = sorted(tuple(r) for r in dim.select(*cols).collect())
    got = sorted(tuple(r) for r in folded.select(*cols).collect())
    assert got == want
    assert folded.groupBy("inventory_id").count().filter(F.col("count") > 1).count() == 0


def test_full_replay_publishes_the_mart_of_its_replayed_dimensions(spark, odd):
    src = SourceTables(spark, odd)
    runs = replay.quarterly_runs()
    inv, _, _ = replay.replay_inventory_history(src.read("inventory_edits"), src.read("film"), runs)
    staff, _, _ = replay.replay_staff_history(src.read("staff_edits"), src.read("store"),
                                              src.read("address"), src.read("city"), runs)
    inv, staff = _freeze(spark, inv), _freeze(spark, staff)
    calendar = generate_calendar(spark)
    facts = rental.fact_payment(src.read("payment"), src.read("rental"), inv, staff, calendar)
    want = sorted(tuple(r) for r in rental.sales_by_film(facts, inv).collect())
    got = sorted(tuple(r) for r in jobs.replay_full_history(spark, odd).collect())
    assert got == want
