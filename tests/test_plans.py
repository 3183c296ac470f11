"""Physical plans of the heavy jobs stay JVM-side and never pair rows blindly.

No Python UDF, no cartesian product or nested-loop join, and no window
without a partition key, in the plans of the facts, the marts, the as-of
lookup and the replays.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starweave.operators.lookups import join_version_segments
from starweave.plans import load, rental, replay
from starweave.session import scratch_root
from starweave.sources.tables import SourceTables

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_clean(df):
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, word
    assert not unpartitioned_windows(plan)


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or the frame: no partition key."""
    found = []
    for spec in plan.split("windowspecdefinition(")[1:]:
        first = spec.split(",", 1)[0]
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            found.append(first)
    return found


def test_detector_flags_a_window_without_partition_key(loaded):
    src, _ = loaded
    ranked = src.read("payment").withColumn("r", F.row_number().over(Window.orderBy("payment_id")))
    keyed = src.read("payment").withColumn(
        "r", F.row_number().over(Window.partitionBy("staff_id").orderBy("payment_id")))
    assert unpartitioned_windows(_plan(ranked))
    assert not unpartitioned_windows(_plan(keyed))


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    src = SourceTables(spark, sf0001)
    wh = load.open_warehouse(spark, scratch_root(spark, "plans"), "history")
    load.load_calendar(wh)
    return src, load.full_load(src, wh, dt.datetime(2023, 2, 1)).tables


@pytest.mark.parametrize("history", [True, False])
def test_fact_and_mart_plans(loaded, history):
    src, t = loaded
    args = (t["core.dim_inventory"], t["core.dim_staff"], t["core.dim_date"], history)
    pay = rental.fact_payment(src.read("payment"), src.read("rental"), *args)
    _assert_clean(pay)
    _assert_clean(rental.fact_rental(src.read("rental"), src.read("payment"), *args))
    _assert_clean(rental.sales_by_date(t["core.fact_payment"], t["core.dim_date"]))
    _assert_clean(rental.sales_by_film(t["core.fact_payment"], t["core.dim_inventory"]))
    _assert_clean(rental.sales_by_city_month(t["core.fact_payment"], t["core.dim_staff"],
                                             t["core.dim_date"]))
    _assert_clean(rental.overdue_rentals_by_city_month(t["core.fact_rental"], t["core.dim_inventory"],
                                                       t["core.dim_staff"], t["core.dim_date"]))


def test_segment_join_and_replay_plans(spark, loaded):
    src, t = loaded
    pays = src.read("payment").select("payment_id", "staff_id", "payment_date")
    staff = t["core.dim_staff"].select("staff_pk", "staff_id", "effective_date_from",
                                       "effective_date_to")
    _assert_clean(join_version_segments(pays, staff, "staff_id", "staff_id", "payment_date"))
    dim, _, _ = replay.replay_inventory_history(src.read("inventory_edits"), src.read("film"),
                                                replay.quarterly_runs())
    _assert_clean(dim)


def test_fact_scans_are_pruned_and_filtered(loaded):
    src, t = loaded
    pay = rental.fact_payment(src.read("payment"), src.read("rental"), t["core.dim_inventory"],
                              t["core.dim_staff"], t["core.dim_date"])
    plan = _plan(pay)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and "payment.parquet" in line]
    assert scans and all("customer_id" not in s for s in scans)
