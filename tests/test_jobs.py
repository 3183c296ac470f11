"""Jobs without an SQL statement, each compared with a brute-force version.

The brute-force side reads the odd tables with DuckDB and applies the rules
row by row in Python: the change log as of an instant, the type-2 and type-1
merge tables, dense keys and the recent-first order.  The Spark side runs
the registered jobs over the same folder.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starweave.operators.keys import assign_surrogate_keys
from starweave.plans import jobs, load, rental
from starweave.session import scratch_root
from starweave.sources.tables import SourceTables
from starweave.streaming import changelog

START, END = dt.datetime(1900, 1, 1), dt.datetime(9999, 1, 1)


def _table(folder, name):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _as_of(edits, key, at):
    """Per key, the image of the greatest edit_id committed by ``at``."""
    best = {}
    for e in edits:
        if e["committed_at"] <= at and (e[key] not in best or e["edit_id"] > best[e[key]]["edit_id"]):
            best[e[key]] = e
    return best


def _changed_since(rows, at):
    return [r for r in rows if r["last_update"] >= at or (r["deleted"] is not None and r["deleted"] >= at)]


def _scd2(prior, batch, key, attrs):
    """One type-2 batch (one row per key) by the merge table, row by row."""
    out = [dict(v) for v in prior]
    known = {v[key] for v in prior}
    for r in batch:
        if r[key] not in known:
            out.append({key: r[key], **{a: r[a] for a in attrs}, "from": START,
                        "to": r["deleted"] or END, "active": True})
            continue
        for v in out:
            if v[key] == r[key] and v["active"]:
                v["to"], v["active"] = r["deleted"] or r["last_update"], False
        if r["deleted"] is None:
            out.append({key: r[key], **{a: r[a] for a in attrs}, "from": r["last_update"],
                        "to": END, "active": True})
    return out


def test_scd2_merge_job_matches_merge_table(spark, odd):
    at = jobs.SCD_AS_OF
    attrs = ["first_name", "last_name", "store_id"]
    before = _as_of(_table(odd, "staff_edits"), "staff_id", at).values()
    dim = _scd2([], before, "staff_id", attrs)
    dim = _scd2(dim, _changed_since(_table(odd, "staff"), at), "staff_id", attrs)
    want = sorted((v["staff_id"], *[v[a] for a in attrs], v["from"], v["to"], v["active"]) for v in dim)
    got = jobs.scd2_merge(spark, odd)
    rows = sorted((r["staff_id"], *[r[a] for a in attrs], r["effective_date_from"],
                   r["effective_date_to"], r["is_active"]) for r in got.collect())
    assert rows == want
    keys = [r["version_key"] for r in got.collect()]
    assert len(set(keys)) == len(keys)


def test_scd1_upsert_job_matches_upsert_rule(spark, odd):
    at = jobs.SCD_AS_OF
    attrs = ["first_name", "last_name", "store_id"]
    state = {k: {a: e[a] for a in attrs}
             for k, e in _as_of(_table(odd, "staff_edits"), "staff_id", at).items() if e["deleted"] is None}
    for r in _changed_since(_table(odd, "staff"), at):
        if r["deleted"] is not None:
            state.pop(r["staff_id"], None)
        else:
            state[r["staff_id"]] = {a: r[a] for a in attrs}
    got = jobs.scd1_upsert(spark, odd)
    rows = sorted((r["staff_id"], *[r[a] for a in attrs]) for r in got.collect())
    assert rows == sorted((k, *[v[a] for a in attrs]) for k, v in state.items())
    keys = [r["surrogate_key"] for r in got.collect()]
    assert len(set(keys)) == len(keys)


def test_dim_inventory_as_of_keeps_versions_covering_the_instant(spark, odd):
    at = dt.datetime(2020, 6, 30, 12)
    full = jobs.replay_loads_history(spark, odd).collect()
    want = sorted(r["inventory_pk"] for r in full
                  if r["effective_date_from"] <= at <= r["effective_date_to"])
    got = sorted(r["inventory_pk"] for r in jobs.dim_inventory_as_of(spark, odd).collect())
    assert got == want


def test_restart_after_failure_equals_uninterrupted_load(spark, odd):
    src = SourceTables(spark, odd)
    wh = load.open_warehouse(spark, scratch_root(spark, "uninterrupted"), "history")
    load.load_calendar(wh)
    tables = load.full_load(src, wh, jobs.RUN_TS).tables
    want = sorted((n, tables[n].count()) for n in load.PUBLISHED_TABLES)
    for step in ("staging.film", "core.dim_inventory", "core.fact_payment", "report.sales_film"):
        got = sorted(tuple(r) for r in jobs.restart_after_failure(spark, odd, stop_at=step).collect())
        assert got == want, step


def test_stream_payment_fact_equals_batch_fact(spark, odd):
    streamed = jobs.stream_payment_fact(spark, odd)
    batch = jobs.fact_payment_history(spark, odd)
    cols = [c for c in batch.columns if c != "payment_pk"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == \
        sorted(tuple(r) for r in batch.select(*cols).collect())
    keys = sorted(r["payment_pk"] for r in streamed.select("payment_pk").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_stream_staff_history_equals_ordered_fold(spark, odd):
    src = SourceTables(spark, odd)
    fold, _ = rental.dim_staff_history(None, src.read("staff_edits").dropDuplicates(["edit_id"]),
                                       src.read("store"), src.read("address"), src.read("city"),
                                       order=changelog.EDIT_ORDER)
    cols = ["staff_id", "first_name", "last_name", "address", "district", "city_name",
            "effective_date_from", "effective_date_to", "is_active"]
    got = jobs.stream_staff_history(spark, odd)
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in fold.select(*cols).collect())


def test_surrogate_keys_job_is_dense_over_every_row(spark, odd):
    got = jobs.surrogate_keys(spark, odd).collect()
    assert sorted(r["sk"] for r in got) == list(range(1, len(_table(odd, "inventory")) + 1))
    assert sorted(r["inventory_id"] for r in got) == sorted(r["inventory_id"] for r in _table(odd, "inventory"))


def test_inventory_recent_first_order(spark, odd):
    rows = _table(odd, "inventory")
    want = [r["inventory_id"] for r in sorted(
        rows, key=lambda r: (r["last_update"] is None, r["last_update"] or dt.datetime.min,
                             -r["inventory_id"]), reverse=True)]
    got = [r["inventory_id"] for r in jobs.inventory_recent_first(spark, odd).collect()]
    assert got == want


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.integers(min_value=-5, max_value=5), max_size=60),
       parts=st.integers(min_value=1, max_value=9), start=st.integers(min_value=0, max_value=10**12))
def test_assigned_keys_are_dense_and_follow_the_order(spark, values, parts, start):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long").repartition(parts)
    keyed, high = assign_surrogate_keys(df, "k", start, order=["v", "i"])
    rows = sorted(keyed.collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(start + 1, start + len(values) + 1))
    assert [(r["v"], r["i"]) for r in rows] == sorted((v, i) for i, v in enumerate(values))
    assert high == start + len(values)


@pytest.mark.parametrize("variant", ["history", "current"])
def test_replay_jobs_issue_unique_keys(spark, odd, variant):
    job = jobs.replay_loads_history if variant == "history" else jobs.replay_loads_current
    dim = job(spark, odd)
    assert dim.filter(F.col("inventory_pk").isNull()).count() == 0
    assert dim.select("inventory_pk").distinct().count() == dim.count()
