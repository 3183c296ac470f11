"""Ordered neighbours, as-of lookups, point-in-time joins, the overlap count and type-2 folds.

Each operator is compared with a brute-force Python version on small rows
built here, with a hot key, ties, NULLs and keys without events.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.checks import scd2_integrity
from starweave.operators.lookups import join_point_in_time, join_version_segments
from starweave.operators.scd import LOOKUP, scd2_apply
from starweave.operators.sequence import (POS, latest_at_or_before, number_in_order,
                                          with_next)

T0 = dt.datetime(2020, 1, 1)


def _t(hours):
    return None if hours is None else T0 + dt.timedelta(hours=hours)


def test_with_next_matches_sorted_lists(spark):
    rng = random.Random(7)
    # Key 1 is hot: it holds most rows, so it spans several range partitions.
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 6), rng.randint(0, 50), i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, id long").repartition(8)
    out = with_next(number_in_order(df, "k", ["t", "id"]), "k", ["id"]).collect()
    got = {r["id"]: (r["_next_id"], r["_next_found"]) for r in out}
    want = {}
    for k in {r[0] for r in rows}:
        ids = [r[2] for r in sorted(r for r in rows if r[0] == k)]
        for a, b in zip(ids, ids[1:] + [None]):
            want[a] = (b, b is not None)
    assert got == want
    assert sorted(r[POS] for r in out) == list(range(1, len(rows) + 1))


def _brute_latest(facts, events):
    out = []
    for fid, k, ts in facts:
        best = None
        for eid, ek, et, val in events:
            if k is None or ts is None or ek != k or et is None or et > ts:
                continue
            if best is None or (et, eid) > (best[2], best[0]):
                best = (eid, ek, et, val)
        out.append((fid, k, ts, best[0] if best else None, best[3] if best else None))
    return sorted(out, key=repr)


def test_latest_at_or_before_matches_brute_force(spark):
    rng = random.Random(11)
    events = [(i, 1 if rng.random() < 0.5 else rng.randint(2, 5), _t(rng.randint(0, 40)),
               f"v{i}") for i in range(60)]
    # Ties on time within a key, decided by the greater id.
    events += [(100, 3, _t(10), "tie-low"), (101, 3, _t(10), "tie-high")]
    # An event without a time, on a key whose facts have no other event.
    events += [(102, 8, None, "no-time")]
    facts = [(i, 1 if rng.random() < 0.5 else rng.randint(2, 7), _t(rng.randint(-5, 45)))
             for i in range(300)]
    # Odd rows: NULL key, NULL time, a key with no events, a fact exactly at an event.
    facts += [(900, None, _t(20)), (901, 2, None), (902, 9, _t(30)), (903, 3, _t(10)),
              (904, 8, _t(30))]
    ev = spark.createDataFrame(events, "edit_id long, k long, stamp timestamp_ntz, val string")
    fa = spark.createDataFrame(facts, "fact_id long, k long, ts timestamp_ntz")
    got = latest_at_or_before(fa, "k", "ts", ev, "k", "stamp", "edit_id", ["edit_id", "val"])
    assert got.columns == ["fact_id", "k", "ts", "edit_id", "val"]
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == _brute_latest(facts, events)


def _brute_pairs(versions):
    by_key = {}
    for pk, k, s, e, active in versions:
        by_key.setdefault(k, []).append((pk, s, e, active))
    out = []
    for k, vs in by_key.items():
        active = sum(1 for v in vs if v[3])
        reversed_ = sum(1 for v in vs if v[1] > v[2])
        pairs = sum(1 for a, b in combinations(vs, 2)
                    if max(a[1], b[1]) < min(a[2], b[2]))
        if active > 1 or reversed_ > 0 or pairs > 0:
            out.append((k, active, reversed_, pairs))
    return sorted(out)


def test_scd2_integrity_matches_pairwise_count(spark):
    rng = random.Random(3)
    versions = []
    for pk in range(250):
        k = 1 if rng.random() < 0.4 else rng.randint(2, 30)
        s = rng.randint(0, 30)
        e = s + rng.randint(-3, 12)
        versions.append((pk, k, _t(s), _t(e), rng.random() < 0.3))
    # A sound key: consecutive versions touching at their ends.
    versions += [(1000, 99, _t(0), _t(5), False), (1001, 99, _t(5), _t(9), True)]
    schema = T.StructType([T.StructField("inventory_pk", T.LongType()),
                           T.StructField("inventory_id", T.LongType()),
                           T.StructField("effective_date_from", T.TimestampNTZType()),
                           T.StructField("effective_date_to", T.TimestampNTZType()),
                           T.StructField("is_active", T.BooleanType())])
    dim = spark.createDataFrame(versions, schema)
    got = sorted(tuple(r) for r in scd2_integrity(dim, "inventory_id", "inventory_pk").collect())
    assert got == _brute_pairs(versions)
    assert 99 not in {r[0] for r in got}


CHANGE_SCHEMA = ("staff_id long, store_id long, last_update timestamp_ntz, "
                 "deleted timestamp_ntz, _lookup boolean, step int")


def _versions(df):
    return sorted((r["staff_id"], r["store_id"], r["effective_date_from"], r["effective_date_to"],
                   r["is_active"]) for r in df.collect())


def test_ordered_fold_equals_one_batch_at_a_time(spark):
    rng = random.Random(5)
    steps = 6
    changes = []
    for step in range(steps):
        for key in range(1, 9):
            if key == 1 or rng.random() < 0.5:       # key 1 changes on every step
                deleted = _t(step * 10 + 5) if rng.random() < 0.25 else None
                changes.append((key, rng.randint(1, 3), _t(step * 10), deleted,
                                rng.random() < 0.85, step))
    df = spark.createDataFrame(changes, CHANGE_SCHEMA)
    attrs = ["store_id"]

    dim, high = None, 0
    for step in range(steps):
        batch = df.filter(F.col("step") == step).drop("step")
        dim, high = scd2_apply(dim, batch, key="staff_id", pk="staff_pk", attrs=attrs,
                               start_key=high)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    folded, folded_high = scd2_apply(None, df, key="staff_id", pk="staff_pk", attrs=attrs,
                                     order=["step"])
    assert _versions(folded) == _versions(dim)
    assert folded_high == high
    keys = [r["staff_pk"] for r in folded.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_ordered_fold_on_top_of_a_prior_dimension(spark):
    first = spark.createDataFrame([(1, 1, _t(0), None, True, 0), (2, 2, _t(0), None, True, 0),
                                   (3, 1, _t(0), _t(1), True, 0)], CHANGE_SCHEMA).drop("step")
    prior, high = scd2_apply(None, first, key="staff_id", pk="staff_pk", attrs=["store_id"])
    later = spark.createDataFrame([(1, 2, _t(10), None, True, 1), (1, 3, _t(20), None, False, 2),
                                   (1, 3, _t(30), _t(31), True, 3), (3, 2, _t(40), None, True, 1),
                                   (4, 1, _t(50), None, False, 1), (4, 2, _t(60), None, True, 2)],
                                  CHANGE_SCHEMA)
    stepwise, h = prior, high
    for step in (1, 2, 3):
        stepwise, h = scd2_apply(stepwise, later.filter(F.col("step") == step).drop("step"),
                                 key="staff_id", pk="staff_pk", attrs=["store_id"], start_key=h)
    folded, fh = scd2_apply(prior, later, key="staff_id", pk="staff_pk", attrs=["store_id"],
                            order=["step"], start_key=high)
    assert _versions(folded) == _versions(stepwise)
    assert fh == h
    assert LOOKUP not in folded.columns


def _brute_versions(facts, versions, bounds):
    out = []
    for fid, k, ts in facts:
        for pk, vk, f, e in versions:
            if k is None or ts is None or vk != k or f is None or e is None:
                continue
            if f <= ts and (ts <= e if bounds == "closed" else ts < e):
                out.append((fid, k, ts, pk))
    return sorted(out, key=repr)


@pytest.mark.parametrize("bounds", ["closed", "half_open"])
def test_version_segments_match_interval_test(spark, bounds):
    rng = random.Random(17)
    versions = []
    # Key 1 is hot: many consecutive versions, zero-length ones and a long
    # version overlapping the rest; others get reversed and touching versions.
    t = 0
    for pk in range(120):
        step = rng.choice([0, 1, 2, 3])
        versions.append((pk, 1, _t(t), _t(t + step)))
        t += step
    versions.append((500, 1, _t(10), _t(200)))
    for pk in range(600, 680):
        s = rng.randint(0, 60)
        versions.append((pk, rng.randint(2, 9), _t(s), _t(s + rng.randint(-4, 15))))
    versions += [(900, 10, None, _t(5)), (901, None, _t(0), _t(9))]
    facts = [(i, 1 if rng.random() < 0.6 else rng.randint(2, 11), _t(rng.randint(-3, 230)))
             for i in range(500)]
    facts += [(2000, None, _t(3)), (2001, 1, None), (2002, 10, _t(2)), (2003, 1, _t(0)),
              (2003, 1, _t(0))]
    schema = T.StructType([T.StructField("version_pk", T.LongType()),
                           T.StructField("dim_key", T.LongType()),
                           T.StructField("effective_date_from", T.TimestampNTZType()),
                           T.StructField("effective_date_to", T.TimestampNTZType())])
    dim = spark.createDataFrame(versions, schema)
    fa = spark.createDataFrame(facts, "fact_id long, k long, ts timestamp_ntz")
    want = _brute_versions(facts, versions, bounds)
    for join in (join_point_in_time, join_version_segments):
        got = join(fa, dim, "k", "dim_key", "ts", bounds)
        assert got.columns == ["fact_id", "k", "ts", "version_pk", "dim_key",
                               "effective_date_from", "effective_date_to"]
        rows = sorted(((r["fact_id"], r["k"], r["ts"], r["version_pk"]) for r in got.collect()),
                      key=repr)
        assert rows == want, join.__name__


def test_calendar_coverage_reports_missing_and_repeated_days(spark):
    from starweave.functions.calendar import generate_calendar
    from starweave.operators.checks import check_calendar_coverage

    calendar = generate_calendar(spark, dt.date(2020, 1, 1), 10)
    # Day 2020-01-04 is removed and 2020-01-06 doubled; activity also falls
    # outside the range and on a NULL time, which the check ignores.
    broken = (calendar.filter(F.col("date_actual") != dt.date(2020, 1, 4))
              .unionByName(calendar.filter(F.col("date_actual") == dt.date(2020, 1, 6))))
    acts = spark.createDataFrame(
        [(_t(h),) for h in (0, 30, 3 * 24 + 5, 5 * 24 + 1, 5 * 24 + 2, 40 * 24)] + [(None,)],
        "ts timestamp_ntz")
    got = sorted(tuple(r) for r in check_calendar_coverage(broken, [(acts, "ts")]).collect())
    assert got == [(dt.date(2020, 1, 4), 0), (dt.date(2020, 1, 6), 2)]
    assert check_calendar_coverage(calendar, [(acts, "ts")]).count() == 0
