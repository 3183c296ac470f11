"""Laws of the type-2 and type-1 merges over generated change sequences.

- every key has at most one active version, whatever the changes;
- an empty batch leaves a dimension as it is;
- with half-open validity and change times that increase, no fact matches
  two versions of one key.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starweave.operators.lookups import join_point_in_time, join_version_segments
from starweave.operators.scd import scd1_apply, scd2_apply

T0 = dt.datetime(2021, 1, 1)
SCHEMA = ("k long, a long, last_update timestamp_ntz, deleted timestamp_ntz, "
          "_lookup boolean, step int")

change = st.tuples(st.integers(1, 4),            # key
                   st.integers(0, 3),            # attribute
                   st.booleans(),                # deleted
                   st.booleans())                # lookup matched
steps = st.lists(st.lists(change, max_size=5), min_size=1, max_size=4)


def _changes(batches):
    rows, hour = [], 0
    for step, batch in enumerate(batches):
        seen = set()
        for k, a, deleted, lookup in batch:
            if k in seen:
                continue
            seen.add(k)
            hour += 1
            ts = T0 + dt.timedelta(hours=hour)
            rows.append((k, a, ts, ts if deleted else None, lookup, step))
    return rows


@settings(max_examples=8, deadline=None)
@given(batches=steps)
def test_at_most_one_active_version_and_empty_batch_is_neutral(spark, batches):
    df = spark.createDataFrame(_changes(batches), SCHEMA)
    dim, high = scd2_apply(None, df, key="k", pk="pk", attrs=["a"], order=["step"])
    dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert dim.groupBy("k").agg(F.sum(F.col("is_active").cast("int")).alias("n")) \
        .filter(F.col("n") > 1).count() == 0
    empty = df.limit(0).drop("step")
    again, again_high = scd2_apply(dim, empty, key="k", pk="pk", attrs=["a"], start_key=high)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))
    assert again_high == high

    current, chigh = scd1_apply(None, df.filter(F.col("step") == 0).drop("step"),
                                key="k", pk="pk", attrs=["a"])
    current = spark.createDataFrame(current.collect(), current.schema)
    same, same_high = scd1_apply(current, empty, key="k", pk="pk", attrs=["a"], start_key=chigh)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, current.collect()))
    assert same_high == chigh


@settings(max_examples=8, deadline=None)
@given(batches=steps, hours=st.lists(st.integers(-2, 40), min_size=1, max_size=30))
def test_half_open_matches_each_fact_once_per_key(spark, batches, hours):
    rows = [(k, a, lu, None, True, s) for k, a, lu, _, _, s in _changes(batches)]
    dim, _ = scd2_apply(None, spark.createDataFrame(rows, SCHEMA), key="k", pk="pk",
                        attrs=["a"], order=["step"])
    facts = spark.createDataFrame([(i, 1 + i % 4, T0 + dt.timedelta(hours=h))
                                   for i, h in enumerate(hours)], "fid long, fk long, ts timestamp_ntz")
    for join in (join_point_in_time, join_version_segments):
        joined = join(facts, dim, "fk", "k", "ts", "half_open")
        assert joined.groupBy("fid").count().filter(F.col("count") > 1).count() == 0
