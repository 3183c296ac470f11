"""Key lookups: point-in-time and calendar joins, new/known key splits, as-of search.

Join strategy is left to Catalyst and adaptive execution: a dimension small
enough by Spark's own size estimate is broadcast, a larger one is joined with
a shuffle whose skewed partitions adaptive execution splits.  Only the
calendar is always broadcast, since its size is fixed by the number of days
it was generated for, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import POS, latest_at_or_before, number_in_order

BOUNDS = ("closed", "half_open")


def within(ts: Column, start: Column, end: Column, bounds: str = "closed") -> Column:
    """``start <= ts <= end`` (closed) or ``start <= ts < end`` (half open)."""
    if bounds == "closed":
        return ts.between(start, end)
    if bounds == "half_open":
        return (ts >= start) & (ts < end)
    raise ValueError(f"bounds must be one of {BOUNDS}, not {bounds!r}")


def join_point_in_time(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                       ts: str, bounds: str = "closed", how: str = "inner") -> DataFrame:
    """Join each fact row to the dimension versions valid at its ``ts``.

    ``is_active`` is ignored: a row at a version boundary matches both
    versions when ``bounds`` is closed, and only the newer one when it is half
    open.  The plan is the same for every dimension: an equi-join on the
    business key with the interval as a further condition.  For keys with
    thousands of versions call :func:`join_version_segments`, which gives the
    same rows.
    """
    cond = (fact[fact_key] == dim[dim_key]) & within(
        fact[ts], dim["effective_date_from"], dim["effective_date_to"], bounds)
    return fact.join(dim, cond, how)


def explain_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, ts: str, alias: str,
                   bounds: str = "closed") -> DataFrame:
    """Say in column ``alias`` how each fact row's key was found in a versioned dimension.

    ``ok`` if a version contains the row's ``ts``, ``outside`` if the key has versions but none
    does, ``unknown`` if it has none.  Every fact row comes back once, however many versions match:
    a key's intervals are gathered first, at most one for each load that staged it.
    """
    known = dim.groupBy(F.col(dim_key).alias("_key")).agg(
        F.collect_list(F.struct("effective_date_from", "effective_date_to")).alias("_spans"))
    inside = F.exists("_spans", lambda s: within(F.col(ts), s["effective_date_from"], s["effective_date_to"], bounds))
    found = F.when(F.col("_spans").isNull(), "unknown").when(inside, "ok").otherwise("outside")
    return fact.join(known, fact[fact_key] == known["_key"], "left").select(*fact.columns, found.alias(alias))


def join_version_segments(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                          ts: str, bounds: str = "closed", how: str = "inner") -> DataFrame:
    """Point-in-time join that stays linear however many versions a key has.

    Each key's timeline is cut at the distinct start and end instants of its
    versions.  Numbering those instants in one global (key, time) order gives
    every key two kinds of segments: the instant itself (id ``2q``) and the
    open stretch up to the key's next instant (id ``2q + 1``).  A version
    covers a contiguous run of segment ids, from its start instant to its end
    instant (one short of it when half open), and lists them; versions that
    do not overlap cover about three each.  A fact finds its segment from the
    latest instant at or before its time
    (:func:`starweave.operators.sequence.latest_at_or_before`) and joins the
    versions listed for that segment.  Neither side is ever grouped by key.
    """
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}, not {bounds!r}")
    frm, to = "effective_date_from", "effective_date_to"
    instants = (dim.select(F.col(dim_key).alias("_k"), F.col(frm).alias("_t"))
                .unionByName(dim.select(F.col(dim_key).alias("_k"), F.col(to).alias("_t")))
                .filter(F.col("_k").isNotNull() & F.col("_t").isNotNull()).distinct())
    numbered = number_in_order(instants, "_k", ["_t"])
    starts = numbered.select("_k", F.col("_t").alias("_tf"), F.col(POS).alias("_qf"))
    ends = numbered.select("_k", F.col("_t").alias("_tt"), F.col(POS).alias("_qt"))
    placed = (dim.select("*", F.col(dim_key).alias("_k"), F.col(frm).alias("_tf"),
                         F.col(to).alias("_tt"))
              .join(starts, ["_k", "_tf"]).join(ends, ["_k", "_tt"]))
    lo = F.col("_qf") * 2
    hi = F.col("_qt") * 2 if bounds == "closed" else F.col("_qt") * 2 - 1
    covering = placed.filter(lo <= hi).select(
        *[F.col(c) for c in dim.columns], F.explode(F.sequence(lo, hi)).alias("_seg"))
    located = latest_at_or_before(fact, fact_key, ts, numbered, "_k", "_t", POS,
                                  [POS, "_t"])
    seg = F.when(F.col("_t") == F.col(ts), F.col(POS) * 2).otherwise(F.col(POS) * 2 + 1)
    facts = located.select(*[F.col(c) for c in fact.columns], seg.alias("_seg"))
    return facts.join(covering, "_seg", how).drop("_seg")


def calendar_keys(calendar: DataFrame, alias: str) -> DataFrame:
    """``(date_actual, <alias>)`` from the calendar, for one role of the date key."""
    return calendar.select(F.col("date_actual").alias(f"{alias}_day"),
                           F.col("date_dim_pk").alias(alias))


def join_date_key(fact: DataFrame, calendar: DataFrame, ts: str, alias: str,
                  how: str = "inner") -> DataFrame:
    """Attach the calendar key of the day of ``ts`` as column ``alias``.

    Inner drops facts outside the calendar; left keeps them with NULL.
    """
    keys = F.broadcast(calendar_keys(calendar, alias))
    joined = fact.join(keys, fact[ts].cast("date") == keys[f"{alias}_day"], how)
    return joined.drop(f"{alias}_day")


def present_keys(dim: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``batch`` that the dimension already holds.

    The semi-join against the (usually small) batch runs before the
    de-duplication, so only matching dimension keys are shuffled.
    """
    return dim.select(key).join(batch.select(key), key, "left_semi").distinct()


def count_at_most(col: Column, points: Sequence[dt.datetime], strict: bool = False) -> Column:
    """How many of the sorted ``points`` are ``<= col`` (``< col`` when strict).

    Built as a balanced CASE tree, so a lookup costs log2(len(points))
    comparisons inside generated code; ``points`` is a short driver-side list
    such as a schedule of load runs.
    """
    pts = sorted(points)

    def below(p: dt.datetime) -> Column:
        lit = F.lit(p).cast("timestamp_ntz")
        return lit < col if strict else lit <= col

    def build(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]: exactly `lo` points below if lo == hi.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(below(pts[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return F.when(col.isNull(), F.lit(None)).otherwise(build(0, len(pts))).cast("int")
