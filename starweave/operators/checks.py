"""Data-quality checks that stand in for database constraints.

Parquet tables accept NULL in a required column and have no primary or
foreign keys, so each constraint becomes a query that returns the violating
rows.  A load runs them before it publishes and fails if any returns a row
(:func:`assert_empty`).  All checks are aggregations or anti-joins; none
collects rows to the driver except the one row that proves a violation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keys import assign_surrogate_keys


class CheckFailed(RuntimeError):
    """A data-quality check found violating rows."""


def assert_empty(result: DataFrame, what: str) -> None:
    sample = result.limit(1).collect()
    if sample:
        raise CheckFailed(f"{what}: violation, for example {sample[0].asDict()}")


def check_not_null(tables: Iterable[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """``(table_name, row_id, column_name)`` for every required column left NULL.

    ``row_id`` is the row's first column.  One output row per (row, column);
    repeated bad rows repeat.  Empty strings are not NULL.
    """
    parts = []
    for name, df, cols in tables:
        missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                           lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(df.columns[0]).cast("long").alias("row_id"),
                               F.explode(missing).alias("column_name")))
    return _union(parts)


def check_unique(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``; NULL keys skipped."""
    key = [key] if isinstance(key, str) else list(key)
    not_null = None
    for k in key:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.filter(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def check_row_numbers(df: DataFrame, key: str) -> DataFrame:
    """Ranges of 32,768 row numbers in which one occurs twice or more; NULLs skipped.

    For positive keys numbered in the order of the rows, such as those of facts: a task holds few
    ranges, and one bitmap of each is shuffled instead of every key.
    """
    return (df.filter(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(key).alias("key_range"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(key))).alias("key_count"))
            .filter(F.col("row_count") > F.col("key_count")))


def one_row_per_reference(child: DataFrame, column: str) -> DataFrame:
    """The least first column of the rows with each value of ``column``.

    Rows that share a reference mostly lie together, so this shuffles far less than all of them.
    """
    name = child.columns[0]
    return child.groupBy(column).agg(F.min(name).alias(name)).select(name, column)


def check_calendar_coverage(calendar: DataFrame, activity: Iterable[tuple[DataFrame, str]]
                            ) -> DataFrame:
    """Activity days inside the calendar's range without exactly one calendar row.

    ``activity`` pairs a table with one of its timestamp columns.  Each table
    is reduced to its distinct days inside the calendar's range first (the
    range test and a partial aggregation run before the shuffle), so only
    one row per day meets the calendar.  Returns
    ``(day, calendar_rows)`` for every such day holding no row or several.
    """
    days = None
    for df, column in activity:
        d = df.select(F.col(column).cast("date").alias("day")).filter(F.col("day").isNotNull())
        days = d if days is None else days.unionByName(d)
    lo, hi = calendar.agg(F.min("date_actual"), F.max("date_actual")).collect()[0]
    if lo is None:
        return days.limit(0).select("day", F.lit(0).cast("long").alias("calendar_rows"))
    inside = days.filter(F.col("day").between(F.lit(lo), F.lit(hi))).distinct()
    per_day = calendar.groupBy(F.col("date_actual").alias("day")).agg(
        F.count(F.lit(1)).alias("calendar_rows"))
    return (inside.join(per_day, "day", "left")
            .select("day", F.coalesce("calendar_rows", F.lit(0)).cast("long").alias("calendar_rows"))
            .filter(F.col("calendar_rows") != 1))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``(child_id, ref_value)`` for child rows whose non-NULL reference has no parent."""
    parents = parent.select(F.col(parent_key).alias("_parent_key"))
    dangling = (child.filter(F.col(column).isNotNull())
                .join(parents, F.col(column) == F.col("_parent_key"), "left_anti"))
    return dangling.select(F.col(child.columns[0]).cast("long").alias("child_id"),
                           F.col(column).cast("long").alias("ref_value"))


@dataclass(frozen=True)
class DomainRule:
    """A declared limit: ``kind`` is ``text`` (max characters), ``abs`` (max
    absolute value) or ``range`` (inclusive ``low``..``high``)."""

    column: str
    kind: str
    limit: float
    low: float | None = None


SMALLINT_RANGE = (-32768, 32767)

# The declared widths of the staging schemas, per source table.
STAGING_DOMAIN: dict[str, tuple[DomainRule, ...]] = {
    "film": (
        DomainRule("title", "text", 255), DomainRule("rating", "text", 10),
        DomainRule("replacement_cost", "abs", 999.99), DomainRule("rental_rate", "abs", 99.99),
        DomainRule("release_year", "range", SMALLINT_RANGE[1], SMALLINT_RANGE[0]),
        DomainRule("rental_duration", "range", SMALLINT_RANGE[1], SMALLINT_RANGE[0]),
        DomainRule("length", "range", SMALLINT_RANGE[1], SMALLINT_RANGE[0]),
    ),
    "staff": (DomainRule("first_name", "text", 45), DomainRule("last_name", "text", 45)),
    "address": (DomainRule("address", "text", 50), DomainRule("district", "text", 20)),
    "city": (DomainRule("city", "text", 50),),
    "payment": (DomainRule("amount", "abs", 999.99),),
}


def _violates(rule: DomainRule):
    c = F.col(rule.column)
    if rule.kind == "text":
        return F.length(c) > F.lit(int(rule.limit))
    if rule.kind == "abs":
        return F.abs(c) > F.lit(rule.limit)
    if rule.kind == "range":
        return (c < F.lit(rule.low)) | (c > F.lit(rule.limit))
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def check_domain(tables: Iterable[tuple[str, DataFrame, Sequence[DomainRule]]]) -> DataFrame:
    """``(table_name, row_id, column_name, value)`` per value over its limit.

    Length counts characters, blanks included; nothing is trimmed.  NULL
    values pass.
    """
    parts = []
    for name, df, rules in tables:
        hits = F.filter(F.array(*[
            F.when(_violates(r), F.struct(F.lit(r.column).alias("column_name"),
                                          F.col(r.column).cast("string").alias("value")))
            for r in rules]), lambda x: x.isNotNull())
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(df.columns[0]).cast("long").alias("row_id"),
                               F.explode(hits).alias("_hit"))
                     .select("table_name", "row_id", "_hit.column_name", "_hit.value"))
    return _union(parts)


def scd2_integrity(dim: DataFrame, key: str, pk: str) -> DataFrame:
    """Keys of a type-2 dimension that break its laws.

    ``active_versions`` counts active rows, ``reversed_versions`` rows whose
    interval runs backwards, ``overlapping_pairs`` the unordered pairs of
    versions sharing more than one instant (touching ends are allowed).

    Pairs are counted, never formed.  Sweeping a key's start and end events in
    time order (ends first at equal times), a start overlaps the versions open
    just before it, ``2 * starts_before - events_before`` of them.  Summed over
    the key's ``n`` starts this is ``n(n-1) - sum(events_before)``, and with
    all events numbered in one global (key, time) order, ``events_before`` is
    a start's position minus the key's first position.  So one numbering and
    one aggregation per key suffice, and no key is ever swept in one task.
    """
    start, end = F.col("effective_date_from"), F.col("effective_date_to")
    counts = dim.groupBy(key).agg(
        F.sum(F.col("is_active").cast("long")).alias("active_versions"),
        F.sum((start > end).cast("long")).alias("reversed_versions"))
    spans = dim.filter(start < end).select(key, pk, start.alias("s"), end.alias("e"))
    events = (spans.select(key, pk, F.col("s").alias("t"), F.lit(1).alias("kind"))
              .unionByName(spans.select(key, pk, F.col("e").alias("t"), F.lit(0).alias("kind"))))
    numbered, _ = assign_surrogate_keys(events, "_pos", 0, order=[key, "t", "kind", pk])
    is_start = F.col("kind") == 1
    per_key = numbered.groupBy(key).agg(
        F.count(F.when(is_start, F.lit(1))).cast("long").alias("n"),
        F.sum(F.when(is_start, F.col("_pos"))).alias("start_pos"),
        F.min("_pos").alias("first_pos"))
    n = F.col("n")
    pairs = per_key.select(key, (n * (n - 1) - (F.col("start_pos") - n * F.col("first_pos")))
                           .alias("overlapping_pairs"))
    out = counts.join(pairs, key, "left").select(
        key, F.coalesce("active_versions", F.lit(0)).cast("long").alias("active_versions"),
        F.coalesce("reversed_versions", F.lit(0)).cast("long").alias("reversed_versions"),
        F.coalesce("overlapping_pairs", F.lit(0)).cast("long").alias("overlapping_pairs"))
    return out.filter((F.col("active_versions") > 1) | (F.col("reversed_versions") > 0)
                      | (F.col("overlapping_pairs") > 0))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
