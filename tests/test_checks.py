"""Data-quality checks on rows damaged on purpose, so each must report something.

The rows are made up for the test: NULLs in required columns, a repeated
key, a dangling reference, and values over a text width, a money precision
and a small-integer range.  Sound rows next to them must not be reported,
and a load must refuse to publish when a check reports.
"""

from __future__ import annotations

import datetime as dt
import decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starweave.operators.checks import (CheckFailed, DomainRule, assert_empty, check_domain,
                                        check_foreign_key, check_not_null, check_row_numbers, check_unique,
                                        one_row_per_reference)
from starweave.plans import load, rental
from starweave.session import scratch_root
from starweave.sources.tables import SourceTables


def test_repeated_row_numbers_are_found_by_range(spark):
    rows = spark.range(1, 200_001).select("id")
    assert check_row_numbers(rows.union(spark.createDataFrame([(None,), (None,)], "id long")), "id").count() == 0
    repeated = check_row_numbers(rows.union(rows.where("id in (7, 8, 150000)")), "id").collect()
    assert sorted(r.row_count - r.key_count for r in repeated) == [1, 2]


def test_each_reference_is_checked_once(spark):
    """Made-up facts: 1000 rows point at two dimension rows, of which one is missing."""
    facts = spark.range(1000).selectExpr("id AS fact_pk", "id % 2 AS item_fk")
    once = one_row_per_reference(facts, "item_fk")
    assert once.count() == 2
    missing = check_foreign_key(once, "item_fk", spark.createDataFrame([(0,)], "item_pk long"), "item_pk")
    assert [tuple(r) for r in missing.collect()] == [(1, 1)]


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(
        [(1, 10, decimal.Decimal("5.00"), 1), (2, None, decimal.Decimal("1.00"), 2),
         (2, 11, None, 2), (3, 99, decimal.Decimal("123456.78"), 40000), (4, None, None, 1)],
        "payment_id long, rental_id long, amount decimal(18,2), staff_id int")


def test_not_null_reports_each_missing_value(payments):
    got = sorted(tuple(r) for r in check_not_null(
        [("payment", payments, ["rental_id", "amount"])]).collect())
    assert got == [("payment", 2, "amount"), ("payment", 2, "rental_id"),
                   ("payment", 4, "amount"), ("payment", 4, "rental_id")]


def test_unique_reports_repeated_keys_only(payments):
    assert [tuple(r) for r in check_unique(payments, "payment_id").collect()] == [(2, 2)]
    assert check_unique(payments, ["payment_id", "rental_id"]).count() == 0


def test_foreign_key_skips_null_references(spark, payments):
    rentals = spark.createDataFrame([(10,), (11,)], "rental_id long")
    got = [tuple(r) for r in check_foreign_key(payments, "rental_id", rentals, "rental_id").collect()]
    assert got == [(3, 99)]


def test_domain_reports_values_over_declared_limits(spark, payments):
    names = spark.createDataFrame([(1, "short"), (2, "x" * 46), (3, None)], "city_id long, city string")
    got = sorted(tuple(r) for r in check_domain([
        ("payment", payments, [DomainRule("amount", "abs", 99999.99),
                               DomainRule("staff_id", "range", 32767, -32768)]),
        ("city", names, [DomainRule("city", "text", 45)]),
    ]).collect())
    assert got == [("city", 2, "city", "x" * 46), ("payment", 3, "amount", "123456.78"),
                   ("payment", 3, "staff_id", "40000")]


def test_assert_empty_fails_with_an_example(payments):
    with pytest.raises(CheckFailed):
        assert_empty(check_unique(payments, "payment_id"), "payment_id is not unique")
    assert_empty(check_unique(payments.filter("payment_id <> 2"), "payment_id"), "unique")


def test_load_with_a_failing_check_publishes_nothing(spark, odd):
    src = SourceTables(spark, odd)
    folder = scratch_root(spark, "damaged-source")
    for name in ("film", "inventory", "rental", "payment", "staff", "address", "city", "store"):
        df = src.read(name)
        if name == "film":
            # Made-up damage: one film loses its required title.
            df = df.withColumn("title", F.when(F.col("film_id") == 1, F.lit(None))
                               .otherwise(F.col("title")))
        df.write.parquet(f"{folder}/{name}.parquet")
    wh = load.open_warehouse(spark, scratch_root(spark, "refused"), "history")
    load.load_calendar(wh)
    before = set(wh.tables())
    with pytest.raises(CheckFailed):
        load.full_load(SourceTables(spark, folder), wh, dt.datetime(2023, 2, 1))
    wh.refresh()
    assert set(wh.tables()) == before


@pytest.mark.parametrize("step, column, damage, message", [
    ("fact_payment", "payment_pk", "1", "payment_pk is not unique"),
    ("fact_rental", "staff_fk", "-1", "staff_fk references a missing"),
    ("sales_by_film", "amount", "amount + 1", "does not add up"),
])
def test_a_damaged_fact_or_mart_stops_a_load(spark, sf0001, monkeypatch, step, column, damage, message):
    build = getattr(rental, step)
    monkeypatch.setattr(rental, step, lambda *args: build(*args).withColumn(column, F.expr(damage)))
    wh = load.open_warehouse(spark, scratch_root(spark, "damaged"), "history")
    load.load_calendar(wh)
    with pytest.raises(CheckFailed, match=message):
        load.full_load(SourceTables(spark, sf0001), wh, dt.datetime(2023, 2, 1))
    wh.refresh()
    assert wh.tables() == ["core.dim_date"]


def test_a_cluster_session_must_name_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(session, "work")


def test_a_table_may_be_a_folder_behind_any_path(spark):
    folder = scratch_root(spark, "tables")
    spark.range(3).selectExpr("id AS city_id", "'x' AS city").write.parquet(f"{folder}/city")
    assert SourceTables(spark, folder).read("city").count() == 3
