"""One warehouse load: staging, dimensions, facts and marts, published together.

A load is a function from the source tables and the warehouse's published
state to the next state.  It follows the order of the rental warehouse:

1. snapshots of film, rental, payment, address, city and store;
2. watermark deltas of inventory (and of staff in the *history* variant;
   *current* takes a full staff snapshot), plus the run's watermark rows;
3. the inventory and staff dimensions, written before any fact reads them;
4. the payment and rental facts, rebuilt in full;
5. the daily and per-title sales marts.

Every table is written to a fresh version folder and checked; only then is
one commit record appended, so readers see either the previous load or this
one, never a mix, and a load stopped at any step can simply be rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import CALENDAR_DAYS, CALENDAR_START, extend_calendar
from ..operators import checks
from ..operators.extract import append_log, filter_changed, log_rows, snapshot, watermark_values
from ..sources.schemas import (FACT_REFERENCES, PRIMARY_KEYS, SOURCE_SCHEMAS, WATERMARK_LOG,
                               required_columns, warehouse_schemas)
from ..sources.store import Transaction, Warehouse
from ..sources.tables import SourceTables
from . import rental

SNAPSHOT_TABLES = ("film", "rental", "payment", "address", "city", "store")
PUBLISHED_TABLES = (
    "staging.film", "staging.inventory", "staging.rental", "staging.payment", "staging.staff",
    "staging.address", "staging.city", "staging.store", WATERMARK_LOG,
    "core.dim_inventory", "core.dim_staff", "core.fact_payment", "core.fact_rental",
    "report.sales_date", "report.sales_film",
)


def run_steps(steps: dict[str, Callable[[], DataFrame]],
              on_step: Callable[[str], None]) -> dict[str, DataFrame]:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure.

    Small tables cannot fill a cluster on their own, so writing them side by
    side keeps executors busy instead of paying each job's latency in turn.
    """
    def run(name: str, fn: Callable[[], DataFrame]) -> DataFrame:
        on_step(name)
        return fn()

    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {name: pool.submit(run, name, fn) for name, fn in steps.items()}
        wait(futures.values())
        return {name: f.result() for name, f in futures.items()}


class LoadStopped(RuntimeError):
    """Raised by a step hook to stop a load before it publishes."""


@dataclass
class LoadResult:
    commit_id: str
    run_ts: dt.datetime
    tables: dict[str, DataFrame]


def open_warehouse(spark: SparkSession, root: str, variant: str = "history") -> Warehouse:
    """A warehouse at ``root`` with the declared schemas of ``variant``."""
    wh = Warehouse(spark, root)
    for name, schema in warehouse_schemas(variant).items():
        wh.register_schema(name, schema)
    return wh


def load_calendar(wh: Warehouse, start: dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """Append ``days`` calendar days from ``start`` to ``core.dim_date`` and publish.

    Rejects (writes nothing) when any of the days is already present.
    """
    existing = wh.read_or_none("core.dim_date")
    calendar = extend_calendar(existing, wh.spark, start, days)
    txn = wh.begin()
    out = txn.write("core.dim_date", calendar)
    txn.commit()
    return out


def merge_into(txn: Transaction, name: str, key: str, batch: DataFrame,
               merge: Callable[[DataFrame | None, DataFrame, int], tuple[DataFrame, int]]) -> DataFrame:
    """Merge a batch of changes into a stored dimension; return the whole dimension.

    ``merge(prior, batch, start_key)`` gets the key ranges that hold the batch's keys and returns
    their next state with the high key.  Other ranges are neither read nor written, and an empty
    batch writes nothing.
    """
    parts = txn.touched(name, batch, key)
    if parts is not None and not parts:
        return txn.read(name)
    dim, high = merge(txn.read_parts(name, parts), batch, txn.warehouse.high_key(name))
    return txn.write(name, dim, high_key=high, key=key, parts=parts)


def full_load(sources: SourceTables, wh: Warehouse, run_ts: dt.datetime, *,
              variant: str = "history", bounds: str = "closed",
              seed_log: DataFrame | None = None,
              on_step: Callable[[str], None] | None = None) -> LoadResult:
    """Run one load of ``variant`` at ``run_ts``, check it and publish it atomically.

    ``seed_log`` is the watermark log to start from when the warehouse has
    none yet (an external log of earlier loads); by default a warehouse
    without a log performs a first load.  ``on_step`` is called with each
    step's name before it runs; raising from it stops the load with nothing
    published, as a failing check does.
    """
    if variant not in ("history", "current"):
        raise ValueError(f"unknown variant {variant!r}")
    history = variant == "history"
    schemas = warehouse_schemas(variant)
    step = on_step or (lambda name: None)
    if not wh.has("core.dim_date"):
        raise ValueError("the calendar (core.dim_date) must be loaded before the first load")
    calendar = wh.read("core.dim_date")
    log = wh.read_or_none(WATERMARK_LOG)
    if log is None:
        log = seed_log.select(*SOURCE_SCHEMAS["load_log"].names) if seed_log is not None else None
    txn = wh.begin(run_ts)
    logged = ["staging.inventory", "staging.staff"] if history else ["staging.inventory"]
    since = watermark_values(log, logged)
    inv_since = since["staging.inventory"]
    if history:
        staff_rows = filter_changed(sources.read("staff"), since["staging.staff"])
    else:
        staff_rows = sources.read("staff")

    def snap(name: str, df: DataFrame) -> Callable[[], DataFrame]:
        return lambda: txn.write(f"staging.{name}", snapshot(df, schemas[f"staging.{name}"]))

    extract_steps = {f"staging.{n}": snap(n, sources.read(n)) for n in SNAPSHOT_TABLES}
    extract_steps["staging.inventory"] = snap(
        "inventory", filter_changed(sources.read("inventory"), inv_since))
    extract_steps["staging.staff"] = snap("staff", staff_rows)
    extract_steps[WATERMARK_LOG] = lambda: txn.write(
        WATERMARK_LOG, append_log(log, log_rows(wh.spark, logged, run_ts)))
    out = run_steps(extract_steps, step)
    staged = {n: out[f"staging.{n}"] for n in (*SNAPSHOT_TABLES, "inventory", "staff")}

    def inventory_dim() -> DataFrame:
        build = rental.dim_inventory_history if history else rental.dim_inventory_current
        return merge_into(txn, "core.dim_inventory", "inventory_id", staged["inventory"],
                          lambda prior, batch, start: build(prior, batch, staged["film"], start))

    def staff_dim() -> DataFrame:
        lookups = (staged["store"], staged["address"], staged["city"])
        if history:
            return merge_into(txn, "core.dim_staff", "staff_id", staged["staff"],
                              lambda prior, batch, start: rental.dim_staff_history(prior, batch, *lookups, start))
        dim, high = rental.dim_staff_current(staged["staff"], *lookups, wh.high_key("core.dim_staff"))
        return txn.write("core.dim_staff", dim, high_key=high)

    dims = run_steps({"core.dim_inventory": inventory_dim, "core.dim_staff": staff_dim}, step)
    dim_inv, dim_staff = dims["core.dim_inventory"], dims["core.dim_staff"]

    def payment_chain() -> DataFrame:
        fact_pay = run_steps({"core.fact_payment": lambda: txn.write(
            "core.fact_payment", rental.fact_payment(staged["payment"], staged["rental"], dim_inv,
                                                     dim_staff, calendar, history, bounds))},
            step)["core.fact_payment"]
        run_steps({
            "report.sales_date": lambda: txn.write("report.sales_date",
                                                   rental.sales_by_date(fact_pay, calendar)),
            "report.sales_film": lambda: txn.write("report.sales_film",
                                                   rental.sales_by_film(fact_pay, dim_inv)),
        }, step)
        return fact_pay

    inputs = {**{f"staging.{n}": df for n, df in staged.items()},
              "core.dim_inventory": dim_inv, "core.dim_staff": dim_staff, "core.dim_date": calendar}
    run_steps({
        "payment": payment_chain,
        "core.fact_rental": lambda: txn.write("core.fact_rental", rental.fact_rental(
            staged["rental"], staged["payment"], dim_inv, dim_staff, calendar, history, bounds)),
        "verify": lambda: verify_inputs(inputs, variant),
    }, lambda name: None if name in ("payment", "verify") else step(name))

    tables = {name: txn.read(name) for name in PUBLISHED_TABLES}
    tables["core.dim_date"] = calendar
    step("verify")
    verify_facts(tables)

    step("publish")
    txn.commit()
    return LoadResult(txn.id, run_ts, tables)


def verify_inputs(tables: dict[str, DataFrame], variant: str) -> None:
    """Fail on NULL required columns of staged tables and dimensions, or repeated dimension keys.

    The checks are independent queries and run as concurrent jobs.
    """
    schemas = warehouse_schemas(variant)
    required = []
    for name in ("film", "inventory", "rental", "payment", "staff", "address", "city", "store"):
        staged_cols = set(schemas[f"staging.{name}"].names)
        required.append((f"staging.{name}", tables[f"staging.{name}"],
                         [c for c in required_columns(name) if c in staged_cols]))
    nullable_dim = {"length", "rating"}
    for name in ("core.dim_inventory", "core.dim_staff"):
        required.append((name, tables[name], [c for c in schemas[name].names if c not in nullable_dim]))
    found: list[tuple[DataFrame, str]] = [(checks.check_not_null(required), "required column is NULL")]
    for name in ("core.dim_date", "core.dim_inventory", "core.dim_staff"):
        found.append((checks.check_unique(tables[name], PRIMARY_KEYS[name]),
                      f"{name}.{PRIMARY_KEYS[name]} is not unique"))
    if variant == "current":
        found.append((checks.check_unique(tables["core.dim_inventory"], "inventory_id"),
                      "core.dim_inventory.inventory_id is not unique"))
    _assert_all(found)


def mart_totals(fact_payment: DataFrame, sales_date: DataFrame, sales_film: DataFrame) -> DataFrame:
    """Each mart's total next to the payment fact's total.

    An empty table counts as 0, so an empty mart next to a filled fact shows.
    """
    names = fact_payment.sparkSession.createDataFrame([("sales_date",), ("sales_film",)], "mart_name string")
    marts = (sales_date.select(F.lit("sales_date").alias("mart_name"), "amount")
             .unionByName(sales_film.select(F.lit("sales_film").alias("mart_name"), "amount"))
             .groupBy("mart_name").agg(F.sum("amount").alias("mart_amount")))
    fact_total = fact_payment.agg(F.sum("amount").alias("t")).collect()[0]["t"] or 0
    return names.join(marts, "mart_name", "left").select(
        "mart_name", F.coalesce("mart_amount", F.lit(0)).cast("decimal(18,2)").alias("mart_amount"),
        F.lit(fact_total).cast("decimal(18,2)").alias("fact_amount"))


def verify_facts(tables: dict[str, DataFrame]) -> None:
    """Fail on repeated fact keys, fact references without a dimension row, or wrong mart totals."""
    totals = mart_totals(tables["core.fact_payment"], tables["report.sales_date"],
                         tables["report.sales_film"])
    found = [(totals.filter(~F.col("mart_amount").eqNullSafe(F.col("fact_amount"))),
              "a sales mart does not add up to the payment fact")]
    found += [(checks.check_row_numbers(tables[n], PRIMARY_KEYS[n]), f"{n}.{PRIMARY_KEYS[n]} is not unique")
             for n in ("core.fact_payment", "core.fact_rental")]
    for fact, column, dim, key in FACT_REFERENCES:
        found.append((checks.check_foreign_key(checks.one_row_per_reference(tables[fact], column), column, tables[dim], key),
                      f"{fact}.{column} references a missing {dim} row"))
    _assert_all(found)


def _assert_all(found: list[tuple[DataFrame, str]]) -> None:
    with ThreadPoolExecutor(max_workers=len(found)) as pool:
        futures = [pool.submit(checks.assert_empty, df, what) for df, what in found]
        wait(futures)
        for f in futures:
            f.result()


def reset_warehouse(wh: Warehouse, variant: str = "history") -> dict[str, DataFrame]:
    """Publish all sixteen tables of ``variant`` empty, with their declared schemas."""
    txn = wh.begin()
    out = {}
    for name, schema in warehouse_schemas(variant).items():
        out[name] = txn.write(name, wh.spark.createDataFrame([], schema), schema=schema)
    txn.commit()
    return out


def clear_facts(wh: Warehouse) -> dict[str, DataFrame]:
    """Publish both fact tables empty, leaving every other table as it is."""
    txn = wh.begin()
    out = {}
    for name in ("core.fact_payment", "core.fact_rental"):
        schema = warehouse_schemas()[name]
        out[name] = txn.write(name, wh.spark.createDataFrame([], schema), schema=schema)
    txn.commit()
    return out
