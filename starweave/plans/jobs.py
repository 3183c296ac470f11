"""Ready-to-run jobs over a folder of source tables, with their default parameters.

Each job takes a session and the folder holding the source tables and
returns a DataFrame.  Jobs that change the warehouse write to a fresh
warehouse folder next to the session's checkpoint folder and return what
they published, read back from storage.  Parameters are keyword arguments
with the defaults a first production load would use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import (CALENDAR_DAYS, CALENDAR_START, DAY_NAMES_EN, MONTH_NAMES_EN, MONTHS_OF_RU, day_name,
                                  day_title)
from ..operators import changes, checks, extract, snapshots
from ..operators.keys import assign_surrogate_keys
from ..operators.scd import LOOKUP, scd1_apply, scd2_apply
from ..session import scratch_root
from ..sources.schemas import (SOURCE_SCHEMAS, STAGED_SOURCES, WATERMARK_LOG, required_columns,
                               warehouse_schemas)
from ..sources.store import Warehouse
from ..sources.tables import SourceTables
from ..streaming import changelog
from . import load, rental, replay

RUN_TS = dt.datetime(2023, 2, 1)
INVENTORY_COLUMNS = ("film_id", "store_id", "last_update", "deleted")
STAFF_COLUMNS = ("first_name", "last_name", "store_id", "deleted", "last_update")


def _warehouse(spark: SparkSession, purpose: str, variant: str = "history",
               calendar: bool = False) -> Warehouse:
    wh = load.open_warehouse(spark, scratch_root(spark, f"warehouse-{purpose}"), variant)
    if calendar:
        load.load_calendar(wh)
    return wh


def _publish(wh: Warehouse, tables: dict[str, tuple[DataFrame, int | None]],
             run_ts: dt.datetime | None = None) -> dict[str, DataFrame]:
    txn = wh.begin(run_ts)
    out = {name: txn.write(name, df, high_key=high) for name, (df, high) in tables.items()}
    txn.commit()
    return out


# --- staging ----------------------------------------------------------------------

def _stage_snapshot(spark: SparkSession, root: str, name: str, variant: str = "history") -> DataFrame:
    src = SourceTables(spark, root)
    wh = _warehouse(spark, f"stage-{name}", variant)
    table = f"staging.{name}"
    staged = extract.snapshot(src.read(name), warehouse_schemas(variant)[table])
    return _publish(wh, {table: (staged, None)})[table]


def stage_film(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of film into staging."""
    return _stage_snapshot(spark, root, "film")


def stage_rental(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of rental into staging."""
    return _stage_snapshot(spark, root, "rental")


def stage_payment(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of payment into staging (repeated rows kept)."""
    return _stage_snapshot(spark, root, "payment")


def stage_address(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of address into staging."""
    return _stage_snapshot(spark, root, "address")


def stage_city(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of city into staging."""
    return _stage_snapshot(spark, root, "city")


def stage_store(spark: SparkSession, root: str) -> DataFrame:
    """Full snapshot of store into staging."""
    return _stage_snapshot(spark, root, "store")


def stage_staff_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current variant: all staff, four columns, deleted staff kept."""
    return _stage_snapshot(spark, root, "staff", variant="current")


def _stage_delta(spark: SparkSession, root: str, name: str, run_ts: dt.datetime,
                 log: DataFrame | None) -> DataFrame:
    src = SourceTables(spark, root)
    wh = _warehouse(spark, f"stage-{name}-delta")
    table = f"staging.{name}"
    if log is None:
        log = src.read("load_log")
    staged, _ = extract.stage_delta(src.read(name), warehouse_schemas()[table], log, table)
    new_log = extract.append_log(log, extract.log_rows(spark, [table], run_ts))
    out = _publish(wh, {table: (staged, None), WATERMARK_LOG: (new_log, None)}, run_ts)
    return out[table]


def stage_inventory_delta(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                          log: DataFrame | None = None) -> DataFrame:
    """Inventory rows changed since the last logged inventory load; logs this run."""
    return _stage_delta(spark, root, "inventory", run_ts, log)


def stage_staff_delta(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                      log: DataFrame | None = None) -> DataFrame:
    """History variant: staff rows changed since the last logged staff load; logs this run."""
    return _stage_delta(spark, root, "staff", run_ts, log)


def watermark_read(spark: SparkSession, root: str,
                   names: tuple[str, ...] = ("staging.inventory", "staging.staff")) -> DataFrame:
    """The extraction bookmark of each named delta table."""
    return extract.watermark_read(SourceTables(spark, root).read("load_log"), list(names))


# --- dimensions ---------------------------------------------------------------------

def _all_rows(src: SourceTables, name: str, variant: str = "history") -> DataFrame:
    """A first load's staged batch: every source row (the watermark is the start of time)."""
    return extract.snapshot(src.read(name), warehouse_schemas(variant)[f"staging.{name}"])


def _no_hook(name: str) -> None:
    return None


def _publish_dims(wh: Warehouse, builders) -> dict[str, DataFrame]:
    """Build and write both dimensions as concurrent jobs; publish them together."""
    txn = wh.begin()

    def step(name, build):
        def run() -> DataFrame:
            dim, high = build()
            return txn.write(name, dim, high_key=high)
        return run

    out = load.run_steps({name: step(name, build) for name, build in builders.items()}, _no_hook)
    txn.commit()
    return out


def _history_dims(src: SourceTables, wh: Warehouse) -> dict[str, DataFrame]:
    return _publish_dims(wh, {
        "core.dim_inventory": lambda: rental.dim_inventory_history(
            None, _all_rows(src, "inventory"), src.read("film")),
        "core.dim_staff": lambda: rental.dim_staff_history(
            None, _all_rows(src, "staff"), src.read("store"), src.read("address"), src.read("city")),
    })


def _current_dims(src: SourceTables, wh: Warehouse) -> dict[str, DataFrame]:
    return _publish_dims(wh, {
        "core.dim_inventory": lambda: rental.dim_inventory_current(
            None, _all_rows(src, "inventory", "current"), src.read("film")),
        "core.dim_staff": lambda: rental.dim_staff_current(
            _all_rows(src, "staff", "current"), src.read("store"), src.read("address"),
            src.read("city")),
    })


def dim_inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned inventory dimension after a first load of every inventory row."""
    return _history_dims(SourceTables(spark, root), _warehouse(spark, "dims"))["core.dim_inventory"]


def dim_staff_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned staff dimension after a first load of every staff row."""
    return _history_dims(SourceTables(spark, root), _warehouse(spark, "dims"))["core.dim_staff"]


def dim_inventory_current(spark: SparkSession, root: str) -> DataFrame:
    """Current-state inventory dimension after a first load of every inventory row."""
    wh = _warehouse(spark, "dims", "current")
    return _current_dims(SourceTables(spark, root), wh)["core.dim_inventory"]


def dim_staff_current(spark: SparkSession, root: str) -> DataFrame:
    """Current-state staff dimension rebuilt from every staff row."""
    wh = _warehouse(spark, "dims", "current")
    return _current_dims(SourceTables(spark, root), wh)["core.dim_staff"]


# --- facts and marts ------------------------------------------------------------------

def _facts(spark: SparkSession, root: str, which: str, variant: str, bounds: str) -> DataFrame:
    return _fact_and_dimensions(spark, root, which, variant, bounds)[f"core.fact_{which}"]


def _fact_and_dimensions(spark: SparkSession, root: str, which: str, variant: str = "history",
                         bounds: str = "closed") -> dict[str, DataFrame]:
    """One fact of a first load with the dimensions and the calendar it refers to."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, f"{which}-{variant}", variant, calendar=True)
    dims = (_history_dims if variant == "history" else _current_dims)(src, wh)
    calendar = wh.read("core.dim_date")
    history = variant == "history"
    if which == "payment":
        fact = rental.fact_payment(src.read("payment"), src.read("rental"), dims["core.dim_inventory"],
                                   dims["core.dim_staff"], calendar, history, bounds)
    else:
        fact = rental.fact_rental(src.read("rental"), src.read("payment"), dims["core.dim_inventory"],
                                  dims["core.dim_staff"], calendar, history, bounds)
    return _publish(wh, {f"core.fact_{which}": (fact, None)}) | dims | {"core.dim_date": calendar}


def fact_payment_history(spark: SparkSession, root: str, bounds: str = "closed") -> DataFrame:
    """Payment fact resolved to the item and staff versions valid at payment time."""
    return _facts(spark, root, "payment", "history", bounds)


def fact_payment_half_open(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact with half-open validity: a change instant matches the newer version only."""
    return _facts(spark, root, "payment", "history", "half_open")


def fact_payment_current(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact resolved to the current item and staff keys."""
    return _facts(spark, root, "payment", "current", "closed")


def fact_rental_history(spark: SparkSession, root: str, bounds: str = "closed") -> DataFrame:
    """Rental fact with versions valid at rental time, date keys, paid amount and count."""
    return _facts(spark, root, "rental", "history", bounds)


def fact_rental_half_open(spark: SparkSession, root: str) -> DataFrame:
    """Rental fact with half-open validity intervals."""
    return _facts(spark, root, "rental", "history", "half_open")


def fact_rental_current(spark: SparkSession, root: str) -> DataFrame:
    """Rental fact resolved to the current item and staff keys."""
    return _facts(spark, root, "rental", "current", "closed")


def _first_history_load(spark: SparkSession, root: str, purpose: str,
                        seed_log: bool = False) -> tuple[Warehouse, load.LoadResult]:
    src = SourceTables(spark, root)
    wh = _warehouse(spark, purpose, "history", calendar=True)
    result = load.full_load(src, wh, RUN_TS, variant="history",
                            seed_log=src.read("load_log") if seed_log else None)
    return wh, result


def sales_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue mart of a first history load."""
    t = _fact_and_dimensions(spark, root, "payment")
    return rental.sales_by_date(t["core.fact_payment"], t["core.dim_date"])


def sales_by_film(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per film title of a first history load."""
    t = _fact_and_dimensions(spark, root, "payment")
    return rental.sales_by_film(t["core.fact_payment"], t["core.dim_inventory"])


def full_load_history(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS,
                      bounds: str = "closed") -> DataFrame:
    """One history-variant load into an empty warehouse; returns the daily sales mart."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, "full-history", "history", calendar=True)
    return load.full_load(src, wh, run_ts, variant="history", bounds=bounds).tables["report.sales_date"]


def full_load_current(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One current-variant load into an empty warehouse; returns the per-title sales mart."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, "full-current", "current", calendar=True)
    return load.full_load(src, wh, run_ts, variant="current").tables["report.sales_film"]


def sales_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per store city of a first history load, staff resolved at payment time."""
    t = _fact_and_dimensions(spark, root, "payment")
    return rental.sales_by_city_month(t["core.fact_payment"], t["core.dim_staff"],
                                      t["core.dim_date"])


def overdue_rentals_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    """Returned and overdue rentals per store city and month of a first history load."""
    t = _fact_and_dimensions(spark, root, "rental")
    return rental.overdue_rentals_by_city_month(t["core.fact_rental"], t["core.dim_inventory"],
                                                t["core.dim_staff"], t["core.dim_date"])


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame], names) -> DataFrame:
    parts = [tables[n].select(F.lit(n).alias("table_name")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    names_df = spark.createDataFrame([(n,) for n in names], "table_name string")
    return names_df.join(counted, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def restart_after_failure(spark: SparkSession, root: str, variant: str = "history",
                          stop_at: str = "core.fact_payment", run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """A load stopped before publishing, then rerun; row counts of the published tables.

    The stopped attempt publishes nothing, so the rerun starts from the
    same state and ends where one uninterrupted load would.
    """
    src = SourceTables(spark, root)
    wh = _warehouse(spark, f"restart-{variant}", variant, calendar=True)
    before = set(wh.tables())

    def stop(step: str) -> None:
        if step == stop_at:
            raise load.LoadStopped(f"stopped before {step}")

    try:
        load.full_load(src, wh, run_ts, variant=variant, on_step=stop)
    except load.LoadStopped:
        pass
    wh.refresh()
    if set(wh.tables()) != before:
        raise RuntimeError("a stopped load published tables")
    result = load.full_load(src, wh, run_ts, variant=variant)
    return _row_counts(spark, result.tables, load.PUBLISHED_TABLES)


# --- calendar and warehouse maintenance --------------------------------------------

def _checked_calendar(src: SourceTables, calendar: DataFrame) -> DataFrame:
    """Fail unless every payment and rental day inside the calendar has exactly one row."""
    checks.assert_empty(
        checks.check_calendar_coverage(calendar, [(src.read("payment"), "payment_date"),
                                                  (src.read("rental"), "rental_date")]),
        "payment or rental day without exactly one calendar row")
    return calendar


def load_date_dimension(spark: SparkSession, root: str, start: dt.date = CALENDAR_START,
                        days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar dimension for ``days`` days from ``start``, checked against the activity days."""
    calendar = load.load_calendar(_warehouse(spark, "calendar"), start, days)
    return _checked_calendar(SourceTables(spark, root), calendar)


def extend_date_dimension(spark: SparkSession, root: str, start: dt.date = dt.date(2022, 12, 31),
                          days: int = 731) -> DataFrame:
    """The default calendar extended by ``days`` days from ``start`` (overlap rejected)."""
    wh = _warehouse(spark, "calendar", calendar=True)
    return _checked_calendar(SourceTables(spark, root), load.load_calendar(wh, start, days))


def payment_day_names(spark: SparkSession, root: str) -> DataFrame:
    """Each day with payments in the calendar, as reports write it in Russian and in English."""
    last = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)
    days = (SourceTables(spark, root).read("payment").select(F.to_date("payment_date").alias("d")).distinct()
            .filter(F.col("d").between(F.lit(CALENDAR_START), F.lit(last))))
    d = F.col("d")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_sort"),
        day_title(d, MONTHS_OF_RU).alias("title_ru_genitive"),
        day_title(d, MONTH_NAMES_EN).alias("title_en"),
        day_name(d, DAY_NAMES_EN).alias("day_name_en"))


def reset_warehouse(spark: SparkSession, root: str, variant: str = "history") -> DataFrame:
    """Reset a loaded warehouse: sixteen empty tables with their column counts."""
    wh, _ = _first_history_load(spark, root, "reset", seed_log=True)
    tables = load.reset_warehouse(load.open_warehouse(spark, wh.root, variant), variant)
    counts = _row_counts(spark, tables, list(tables))
    widths = spark.createDataFrame([(n, len(df.columns)) for n, df in tables.items()],
                                   "table_name string, column_count int")
    return widths.join(counts, "table_name").select("table_name", "column_count", "row_count")


def clear_facts(spark: SparkSession, root: str) -> DataFrame:
    """Empty both facts of a loaded warehouse; their row counts afterwards."""
    wh, _ = _first_history_load(spark, root, "clear-facts", seed_log=True)
    tables = load.clear_facts(wh)
    return _row_counts(spark, tables, list(tables))


# --- checks -----------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Required staging columns left NULL in the source tables."""
    src = SourceTables(spark, root)
    return checks.check_not_null([(n, src.read(n), required_columns(n)) for n in STAGED_SOURCES])


def check_unique(spark: SparkSession, root: str, table: str = "payment",
                 key: str = "payment_id") -> DataFrame:
    """Key values held by more than one row (default: repeated payments)."""
    return checks.check_unique(SourceTables(spark, root).read(table), key)


def check_foreign_key(spark: SparkSession, root: str, child: str = "payment",
                      column: str = "rental_id", parent: str = "rental",
                      parent_key: str = "rental_id") -> DataFrame:
    """Child rows whose reference has no parent (default: payments without a rental)."""
    src = SourceTables(spark, root)
    return checks.check_foreign_key(src.read(child), column, src.read(parent), parent_key)


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond the declared text widths, precisions and ranges of staging."""
    src = SourceTables(spark, root)
    return checks.check_domain([(n, src.read(n), rules) for n, rules in checks.STAGING_DOMAIN.items()])


def scd2_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Broken keys of the inventory dimension that the change-log stream maintains."""
    dim = stream_inventory_history(spark, root)
    return checks.scd2_integrity(dim, "inventory_id", "inventory_pk")


def payment_fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per payment: rows in the source, rows in the fact, and lost/ok/multiplied."""
    payment = SourceTables(spark, root).read("payment")
    fact = fact_payment_history(spark, root)
    src = payment.groupBy("payment_id").agg(F.count(F.lit(1)).alias("source_rows"))
    got = fact.groupBy("payment_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long")
    status = (F.when(rows == 0, "lost").when(rows == F.col("source_rows"), "ok")
              .when(rows > F.col("source_rows"), "multiplied").otherwise("partial"))
    return src.join(got, "payment_id", "left").select(
        "payment_id", F.col("source_rows").cast("long"), rows.alias("fact_rows"), status.alias("status"))


def mart_totals_check(spark: SparkSession, root: str) -> DataFrame:
    """Totals of both marts of a first history load against the payment fact."""
    _, result = _first_history_load(spark, root, "mart-totals")
    t = result.tables
    return load.mart_totals(t["core.fact_payment"], t["report.sales_date"], t["report.sales_film"])


def missed_late_edits(spark: SparkSession, root: str) -> DataFrame:
    """Inventory edits that committed too late for the logged inventory loads to stage."""
    src = SourceTables(spark, root)
    runs = src.read("load_log").filter(F.col("table_name") == "staging.inventory")
    return snapshots.missed_edits(src.read("inventory_edits"), "inventory_id",
                                  runs.select(F.col("update_dt").alias("run_ts")))


# --- source edits -------------------------------------------------------------------

def _next_inventory(spark: SparkSession, df: DataFrame) -> DataFrame:
    wh = Warehouse(spark, scratch_root(spark, "source"))
    return _publish(wh, {"source.inventory": (df, None)})["source.inventory"]


def insert_inventory(spark: SparkSession, root: str, rows: list[tuple[int, int]] | None = None,
                     at: dt.datetime = RUN_TS) -> DataFrame:
    """Inventory with new copies appended under fresh ids."""
    inventory = SourceTables(spark, root).read("inventory")
    new = spark.createDataFrame(rows or [(1, 1)], "film_id bigint, store_id bigint")
    return _next_inventory(spark, changes.insert_rows(inventory, new, "inventory_id", at))


def update_inventory(spark: SparkSession, root: str, inventory_id: int = 1, film_id: int = 2,
                     at: dt.datetime = RUN_TS) -> DataFrame:
    """Inventory with one copy moved to another film."""
    inventory = SourceTables(spark, root).read("inventory")
    out = changes.update_rows(inventory, F.col("inventory_id") == inventory_id,
                              {"film_id": film_id}, at)
    return _next_inventory(spark, out)


def soft_delete_inventory(spark: SparkSession, root: str, inventory_id: int = 4582,
                          at: dt.datetime = RUN_TS) -> DataFrame:
    """Inventory with one copy marked deleted."""
    inventory = SourceTables(spark, root).read("inventory")
    return _next_inventory(spark, changes.soft_delete(inventory, F.col("inventory_id") == inventory_id, at))


def restore_inventory(spark: SparkSession, root: str, inventory_id: int = 4582,
                      at: dt.datetime = RUN_TS) -> DataFrame:
    """Inventory with one copy's deletion undone."""
    inventory = SourceTables(spark, root).read("inventory")
    return _next_inventory(spark, changes.restore_rows(inventory, F.col("inventory_id") == inventory_id, at))


def add_deleted_column(spark: SparkSession, table_path: str) -> DataFrame:
    """Schema change: give an inventory table without ``deleted`` the nullable column.

    Only the declared schema changes.  The files stay where and as they are
    and read NULL for the new column; rows written later may set it.
    """
    wh = Warehouse(spark, scratch_root(spark, "source"))
    txn = wh.begin()
    evolved = changes.add_column(spark.read.parquet(table_path).schema, "deleted",
                                 SOURCE_SCHEMAS["inventory"]["deleted"].dataType)
    out = txn.declare("source.inventory", evolved, [table_path])
    txn.commit()
    return out


def end_deleted_versions(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2019, 1, 1)) -> DataFrame:
    """One version per copy as of ``at``; those of copies deleted by now end at their deletion."""
    src = SourceTables(spark, root)
    versions = inventory_as_of(spark, root, at).select(
        "inventory_id", "film_id", "store_id", extract.ts_lit(extract.START_OF_TIME).alias("effective_date_from"),
        F.coalesce("deleted", extract.ts_lit(extract.END_OF_TIME)).alias("effective_date_to"),
        F.lit(True).alias("is_active"))
    return changes.update_from(
        versions, src.read("inventory"), "inventory_id",
        {"effective_date_to": "changes.deleted", "is_active": False},
        F.col("is_active") & F.col("changes.deleted").isNotNull())


# --- source queries -----------------------------------------------------------------

def never_rented(spark: SparkSession, root: str) -> DataFrame:
    """Inventory copies that no rental references."""
    src = SourceTables(spark, root)
    return src.read("inventory").select("inventory_id").join(
        src.read("rental").select("inventory_id"), "inventory_id", "left_anti")


def inventory_changed_since(spark: SparkSession, root: str,
                            since: dt.date = dt.date(2022, 8, 6)) -> DataFrame:
    """Inventory rows updated on or after a date."""
    return extract.filter_since(SourceTables(spark, root).read("inventory"), "last_update", since)


def inventory_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of inventory rows, deleted copies included."""
    return SourceTables(spark, root).read("inventory").agg(F.count(F.lit(1)).alias("row_count"))


def inventory_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Inventory in ascending id order."""
    return SourceTables(spark, root).read("inventory").orderBy(F.col("inventory_id").asc_nulls_last())


def inventory_recent_first(spark: SparkSession, root: str) -> DataFrame:
    """Inventory, most recently updated first (NULL first; equal times by id)."""
    return SourceTables(spark, root).read("inventory").orderBy(
        F.col("last_update").desc_nulls_first(), F.col("inventory_id").asc_nulls_last())


# --- change logs, replays and streams -------------------------------------------------

def inventory_as_of(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """The inventory table as readers saw it at ``at``."""
    edits = SourceTables(spark, root).read("inventory_edits")
    out = snapshots.table_as_of(edits, "inventory_id", INVENTORY_COLUMNS, at)
    return out.select("inventory_id", *INVENTORY_COLUMNS)


def replay_loads_history(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """Versioned inventory dimension after quarterly history loads over rebuilt snapshots."""
    src = SourceTables(spark, root)
    runs = runs or replay.quarterly_runs()
    dim, high, last = replay.replay_inventory_history(src.read("inventory_edits"), src.read("film"), runs)
    wh = _warehouse(spark, "replay-history")
    log = _run_log(spark, ["staging.inventory"], runs)
    out = _publish(wh, {"core.dim_inventory": (dim, high), "staging.inventory": (last, None),
                        WATERMARK_LOG: (log, None)}, runs[-1])
    return out["core.dim_inventory"]


def replay_loads_current(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """Current-state inventory dimension after quarterly current loads over rebuilt snapshots."""
    src = SourceTables(spark, root)
    runs = runs or replay.quarterly_runs()
    dim, high, last = replay.replay_inventory_current(src.read("inventory_edits"), src.read("film"), runs)
    wh = _warehouse(spark, "replay-current", "current")
    log = _run_log(spark, ["staging.inventory"], runs)
    out = _publish(wh, {"core.dim_inventory": (dim, high), "staging.inventory": (last, None),
                        WATERMARK_LOG: (log, None)}, runs[-1])
    return out["core.dim_inventory"]


def _run_log(spark: SparkSession, names: list[str], runs: list[dt.datetime]) -> DataFrame:
    return spark.createDataFrame([(n, r) for r in runs for n in names], SOURCE_SCHEMAS["load_log"])


def replay_full_history(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """Quarterly history loads of both dimensions, then facts and marts; per-title sales.

    The two dimension replays and the staging snapshots are independent and
    run as concurrent jobs, as do the payment chain (fact, then marts) and
    the rental fact; everything is published in one commit.
    """
    src = SourceTables(spark, root)
    runs = runs or replay.quarterly_runs()
    wh = _warehouse(spark, "replay-full", calendar=True)
    txn = wh.begin(runs[-1])
    schemas = warehouse_schemas()
    def inventory() -> DataFrame:
        dim, high, last = replay.replay_inventory_history(
            src.read("inventory_edits"), src.read("film"), runs)
        txn.write("staging.inventory", last)
        return txn.write("core.dim_inventory", dim, high_key=high)

    def staff() -> DataFrame:
        dim, high, last = replay.replay_staff_history(
            src.read("staff_edits"), src.read("store"), src.read("address"), src.read("city"), runs)
        txn.write("staging.staff", last)
        return txn.write("core.dim_staff", dim, high_key=high)

    def snap(name: str):
        return lambda: txn.write(f"staging.{name}",
                                 extract.snapshot(src.read(name), schemas[f"staging.{name}"]))

    first = load.run_steps({
        "core.dim_inventory": inventory, "core.dim_staff": staff,
        **{f"staging.{n}": snap(n) for n in load.SNAPSHOT_TABLES},
        WATERMARK_LOG: lambda: txn.write(
            WATERMARK_LOG, _run_log(spark, ["staging.inventory", "staging.staff"], runs)),
    }, _no_hook)
    dim_inv, dim_staff = first["core.dim_inventory"], first["core.dim_staff"]
    calendar = wh.read("core.dim_date")
    payment, rentals = first["staging.payment"], first["staging.rental"]

    def payment_chain() -> DataFrame:
        fact_pay = txn.write("core.fact_payment", rental.fact_payment(
            payment, rentals, dim_inv, dim_staff, calendar))
        marts = load.run_steps({
            "report.sales_date": lambda: txn.write("report.sales_date",
                                                   rental.sales_by_date(fact_pay, calendar)),
            "report.sales_film": lambda: txn.write("report.sales_film",
                                                   rental.sales_by_film(fact_pay, dim_inv)),
        }, _no_hook)
        return marts["report.sales_film"]

    out = load.run_steps({
        "payment": payment_chain,
        "core.fact_rental": lambda: txn.write("core.fact_rental", rental.fact_rental(
            rentals, payment, dim_inv, dim_staff, calendar)),
    }, _no_hook)
    tables = {name: txn.read(name) for name in (*load.PUBLISHED_TABLES, "core.dim_date")}
    load.verify_inputs(tables, "history")
    load.verify_facts(tables)
    txn.commit()
    return out["payment"]


def dim_inventory_current_as_of_run(spark: SparkSession, root: str, at: dt.datetime = dt.datetime(2019, 1, 1, 3)
                                    ) -> DataFrame:
    """Current-state inventory dimension as the latest quarterly load at or before ``at`` left it."""
    runs = [r for r in replay.quarterly_runs() if r <= at]
    if not runs:
        return spark.createDataFrame([], warehouse_schemas("current")["core.dim_inventory"])
    return replay_loads_current(spark, root, runs)


def dim_inventory_as_of(spark: SparkSession, root: str,
                        at: dt.datetime = dt.datetime(2020, 6, 30, 12)) -> DataFrame:
    """Inventory versions valid at ``at`` in the replayed history dimension."""
    return snapshots.versions_as_of(replay_loads_history(spark, root), at)


def payment_staff_store_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with its staff member's store at payment time, from the staff change log."""
    src = SourceTables(spark, root)
    pays = src.read("payment").select("payment_id", "staff_id", "payment_date")
    joined = snapshots.attribute_as_of(pays, "staff_id", "payment_date", src.read("staff_edits"),
                                       "staff_id", ["store_id", "deleted"])
    return joined.select("payment_id", "staff_id", "edit_id", "store_id",
                         F.when(F.col("edit_id").isNotNull(), F.col("deleted").isNotNull())
                         .alias("staff_deleted"))


def stream_inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned inventory dimension maintained from the inventory change log as a stream."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, "stream-inventory")
    stream = changelog.read_stream(spark, src.stream_path("inventory_edits"),
                                   SOURCE_SCHEMAS["inventory_edits"])
    changelog.follow_dimension(stream, wh, "core.dim_inventory",
                               changelog.inventory_merge(src.read("film")),
                               f"{wh.root}/_streams/inventory")
    wh.refresh()
    return wh.read("core.dim_inventory")


def stream_staff_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned staff dimension maintained from the staff change log as a stream."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, "stream-staff")
    stream = changelog.read_stream(spark, src.stream_path("staff_edits"), SOURCE_SCHEMAS["staff_edits"])
    changelog.follow_dimension(stream, wh, "core.dim_staff",
                               changelog.staff_merge(src.read("store"), src.read("address"),
                                                     src.read("city")),
                               f"{wh.root}/_streams/staff", key="staff_id")
    wh.refresh()
    return wh.read("core.dim_staff")


def stream_payment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact appended from the payment feed as a stream, against first-load dimensions."""
    src = SourceTables(spark, root)
    wh = _warehouse(spark, "stream-payment", calendar=True)
    dims = _history_dims(src, wh)
    stream = changelog.read_stream(spark, src.stream_path("payment"), SOURCE_SCHEMAS["payment"])
    changelog.follow_payments(stream, wh, src.read("rental"), dims["core.dim_inventory"],
                              dims["core.dim_staff"], wh.read("core.dim_date"),
                              f"{wh.root}/_streams/payment", "payment")
    wh.refresh()
    return wh.read("core.fact_payment")


# --- generic dimension operators ------------------------------------------------------

SCD_AS_OF = dt.datetime(2019, 1, 1)


def _staff_before_and_batch(src: SourceTables, at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = snapshots.table_as_of(src.read("staff_edits"), "staff_id", STAFF_COLUMNS, at)
    batch = extract.filter_changed(src.read("staff"), at)
    return before, batch


def scd2_merge(spark: SparkSession, root: str, at: dt.datetime = SCD_AS_OF) -> DataFrame:
    """Generic type-2 merge of the staff changes since ``at`` into the staff state at ``at``."""
    src = SourceTables(spark, root)
    before, batch = _staff_before_and_batch(src, at)
    attrs = ["first_name", "last_name", "store_id"]
    initial = before.select("staff_id", *attrs, "last_update", "deleted", F.lit(True).alias(LOOKUP))
    dim, high = scd2_apply(None, initial, key="staff_id", pk="version_key", attrs=attrs)
    wh = _warehouse(spark, "scd2-merge")
    dim = _publish(wh, {"dim.staff_versions": (dim, high)})["dim.staff_versions"]
    changes_df = batch.select("staff_id", *attrs, "last_update", "deleted", F.lit(True).alias(LOOKUP))
    merged, high = scd2_apply(dim, changes_df, key="staff_id", pk="version_key", attrs=attrs,
                              start_key=high)
    return _publish(wh, {"dim.staff_versions": (merged, high)})["dim.staff_versions"]


def scd1_upsert(spark: SparkSession, root: str, at: dt.datetime = SCD_AS_OF) -> DataFrame:
    """Generic type-1 upsert of the staff changes since ``at`` into the live staff at ``at``."""
    src = SourceTables(spark, root)
    before, batch = _staff_before_and_batch(src, at)
    attrs = ["first_name", "last_name", "store_id"]
    live = before.filter(F.col("deleted").isNull()).select(
        "staff_id", *attrs, "deleted", F.lit(True).alias(LOOKUP))
    dim, high = scd1_apply(None, live, key="staff_id", pk="surrogate_key", attrs=attrs)
    wh = _warehouse(spark, "scd1-upsert")
    dim = _publish(wh, {"dim.staff_current": (dim, high)})["dim.staff_current"]
    changes_df = batch.select("staff_id", *attrs, "deleted", F.lit(True).alias(LOOKUP))
    merged, high = scd1_apply(dim, changes_df, key="staff_id", pk="surrogate_key", attrs=attrs,
                              start_key=high)
    return _publish(wh, {"dim.staff_current": (merged, high)})["dim.staff_current"]


def surrogate_keys(spark: SparkSession, root: str, highest: int = 0) -> DataFrame:
    """Dense keys ``highest+1 ..`` for every inventory row; the new high key is stored."""
    rows = SourceTables(spark, root).read("inventory").select("inventory_id")
    keyed, high = assign_surrogate_keys(rows, "sk", highest)
    wh = _warehouse(spark, "keys")
    return _publish(wh, {"keys.inventory": (keyed, high)})["keys.inventory"]
