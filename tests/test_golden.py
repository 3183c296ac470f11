"""A hand-traced scenario of three loads, for both warehouse variants.

Films 1 Alpha, 2 Beta (no length or rating) and 3 Alpha; stores 1 and 2 in
Northport and Southport; staff 1 in store 1 and staff 2 in store 2; copies
1-3 of films 1-3 and copy 4 of film 1, deleted before the first load.  The
second load sees copy 1 moved to film 2, staff 1 moved to store 2, copy 2
deleted, copies 5 (film 1) and 6 (missing film 99) added and film 3 renamed
Gamma; the third sees copy 2 and copy 4 restored and copy 3 touched.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starweave.operators import changes
from starweave.plans.load import full_load, load_calendar, open_warehouse
from starweave.sources.schemas import SOURCE_SCHEMAS
from starweave.sources.tables import SourceTables

D = dt.datetime
MIN, MAX = D(1900, 1, 1), D(9999, 1, 1)
JAN1 = D(2007, 1, 1)
RUNS = [D(2007, 2, 1), D(2007, 3, 1), D(2007, 4, 1)]


def _film(fid, title, length=90, rating="PG"):
    return (fid, title, "a film", 2006, 1, 3, Decimal("2.99"), length, Decimal("19.99"), rating,
            JAN1, ["Trailers"], title.lower())


def _write(spark, folder, tables):
    for name, rows in tables.items():
        df = rows if not isinstance(rows, list) else spark.createDataFrame(rows, SOURCE_SCHEMAS[name])
        df.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def snapshots(spark):
    """Source folders as they stand before each of the three loads."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fixed = {
        "city": [(1, "Northport"), (2, "Southport")],
        "address": [(1, "1 North Street", "North", 1), (2, "2 South Street", "South", 2)],
        "store": [(1, 1), (2, 2)],
        "rental": [
            (1, D(2007, 1, 10, 10), 1, 7, D(2007, 1, 12), 1),
            (2, D(2007, 2, 10, 12), 1, 7, None, 2),
            (3, D(2007, 2, 14, 9), 2, 7, D(2007, 2, 16), 2),
            (4, D(2007, 2, 20, 9), 3, 7, D(2023, 1, 5), 1),
            (5, D(2007, 1, 10, 15), 3, 7, D(2007, 1, 11), 2),
            (6, D(2006, 12, 31), 3, 7, D(2007, 1, 2), 1),
        ],
        "payment": [
            (1, 7, 1, 1, Decimal("2.00"), D(2007, 1, 10, 10, 5)),
            (2, 7, 2, 1, Decimal("1.00"), D(2007, 2, 11, 9)),
            (3, 7, 2, 2, Decimal("4.00"), D(2007, 2, 10, 12)),
            (4, 7, 2, 3, Decimal("3.00"), D(2007, 2, 16, 9)),
            (5, 7, 2, 5, Decimal("5.00"), D(2007, 1, 10, 15)),
            (6, 7, 1, 6, Decimal("6.00"), D(2007, 1, 2)),
        ],
    }
    film1 = [_film(1, "Alpha"), _film(2, "Beta", None, None), _film(3, "Alpha")]
    inv1 = [(1, 1, 1, JAN1, None), (2, 2, 1, JAN1, None), (3, 3, 2, JAN1, None),
            (4, 1, 2, JAN1, D(2007, 1, 15))]
    staff1 = [(1, "Ann", "Smith", 1, None, JAN1), (2, "Bob", "Jones", 2, None, JAN1)]
    _write(spark, f"{base}/1", {**fixed, "film": film1, "inventory": inv1, "staff": staff1})

    src1 = SourceTables(spark, f"{base}/1")
    inv = src1.read("inventory")
    inv = changes.update_rows(inv, F.col("inventory_id") == 1, {"film_id": 2}, D(2007, 2, 10, 12))
    inv = changes.soft_delete(inv, F.col("inventory_id") == 2, D(2007, 2, 15))
    new = spark.createDataFrame([(1, 1), (99, 2)], "film_id bigint, store_id bigint")
    inv = changes.insert_rows(inv, new, "inventory_id", D(2007, 2, 20))
    staff = changes.update_rows(src1.read("staff"), F.col("staff_id") == 1, {"store_id": 2},
                                D(2007, 2, 12))
    film = changes.update_rows(src1.read("film"), F.col("film_id") == 3, {"title": "Gamma"})
    _write(spark, f"{base}/2", {**fixed, "film": film, "inventory": inv, "staff": staff})

    src2 = SourceTables(spark, f"{base}/2")
    inv = src2.read("inventory")
    inv = changes.restore_rows(inv, F.col("inventory_id") == 2, D(2007, 3, 10))
    inv = changes.update_rows(inv, F.col("inventory_id") == 3, {}, D(2007, 3, 12))
    inv = changes.restore_rows(inv, F.col("inventory_id") == 4, D(2007, 3, 15))
    _write(spark, f"{base}/3", {**fixed, "film": src2.read("film"), "inventory": inv,
                                "staff": src2.read("staff")})
    return [SourceTables(spark, f"{base}/{i}") for i in (1, 2, 3)]


def _load(spark, snapshots, variant, bounds, runs):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), variant)
    load_calendar(wh)
    results = [full_load(snapshots[i], wh, RUNS[i], variant=variant, bounds=bounds)
               for i in range(runs)]
    return results[-1].tables


def _versions(dim):
    return sorted((r.inventory_id, r.title, r.effective_date_from, r.effective_date_to, r.is_active)
                  for r in dim.collect())


def _money(df, key):
    return {r[key]: r.amount for r in df.collect()}


def test_inserted_ids_follow_existing(snapshots):
    ids = sorted(r.inventory_id for r in snapshots[1].read("inventory").collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_history_after_second_load(spark, snapshots):
    t = _load(spark, snapshots, "history", "closed", 2)
    assert _versions(t["core.dim_inventory"]) == sorted([
        (1, "Alpha", MIN, D(2007, 2, 10, 12), False),
        (1, "Beta", D(2007, 2, 10, 12), MAX, True),
        (2, "Beta", MIN, D(2007, 2, 15), False),
        (3, "Alpha", MIN, MAX, True),
        (4, "Alpha", MIN, D(2007, 1, 15), True),
        (5, "Alpha", MIN, MAX, True),
    ])
    staff = sorted((r.staff_id, r.city_name, r.effective_date_from, r.effective_date_to, r.is_active)
                   for r in t["core.dim_staff"].collect())
    assert staff == [(1, "Northport", MIN, D(2007, 2, 12), False),
                     (1, "Southport", D(2007, 2, 12), MAX, True),
                     (2, "Southport", MIN, MAX, True)]
    inv = {r.inventory_pk: (r.inventory_id, r.title) for r in t["core.dim_inventory"].collect()}
    stf = {r.staff_pk: (r.staff_id, r.effective_date_from) for r in t["core.dim_staff"].collect()}
    pays = sorted((r.payment_id, inv[r.inventory_fk], stf[r.staff_fk])
                  for r in t["core.fact_payment"].collect())
    a, b, d = (1, "Alpha"), (1, "Beta"), (3, "Alpha")
    x, y, z = (1, MIN), (1, D(2007, 2, 12)), (2, MIN)
    assert pays == sorted([(1, a, x), (2, b, z), (3, a, z), (3, b, z), (5, d, z), (6, d, x)])
    rents = sorted((r.rental_id, inv[r.inventory_fk], stf[r.staff_fk], r.rental_date_fk,
                    r.return_date_fk, r.cnt, r.amount) for r in t["core.fact_rental"].collect())
    c = (2, "Beta")
    assert rents == sorted([
        (1, a, x, 20070110, 20070112, 2, Decimal("3.00")),
        (2, a, z, 20070210, None, 1, Decimal("4.00")),
        (2, b, z, 20070210, None, 1, Decimal("4.00")),
        (3, c, z, 20070214, 20070216, 1, Decimal("3.00")),
        (4, d, y, 20070220, None, 1, None),
        (5, d, z, 20070110, 20070111, 1, Decimal("5.00")),
    ])
    assert _money(t["report.sales_film"], "film_title") == {"Alpha": Decimal("17.00"),
                                                           "Beta": Decimal("5.00")}
    assert _money(t["report.sales_date"], "date_sort") == {
        20070102: Decimal("6.00"), 20070110: Decimal("7.00"), 20070210: Decimal("8.00"),
        20070211: Decimal("1.00")}
    titles = {r.date_sort: r.date_title for r in t["report.sales_date"].collect()}
    assert titles[20070210] == "10 Февраль 2007"


def test_history_half_open_after_second_load(spark, snapshots):
    t = _load(spark, snapshots, "history", "half_open", 2)
    assert _money(t["report.sales_film"], "film_title") == {"Alpha": Decimal("13.00"),
                                                           "Beta": Decimal("5.00")}
    assert _money(t["report.sales_date"], "date_sort")[20070210] == Decimal("4.00")


def test_current_after_second_load(spark, snapshots):
    first = _load(spark, snapshots, "current", "closed", 1)
    key_before = {r.inventory_id: r.inventory_pk for r in first["core.dim_inventory"].collect()}[1]
    t = _load(spark, snapshots, "current", "closed", 2)
    dim = {r.inventory_id: r for r in t["core.dim_inventory"].collect()}
    assert sorted(dim) == [1, 3, 5]
    assert (dim[1].title, dim[1].length, dim[1].rating) == ("Beta", None, None)
    assert dim[1].inventory_pk == key_before
    assert dim[3].title == "Alpha" and dim[5].title == "Alpha"
    assert _money(t["report.sales_film"], "film_title") == {"Alpha": Decimal("11.00"),
                                                           "Beta": Decimal("7.00")}


def test_history_after_third_load(spark, snapshots):
    t = _load(spark, snapshots, "history", "closed", 3)
    versions = _versions(t["core.dim_inventory"])
    assert len(versions) == 9
    assert (2, "Beta", D(2007, 3, 10), MAX, True) in versions
    assert (3, "Alpha", MIN, D(2007, 3, 12), False) in versions
    assert (3, "Gamma", D(2007, 3, 12), MAX, True) in versions
    assert (4, "Alpha", MIN, D(2007, 3, 15), False) in versions
    assert (4, "Alpha", D(2007, 3, 15), MAX, True) in versions
    assert _money(t["report.sales_film"], "film_title") == {"Alpha": Decimal("17.00"),
                                                           "Beta": Decimal("5.00")}


def test_current_after_third_load(spark, snapshots):
    second = _load(spark, snapshots, "current", "closed", 2)
    keys_before = {r.inventory_pk for r in second["core.dim_inventory"].collect()}
    t = _load(spark, snapshots, "current", "closed", 3)
    dim = {r.inventory_id: r for r in t["core.dim_inventory"].collect()}
    assert sorted(dim) == [1, 2, 3, 4, 5]
    assert dim[2].inventory_pk not in keys_before
    assert _money(t["report.sales_film"], "film_title") == {"Beta": Decimal("10.00"),
                                                           "Gamma": Decimal("11.00")}


def test_second_load_stages_only_changes(spark, snapshots):
    t = _load(spark, snapshots, "history", "closed", 2)
    staged = sorted(r.inventory_id for r in t["staging.inventory"].collect())
    assert staged == [1, 2, 5, 6]
    log = sorted((r.table_name, r.update_dt) for r in t["staging.last_update"].collect())
    assert log == sorted([("staging.inventory", RUNS[0]), ("staging.staff", RUNS[0]),
                          ("staging.inventory", RUNS[1]), ("staging.staff", RUNS[1])])
