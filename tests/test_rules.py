"""Loads, facts, marts, repairs and audits, compared with the rules in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starweave.operators.changes import update_from
from starweave.operators.scd import DuplicateKeyError
from starweave.plans import audit, jobs, reloads, replay
from starweave.session import scratch_root
from starweave.sources.store import Warehouse
from starweave.sources.tables import SourceTables
from tests import plain

TABLES = ("film", "inventory", "inventory_edits", "inventory_changes", "staff", "staff_edits", "rental", "payment",
          "address", "city", "store", "load_runs", "run_watermarks")


@pytest.fixture(scope="module")
def src(spark, sf001):
    """Every source table as a list of rows, with the lookups of both dimensions."""
    t = SimpleNamespace(**{name: plain.rows(SourceTables(spark, sf001).read(name)) for name in TABLES})
    t.film_details = plain.film_details(t.film)
    t.locations = plain.locations(t.store, t.address, t.city)
    return t


@pytest.fixture(scope="module")
def first_load(src):
    """Item and staff versions after a first history load."""
    return (plain.merge(defaultdict(list), src.inventory, "inventory_id", src.film_details),
            plain.merge(defaultdict(list), src.staff, "staff_id", src.locations))


def listed(df, *drop):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def versions_of(dim):
    """(id, details, from, to, active) of every version, whatever its surrogate key."""
    return sorted(((k, *v[3], *v[:3]) for k, versions in dim.items() for v in versions), key=repr)


# --- facts and marts --------------------------------------------------------------------

@pytest.mark.parametrize("half_open", [False, True])
def test_history_facts(spark, sf001, src, first_load, half_open):
    items, staff = first_load
    payments = jobs.fact_payment_half_open if half_open else jobs.fact_payment_history
    rentals = jobs.fact_rental_half_open if half_open else jobs.fact_rental_history
    want = plain.payment_facts(src.payment, src.rental, items, staff, half_open)
    assert listed(payments(spark, sf001), "payment_pk", "inventory_fk", "staff_fk") == sorted(
        ((p["payment_id"], p["amount"], plain.day_key(p["payment_date"])) for p, _, _ in want), key=repr)
    want = plain.rental_facts(src.rental, src.payment, items, staff, half_open)
    assert listed(rentals(spark, sf001), "rental_pk", "inventory_fk", "staff_fk") == sorted(
        ((r["rental_id"], plain.day_key(r["rental_date"]), plain.day_key(r["return_date"]), n, amount)
         for r, _, _, n, amount in want), key=repr)


def test_current_facts_and_film_sales(spark, sf001, src):
    items = plain.replace_current({}, src.inventory, src.film_details)
    staff = {s["staff_id"]: [[plain.START, plain.END, True, d] for d in src.locations(s)] for s in src.staff}
    want = plain.payment_facts(src.payment, src.rental, items, staff)
    assert jobs.fact_payment_current(spark, sf001).count() == len(want)
    assert jobs.fact_rental_current(spark, sf001).count() == len(plain.rental_facts(src.rental, src.payment, items, staff))
    assert listed(jobs.full_load_current(spark, sf001)) == sorted(plain.film_sales(want), key=repr)


def test_marts_of_a_first_load(spark, sf001, src, first_load):
    facts = plain.payment_facts(src.payment, src.rental, *first_load)
    assert sorted(listed(jobs.full_load_history(spark, sf001))) == plain.daily_sales(facts)
    assert sorted(listed(jobs.sales_by_date(spark, sf001))) == plain.daily_sales(facts)
    assert listed(jobs.sales_by_film(spark, sf001)) == sorted(plain.film_sales(facts), key=repr)
    cities = plain.summed(((s[3][4], p["payment_date"].year, p["payment_date"].month), p["amount"]) for p, _, s in facts)
    assert listed(jobs.sales_by_city_month(spark, sf001)) == sorted(((*k, v) for k, v in cities.items()), key=repr)
    total = sum(p["amount"] for p, _, _ in facts)
    assert listed(jobs.mart_totals_check(spark, sf001)) == [("sales_date", total, total), ("sales_film", total, total)]


def test_overdue_rentals(spark, sf001, src, first_load):
    returned, overdue = Counter(), Counter()
    for r, item, staff, _, _ in plain.rental_facts(src.rental, src.payment, *first_load):
        if plain.day_key(r["return_date"]):
            key = (staff[3][4], r["rental_date"].year, r["rental_date"].month)
            returned[key] += 1
            overdue[key] += (r["return_date"].date() - r["rental_date"].date()).days > item[3][2]
    assert listed(jobs.overdue_rentals_by_city_month(spark, sf001)) == sorted(
        ((*k, n, overdue[k]) for k, n in returned.items()), key=repr)


def test_payment_coverage(spark, sf001, src, first_load):
    source = Counter(p["payment_id"] for p in src.payment)
    fact = Counter(p["payment_id"] for p, _, _ in plain.payment_facts(src.payment, src.rental, *first_load))
    status = lambda n, m: "lost" if not m else "ok" if m == n else "multiplied" if m > n else "partial"
    assert listed(jobs.payment_fact_coverage(spark, sf001)) == sorted(
        ((i, n, fact[i], status(n, fact[i])) for i, n in source.items()), key=repr)


def test_lost_facts(spark, sf001, src, first_load):
    items, staff = first_load
    rental = {r["rental_id"]: r["inventory_id"] for r in src.rental}
    found = lambda dim, key, at: "unknown" if not dim.get(key) else "ok" if plain.valid(dim[key], at) else "outside"
    want = [("payment", p["payment_id"], p["payment_date"],
             found(items, rental[p["rental_id"]], p["payment_date"]) if p["rental_id"] in rental else "no rental",
             found(staff, p["staff_id"], p["payment_date"])) for p in src.payment]
    want += [("rental", r["rental_id"], r["rental_date"], found(items, r["inventory_id"], r["rental_date"]),
              found(staff, r["staff_id"], r["rental_date"])) for r in src.rental]
    want = [(*w, plain.day_key(w[2]) is not None) for w in want]
    got = listed(audit.lost_facts(spark, sf001))
    assert got == sorted((w for w in want if w[3:] != ("ok", "ok", True)), key=repr)
    assert {"no rental", "unknown", "ok"} <= {row[3] for row in got}


# --- loads on top of earlier loads -----------------------------------------------------------

def two_loads(src):
    at = reloads.FIRST_RUN
    items = plain.merge(defaultdict(list), plain.as_of(src.inventory_edits, "inventory_id", at), "inventory_id", src.film_details)
    staff = plain.merge(defaultdict(list), plain.as_of(src.staff_edits, "staff_id", at), "staff_id", src.locations)
    return (plain.merge(items, plain.changed(src.inventory, at), "inventory_id", src.film_details),
            plain.merge(staff, plain.changed(src.staff, at), "staff_id", src.locations))


def test_second_history_load(spark, sf001, src):
    want = plain.daily_sales(plain.payment_facts(src.payment, src.rental, *two_loads(src)))
    assert sorted(listed(reloads.second_load_history(spark, sf001))) == want


def test_second_current_load(spark, sf001, src):
    at = reloads.FIRST_RUN
    items = plain.replace_current({}, plain.as_of(src.inventory_edits, "inventory_id", at), src.film_details)
    items = plain.replace_current(items, plain.changed(src.inventory, at), src.film_details)
    staff = {s["staff_id"]: [[plain.START, plain.END, True, d] for d in src.locations(s)] for s in src.staff}
    want = plain.film_sales(plain.payment_facts(src.payment, src.rental, items, staff))
    assert listed(reloads.second_load_current(spark, sf001)) == sorted(want, key=repr)


def test_small_batch_leaves_other_parts_alone(spark, sf001, src):
    since = reloads.BATCH_SINCE
    before = plain.as_of(src.inventory_edits, "inventory_id", since)
    want = plain.merge(defaultdict(list), before, "inventory_id", src.film_details)
    batch = plain.changed(src.inventory, since)
    assert listed(reloads.merge_small_batch(spark, sf001, part_keys=100), "inventory_pk") == versions_of(
        plain.merge(want, batch, "inventory_id", src.film_details))

    tables = SourceTables(spark, sf001)
    wh = Warehouse(spark, scratch_root(spark, "parts"), part_keys=100)
    reloads.merge_inventory(wh, tables.read("inventory"), tables.read("film"))
    old = wh.version("core.dim_inventory").parts()
    few = tables.read("inventory").filter("inventory_id IN (150, 170, 420)")
    reloads.merge_inventory(wh, few, tables.read("film"))
    new = wh.version("core.dim_inventory").parts()
    assert {p for p in old if old[p] != new[p]} == {1, 4} and old.keys() == new.keys()
    reloads.merge_inventory(wh, few.limit(0), tables.read("film"))
    assert wh.version("core.dim_inventory").parts() == new


def test_a_restored_load_keeps_issued_keys(spark):
    wh = Warehouse(spark, scratch_root(spark, "restore"))
    for n in (3, 9):
        txn = wh.begin()
        txn.write("numbers", spark.range(n), high_key=n)
        txn.commit()
    txn = wh.begin()
    txn.write("later", spark.range(1))
    txn.commit()
    wh.restore(1)
    again = Warehouse(spark, wh.root)
    assert again.read("numbers").count() == 3 and again.read("later").count() == 0
    assert again.high_key("numbers") == 9


def test_a_second_writer_cannot_publish(spark):
    first, second = (Warehouse(spark, root) for root in [scratch_root(spark, "writers")] * 2)
    loads = [wh.begin() for wh in (first, second)]
    for txn in loads:
        txn.write("numbers", spark.range(1))
    loads[0].commit()
    with pytest.raises(RuntimeError, match="another load has published"):
        loads[1].commit()


# --- audits and repairs ---------------------------------------------------------------------

def replayed(src, runs):
    """Item versions after loads at ``runs``, and the source as it stood before the last."""
    items, since = defaultdict(list), plain.START
    for run in runs:
        source = plain.as_of(src.inventory_changes, "inventory_id", run, "change_id")
        plain.merge(items, plain.changed(source, since), "inventory_id", src.film_details)
        since = run
    return items, {r["inventory_id"]: r for r in source}


def faults_of(items, source):
    out = []
    for key in {*items, *source}:
        opened = [v[3][0] for v in items.get(key, []) if v[2] and v[1] == plain.END]
        opened, row = opened[0] if opened else None, source.get(key)
        live = row["film_id"] if row and row["deleted"] is None else None
        if opened != live:
            fault = "removed" if not row else "deleted" if row["deleted"] else "changed" if opened else "missing"
            out.append((key, opened, live, fault))
    return sorted(out, key=repr)


def test_reconcile_and_resync(spark, sf001, src):
    runs = replay.quarterly_runs()
    items, source = replayed(src, runs)
    faults = faults_of(items, source)
    assert listed(audit.reconcile_dim_inventory(spark, sf001)) == faults
    assert {f[3] for f in faults} >= {"removed", "missing"}
    removed = {"film_id": None, "last_update": None, "deleted": runs[-1]}
    batch = [source.get(f[0]) or {"inventory_id": f[0], **removed} for f in faults]
    plain.merge(items, batch, "inventory_id", src.film_details)
    repaired = audit.resync_dim_inventory(spark, sf001)
    assert listed(repaired, "inventory_pk") == versions_of(items)
    assert repaired.select("inventory_pk").distinct().count() == repaired.count()
    films = {f["film_id"] for f in src.film}
    assert all(f[3] == "missing" and f[2] not in films for f in faults_of(items, source))


def test_load_log_gaps(spark, sf001, src):
    want = []
    for run in src.load_runs:
        due = max((r["run_ts"] for r in src.load_runs if r["run_id"] <= run["run_id"] and r["status"] == "published"),
                  default=plain.START)
        for name in audit.DELTA_TABLES:
            marks = [w for w in src.run_watermarks if w["table_name"] == name and w["run_id"] <= run["run_id"]]
            start = max((w["update_dt"] for w in marks), default=plain.START)
            own = max((w["update_dt"] for w in marks if w["run_id"] == run["run_id"]), default=None)
            if start != due:
                want.append((run["run_id"], name, own, start, due, "restage" if start < due else "skip"))
    assert listed(audit.load_log_gaps(spark, sf001)) == sorted(want, key=repr)


def test_update_from(spark, sf001, src):
    deleted = {r["inventory_id"]: r["deleted"] for r in src.inventory}
    want = []
    for r in plain.as_of(src.inventory_edits, "inventory_id", dt.datetime(2019, 1, 1)):
        gone = deleted.get(r["inventory_id"])
        want.append((r["inventory_id"], r["film_id"], r["store_id"], plain.START, gone or r["deleted"] or plain.END, not gone))
    got = jobs.end_deleted_versions(spark, sf001)
    assert listed(got) == sorted(want, key=repr)


def test_update_from_rejects_a_repeated_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "id long, name string")
    changes = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z"), (None, "z")], "id long, name string")
    got = update_from(target, changes, "id", {"name": F.concat("name", "changes.name")})
    assert listed(got) == [(1, "a"), (2, "bx"), (None, "c")]
    with pytest.raises(DuplicateKeyError):
        update_from(target, changes.union(changes.filter("id = 3")), "id", {"name": "changes.name"})


def test_new_column_reads_null_in_old_files(spark):
    folder = scratch_root(spark, "before-change")
    spark.createDataFrame([(1, 2, 3, plain.START)], "inventory_id long, film_id long, store_id long, "
                          "last_update timestamp_ntz").write.parquet(folder)
    table = jobs.add_deleted_column(spark, folder)
    assert table.collect()[0].asDict() == {"inventory_id": 1, "film_id": 2, "store_id": 3, "last_update": plain.START,
                                           "deleted": None}
    assert {f.split("/")[-2] for f in table.inputFiles()} == {folder.split("/")[-1]}


def test_day_names(spark, sf001, src):
    months_ru = "января февраля марта апреля мая июня июля августа сентября октября ноября декабря".split()
    days = {p["payment_date"].date() for p in src.payment if plain.day_key(p["payment_date"])}
    assert listed(jobs.payment_day_names(spark, sf001)) == sorted(
        ((d.year * 10000 + d.month * 100 + d.day, f"{d.day} {months_ru[d.month - 1]} {d.year}",
          f"{d.day} {d:%B} {d.year}", f"{d:%A}") for d in days), key=repr)


def test_current_dimension_after_a_run(spark, sf001, src):
    at = dt.datetime(2019, 1, 1, 3)
    items, since = {}, plain.START
    for run in (r for r in replay.quarterly_runs() if r <= at):
        source = plain.as_of(src.inventory_edits, "inventory_id", run)
        plain.replace_current(items, plain.changed(source, since), src.film_details)
        since = run
    assert listed(jobs.dim_inventory_current_as_of_run(spark, sf001, at), "inventory_pk") == sorted(
        ((k, *v[0][3]) for k, v in items.items()), key=repr)
    assert jobs.dim_inventory_current_as_of_run(spark, sf001, dt.datetime(2015, 1, 1)).count() == 0
