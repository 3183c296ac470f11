"""The warehouse rules in plain Python, row by row, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

START, END = dt.datetime(1900, 1, 1), dt.datetime(9999, 1, 1)
FIRST_DAY, LAST_DAY = dt.date(2007, 1, 1), dt.date(2022, 12, 30)
MONTHS = "Январь Февраль Март Апрель Май Июнь Июль Август Сентябрь Октябрь Ноябрь Декабрь".split()


def rows(df):
    return [r.asDict() for r in df.collect()]


def grouped(table, key):
    found = defaultdict(list)
    for row in table:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def as_of(edits, key, at, number="edit_id"):
    """Each key's latest row image among the edits committed by ``at``."""
    latest = {}
    for e in edits:
        if e["committed_at"] <= at and (e[key] not in latest or latest[e[key]][number] < e[number]):
            latest[e[key]] = e
    return [e for e in latest.values() if e["op"] != "remove"]


def changed(table, since):
    return [r for r in table if any(r[c] is not None and r[c] >= since for c in ("last_update", "deleted"))]


def film_details(films):
    by_id = grouped(films, "film_id")
    return lambda row: [(row["film_id"], f["title"], f["rental_duration"], f["rental_rate"], f["length"], f["rating"])
                        for f in by_id.get(row["film_id"], [])]


def locations(stores, addresses, cities):
    store, address, city = grouped(stores, "store_id"), grouped(addresses, "address_id"), grouped(cities, "city_id")
    return lambda row: [(row["first_name"], row["last_name"], a["address"], a["district"], c["city"])
                        for s in store.get(row["store_id"], []) for a in address.get(s["address_id"], [])
                        for c in city.get(a["city_id"], [])]


def merge(versions, batch, key, details):
    """Type 2: end active versions at the change, open new ones; ``[from, to, active, details]`` by key."""
    known = set(versions)
    for row in batch:
        old = versions[row[key]] if row[key] in known else []
        for version in old:
            if version[2]:
                version[1:3] = [row["deleted"] or row["last_update"], False]
    for row in batch:
        for found in details(row):
            if row[key] not in known:
                versions[row[key]].append([START, row["deleted"] or END, True, found])
            elif row["deleted"] is None:
                versions[row[key]].append([row["last_update"], END, True, found])
    return versions


def replace_current(items, batch, details):
    """Type 1: remove deleted copies, then overwrite or insert live ones with a film."""
    for row in batch:
        if row["deleted"] is not None:
            items.pop(row["inventory_id"], None)
    for row in batch:
        if row["deleted"] is None and details(row):
            items[row["inventory_id"]] = [[START, END, True, details(row)[0]]]
    return items


def day_key(ts):
    if ts is None or not FIRST_DAY <= ts.date() <= LAST_DAY:
        return None
    return ts.year * 10000 + ts.month * 100 + ts.day


def valid(versions, at, half_open=False):
    return [v for v in versions if at is not None and v[0] <= at and (at < v[1] if half_open else at <= v[1])]


def payment_facts(payments, rentals, items, staff, half_open=False):
    """(payment, item version, staff version) of every fact row."""
    by_id = grouped(rentals, "rental_id")
    return [(p, i, s) for p in payments if day_key(p["payment_date"]) for r in by_id.get(p["rental_id"], [])
            for i in valid(items.get(r["inventory_id"], []), p["payment_date"], half_open)
            for s in valid(staff.get(p["staff_id"], []), p["payment_date"], half_open)]


def rental_facts(rentals, payments, items, staff, half_open=False):
    """(rental, item version, staff version, number of payments, amount) of every fact row."""
    paid = grouped(payments, "rental_id")
    return [(r, i, s, len(paid.get(r["rental_id"], [])) or 1,
             sum(p["amount"] for p in paid[r["rental_id"]]) if r["rental_id"] in paid else None)
            for r in rentals if day_key(r["rental_date"])
            for i in valid(items.get(r["inventory_id"], []), r["rental_date"], half_open)
            for s in valid(staff.get(r["staff_id"], []), r["rental_date"], half_open)]


def summed(pairs):
    total = defaultdict(Decimal)
    for key, amount in pairs:
        total[key] += amount
    return dict(total)


def daily_sales(facts):
    days = summed((day_key(p["payment_date"]), p["amount"]) for p, _, _ in facts)
    return sorted((f"{d % 100} {MONTHS[d // 100 % 100 - 1]} {d // 10000}", amount, d) for d, amount in days.items())


def film_sales(facts):
    return sorted(summed((i[3][1], p["amount"]) for p, i, _ in facts).items())
