"""Run a job and an SQL statement over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ("film", "inventory", "inventory_edits", "staff", "staff_edits", "rental", "payment",
          "address", "city", "store", "load_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()], cols


def sql_rows(con, sql, drop=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [tuple(_norm(r[i]) for i in keep) for r in rel.fetchall()], [cols[i] for i in keep]


def assert_same(df, con, sql, drop=(), ordered=False):
    got, got_cols = rows_of(df, drop)
    want, want_cols = sql_rows(con, sql, drop)
    assert got_cols == want_cols, (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    for g, w in zip(got, want):
        assert g == w, (g, w)
