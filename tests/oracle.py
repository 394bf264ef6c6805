"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ["countries", "services", "staff", "guests", "bookings", "booking_items", "booking_changes",
          "staff_changes", "addresses", "persons", "import_lines", "access_requests", "customer"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(folder: str, sql: str) -> collections.Counter:
    con = duck(folder)
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(df, folder: str, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got = rows_of(df)
    want = sql_rows(folder, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
