"""Multiset comparison of Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

STAGING = ["ctp_investor", "cap_investor", "investor_property", "trading_account",
           "investor_ex", "investor_edu", "department", "code_book"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("", None)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def _key(row):
    return tuple((x[0], "" if x[1] is None else repr(x[1])) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return normalise(rows)
