"""Comparing a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

# The input tables of the plan, registered in DuckDB under their own names.
PLAN_TABLES = ["weekly_volume", "sku_weekly", "sku_catalog", "farm_roster", "task_rates",
               "task_catalog", "pay_uplift", "week_weights"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck_connection(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets; return the row count."""
    cols, expected = duck_rows(folder, sql)
    names = columns or cols
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = normalise(tuple(r) for r in spark_df.select(*names).collect())
    want = normalise(expected)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\n only in Spark: {only_got}\n"
            f" only in DuckDB: {only_want}")
    return len(got)
