"""Compare a Spark DataFrame with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duck_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for file in os.listdir(raw_dir):
        table, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(raw_dir, file)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(float(f"{v:.10g}"), 9)  # the engines' logarithms differ in the last digits
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same(df, raw_dir: str, sql: str, columns: str | None = None) -> None:
    """Same rows, repeats counted, and the names and types of ``columns`` if given."""
    if columns:
        assert ", ".join(f"{name} {kind}" for name, kind in df.dtypes) == columns
    cols, expected = duck_rows(raw_dir, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
