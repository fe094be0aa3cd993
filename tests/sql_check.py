"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, tables_dir: str, names: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables_dir, name)}.parquet'")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    if value is pd.NaT:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "item"):
        value = value.item()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= 1e-6 * (1 + abs(float(b)))
    return False


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark result equals the expected rows as a multiset (floats to 1e-6 relative)."""
    got_pdf = pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=spark_df.columns)
    assert list(expected.columns) == list(spark_df.columns)
    got, want = rows_of(got_pdf, spark_df.columns), rows_of(expected, spark_df.columns)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, bad[:3]
