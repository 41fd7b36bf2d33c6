"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("daily_temp", "weather_stations", "archive_files", "partner_temp", "partner_stations")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "ndim") and v.ndim > 0:
        return tuple(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str], date_cols: set[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            v = _norm(v)
            if c in date_cols and v is not None and hasattr(v, "date"):
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 0.0, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a bag (or a list when ``ordered``)."""
    columns = list(spark_df.columns)
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    want = _rows(expected, columns, date_cols)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)
