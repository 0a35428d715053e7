"""Helpers shared by the tests: data folders, DuckDB oracles and frame comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from pathlib import Path

import duckdb
import pandas as pd


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_frame(sql: str, tables_dir: str | Path) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(frame: pd.DataFrame, columns: list[str], json_columns=()) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        row = []
        for c, v in zip(columns, rec):
            v = None if (v is not None and not isinstance(v, (list, dict, str)) and pd.isna(v)) else v
            v = _norm(v)
            if c in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) if x is not None else (True, 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, json_columns=(), label: str = "") -> None:
    """Multiset equality of two frames on the expected columns, floats compared with tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"{label}: columns {list(actual.columns)} != {cols}"
    a = sorted(rows_of(actual, cols, json_columns), key=lambda r: repr(_key(r)))
    e = sorted(rows_of(expected, cols, json_columns), key=lambda r: repr(_key(r)))
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for ra, re in zip(a, e):
        assert all(_close(x, y) for x, y in zip(ra, re)), f"{label}: row {ra} != {re}"
