"""Compare a Spark result with the rows its reference SQL gives in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

from wattline.plans import reference_sql

TABLES = ["grid_log", "grid_series", "grid_export", "grid_responses", "grid_deliveries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_normalize(v) for v in value.tolist())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalize(v) for v in rec))
    return sorted(out, key=repr)


def reference_rows(folder: str, name: str) -> pd.DataFrame:
    con = duck(folder)
    return con.execute(reference_sql.load(name)).fetchdf()


def _dates_as_text(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in columns:
        df[c] = [None if v is None or (not isinstance(v, str) and pd.isna(v)) else pd.Timestamp(v).date().isoformat()
                 for v in df[c]]
    return df


def assert_same(result, folder: str, name: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame ``result`` holds the same multiset of rows as the SQL ``name``."""
    date_cols = [f.name for f in result.schema.fields if f.dataType.typeName() == "date"]
    got = _dates_as_text(result.toPandas(), date_cols)
    want = _dates_as_text(reference_rows(folder, name), date_cols)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = _rows(got, columns), _rows(want, columns)
    assert len(g) == len(w), f"{name}: {len(g)} rows, expected {len(w)}"
    mismatches = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel)]
    assert not mismatches, f"{name}: {len(mismatches)} rows differ, first: {mismatches[:2]}"


def _close(a, b, rel):
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return False
