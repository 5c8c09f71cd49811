"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from riskloom.sources.tables import PAYMENT_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*PAYMENT_TABLES, "fx_rates"]:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(value, places: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, (decimal.Decimal, np.floating, float)):
        return round(float(value), places)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(value)
        if pd.isna(ts):
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        if len(value) and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value, tuple):
            return tuple(sorted((k, _cell(v, places)) for k, v in value))
        return tuple(_cell(v, places) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    return value


def normalise(rows, columns, places: int = 6) -> list[tuple]:
    out = [tuple(_cell(r[c], places) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, columns):
    return [r.asDict(recursive=False) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()], names


def assert_same_rows(df, con, sql: str, places: int = 6) -> None:
    expected, names = duck_rows(con, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = normalise(spark_rows(df, names), names, places)
    want = normalise(expected, names, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"rows differ; sql-only {missing}; spark-only {extra}")
