"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, digits) + 0.0
    if isinstance(value, pd.Timestamp):
        return value.isoformat()
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, bool):
        return bool(value)
    if isinstance(value, (int,)):
        return int(value)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def _rows(records, digits: int) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in rec) for rec in records]
    return sorted(rows, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=10.0 ** -5)
    return a == b


def _same_row(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def spark_rows(df: DataFrame, digits: int = 9) -> tuple[list[str], list[tuple]]:
    return list(df.columns), _rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _rows(cur.fetchall(), digits)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    """Same columns and the same multiset of rows (doubles to ``digits`` places)."""
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    diffs = [(a, b) for a, b in zip(s_rows, d_rows) if not _same_row(a, b)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
