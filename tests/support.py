"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_raw", "txn_csv_lines", "fx_bars", "bar_flags", "bar_tsv_lines"]


def data_dir(scale: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if v != 0 else 0.0
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, digits: int = 6) -> list[tuple]:
    """The rows with plain values, in the order of their rounded ones."""
    rounded = lambda r, places: tuple(_norm(v, places) for v in r)
    return [rounded(r, 15) for r in sorted(rows, key=lambda r: repr(rounded(r, digits)))]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """Assert the Spark DataFrame and the DuckDB query return the same rows
    (same columns, any order, floats equal but for their last digits)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalized(s_rows, digits), normalized(d_rows, digits)
    assert len(a) == len(b), f"{len(a)} Spark rows vs {len(b)} DuckDB rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
