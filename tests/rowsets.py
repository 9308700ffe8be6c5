"""Comparing Spark results with DuckDB results as multisets of rows, and DuckDB views over Parquet folders."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table of ``sf_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    if isinstance(v, (int, Decimal)):
        return (1, f"{float(v):.6e}")
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows; empty when equal."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    gs = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    ws = sorted(want, key=lambda r: tuple(_key(v) for v in r))
    out = []
    for g, w in zip(gs, ws):
        if len(g) != len(w) or not all(_same(a, b) for a, b in zip(g, w)):
            out.append(f"got {g} want {w}")
            if len(out) >= limit:
                break
    return out
