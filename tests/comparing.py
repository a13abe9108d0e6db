"""Helpers shared by the tests: the data folder, DuckDB over its tables, and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["supply_lines", "shipping_charges", "product_catalog", "landed_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    """Rows equal as multisets, floats to a relative 1e-6."""
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"
