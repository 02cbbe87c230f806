"""Compare a Spark result with DuckDB rows as multisets, doubles rounded."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["flights", "airlines", "airports", "flight_schedule", "aircraft_legs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        scale = 10 ** (digits - 1 - math.floor(math.log10(abs(v))))
        return round(v * scale) / scale
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def mismatch(spark_rows, duck_rows, digits: int = 9) -> str | None:
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a == b:
        return None
    only_a, only_b = a - b, b - a
    return (
        f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
        f"only in spark: {list(only_a.elements())[:3]}; only in duckdb: {list(only_b.elements())[:3]}"
    )
