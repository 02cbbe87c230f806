"""The log of single legs flown: each leg once, and what lies next to a row in time.

An aircraft or an airport may hold a large share of the log, so rows are never ordered
per key alone. A key's rows are ordered within parts of time, and the row at the edge of
each part is passed on to the next part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _EDGE = "__part", "__edge"


def logged_once(legs: DataFrame) -> DataFrame:
    """Legs that differ only in LEG_ID count once, as the smallest LEG_ID."""
    return legs.groupBy(*[c for c in legs.columns if c != "LEG_ID"]).agg(F.min("LEG_ID").alias("LEG_ID"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    return F.timestamp_diff("MICROSECOND", start, end) / 60e6


def with_neighbour(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str, part: Column, later: bool = False
) -> DataFrame:
    """Add ``value`` of the row just before each one, or just after it if ``later``, among those with its key.

    ``order`` starts with a timestamp and leaves no ties; ``part`` rises with it, such as
    its date. Null where there is no such row.
    """
    step, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    parts = rows.withColumns({_PART: part, _EDGE: value})
    edges = parts.groupBy(key, _PART).agg(edge(_EDGE, F.struct(*order)).alias(_EDGE))
    passed = edges.select(key, _PART, step(_EDGE).over(Window.partitionBy(key).orderBy(_PART)).alias("__passed"))
    within = step(_EDGE).over(Window.partitionBy(key, _PART).orderBy(*order))
    return (
        parts.withColumn(name, within)
        .join(passed, [key, _PART], "left")
        .withColumn(name, F.coalesce(name, "__passed"))
        .drop(_PART, _EDGE, "__passed")
    )
