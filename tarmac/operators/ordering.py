"""Ordered work (positions, running totals, percentile ranks) without a global window.

A window with an ``orderBy`` and no ``partitionBy`` funnels every row through one
task. These helpers let Spark deal the rows out by ranges of the order instead. Each
range is ordered on its own, and the totals of the earlier ranges are added as
offsets. The ranges are written before they are counted, so that all steps see the
same ones, even after a lost executor. Adaptive execution merges the ranges of a
small table into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

_RANGE = "__range"


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows with the number of their range; ranges ascend with the order."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()


def _order_exprs(order: Sequence[tuple[str, bool]], nulls_first: bool = False) -> list[Column]:
    up, down = ("asc_nulls_first", "desc_nulls_first") if nulls_first else ("asc_nulls_last", "desc_nulls_last")
    return [getattr(F.col(f"`{c}`"), down if descending else up)() for c, descending in order]


def global_position(
    df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "rank", dtype: str = "int", nulls_first: bool = False
) -> DataFrame:
    """Add a 1-based position by ``order`` (a list of (column, descending))."""
    keys = _order_exprs(order, nulls_first)
    ranged = _in_ranges(df, keys)
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("__n")).select(
        _RANGE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    within = F.row_number().over(Window.partitionBy(_RANGE).orderBy(*keys))
    return (
        ranged.join(F.broadcast(offsets), _RANGE)
        .withColumn(name, (F.col("__offset") + within).cast(dtype))
        .drop(_RANGE, "__offset")
    )


def running_totals(df: DataFrame, key: str, values: Sequence[str], descending: bool = False) -> DataFrame:
    """Running sums of ``values`` in the order of ``key``, one row per distinct key.

    Adds ``cum_<v>`` (rows up to and including this key), ``prev_<v>`` (rows
    strictly before it) and ``total_<v>`` (all rows). ``df`` must hold one row
    per distinct ``key``.
    """
    keys = _order_exprs([(key, descending)])
    ranged = _in_ranges(df, keys)
    sums = ranged.groupBy(_RANGE).agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select(
        _RANGE,
        *[F.coalesce(F.sum(f"__t_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in values],
        *[F.sum(f"__t_{v}").over(everything).alias(f"total_{v}") for v in values],
    )
    upto = Window.partitionBy(_RANGE).orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), _RANGE)
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"__o_{v}") + F.sum(v).over(upto))
        out = out.withColumn(f"prev_{v}", F.col(f"cum_{v}") - F.col(v))
    return out.drop(_RANGE, *[f"__o_{v}" for v in values])


def average_rank_pct(df: DataFrame, value: str, name: str = "pct_rank") -> DataFrame:
    """Ascending percentile rank of ``value`` with tied values sharing their mean rank.

    pct = (rows below + (ties + 1) / 2) / rows, so values lie in (0, 1]; for
    10, 20, 20, 30 it gives 0.25, 0.625, 0.625, 1. Rows with a null value get null.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__ties"))
    ranked = running_totals(counts, value, ["__ties"]).select(
        value,
        ((F.col("prev___ties") + (F.col("__ties") + 1) / 2.0) / F.col("total___ties")).alias(name),
    )
    return df.join(ranked, value, "left")
