"""Delay records of carriers, origins and routes up to the day before a flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.broadcasts import checked_broadcast
from tarmac.schemas import LABEL, RECORD_KEY
from tarmac.session import checkpoint_root

DATE = ["YEAR", "MONTH", "DAY"]
KEYS = {"airline": "AIRLINE", "origin": "ORIGIN_AIRPORT", "route": "ROUTE"}


def delay_history(modeling: DataFrame) -> DataFrame:
    """Per flight: how many earlier flights its carrier, origin and route had, and how many of them were late.

    Only flights of earlier dates count, so a flight's features never hold its own
    outcome or that of another flight of its day. Flights are first summed by day;
    the running sums then read at most one row per key and day.
    """
    checkpoint_root(modeling.sparkSession)
    daily = modeling.groupBy(*KEYS.values(), *DATE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL).cast("bigint")).alias("late")
    ).checkpoint()
    out = modeling.select(RECORD_KEY, *KEYS.values(), *DATE)
    for name, key in KEYS.items():
        earlier = Window.partitionBy(key).orderBy(*DATE).rowsBetween(Window.unboundedPreceding, -1)
        days = daily.groupBy(key, *DATE).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        record = days.select(
            key, *DATE,
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{name}_flights"),
            (F.sum("late").over(earlier) / F.sum("n").over(earlier)).alias(f"{name}_delayed_rate"),
        ).checkpoint()
        out = out.join(checked_broadcast(record), [key, *DATE], "left")
    columns = [f"{name}_{measure}" for name in KEYS for measure in ("flights", "delayed_rate")]
    return out.select(RECORD_KEY, *columns).fillna(0, [f"{name}_flights" for name in KEYS])
