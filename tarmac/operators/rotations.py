"""Delay that an aircraft carries from one leg into its next leg of the same day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _minutes_late(actual: str, scheduled: str) -> Column:
    return F.greatest(F.timestamp_diff("MICROSECOND", F.col(scheduled), F.col(actual)) / 60e6, F.lit(0.0))


def tail_rotation_delay(legs: DataFrame) -> DataFrame:
    """Connections per airport and the delay they carry over.

    Legs logged twice under two ids count once. A leg and the one directly after it
    connect where the first ends and the second starts at the same airport; they
    carry the smaller of the first's arrival delay and the second's departure delay.
    """
    known = legs.dropna(subset=["TAIL_NUMBER", "DEPARTURE_UTC", "ARRIVAL_UTC"])
    once = known.groupBy(*[c for c in known.columns if c != "LEG_ID"]).agg(F.min("LEG_ID").alias("LEG_ID"))
    day = Window.partitionBy("TAIL_NUMBER", "YEAR", "MONTH", "DAY").orderBy("DEPARTURE_UTC", "LEG_ID")
    late = once.withColumns({
        "late_in": _minutes_late("ARRIVAL_UTC", "SCHEDULED_ARRIVAL_UTC"),
        "late_out": _minutes_late("DEPARTURE_UTC", "SCHEDULED_DEPARTURE_UTC"),
    })
    paired = late.select(
        F.col("DESTINATION_AIRPORT").alias("AIRPORT"),
        F.lead("ORIGIN_AIRPORT").over(day).alias("next_origin"),
        F.col("late_in"),
        F.lead("late_out").over(day).alias("next_late"),
    ).where("AIRPORT = next_origin")
    return paired.withColumn("carried", F.least("late_in", "next_late")).groupBy("AIRPORT").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_if(F.col("carried") > 0).alias("delayed_connections"),
        F.sum("carried").alias("carried_minutes"),
    ).withColumn("avg_carried_minutes", F.col("carried_minutes") / F.col("connections"))
