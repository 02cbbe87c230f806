"""Delay figures with every subtotal, for a dashboard that drills down from all carriers to one airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.broadcasts import checked_broadcast
from tarmac.schemas import LABEL

LEVELS = ["AIRLINE", "ORIGIN_STATE", "ORIGIN_AIRPORT", "MONTH"]


def delay_cube(modeling: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights, aircraft and delay for each carrier or all, each state, airport or all, and each month or all.

    ``level`` names the columns that a row is grouped by. It tells a subtotal, whose
    other columns are null, from the group of airports whose state is unknown. Flights
    are first summed per aircraft, so the twelve groupings start from far fewer rows.
    """
    per_aircraft = modeling.groupBy("AIRLINE", "ORIGIN_AIRPORT", "MONTH", "TAIL_NUMBER").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("late"), F.sum("ARRIVAL_DELAY").alias("delay")
    )
    states = airports.select(F.col("IATA_CODE").alias("ORIGIN_AIRPORT"), F.col("STATE").alias("ORIGIN_STATE"))
    rows = per_aircraft.join(checked_broadcast(states), "ORIGIN_AIRPORT", "left")
    places = [[], ["ORIGIN_STATE"], ["ORIGIN_STATE", "ORIGIN_AIRPORT"]]
    sets = [carrier + place + month for carrier in ([], ["AIRLINE"]) for place in places for month in ([], ["MONTH"])]
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS])
    cube = rows.groupingSets([[F.col(c) for c in keys] for keys in sets], *LEVELS).agg(
        named.alias("level"),
        F.sum("n").alias("flights"),
        F.count_distinct("TAIL_NUMBER").alias("aircraft"),
        (F.sum("late") / F.sum("n")).alias("delayed_rate"),
        (F.sum("delay") / F.sum("n")).alias("avg_arrival_delay"),
    )
    level = F.when(F.col("level") == "", "total").otherwise(F.col("level"))
    return cube.select(level.alias("level"), *LEVELS, "flights", "aircraft", "delayed_rate", "avg_arrival_delay")
