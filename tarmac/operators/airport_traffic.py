"""What is going on at an airport at a moment: delay last seen there, recent departures, and the aircraft parked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import clock_minutes, flight_date
from tarmac.operators.legs import logged_once, minutes_between, with_neighbour
from tarmac.schemas import RECORD_KEY
from tarmac.session import checkpoint_root

MINUTE = 60_000_000
CONGESTION_MINUTES = 180


def delay_at_departure(legs: DataFrame) -> DataFrame:
    """For each leg that left, the latest earlier departure from its airport, its delay and how long ago it was.

    Of departures at the same moment the most delayed counts, then the smallest LEG_ID.
    Legs that leave together see the same, so the search runs over the moments of an
    airport, of which there are few, and every leg looks its moment up.
    """
    checkpoint_root(legs.sparkSession)
    left = legs.where("DEPARTURE_UTC IS NOT NULL").select("LEG_ID", "ORIGIN_AIRPORT", "DEPARTURE_UTC", "SCHEDULED_DEPARTURE_UTC")
    delay = minutes_between("SCHEDULED_DEPARTURE_UTC", "DEPARTURE_UTC")
    moments = left.groupBy("ORIGIN_AIRPORT", "DEPARTURE_UTC").agg(
        F.max(F.struct(delay.alias("delay"), (-F.col("LEG_ID")).alias("order"))).alias("most")
    ).checkpoint()
    seen = F.struct("DEPARTURE_UTC", "most")
    last = with_neighbour(moments, "ORIGIN_AIRPORT", ["DEPARTURE_UTC"], seen, "last", F.to_date("DEPARTURE_UTC")).select(
        "ORIGIN_AIRPORT",
        "DEPARTURE_UTC",
        (-F.col("last.most.order")).alias("last_leg_id"),
        F.col("last.most.delay").alias("last_delay_minutes"),
        minutes_between("last.DEPARTURE_UTC", "DEPARTURE_UTC").alias("minutes_ago"),
    )
    found = left.join(last, ["ORIGIN_AIRPORT", "DEPARTURE_UTC"], "left")
    return found.select("LEG_ID", "last_leg_id", "last_delay_minutes", "minutes_ago")


def stays(legs: DataFrame) -> DataFrame:
    """When each aircraft stood where: from a leg's arrival to the departure of its next leg from the same airport.

    Legs without an aircraft or an actual time are left out. A next leg from another
    airport, or one that left before the arrival, ends no stay.
    """
    checkpoint_root(legs.sparkSession)
    flown = logged_once(legs.dropna(subset=["TAIL_NUMBER", "DEPARTURE_UTC", "ARRIVAL_UTC"])).select(
        "TAIL_NUMBER", "LEG_ID", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DEPARTURE_UTC", "ARRIVAL_UTC"
    ).checkpoint()
    leaving = F.struct("ORIGIN_AIRPORT", "DEPARTURE_UTC")
    followed = with_neighbour(flown, "TAIL_NUMBER", ["DEPARTURE_UTC", "LEG_ID"], leaving, "next", F.trunc("DEPARTURE_UTC", "MONTH"), later=True)
    return followed.where("next.ORIGIN_AIRPORT = DESTINATION_AIRPORT AND next.DEPARTURE_UTC > ARRIVAL_UTC").select(
        F.col("DESTINATION_AIRPORT").alias("AIRPORT"),
        F.col("ARRIVAL_UTC").alias("since"),
        F.col("next.DEPARTURE_UTC").alias("until"),
    )


def peak_parking(stays: DataFrame) -> DataFrame:
    """Per airport: its stays, the most at one moment, and the earliest such moment.

    A stay includes its first moment and not its last. Arrivals and departures are summed
    per moment before they are ordered. Each day of an airport finds its own peak; the
    aircraft parked when the day begins are added afterwards.
    """
    change = F.inline(F.array(
        F.struct(F.col("since").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("stay")),
        F.struct(F.col("until").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("stay")),
    ))
    moments = stays.select("AIRPORT", change).groupBy("AIRPORT", "moment").agg(
        F.sum("change").alias("change"), F.sum("stay").alias("stays")
    ).withColumn("day", F.to_date("moment"))
    upto = Window.partitionBy("AIRPORT", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    days = moments.withColumn("parked", F.sum("change").over(upto)).groupBy("AIRPORT", "day").agg(
        F.sum("stays").alias("stays"),
        F.sum("change").alias("change"),
        F.max("parked").alias("peak"),
        F.min_by("moment", F.struct(-F.col("parked"), "moment")).alias("peak_start"),
    )
    before = Window.partitionBy("AIRPORT").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = days.withColumn("peak", F.col("peak") + F.coalesce(F.sum("change").over(before), F.lit(0)))
    return peaks.groupBy("AIRPORT").agg(
        F.sum("stays").alias("stays"),
        F.max("peak").alias("peak_aircraft"),
        F.min_by("peak_start", F.struct(-F.col("peak"), "peak_start")).alias("peak_start"),
    )


def congestion(modeling: DataFrame, flights: DataFrame, minutes: int = CONGESTION_MINUTES) -> DataFrame:
    """For each modeling row, the flights that left its origin in the minutes before its planned departure.

    Gives their number and mean departure delay. A flight leaves its delay after the
    planned time, or as planned if it is early. Departures are summed per airport and
    moment. The time of an airport is cut into spans as long as the frame, and each span
    also gets the departures of the one before, so that every frame lies in one span.
    """
    checkpoint_root(modeling.sparkSession)
    width = minutes * MINUTE
    day = F.datediff(flight_date(), F.lit("1970-01-01").cast("date")).cast("long")
    planned = ((day * 1440 + clock_minutes("SCHEDULED_DEPARTURE")) * MINUTE).cast("long")
    delay = F.nanvl("DEPARTURE_DELAY", F.lit(None).cast("double"))
    left = (planned + F.round(F.greatest(delay, F.lit(0.0)) * MINUTE)).cast("long")
    # Stated for the columns read: a condition on the moment would compute it twice.
    timed = flights.where(F.col("ORIGIN_AIRPORT").isNotNull() & delay.isNotNull())
    departures = timed.select("ORIGIN_AIRPORT", left.alias("moment"), delay.alias("delay")).groupBy(
        "ORIGIN_AIRPORT", "moment"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("delay").alias("delay")).where("moment IS NOT NULL")
    span = F.floor(F.col("moment") / width)
    spread = departures.select("*", F.explode(F.array(span, span + 1)).alias("span"))
    rows = modeling.select(RECORD_KEY, "ORIGIN_AIRPORT", planned.alias("moment"))
    asked = rows.select("ORIGIN_AIRPORT", "moment").distinct().dropna().select(
        "*", F.lit(None).cast("long").alias("n"), F.lit(None).cast("double").alias("delay"), span.alias("span")
    )
    frame = Window.partitionBy("ORIGIN_AIRPORT", "span").orderBy("moment").rangeBetween(-width, -1)
    found = spread.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True).select(
        "ORIGIN_AIRPORT", "moment", "asked", F.sum("n").over(frame).alias("departures"), F.sum("delay").over(frame).alias("delays")
    ).where("asked")
    return rows.join(found, ["ORIGIN_AIRPORT", "moment"], "left").select(
        RECORD_KEY,
        F.coalesce("departures", F.lit(0)).alias("departures"),
        (F.col("delays") / F.col("departures")).alias("avg_departure_delay"),
    )
