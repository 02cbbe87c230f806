"""Delay summaries per carrier, airport, route, calendar key and cause.

Every summary is a grouped aggregate with partial (map-side) aggregation, so a
key that holds a large share of the flights (one hub, one carrier) is combined
inside each task before the shuffle. Rankings of the resulting entity tables
use range-split ordering rather than one global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ordering import average_rank_pct, global_position
from tarmac.schemas import CAUSE_COLUMNS, LABEL, MIN_GROUP_FLIGHTS, RECORD_KEY


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the checkpoint folder and cut its lineage.

    Later steps then read the written rows instead of recomputing the scan and
    aggregate, and a lost executor does not force a recomputation either.
    """
    from tarmac.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _base_measures() -> list:
    n = F.count(F.lit(1))
    return [
        n.alias("flights"),
        F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"),
        (F.sum(F.col(LABEL).cast("bigint")) / n).alias("delayed_rate"),
    ]


def airline_delay_summary(modeling: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Carriers with at least ``min_flights`` rows, ranked by average arrival delay."""
    agg = (
        modeling.where(F.col("AIRLINE").isNotNull())
        .groupBy("AIRLINE")
        .agg(*_base_measures())
        .where(F.col("flights") >= min_flights)
    )
    ranked = global_position(agg, [("avg_arrival_delay", True), ("AIRLINE", False)])
    return ranked.select("AIRLINE", "flights", "avg_arrival_delay", "delayed_rate", "rank").orderBy("rank")


def origin_volume_percentile(modeling: DataFrame) -> DataFrame:
    """Per origin airport: flights and the average-tie ascending percentile rank of that count."""
    counts = (
        modeling.where(F.col("ORIGIN_AIRPORT").isNotNull())
        .groupBy("ORIGIN_AIRPORT")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    counts = materialize(counts)
    return average_rank_pct(counts, "flights", "pct_rank").select("ORIGIN_AIRPORT", "flights", "pct_rank")


def airport_criticality(modeling: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Origin airports with enough flights, scored by pct(volume) x pct(delayed share).

    Percentile ranks are taken among the qualifying airports only, after the floor.
    """
    agg = (
        modeling.where(F.col("ORIGIN_AIRPORT").isNotNull())
        .groupBy("ORIGIN_AIRPORT")
        .agg(*_base_measures(), F.count_distinct("DESTINATION_AIRPORT").alias("destinations"))
        .where(F.col("flights") >= min_flights)
    )
    agg = materialize(agg)
    scored = average_rank_pct(agg, "flights", "__pct_flights")
    scored = average_rank_pct(scored, "delayed_rate", "__pct_delayed")
    scored = scored.withColumn("criticality_score", F.col("__pct_flights") * F.col("__pct_delayed"))
    ranked = global_position(scored, [("criticality_score", True), ("ORIGIN_AIRPORT", False)])
    return ranked.select(
        "ORIGIN_AIRPORT", "flights", "avg_arrival_delay", "delayed_rate", "destinations",
        "criticality_score", "rank",
    ).orderBy("rank")


def route_summary(modeling: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Directional routes with enough flights, ranked by delayed share."""
    agg = (
        modeling.where(F.col("ROUTE").isNotNull())
        .groupBy("ROUTE")
        .agg(*_base_measures(), F.avg("DISTANCE").alias("avg_distance"))
        .where(F.col("flights") >= min_flights)
    )
    ranked = global_position(agg, [("delayed_rate", True), ("ROUTE", False)])
    return ranked.select(
        "ROUTE", "flights", "avg_arrival_delay", "delayed_rate", "avg_distance", "rank"
    ).orderBy("rank")


def route_delay_trend(modeling: DataFrame, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Delayed share per route and month for routes with enough flights over the year,
    with the gap to the route's own yearly share.

    Both the per-route and the per-(route, month) figures are partial
    aggregates; the two small results are joined on the route.
    """
    routed = modeling.where(F.col("ROUTE").isNotNull() & F.col("MONTH").isNotNull())
    n = F.count(F.lit(1))
    delayed = F.sum(F.col(LABEL).cast("bigint"))
    yearly = (
        routed.groupBy("ROUTE")
        .agg(n.alias("route_flights"), (delayed / n).alias("route_delayed_rate"))
        .where(F.col("route_flights") >= min_flights)
    )
    monthly = routed.groupBy("ROUTE", "MONTH").agg(n.alias("flights"), (delayed / n).alias("delayed_rate"))
    return (
        monthly.join(yearly, "ROUTE")
        .select(
            "ROUTE", "MONTH", "flights", "delayed_rate", "route_delayed_rate",
            (F.col("delayed_rate") - F.col("route_delayed_rate")).alias("rate_gap"),
        )
        .orderBy("ROUTE", "MONTH")
    )


def top_ranked(summary: DataFrame, k: int) -> DataFrame:
    """The rows of a ranked summary with rank <= k."""
    return summary.where(F.col("rank") <= k).orderBy("rank")


def top_critical_airports(criticality: DataFrame, k: int = 20, labelled: int = 10) -> DataFrame:
    """The k most critical airports; the first ``labelled`` are marked for labelling."""
    return top_ranked(criticality, k).withColumn("labelled", F.col("rank") <= labelled)


def delay_rate_by(modeling: DataFrame, key: str) -> DataFrame:
    """Flights and delayed share per value of ``key``, in key order, no size floor."""
    n = F.count(F.lit(1))
    return (
        modeling.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(n.alias("flights"), (F.sum(F.col(LABEL).cast("bigint")) / n).alias("delayed_rate"))
        .orderBy(key)
    )


def cancellation_summary(flights: DataFrame) -> DataFrame:
    """Cancelled flights per reason, keeping cancellations without a reason."""
    if "CANCELLED" not in flights.columns or "CANCELLATION_REASON" not in flights.columns:
        spark = flights.sparkSession
        return spark.createDataFrame([], "reason string, flights bigint, rank int")
    agg = (
        flights.where(F.col("CANCELLED") == 1)
        .groupBy(F.col("CANCELLATION_REASON").alias("reason"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    ranked = global_position(agg, [("flights", True), ("reason", False)])
    return ranked.select("reason", "flights", "rank").orderBy("rank")


def delay_cause_summary(flights: DataFrame) -> DataFrame:
    """Mean minutes per delay cause column present, over its known values, largest first.

    One row per cause column, so the ranking window sees at most five rows.
    """
    causes = [c for c in CAUSE_COLUMNS if c in flights.columns]
    if not causes:
        spark = flights.sparkSession
        return spark.createDataFrame([], "cause string, avg_minutes double, rank int")
    means = flights.agg(*[F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(c) for c in causes])
    long = means.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("cause"), F.col(c).alias("avg_minutes")) for c in causes])).alias("r")
    ).select("r.cause", "r.avg_minutes")
    w = Window.orderBy(F.col("avg_minutes").desc_nulls_last(), F.col("cause").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def carrier_delay_causes(flights: DataFrame) -> DataFrame:
    """Per carrier and delay cause: mean minutes over the cause's known values and the
    cause's share of the carrier's attributed minutes.

    Cause minutes are filled only for flights that arrived 15 or more minutes
    late, so the means describe late flights. One grouped aggregate over the
    flights (combined map-side per carrier), then unpivoted to one row per
    (carrier, cause).
    """
    causes = [c for c in CAUSE_COLUMNS if c in flights.columns]
    if not causes:
        return flights.sparkSession.createDataFrame([], "AIRLINE string, cause string, flights bigint, avg_minutes double, minutes_share double")
    known = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in causes}
    per = flights.where(F.col("AIRLINE").isNotNull()).groupBy("AIRLINE").agg(
        *[F.count(known[c]).alias(f"n_{c}") for c in causes],
        *[F.avg(known[c]).alias(f"m_{c}") for c in causes],
        *[F.sum(known[c]).alias(f"s_{c}") for c in causes],
    )
    total = sum((F.coalesce(F.col(f"s_{c}"), F.lit(0.0)) for c in causes), F.lit(0.0))
    rows = per.select(
        "AIRLINE",
        total.alias("__total"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("cause"), F.col(f"n_{c}").alias("flights"), F.col(f"m_{c}").alias("avg_minutes"), F.col(f"s_{c}").alias("__sum"))
                for c in causes
            ])
        ).alias("r"),
    )
    return rows.select(
        "AIRLINE",
        "r.cause",
        "r.flights",
        "r.avg_minutes",
        F.when(F.col("__total") > 0, F.coalesce(F.col("r.__sum"), F.lit(0.0)) / F.col("__total")).alias("minutes_share"),
    ).orderBy("AIRLINE", "cause")


def label_prevalence(modeling: DataFrame) -> DataFrame:
    """Rows of the modeling table and their delayed share."""
    return modeling.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(LABEL).cast("double")).alias("delayed_rate")
    )


def table_preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows in export order (smallest RECORD_ID), as a distributed top-n."""
    from tarmac.sources.tables import export_order

    return df.orderBy(*export_order(df)).limit(n)
