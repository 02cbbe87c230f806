"""Derived pre-departure features and the modeling table.

The busy-route flag needs one global statistic (a quantile of the per-route
flight counts). It is fitted like an estimator: route counts are a partial
aggregate (map-side combined, so a hub route holding a third of the rows costs
no more than any other), the quantile is one number returned to the driver, and
the per-route flags are joined back with a size-checked broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    BUSY_NO,
    BUSY_YES,
    clock_minutes,
    delay_label,
    departure_period,
    distance_category,
    route_key,
)
from tarmac.operators.broadcasts import checked_broadcast
from tarmac.schemas import (
    DELAY_THRESHOLD,
    DERIVED_COLUMNS,
    LABEL,
    LEAKAGE_COLUMNS,
    MODEL_FEATURES,
    RECORD_KEY,
)
from tarmac.session import checkpoint_root

BUSY_QUANTILE = 0.75


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted (null counts as 0) with a known arrival delay.

    A flag test is skipped when its column is absent.
    """
    cond = F.lit(True)
    for flag in ("CANCELLED", "DIVERTED"):
        if flag in flights.columns:
            # Written so that the parquet scan can apply it.
            cond = cond & ((F.col(flag) == 0) | F.col(flag).isNull())
    if "ARRIVAL_DELAY" in flights.columns:
        cond = cond & F.col("ARRIVAL_DELAY").isNotNull() & ~F.isnan(F.col("ARRIVAL_DELAY"))
    return flights.where(cond)


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("ROUTE", route_key("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))


def route_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null ROUTE (computed from the airport codes when absent)."""
    if "ROUTE" not in df.columns:
        df = with_route(df)
    return (
        df.select("ROUTE")
        .where(F.col("ROUTE").isNotNull())
        .groupBy("ROUTE")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


@dataclass
class BusyRoutes:
    """A fitted busy-route rule: routes whose count reaches ``cutoff`` are busy."""

    counts: DataFrame
    cutoff: float

    def flags(self) -> DataFrame:
        """One row per route: ROUTE, flights, cutoff, IS_BUSY_ROUTE."""
        return self.counts.select(
            "ROUTE",
            "flights",
            F.lit(self.cutoff).cast("double").alias("cutoff"),
            F.when(F.col("flights") >= F.lit(self.cutoff), BUSY_YES).otherwise(BUSY_NO).alias("IS_BUSY_ROUTE"),
        )

    def busy_routes(self) -> DataFrame:
        """The busy routes only, ready to be joined as a membership flag."""
        busy = self.counts.where(F.col("flights") >= F.lit(self.cutoff)).select(
            F.col("ROUTE").alias("__busy_route")
        )
        return checked_broadcast(busy)

    def apply(self, df: DataFrame, route_col: str = "ROUTE") -> DataFrame:
        """Add IS_BUSY_ROUTE: 'sim' for busy routes, 'nao' otherwise (also for null routes)."""
        busy = self.busy_routes()
        joined = df.join(busy, F.col(route_col) == F.col("__busy_route"), "left")
        return joined.withColumn(
            "IS_BUSY_ROUTE", F.when(F.col("__busy_route").isNotNull(), BUSY_YES).otherwise(BUSY_NO)
        ).drop("__busy_route")


def fit_busy_routes(completed: DataFrame, quantile: float = BUSY_QUANTILE) -> BusyRoutes:
    """Fit the cutoff: the linear-interpolated ``quantile`` of the per-route counts (0 if none)."""
    checkpoint_root(completed.sparkSession)
    counts = route_counts(completed).checkpoint()
    cutoff = counts.agg(F.percentile(F.col("flights"), F.lit(quantile))).first()[0]
    return BusyRoutes(counts=counts, cutoff=float(cutoff or 0.0))


def busy_route_flag(completed: DataFrame, quantile: float = BUSY_QUANTILE) -> DataFrame:
    """Per route: ROUTE, flights, cutoff, IS_BUSY_ROUTE."""
    return fit_busy_routes(completed, quantile).flags()


def add_row_features(df: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """The per-row features: route, clock minutes, part of day, distance band and label."""
    out = df.withColumns(
        {
            "ROUTE": route_key("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"),
            "SCHEDULED_DEPARTURE_MINUTES": clock_minutes("SCHEDULED_DEPARTURE"),
            "SCHEDULED_ARRIVAL_MINUTES": clock_minutes("SCHEDULED_ARRIVAL"),
        }
    )
    out = out.withColumn("DEPARTURE_PERIOD", departure_period("SCHEDULED_DEPARTURE_MINUTES"))
    out = out.withColumn("DISTANCE_CATEGORY", distance_category("DISTANCE"))
    if "ARRIVAL_DELAY" in df.columns:
        out = out.withColumn(LABEL, delay_label("ARRIVAL_DELAY", threshold))
    return out


def modeling_features(
    completed: DataFrame,
    threshold: float = DELAY_THRESHOLD,
    quantile: float = BUSY_QUANTILE,
    busy: BusyRoutes | None = None,
) -> DataFrame:
    """Completed flights plus ROUTE, clock minutes, part of day, distance band, label and busy flag.

    The busy-route rule is fitted over these same rows unless one is given.
    """
    busy = busy or fit_busy_routes(completed, quantile)
    return busy.apply(add_row_features(completed, threshold))


def complete(df: DataFrame, columns: list[str]) -> Column:
    """Whether none of the columns is null or NaN; derived columns are never NaN.

    One condition a column, unlike ``dropna``: Spark leaves out those that always hold,
    and the generated code stays small enough for the JVM to compile.
    """
    kinds, found = dict(df.dtypes), F.lit(True)
    for name in columns:
        found = found & F.col(name).isNotNull()
        if kinds[name] in ("double", "float") and name not in DERIVED_COLUMNS:
            found = found & ~F.isnan(name)
    return found


def drop_incomplete(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any model feature present or in the label."""
    wanted = [c for c in (features or MODEL_FEATURES) if c in df.columns]
    if LABEL in df.columns:
        wanted.append(LABEL)
    return df.where(complete(df, wanted))


def modeling_table(
    enriched: DataFrame,
    threshold: float = DELAY_THRESHOLD,
    quantile: float = BUSY_QUANTILE,
    flights: DataFrame | None = None,
) -> DataFrame:
    """Completed flights with the seven derived columns and complete features.

    Busy routes are counted over the completed rows before incomplete rows are
    dropped; that order is part of the definition. Enrichment keeps every
    flight, so when the unenriched ``flights`` are given the route counts are
    taken from them and skip the reference joins.
    """
    completed = completed_flights(enriched)
    busy = fit_busy_routes(completed_flights(flights if flights is not None else enriched), quantile)
    return drop_incomplete(modeling_features(completed, threshold, quantile, busy=busy))


def row_passes_modeling(df: DataFrame, threshold: float = DELAY_THRESHOLD) -> DataFrame:
    """Rows the modeling table keeps, decided row by row, with the per-row features added.

    The busy flag is never null, so whether a row survives does not depend on
    other rows; only the flag's value does.
    """
    features = add_row_features(completed_flights(df), threshold)
    wanted = [c for c in MODEL_FEATURES if c != "IS_BUSY_ROUTE" and c in features.columns] + [LABEL]
    return features.where(complete(features, wanted))


class LeakageError(ValueError):
    """A column known only after departure was asked for as a model feature."""


def leakage_safe_features(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """RECORD_ID, the pre-departure features and the label; post-departure columns are refused."""
    features = list(features or MODEL_FEATURES)
    leaked = [c for c in features if c in LEAKAGE_COLUMNS]
    if leaked:
        raise LeakageError(f"columns known only after departure cannot be features: {leaked}")
    keep = ([RECORD_KEY] if RECORD_KEY in df.columns else []) + features + [LABEL]
    return df.select(*keep)


def schedule_features(schedule: DataFrame, busy: BusyRoutes) -> DataFrame:
    """Pre-departure features of scheduled flights, busy routes judged by the flight history."""
    out = add_row_features(schedule)
    return busy.apply(out)
