"""Edge cases of the summary rules on small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import features, quality, summaries


def _routes(spark, counts):
    rows = []
    for i, n in enumerate(counts):
        rows += [(f"A{i}", "ZZZ", 0, 0, 1.0)] * n
    return spark.createDataFrame(rows, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, CANCELLED long, DIVERTED long, ARRIVAL_DELAY double")


def test_busy_route_cutoff_interpolates(spark):
    flags = {r.ROUTE: (r.cutoff, r.IS_BUSY_ROUTE) for r in features.busy_route_flag(_routes(spark, [1, 2, 3, 10])).collect()}
    assert {c for c, _ in flags.values()} == {4.75}
    assert [flags[f"A{i}-ZZZ"][1] for i in range(4)] == ["nao", "nao", "nao", "sim"]


def test_equal_route_counts_are_all_busy(spark):
    assert {r.IS_BUSY_ROUTE for r in features.busy_route_flag(_routes(spark, [4, 4, 4])).collect()} == {"sim"}


def test_null_route_is_not_busy(spark):
    df = spark.createDataFrame([(None, "X", 0, 0, 1.0), ("A", "X", 0, 0, 1.0)], "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, CANCELLED long, DIVERTED long, ARRIVAL_DELAY double")
    out = features.modeling_features(features.completed_flights(df.withColumns({
        "SCHEDULED_DEPARTURE": F.lit(930), "SCHEDULED_ARRIVAL": F.lit(1100), "DISTANCE": F.lit(500)})))
    assert {(r.ROUTE, r.IS_BUSY_ROUTE) for r in out.collect()} == {(None, "nao"), ("A-X", "sim")}


def test_completed_flights_null_flags_and_missing_columns(spark):
    df = spark.createDataFrame(
        [(None, 0, 5.0), (0, None, 5.0), (0, 0, None), (1, 0, 5.0), (0, 1, 5.0), (0, 0, float("nan"))],
        "CANCELLED long, DIVERTED long, ARRIVAL_DELAY double",
    )
    assert features.completed_flights(df).count() == 2
    assert features.completed_flights(df.drop("CANCELLED", "DIVERTED")).count() == 4


def test_cancellations_keep_null_reason_and_handle_absent_columns(spark):
    df = spark.createDataFrame([(1, "B"), (1, "B"), (1, None), (1, "A"), (0, None)], "CANCELLED long, CANCELLATION_REASON string")
    rows = [tuple(r) for r in summaries.cancellation_summary(df).collect()]
    assert rows == [("B", 2, 1), ("A", 1, 2), (None, 1, 3)]
    assert summaries.cancellation_summary(df.drop("CANCELLATION_REASON")).count() == 0


def test_delay_causes_skip_missing_values(spark):
    df = spark.createDataFrame([(10.0, None), (None, None), (0.0, float("nan"))], "AIRLINE_DELAY double, WEATHER_DELAY double")
    rows = {r.cause: (r.avg_minutes, r.rank) for r in summaries.delay_cause_summary(df).collect()}
    assert rows == {"AIRLINE_DELAY": (5.0, 1), "WEATHER_DELAY": (None, 2)}
    assert summaries.delay_cause_summary(df.select(F.lit(1).alias("x"))).count() == 0


def test_size_floor_is_inclusive(spark):
    df = spark.createDataFrame(
        [("AA", 10.0, 0)] * 3 + [("BB", 20.0, 1)] * 2, "AIRLINE string, ARRIVAL_DELAY double, IS_DELAYED int"
    )
    rows = [tuple(r) for r in summaries.airline_delay_summary(df, min_flights=2).collect()]
    assert rows == [("BB", 2, 20.0, 1.0, 1), ("AA", 3, 10.0, 0.0, 2)]
    assert summaries.airline_delay_summary(df, min_flights=3).count() == 1


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "a"), (None, None), (1.0, "b")], "x double, s string")
    rows = {r.column: (r.missing, r.missing_pct, r.unique_values) for r in quality.column_profile(df).collect()}
    assert rows == {"x": (2, 50.0, 1), "s": (1, 25.0, 2)}
    assert quality.duplicate_count(spark.createDataFrame([(1, None)] * 3 + [(2, None)], "a int, b string")).first()[0] == 2
