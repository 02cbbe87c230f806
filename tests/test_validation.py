"""Model checks against plain Python over small tables."""

import pytest
from pyspark.sql import functions as F
from tarmac.operators.drift import feature_drift
from tarmac.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _features(spark, rows):
    """Flights that differ in distance and carrier only; the values are made up for the test."""
    df = spark.createDataFrame(rows, "MONTH bigint, DISTANCE bigint, AIRLINE string").withColumn("YEAR", F.lit(2024).cast("bigint"))
    rest = {c: F.lit(1) for c in NUMERIC_FEATURES if c not in df.columns} | {c: F.lit("x") for c in CATEGORICAL_FEATURES if c not in df.columns}
    return df.withColumns(rest)


def test_drift_of_numbers_and_categories(spark):
    history = _features(spark, [(1, 100, "A"), (1, 200, "A"), (1, 300, "B"), (1, 400, "B")])
    coming = _features(spark, [(1, 300, "A"), (1, 500, "C"), (1, None, "C"), (1, 300, "C"), (2, 100, None)])
    got = {(r.MONTH, r.feature): (r.missing_rate, r.unseen_rate, r.drift) for r in feature_drift(history, coming).collect()}
    assert len(got) == 24
    assert got[1, "DISTANCE"] == pytest.approx((0.25, 1 / 3, 0.5))
    assert got[1, "AIRLINE"] == pytest.approx((0.0, 0.75, 0.75))
    assert got[1, "DAY"] == (0.0, 0.0, 0.0)
    assert got[2, "AIRLINE"] == (1.0, None, None)
    assert got[2, "DISTANCE"] == pytest.approx((0.0, 0.0, 0.75))
