"""How far the flights of a month differ from those that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

MONTH_KEYS = ["YEAR", "MONTH"]
NUMBERS = [name for name in NUMERIC_FEATURES if name != "MONTH"]
VALUE = ["feature", "number", "text"]


def _value_counts(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How often each value of each feature occurs; nulls count as a value."""
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), none.cast("string").alias("text")) for c in NUMBERS]
    values += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), F.col(c).alias("text")) for c in CATEGORICAL_FEATURES]
    each = rows.select(*keys, F.inline(F.array(*values)))
    return each.groupBy(*keys, *VALUE).agg(F.count(F.lit(1)).alias(name))


def feature_drift(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """One row per month of the upcoming flights and feature: missing and unseen shares, and drift.

    Drift is the total variation distance of categories and the largest gap between
    the cumulative shares of numbers. It is null if either side has no values.
    Both sides are reduced to one row per value before they meet.
    """
    coming = _value_counts(upcoming, MONTH_KEYS, "new")
    months = coming.select(*MONTH_KEYS, "feature").distinct()
    past = _value_counts(history, [], "old").where("number is not null or text is not null").join(months, "feature")
    both = coming.withColumn("old", F.lit(0).cast("bigint")).unionByName(past.withColumn("new", F.lit(0).cast("bigint")))
    keys = [*MONTH_KEYS, "feature"]
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    values = both.groupBy(*MONTH_KEYS, *VALUE).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    per_feature = Window.partitionBy(*keys)
    upto = per_feature.orderBy(F.col("number").asc_nulls_first(), "text").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.when(known, F.col("new")).otherwise(0)
    shares = values.select(
        *keys, "old", "new", known.alias("known"),
        F.sum("old").over(per_feature).alias("all_old"),
        F.sum(seen).over(per_feature).alias("all_new"),
        F.sum("old").over(upto).alias("old_upto"),
        F.sum(seen).over(upto).alias("new_upto"),
    )

    def gap(old: str, new: str):
        return F.abs(F.try_divide(F.col(old), F.col("all_old")) - F.try_divide(F.col(new), F.col("all_new")))

    measured = (F.max("all_old") > 0) & (F.max("all_new") > 0)
    distance = F.when(F.col("feature").isin(NUMBERS), F.max(F.when(F.col("known"), gap("old_upto", "new_upto"))))
    unseen = F.sum(F.when(F.col("known") & (F.col("old") == 0), F.col("new")).otherwise(0))
    return shares.groupBy(*keys).agg(
        (F.sum(F.when(~F.col("known"), F.col("new")).otherwise(0)) / F.sum("new")).alias("missing_rate"),
        F.when(measured, F.try_divide(unseen, F.max("all_new"))).alias("unseen_rate"),
        F.when(measured, distance.otherwise(F.sum(F.when(F.col("known"), gap("old", "new"))) / 2)).alias("drift"),
    )
