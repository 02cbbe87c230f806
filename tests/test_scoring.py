from pyspark.sql import functions as F

from tarmac.plans import training
from tarmac.plans.inputs import schedule_rows


def test_every_scheduled_flight_is_scored_consistently(spark, small_dir):
    scores = training.scheduled_flight_scores(spark, small_dir)
    schedule = schedule_rows(spark, small_dir)
    assert scores.count() == schedule.count() == scores.select("SCHEDULE_ID").distinct().count()
    bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("probability").isNull())
    assert bad.count() == 0
    assert scores.where(F.col("prediction") != (F.col("probability") > 0.5).cast("int")).count() == 0
    # A flight published twice (same row under two ids) gets the same score both times.
    others = [c for c in schedule.columns if c != "SCHEDULE_ID"]
    repeated = schedule.join(scores, "SCHEDULE_ID").groupBy(*others).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("probability").alias("scores")
    ).where("n > 1")
    assert repeated.where("scores > 1").count() == 0


def test_schedule_features_keep_every_row(spark, small_dir):
    feats = training.schedule_feature_rows(spark, small_dir)
    assert feats.count() == schedule_rows(spark, small_dir).count()
    unknown = feats.where(F.col("SCHEDULED_DEPARTURE_MINUTES").isNull())
    assert unknown.where(F.col("DEPARTURE_PERIOD") != "desconhecido").count() == 0
    assert {r[0] for r in feats.select("IS_BUSY_ROUTE").distinct().collect()} <= {"sim", "nao"}
