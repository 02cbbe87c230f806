"""Training jobs: split, preprocessing, the three classifiers, their metrics and scores.

A training run over one data folder is fitted once per session and reused by
the jobs that report on it (metrics, coefficients, importances, scores).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.models import classify, encoding
from tarmac.models.classify import BASELINE, FOREST, LOGISTIC, TrainingConfig, TrainingData
from tarmac.models.metrics import classification_metrics, confusion_matrix, roc_auc, roc_curve
from tarmac.operators.features import completed_flights, fit_busy_routes, schedule_features
from tarmac.plans.inputs import labelled_rows, modeling_rows, new_output_dir, output_dir, schedule_rows
from tarmac.plans.reports import flights_table, written_report
from tarmac.schemas import LABEL, RECORD_KEY
from tarmac.session import files_stamp
from tarmac.sources.tables import find_table


@dataclass
class TrainingRun:
    data: TrainingData
    models: dict[str, PipelineModel] = field(default_factory=dict)
    metrics: DataFrame | None = None

    def model(self, name: str) -> PipelineModel:
        if name not in self.models:
            self.models[name] = classify.FITTERS[name](self.data)
        return self.models[name]


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(spark: SparkSession, data_dir: str, config: TrainingConfig | None = None, row_limit: int = 0) -> TrainingRun:
    """The training run for a data folder, prepared once per session and settings."""
    config = config or TrainingConfig()
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), files_stamp(spark, find_table(spark, data_dir, "flights")), row_limit, tuple(sorted(vars(config).items())))
    if key not in _RUNS:
        _RUNS[key] = TrainingRun(classify.prepare_training(modeling_rows(spark, data_dir, row_limit, with_reference=False), config))
    return _RUNS[key]


def split_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_run(spark, data_dir).data.split.select(RECORD_KEY, LABEL, "is_test")


def training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.medians_table(spark, training_run(spark, data_dir).data.encoding)


def training_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.scaling_table(spark, training_run(spark, data_dir).data.encoding)


def training_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.modes_table(spark, training_run(spark, data_dir).data.encoding)


def training_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.vocabulary_table(spark, training_run(spark, data_dir).data.encoding)


def encoded_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoding.names_table(spark, training_run(spark, data_dir).data.encoding)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    data = training_run(spark, data_dir).data
    w = data.class_weights()
    rows = [(c, n, w[c]) for c, n in sorted(data.class_counts.items())]
    return spark.createDataFrame(rows, "IS_DELAYED int, rows bigint, weight double")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    m = classify.evaluate(BASELINE, run.model(BASELINE), run.data.test)
    labels = run.data.test.select(LABEL).distinct().count()
    return m.select(
        F.lit(run.data.majority_class()).cast("int").alias("majority_class"),
        "accuracy", "precision", "recall", "f1",
        (F.lit(0.5) if labels > 1 else F.lit(None).cast("double")).alias("roc_auc"),
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    return classify.logistic_coefficients(spark, run.model(LOGISTIC), run.data.encoding)


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    return classify.score(run.model(LOGISTIC), run.data.test)


def forest_test_scores(spark: SparkSession, data_dir: str, save_model: bool = False) -> DataFrame:
    """The forest's scores of the test rows; ``save_model`` also saves the fitted forest."""
    run = training_run(spark, data_dir)
    if save_model:
        run.model(FOREST).write().overwrite().save(output_dir(spark, data_dir, "models", FOREST))
    return classify.score(run.model(FOREST), run.data.test)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    out = classify.forest_importance(spark, run.model(FOREST), run.data.encoding)
    return written_report(spark, data_dir, "random_forest_feature_importance", out)


def model_metrics(spark: SparkSession, data_dir: str, save_models: bool = False) -> DataFrame:
    """Test metrics of the three classifiers, best F1 first; written as the metrics report."""
    run = training_run(spark, data_dir)
    if run.metrics is None:
        rows = [classify.evaluate(name, run.model(name), run.data.test) for name in classify.MODEL_NAMES]
        run.metrics = spark.createDataFrame(classify.leaderboard(rows).collect(), rows[0].schema)
    if save_models:
        save_all(spark, data_dir, run)
    return written_report(spark, data_dir, "supervised_metrics", run.metrics)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify.best_model(model_metrics(spark, data_dir))


def save_all(spark: SparkSession, data_dir: str, run: TrainingRun) -> dict[str, str]:
    """Save each fitted model with its preprocessing under its name, replacing older saves."""
    paths = {}
    for name in classify.MODEL_NAMES:
        path = output_dir(spark, data_dir, "models", name)
        run.model(name).write().overwrite().save(path)
        paths[name] = path
    return paths


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload and re-score each model; count test rows whose scores differ."""
    run = training_run(spark, data_dir)
    paths = save_all(spark, data_dir, run)
    test = run.data.test
    rows = []
    for name in classify.MODEL_NAMES:
        before = classify.score(run.model(name), test)
        after = classify.score(PipelineModel.load(paths[name]), test)
        rows.append((name, *classify.compare_scores(before, after)))
    return spark.createDataFrame(rows, "model string, rows_scored bigint, mismatches bigint")


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three classifiers, save them and report their test metrics."""
    return model_metrics(spark, data_dir, save_models=True)


def flight_schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upcoming flights with their features; past flights tell which routes are busy."""
    busy = fit_busy_routes(completed_flights(flights_table(spark, data_dir)))
    return schedule_features(schedule_rows(spark, data_dir), busy)


def schedule_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_schedule_features(spark, data_dir).select(
        "SCHEDULE_ID", "ROUTE", "SCHEDULED_DEPARTURE_MINUTES", "SCHEDULED_ARRIVAL_MINUTES",
        "DEPARTURE_PERIOD", "DISTANCE_CATEGORY", "IS_BUSY_ROUTE",
    )


def scheduled_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every upcoming scheduled flight with the chosen model; written as a table."""
    run = training_run(spark, data_dir)
    name, _ = classify.choose_best(model_metrics(spark, data_dir).collect())
    scored = classify.score(run.model(name), flight_schedule_features(spark, data_dir), keep=["SCHEDULE_ID"])
    target = new_output_dir(spark, data_dir, "tables", "scheduled_flight_scores")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fixed score for metric checks: scheduled departure minutes / 1440, cut at 0.5."""
    m = labelled_rows(spark, data_dir)
    s = F.col("SCHEDULED_DEPARTURE_MINUTES") / 1440.0
    return m.select(F.col(LABEL).alias("label"), s.alias("score"), (s >= 0.5).cast("int").alias("prediction"))


def stand_in_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_metrics(stand_in_scores(spark, data_dir))


def stand_in_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_auc(stand_in_scores(spark, data_dir))


def stand_in_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(stand_in_scores(spark, data_dir))


def stand_in_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc_curve(stand_in_scores(spark, data_dir))


def schedule_risk_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the upcoming flights predicted to arrive late, per origin airport and month."""
    scores = scheduled_flight_scores(spark, data_dir).select("SCHEDULE_ID", "prediction")
    flights = schedule_rows(spark, data_dir).select("SCHEDULE_ID", "ORIGIN_AIRPORT", "YEAR", "MONTH")
    return flights.join(scores, "SCHEDULE_ID").groupBy("ORIGIN_AIRPORT", "YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("scheduled_flights"),
        F.count_if(F.col("prediction") == 1).alias("predicted_late"),
    ).withColumn("late_share", F.col("predicted_late") / F.col("scheduled_flights"))
