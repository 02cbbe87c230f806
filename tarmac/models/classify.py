"""Delay classifiers: a majority baseline, a class-balanced logistic regression and a
class-balanced random forest, each a ``PipelineModel`` that carries its preprocessing.

The split is materialised once, preprocessing is fitted on the training rows
only, and the encoded training rows are persisted while the models iterate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.models import forest
from tarmac.models.encoding import FEATURES_COL, FeatureEncoding, fit_encoding
from tarmac.models.forest_scores import with_probability
from tarmac.models.metrics import classification_metrics, roc_auc
from tarmac.models.split import stratified_split
from tarmac.schemas import LABEL, MODEL_FEATURES, RANDOM_SEED, RECORD_KEY, TEST_SHARE
from tarmac.session import checkpoint_root, stored

BASELINE = "baseline_majority"
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
MODEL_NAMES = [BASELINE, LOGISTIC, FOREST]


@dataclass
class TrainingConfig:
    """Model settings; the defaults are the study's."""

    seed: int = RANDOM_SEED
    test_share: float = TEST_SHARE
    min_category_count: int = 20
    logistic_max_iter: int = 500
    forest_trees: int = 120
    forest_max_depth: int = 18
    forest_min_leaf: int = 20
    forest_max_bins: int = 32


@dataclass
class TrainingData:
    """A materialised split with the fitted preprocessing and class weights."""

    split: DataFrame
    class_counts: dict[int, int]
    config: TrainingConfig
    _encoding: FeatureEncoding | None = field(default=None, repr=False)
    _encoded_train: DataFrame | None = field(default=None, repr=False)

    @property
    def encoding(self) -> FeatureEncoding:
        """Preprocessing fitted on the training rows, on first use."""
        if self._encoding is None:
            self._encoding = fit_encoding(self.train, min_count=self.config.min_category_count)
        return self._encoding

    @property
    def train(self) -> DataFrame:
        return self.split.where(~F.col("is_test")).drop("is_test")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("is_test")).drop("is_test")

    @property
    def n_train(self) -> int:
        return sum(self.class_counts.values())

    def class_weights(self) -> dict[int, float]:
        """n_train / (2 * rows of the class): both classes weigh n_train / 2 in total."""
        n = self.n_train
        return {c: n / (2.0 * k) for c, k in self.class_counts.items() if k}

    def weight_column(self):
        expr = F.lit(1.0)
        for c, w in sorted(self.class_weights().items()):
            expr = F.when(F.col(LABEL) == c, F.lit(w)).otherwise(expr)
        return expr

    def majority_class(self) -> int:
        if not self.class_counts:
            return 0
        return min(self.class_counts, key=lambda c: (-self.class_counts[c], c))

    def encoded_train(self) -> DataFrame:
        """Training rows with the feature vector, label and weight, persisted for fitting."""
        if self._encoded_train is None:
            enc = self.encoding.transform(self.train).select(
                FEATURES_COL,
                F.col(LABEL).cast("double").alias("label"),
                self.weight_column().alias("weight"),
            )
            self._encoded_train = enc.persist(StorageLevel.MEMORY_AND_DISK)
        return self._encoded_train

    def release(self) -> None:
        if self._encoded_train is not None:
            self._encoded_train.unpersist()
            self._encoded_train = None


# Training rows per partition; at least MIN_TRAINING_PARTITIONS partitions.
ROWS_PER_PARTITION = 200_000
MIN_TRAINING_PARTITIONS = 8
# Copies of one row that stay together.
COPIES_TOGETHER = 1_000


def _data_layout(df: DataFrame, copies_together: int = COPIES_TOGETHER) -> DataFrame:
    """Partition rows by a hash of their content, in content order within partitions.

    The forest's bootstrap samples partition by partition, so this makes the
    fitted models a function of the rows alone, not of how they were read.
    Rows with more than ``copies_together`` copies travel as one row with a number
    of copies, in portions that are spread over the partitions and unfolded there.
    """
    parts = max(MIN_TRAINING_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("__layout", F.xxhash64(*cols))
    repeated = hashed.groupBy("__layout").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > copies_together).select("__layout").checkpoint()
    rows = hashed.withColumn("__portion", F.lit(0).cast("bigint"))
    if not repeated.isEmpty():
        counted = hashed.join(F.broadcast(repeated), "__layout", "left_semi").groupBy("__layout", *cols).agg(F.count(F.lit(1)).alias("__copies"))
        last = F.floor((F.col("__copies") - 1) / copies_together)
        portions = counted.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("__portion"))
        left = F.least(F.lit(copies_together), F.col("__copies") - F.col("__portion") * copies_together)
        single = rows.join(F.broadcast(repeated), "__layout", "left_anti").withColumn("__left", F.lit(1))
        rows = single.unionByName(portions.withColumn("__left", left.cast("int")).drop("__copies"))
    laid = rows.repartition(parts, "__layout", "__portion").sortWithinPartitions("__layout", "__portion", *cols)
    if "__left" in laid.columns:
        laid = laid.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__left"))))
    return laid.select(*cols)


def prepare_training(modeling: DataFrame, config: TrainingConfig | None = None) -> TrainingData:
    """Split the modeling rows, materialise the split and fit preprocessing on training rows."""
    config = config or TrainingConfig()
    checkpoint_root(modeling.sparkSession)
    cols = ([RECORD_KEY] if RECORD_KEY in modeling.columns else []) + MODEL_FEATURES + [LABEL]
    rows = stored(modeling.select(*cols), "training", "rows")
    return training_data(stratified_split(rows, LABEL, config.seed, config.test_share), config)


def training_data(split: DataFrame, config: TrainingConfig | None = None) -> TrainingData:
    """Lay out and write rows that a column ``is_test`` splits."""
    checkpoint_root(split.sparkSession)
    split = stored(_data_layout(split).withColumn(forest.BLOCK_COL, F.spark_partition_id()), "training", "split")
    train = split.where(~F.col("is_test"))
    counts = {int(r[LABEL]): int(r["n"]) for r in train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    return TrainingData(split=split, class_counts=counts, config=config or TrainingConfig())


def fit_majority(data: TrainingData) -> PipelineModel:
    """Always predict the commonest training class, with a constant class-1 score."""
    majority = data.majority_class()
    constant = SQLTransformer(
        statement=f"SELECT *, CAST({float(majority)} AS DOUBLE) AS probability, "
        f"CAST({float(majority)} AS DOUBLE) AS prediction FROM __THIS__"
    )
    return PipelineModel(stages=list(data.encoding.stages(data.split.sparkSession)) + [constant])


def fit_logistic(data: TrainingData) -> PipelineModel:
    """Weighted logistic regression minimising sum(weight * log-loss) + 0.5 * |beta|^2.

    MLlib averages the weighted loss over the total weight, so the penalty
    strength becomes 1 / total weight, with the features left unstandardised.
    """
    total_weight = float(sum(data.class_weights()[c] * k for c, k in data.class_counts.items() if k))
    lr = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol="label",
        weightCol="weight",
        maxIter=data.config.logistic_max_iter,
        tol=1e-10,
        regParam=1.0 / total_weight if total_weight else 0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial",
    )
    fitted = lr.fit(data.encoded_train())
    return PipelineModel(stages=list(data.encoding.stages(data.split.sparkSession)) + [fitted])


def fit_forest(data: TrainingData) -> PipelineModel:
    """Class-balanced random forest: Gini, square-root feature sampling per split, seeded."""
    c, weights = data.config, data.class_weights()
    rules = forest.Rules(c.seed, c.forest_trees, c.forest_max_depth, c.forest_min_leaf, (weights.get(0, 1.0), weights.get(1, 1.0)))
    fitted = forest.fit(data.train, LABEL, data.encoding, rules, c.forest_max_bins)
    return PipelineModel(stages=list(data.encoding.stages(data.split.sparkSession)) + [fitted])


FITTERS = {BASELINE: fit_majority, LOGISTIC: fit_logistic, FOREST: fit_forest}


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` = probability > 0.5.

    A model without probabilities reports its raw class-1 margin instead.
    """
    keep = keep if keep is not None else [c for c in (RECORD_KEY, LABEL) if c in rows.columns]
    is_forest = isinstance(model.stages[-1], RandomForestClassificationModel)
    out = with_probability(model, rows) if is_forest else model.transform(rows)
    fields = {f.name: f.dataType for f in out.schema.fields}
    if "probability" in fields:
        p = F.col("probability")
        if not isinstance(fields["probability"], (T.DoubleType, T.FloatType)):
            p = vector_to_array(p)[1]
    else:
        p = vector_to_array(F.col("rawPrediction"))[1]
    return out.select(*keep, p.cast("double").alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def compare_scores(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows scored before, and how many differ after. Copies count, and each side is scored once."""
    both = before.withColumn("__n", F.lit(1)).unionByName(after.withColumn("__n", F.lit(-1)))
    left = both.groupBy(*before.columns).agg(F.sum("__n").alias("n"), F.count_if(F.col("__n") == 1).alias("rows"))
    sums = left.agg(F.sum("rows"), F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    scored, missing, extra = (int(v or 0) for v in sums)
    return scored, max(missing, extra)


def evaluate(name: str, model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row of test metrics for a model."""
    scored = score(model, test).select(
        F.col(LABEL).alias("label"), F.col("probability").alias("score"), "prediction"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    m = classification_metrics(scored).first()
    auc = roc_auc(scored).first()["roc_auc"]
    scored.unpersist()
    spark = test.sparkSession
    return spark.createDataFrame(
        [(name, m["accuracy"], m["precision"], m["recall"], m["f1"], auc)],
        "model string, accuracy double, precision double, recall double, f1 double, roc_auc double",
    )


def leaderboard(metrics: list[DataFrame]) -> DataFrame:
    """Metric rows ordered by f1 descending (ties: roc_auc descending, then name)."""
    out = metrics[0]
    for m in metrics[1:]:
        out = out.unionByName(m)
    return out.orderBy(F.col("f1").desc(), F.col("roc_auc").desc_nulls_last(), F.col("model").asc())


def choose_best(rows: list) -> tuple[str, float | None]:
    """Best F1 (ties: higher AUC, then name); a winning baseline is replaced by the forest."""
    if not rows:
        return FOREST, None
    top = sorted(rows, key=lambda r: (-(r["f1"] or 0.0), -(r["roc_auc"] if r["roc_auc"] is not None else -1.0), r["model"]))[0]
    if top["model"] == BASELINE:
        forest = [r for r in rows if r["model"] == FOREST]
        return FOREST, (forest[0]["f1"] if forest else None)
    return top["model"], top["f1"]


def best_model(metrics: DataFrame) -> DataFrame:
    """One row: the model to report and deploy, and its F1 (one metrics row per model)."""
    name, f1 = choose_best(metrics.collect())
    return metrics.sparkSession.createDataFrame([(name, f1)], "model string, f1 double")


def logistic_coefficients(spark: SparkSession, model: PipelineModel, encoding: FeatureEncoding) -> DataFrame:
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(n, i, float(v)) for i, (n, v) in enumerate(zip(encoding.names(), coefs))]
    rows.append(("intercept", -1, float(lr.intercept)))
    return spark.createDataFrame(rows, "name string, position int, coefficient double")


def forest_importance(spark: SparkSession, model: PipelineModel, encoding: FeatureEncoding, top_n: int = 25) -> DataFrame:
    """The ``top_n`` encoded columns by total impurity decrease (normalised over all columns)."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    names = encoding.names()
    ranked = sorted(range(len(values)), key=lambda i: (-values[i], i))[:top_n]
    rows = [(names[i], float(values[i]), r + 1) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")
