"""A quality classifier made of few weighted rules.

Shallow trees are fitted to text statistics of labelled documents. Every path from
a root to a node is a rule, a conjunction of thresholds. A logistic regression with
an L1 penalty then weighs all rules and drops most of them. What remains is a sum of
conditional expressions, so scoring needs no model at run time.

The trees and weights are fitted on at most ``SAMPLE_ROWS`` labelled documents,
chosen by a hash of their id. Without labels of both kinds, every document gets the
share of good labels (1 without any).
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.lm_score import held_out
from tarmac.llm.quality_rules import Condition, holds
from tarmac.llm.text_stats import FEATURES, text_statistics
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

SAMPLE_ROWS = 200_000
TREES = 20
DEPTH = 3
PENALTY = 0.0005
FOLDS = 5
#: Scores from here on count as good.
CUTOFF = 0.3

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def tree_rules(description: str, features: list[str]) -> list[list[Condition]]:
    """Every path in the printed form of a tree ensemble, once, as conditions from the root down."""
    rules, path = {}, []
    for line in description.splitlines():
        branch = _BRANCH.match(line)
        if branch is None:
            if line.lstrip().startswith("Tree"):
                path = []
            continue
        indent, feature, side, cut = branch.groups()
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (features[int(feature)], float(cut), side == ">")))
        rule = [condition for _, condition in path]
        rules.setdefault(tuple(sorted(set(rule))), rule)
    return list(rules.values())


def fit_score(labelled: DataFrame, features: list[str] = FEATURES) -> Column:
    """Fit the rules to rows with the features and ``good`` (1.0 or 0.0), and return the score as an expression."""
    rows, good = labelled.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    if not 0 < good < rows:
        return F.lit(good / rows if rows else 1.0)
    sample = labelled.where(F.col("part") < (1 << 20) * min(1.0, SAMPLE_ROWS / rows))
    vectors = VectorAssembler(inputCols=features, outputCol="vector").transform(sample)
    forest = RandomForestClassifier(
        featuresCol="vector", labelCol="good", numTrees=TREES, maxDepth=DEPTH, maxBins=64,
        subsamplingRate=0.5, minInstancesPerNode=5, seed=7,
    ).fit(vectors)
    rules = tree_rules(forest.toDebugString, features)
    if not rules:
        return F.lit(good / rows)
    met = sample.select("good", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="met").transform(met)
    fitted = LogisticRegression(
        featuresCol="met", labelCol="good", regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(met.select("good", "met").checkpoint())
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray()):
        if abs(weight) > 1e-4:
            total = total + F.when(holds(rule), float(weight)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted class of every document, learned from four fifths of the labels.

    Returns doc_id, row_key (a hash of id and text), held_out, score and predicted.
    """
    checkpoint_root(documents.sparkSession)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    statistics = text_statistics(keyed, ("doc_id", "row_key")).checkpoint()
    marks = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"), FOLDS))
    marks = marks.select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("good"))
    labelled = statistics.join(marks, F.col("doc_id") == F.col("of")).select(
        *FEATURES, "good", F.pmod(F.xxhash64("of"), F.lit(1 << 20)).alias("part")
    )
    scored = statistics.select(
        "doc_id", "row_key", held_out(F.col("doc_id"), FOLDS).alias("held_out"), fit_score(labelled.checkpoint()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF).cast("int"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be junk, with all their columns."""
    junk = scored_documents(documents, labels).where("predicted = 0").select(F.col("row_key").alias("junk_key"))
    names = [F.col(f"`{name}`") for name in documents.columns]
    packed = documents.select(F.struct(*names).alias("document"), F.xxhash64("doc_id", "text").alias("row_key"))
    return packed.join(junk, F.col("row_key") == F.col("junk_key"), "left_anti").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return scored_documents(read("documents"), read("labels")).drop("row_key")
