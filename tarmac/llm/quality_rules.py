"""Decision lists of readable quality rules, learned by sequential covering.

A rule is a conjunction of thresholds on text statistics that marks junk. One rule
after another is grown on two thirds of the labelled documents still unmarked, one
condition at a time by information gain, and pruned on the last third to the
conditions that keep it precise there. Learning ends when no rule is precise
enough. The ordered rules become one conditional expression.

Spark counts labels per statistic and threshold; only those counts, whose number
does not depend on the number of documents, come back to choose a condition.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text_stats import FEATURES, text_statistics
from tarmac.session import checkpoint_root
from tarmac.sources.tables import table_path

#: Candidate thresholds per statistic: this many quantiles of the labelled documents.
THRESHOLDS = 40
MAX_RULES = 12
MAX_CONDITIONS = 4
#: Share of junk among the documents a rule marks, on documents it was not grown on.
MIN_PRECISION = 0.95
MIN_MARKED = 5

#: A condition: statistic, threshold, and whether values above it meet the condition.
Condition = tuple[str, float, bool]

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def holds(rule: list[Condition]) -> Column:
    """Whether all conditions of a rule hold."""
    parts = [F.col(name) > cut if above else F.col(name) <= cut for name, cut, above in rule]
    return reduce(lambda a, b: a & b, parts, F.lit(True))


def as_decision_list(rules: list[list[Condition]]) -> Column:
    """True unless a rule marks the document: the rules in order, as one conditional expression."""
    chain = None
    for rule in rules:
        chain = F.when(holds(rule), False) if chain is None else chain.when(holds(rule), False)
    return F.lit(True) if chain is None else chain.otherwise(True)


def _gain(junk: int, good: int, junk_before: int, good_before: int) -> float:
    """Information gained per document of junk that stays covered."""
    if not junk:
        return 0.0
    return junk * (math.log2(junk / (junk + good)) - math.log2(junk_before / (junk_before + good_before)))


def _cuts_below(name: str, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name)))


def _label_counts(rows: DataFrame, cuts: dict[str, list[float]]) -> list:
    """Junk and good documents per statistic and number of thresholds below its value."""
    bins = F.array(*[F.struct(F.lit(name).alias("name"), _cuts_below(name, cuts[name]).alias("bin")) for name in cuts])
    counted = rows.select("junk", F.explode(bins).alias("of")).groupBy("of.name", "of.bin")
    return counted.agg(F.sum("junk").alias("junk"), F.sum(1 - F.col("junk")).alias("good")).collect()


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that gains most, from one pass over the rows."""
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for row in _label_counts(rows, cuts):
        counts.setdefault(row["name"], {})[row["bin"]] = (row["junk"], row["good"])
    best, found = 1e-6, None
    for name in sorted(counts):
        bins = counts[name]
        junk_all, good_all = (sum(pair[k] for pair in bins.values()) for k in (0, 1))
        junk = good = 0
        for place, cut in enumerate(cuts[name]):
            more = bins.get(place, (0, 0))
            junk, good = junk + more[0], good + more[1]
            for above, j, g in ((False, junk, good), (True, junk_all - junk, good_all - good)):
                gain = _gain(j, g, junk_all, good_all)
                if gain > best:
                    best, found = gain, (name, cut, above)
    return found


def _pruned(rows: DataFrame, rule: list[Condition]) -> list[Condition]:
    """The first conditions of a rule that separate best on other documents, or none if they are not precise."""
    sizes = range(1, len(rule) + 1)
    sums = rows.agg(*[
        F.sum(F.when(holds(rule[:n]), value).otherwise(0)).alias(f"{kind}{n}")
        for n in sizes for kind, value in (("junk", F.col("junk")), ("good", 1 - F.col("junk")))
    ]).first()
    scored = []
    for n in sizes:
        junk, good = sums[f"junk{n}"] or 0, sums[f"good{n}"] or 0
        if junk + good >= MIN_MARKED and junk >= MIN_PRECISION * (junk + good):
            scored.append((junk - good / (1 - MIN_PRECISION), -n))
    return rule[: -max(scored)[1]] if scored else []


def learn_rules(labelled: DataFrame, features: list[str] = FEATURES) -> list[list[Condition]]:
    """Learn a decision list from statistics with a column ``junk`` (1 or 0) and a hash column ``part``."""
    quantiles = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    found = labelled.agg(*[F.percentile_approx(name, quantiles, 1000).alias(name) for name in features]).first()
    cuts = {name: sorted(set(map(float, found[name]))) for name in features if found[name]}
    rules: list[list[Condition]] = []
    while cuts and len(rules) < MAX_RULES:
        left = labelled.where(as_decision_list(rules))
        growing = left.where(F.col("part") % 3 != 0)
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(growing.where(holds(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        rule = _pruned(left.where(F.col("part") % 3 == 0), rule) if rule else []
        if not rule:
            break
        rules.append(rule)
    return rules


def labelled_statistics(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of the documents that have a quality label."""
    marks = labels.where(F.col("quality").isNotNull()).select(F.col("doc_id").alias("of"), "quality")
    joined = statistics.join(marks, F.col("doc_id") == F.col("of"))
    return joined.select(*FEATURES, F.when(F.col("quality") == 0, 1).otherwise(0).alias("junk"),
                         F.pmod(F.xxhash64("of"), F.lit(1 << 20)).alias("part"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by the learned list.

    A document fails the limits if it has fewer than 50 words, or if more than half
    of its words lie in repeated passages. Null texts have no words and fail.
    """
    checkpoint_root(spark)
    statistics = text_statistics(spark.read.parquet(table_path(data_dir, "documents"))).checkpoint()
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rules = learn_rules(labelled_statistics(statistics, labels).checkpoint())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & as_decision_list(rules)).alias("kept"),
    )
