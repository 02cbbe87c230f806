"""Statistics of whole texts that tell prose from junk, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 3

#: Shares that classifiers may use, each as a numerator and a denominator among the counts below.
SHARES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "mark_share": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "variety": ("n_distinct_words", "n_words"),
    "line_words": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ["n_words", "n_lines", *SHARES]


def _characters(kept: str) -> Column:
    """How many characters of the text belong to a class."""
    return F.length(F.regexp_replace("text", f"[^{kept}]+", "")).cast("long")


def _covered_words() -> Column:
    """Words that lie in a window of words found twice or more in the text.

    Windows are compared by hash. Sorted by hash, equal windows are neighbours;
    the places of those windows, sorted again, give the words they cover.
    """
    sort = F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    places = F.transform(
        F.array(sort),
        lambda ordered: F.array_sort(
            F.transform(
                F.filter(
                    ordered,
                    lambda x, i: (x["window"] == F.get(ordered, i - 1)["window"])
                    | F.coalesce(x["window"] == F.get(ordered, i + 1)["window"], F.lit(False)),
                ),
                lambda x: x["at"],
            )
        ),
    )[0]
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(
        places,
        start,
        lambda so_far, at: F.struct(
            (so_far["words"] + at + WINDOW_WORDS - F.greatest(at, so_far["end"])).alias("words"),
            (at + WINDOW_WORDS).alias("end"),
        ),
    )
    return F.when(F.size(F.array_distinct("windows")) == F.size("windows"), 0).otherwise(covered["words"])


def text_statistics(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns to keep, the counts and the shares of every text.

    A null text counts as empty, and an undefined share as 0.
    """
    split = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", GAPS), "")
    ).withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))))
    n_words = F.size("words")
    windows = F.when(
        n_words > WINDOW_WORDS,
        F.transform(
            F.sequence(F.lit(0), n_words - WINDOW_WORDS),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        *keep,
        n_words.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", GAPS, "")).cast("long").alias("word_chars"),
        _characters(r"#*$%&|<>").alias("n_symbols"),
        _characters("!?").alias("n_marks"),
        _characters(r"\p{Lu}").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        windows.alias("windows"),
    )
    counts = counted.withColumn("n_repeat_words", _covered_words().cast("long")).drop("windows")
    return counts.select(
        "*", *[F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(n) for n, (a, b) in SHARES.items()]
    )
