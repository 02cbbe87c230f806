"""Feature preprocessing fitted on training rows and stored as reloadable pipeline stages.

Numbers: missing values take the training median, then (x - mean) / std with
the population standard deviation (0 when the spread is 0). Categories:
missing values take the training mode; categories seen at least ``min_count``
times get their own one-hot slot in code-point order, rarer ones share a last
slot, and values never seen in training set no slot at all.

The fitted figures are small (a few numbers per feature and one vocabulary per
categorical feature) and come back to the driver; the transformation itself is
a SQL statement, a one-hot encoder and a vector assembler, so a saved
``PipelineModel`` carries the whole preprocessing.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.features import LeakageError
from tarmac.schemas import CATEGORICAL_FEATURES, LEAKAGE_COLUMNS, NUMERIC_FEATURES

MIN_CATEGORY_COUNT = 20
INFREQUENT = "infrequent"
FEATURES_COL = "features"
# Categories in one map of the lookup of slots, on average.
_KEYS_TOGETHER = 8


def _double_literal(x: float | None) -> str:
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _string_literal(s: str) -> str:
    # Hex-encoded UTF-8 keeps any code (quotes, spaces, non-ASCII) exact.
    return f"decode(unhex('{s.encode('utf-8').hex()}'), 'UTF-8')"


def _lookup_sql(slots: dict[str, int], value: str) -> str:
    """The slot of a value. Spark compares a value with each key of a map, so the keys are dealt out to small maps by checksum."""
    parts: list[list[str]] = [[] for _ in range(math.ceil(len(slots) / _KEYS_TOGETHER))]
    for k, i in sorted(slots.items()):
        parts[zlib.crc32(k.encode("utf-8")) % len(parts)].append(f"{_string_literal(k)}, CAST({i} AS DOUBLE)")
    maps = [f"map({', '.join(part)})" if part else "CAST(map() AS MAP<STRING, DOUBLE>)" for part in parts]
    part = maps[0] if len(maps) == 1 else f"element_at(array({', '.join(maps)}), CAST(crc32(CAST({value} AS BINARY)) % {len(maps)} AS INT) + 1)"
    return f"try_element_at({part}, {value})"


@dataclass
class Vocabulary:
    feature: str
    counts: dict[str, int]
    min_count: int = MIN_CATEGORY_COUNT

    @property
    def kept(self) -> list[str]:
        return sorted(c for c, n in self.counts.items() if n >= self.min_count)

    @property
    def has_infrequent(self) -> bool:
        return any(n < self.min_count for n in self.counts.values())

    @property
    def size(self) -> int:
        return len(self.kept) + (1 if self.has_infrequent else 0)

    def slots(self) -> dict[str, int]:
        kept = self.kept
        index = {c: i for i, c in enumerate(kept)}
        m = len(kept)
        return {c: index.get(c, m) for c in self.counts}

    @property
    def mode(self) -> str | None:
        if not self.counts:
            return None
        return min(self.counts, key=lambda c: (-self.counts[c], c.encode("utf-8")))


@dataclass
class FeatureEncoding:
    """Fitted preprocessing figures and the names of the encoded columns."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    vocabularies: dict[str, Vocabulary]
    min_count: int = MIN_CATEGORY_COUNT
    _stages: list = field(default_factory=list, repr=False)

    def names(self) -> list[str]:
        out = [f"num__{c}" for c in self.numeric]
        for c in self.categorical:
            v = self.vocabularies[c]
            out += [f"cat__{c}_{k}" for k in v.kept]
            if v.has_infrequent:
                out.append(f"cat__{c}_{INFREQUENT}")
        return out

    def numeric_sql(self) -> str:
        parts = []
        for c in self.numeric:
            filled = f"coalesce(CAST(`{c}` AS DOUBLE), {_double_literal(self.medians[c])})"
            std = self.stds[c]
            if not std:
                expr = f"CASE WHEN {filled} IS NULL THEN CAST(NULL AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END"
            else:
                expr = f"({filled} - {_double_literal(self.means[c])}) / {_double_literal(std)}"
            parts.append(f"{expr} AS `num__{c}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def categorical_sql(self) -> str:
        parts = []
        for c in self.categorical:
            v = self.vocabularies[c]
            mode = v.mode
            value = f"CAST(`{c}` AS STRING)"
            if mode is not None:
                value = f"coalesce({value}, {_string_literal(mode)})"
            slots = v.slots()
            if slots:
                lookup = _lookup_sql(slots, value)
            else:
                lookup = "CAST(NULL AS DOUBLE)"
            # Values never seen in training get an index past the end: all zeros after encoding.
            parts.append(f"coalesce({lookup}, CAST({v.size} AS DOUBLE)) AS `idx__{c}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def stages(self, spark: SparkSession) -> list:
        """Transformers that turn raw feature columns into the ``features`` vector."""
        if self._stages:
            return self._stages
        idx_cols = [f"idx__{c}" for c in self.categorical]
        vec_cols = [f"vec__{c}" for c in self.categorical]
        stages: list = [SQLTransformer(statement=self.numeric_sql()), SQLTransformer(statement=self.categorical_sql())]
        if self.categorical:
            # The encoder learns each slot count from column metadata, not from data.
            schema = T.StructType([T.StructField(c, T.DoubleType()) for c in idx_cols])
            blank = spark.createDataFrame([tuple(0.0 for _ in idx_cols)], schema)
            blank = blank.select(
                *[
                    F.col(col).alias(col, metadata={"ml_attr": {"type": "nominal", "num_vals": max(1, self.vocabularies[c].size)}})
                    for col, c in zip(idx_cols, self.categorical)
                ]
            )
            encoder = OneHotEncoder(inputCols=idx_cols, outputCols=vec_cols, handleInvalid="keep", dropLast=True)
            stages.append(encoder.fit(blank))
        stages.append(
            VectorAssembler(inputCols=[f"num__{c}" for c in self.numeric] + vec_cols, outputCol=FEATURES_COL, handleInvalid="keep")
        )
        self._stages = stages
        return stages

    def model(self, spark: SparkSession) -> PipelineModel:
        return PipelineModel(stages=list(self.stages(spark)))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model(df.sparkSession).transform(df)


def fit_encoding(
    train: DataFrame,
    numeric: list[str] | None = None,
    categorical: list[str] | None = None,
    min_count: int = MIN_CATEGORY_COUNT,
) -> FeatureEncoding:
    """Fit medians, means, population stds, modes and vocabularies on ``train``."""
    numeric = list(numeric or NUMERIC_FEATURES)
    categorical = list(categorical or CATEGORICAL_FEATURES)
    leaked = [c for c in numeric + categorical if c in LEAKAGE_COLUMNS]
    if leaked:
        raise LeakageError(f"columns known only after departure cannot be features: {leaked}")
    medians: dict = {}
    means: dict = {}
    stds: dict = {}
    if numeric:
        row = train.agg(*[F.percentile(F.col(c).cast("double"), F.lit(0.5)).alias(c) for c in numeric]).first()
        medians = {c: (float(row[c]) if row[c] is not None else None) for c in numeric}
        filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double")) for c in numeric}
        aggs = []
        for c in numeric:
            aggs += [F.avg(filled[c]).alias(f"m_{c}"), F.stddev_pop(filled[c]).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        means = {c: row[f"m_{c}"] for c in numeric}
        stds = {c: row[f"s_{c}"] for c in numeric}
    vocabularies = {c: Vocabulary(c, {}, min_count) for c in categorical}
    if categorical:
        pairs = train.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in categorical])).alias("p")
        ).select("p.f", "p.v")
        # One row per (feature, category): bounded by the vocabulary sizes.
        for r in pairs.where(F.col("v").isNotNull()).groupBy("f", "v").agg(F.count(F.lit(1)).alias("n")).collect():
            vocabularies[r["f"]].counts[r["v"]] = int(r["n"])
    return FeatureEncoding(numeric, categorical, medians, means, stds, vocabularies, min_count)


def medians_table(spark: SparkSession, enc: FeatureEncoding) -> DataFrame:
    rows = [(c, i, enc.medians.get(c)) for i, c in enumerate(enc.numeric)]
    return spark.createDataFrame(rows, "feature string, position int, median double")


def scaling_table(spark: SparkSession, enc: FeatureEncoding) -> DataFrame:
    rows = [(c, enc.means.get(c), enc.stds.get(c)) for c in enc.numeric]
    return spark.createDataFrame(rows, "feature string, mean double, std double")


def modes_table(spark: SparkSession, enc: FeatureEncoding) -> DataFrame:
    rows = []
    for c in enc.categorical:
        v = enc.vocabularies[c]
        m = v.mode
        rows.append((c, m, v.counts.get(m) if m is not None else None))
    return spark.createDataFrame(rows, "feature string, mode string, count bigint")


def vocabulary_table(spark: SparkSession, enc: FeatureEncoding) -> DataFrame:
    rows = []
    for c in enc.categorical:
        v = enc.vocabularies[c]
        slots = v.slots()
        for k, n in v.counts.items():
            rows.append((c, k, n, n >= v.min_count, slots[k]))
    return spark.createDataFrame(rows, "feature string, category string, train_count bigint, kept boolean, slot int")


def names_table(spark: SparkSession, enc: FeatureEncoding) -> DataFrame:
    return spark.createDataFrame(list(enumerate(enc.names())), "position int, name string")
