"""Table profiles and validation: shapes, repeated rows, per-column profiles, flag rates.

Each profile is one aggregate pass over its table (plus one grouped pass for
repeated rows), unpivoted afterwards; nothing is collected row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import round_half_even
from tarmac.schemas import EDA_ONLY_COLUMNS

# Planned handling of missing values: analysis only, the target (drop), or impute/drop.
STRATEGY_EDA_ONLY = "eda_only"
STRATEGY_TARGET = "target"
STRATEGY_IMPUTE_OR_DROP = "impute_or_drop"
TARGET_COLUMN = "ARRIVAL_DELAY"

# Approximate distinct counts use sketches of 2^14 registers, with a standard
# error below 1%, so that no column of a wide table strays 5% from its count.
SKETCH_LOG_SIZE = 14


def _is_missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _known(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and column names per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_identity(df: DataFrame) -> list:
    """Two independent 64-bit hashes of a whole row, which rows share only if they are equal.

    Hashing skips nulls, so their places are hashed along.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in cols])
    return [F.xxhash64(nulls, *cols).alias("__first"), F.xxhash64(F.lit(1), *reversed(cols), nulls).alias("__second")]


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row, duplicate_rows = rows minus distinct rows (null equals null, NaN equals NaN).

    Only hashes of the rows are shuffled, and copies of one row are counted
    inside each task first.
    """
    return (
        df.groupBy(*_row_identity(df))
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_count(df).select(F.lit(name).alias("table_name"), "duplicate_rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _approximate_distinct(known):
    """Distinct known values, estimated from a sketch of their hashes."""
    hashed = F.when(known.isNotNull(), F.xxhash64(known))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_LOG_SIZE))), F.lit(0))


def column_profile(df: DataFrame, table_name: str | None = None, approximate: bool = False) -> DataFrame:
    """Per column: position, dtype, missing count and percent (3 decimals), distinct known values.

    Each column is profiled by its own small aggregate and the one-row results
    are stacked. A branch reads only its own column, the branches run side by
    side, and an exact distinct count over one column needs no row expansion
    (a single distinct aggregate deduplicates map-side). ``approximate``
    replaces the exact counts with HyperLogLog estimates, which need no shuffle
    of the values, so that one aggregate over one scan covers all columns.
    """

    def measures(i: int, c: str) -> list:
        known = _known(df, c)
        distinct = _approximate_distinct(known) if approximate else F.count_distinct(known)
        rows = F.count(F.lit(1))
        missing = F.count_if(_is_missing(df, c))
        return [
            F.lit(c).alias("column"),
            F.lit(i).cast("int").alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
            missing.cast("bigint").alias("missing"),
            F.when(rows == 0, F.lit(0.0)).otherwise(round_half_even(missing * 100.0 / rows, 3)).alias("missing_pct"),
            distinct.cast("bigint").alias("unique_values"),
        ]

    if approximate:
        columns = F.array(*[F.struct(*measures(i, c)) for i, c in enumerate(df.columns)])
        out = df.agg(columns.alias("columns")).select(F.inline("columns"))
    else:
        parts = [df.select(F.col(f"`{c}`")).agg(*measures(i, c)) for i, c in enumerate(df.columns)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def top_missing_columns(profile: DataFrame, k: int = 20) -> DataFrame:
    """The k columns with the highest missing_pct, ties by schema position (schema-sized input)."""
    w = Window.orderBy(F.col("missing_pct").desc(), F.col("position").asc())
    return (
        profile.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column", "missing", "missing_pct", "rank")
        .orderBy("rank")
    )


def flag_rates(flights: DataFrame) -> DataFrame:
    """Share of flights cancelled and share diverted, over rows where the flag is known."""
    def rate(flag: str):
        if flag in flights.columns:
            return F.avg(F.col(flag).cast("double"))
        return F.lit(None).cast("double")

    return flights.agg(rate("CANCELLED").alias("cancelled_rate"), rate("DIVERTED").alias("diverted_rate"))


DESCRIBE_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
DESCRIBE_NAMES = ["count", "mean", "std", "min", "1%", "5%", "25%", "50%", "75%", "95%", "99%", "max"]


def delay_describe(flights: DataFrame, column: str = "ARRIVAL_DELAY") -> DataFrame:
    """count, mean, sample std, min, seven interpolated percentiles and max of a column.

    Exact percentiles keep one counter per distinct value, which suits delays
    in whole minutes; see :func:`approx_quantiles` for unbounded value sets.
    """
    v = F.nanvl(F.col(column), F.lit(None).cast("double"))
    stats = flights.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in DESCRIBE_PERCENTILES])).alias("__pct"),
        F.max("v").alias("max"),
    )
    values = [F.col("count"), F.col("mean"), F.col("std"), F.col("min")]
    values += [F.col("__pct")[i] for i in range(len(DESCRIBE_PERCENTILES))]
    values += [F.col("max")]
    entries = [
        F.struct(F.lit(name).alias("statistic"), F.lit(i).cast("int").alias("position"), val.cast("double").alias("value"))
        for i, (name, val) in enumerate(zip(DESCRIBE_NAMES, values))
    ]
    return stats.select(F.explode(F.array(*entries)).alias("s")).select("s.*")


def approx_quantiles(
    flights: DataFrame,
    column: str = "ARRIVAL_DELAY",
    probabilities: list[float] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles with rank error at most n / ``accuracy``, from mergeable sketches."""
    probs = probabilities or DESCRIBE_PERCENTILES
    v = F.nanvl(F.col(column), F.lit(None).cast("double"))
    sketch = (
        flights.select(v.alias("v"))
        .where(F.col("v").isNotNull())
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("__q"),
        )
        .where(F.col("__n") > 0)
    )
    entries = [F.struct(F.lit(p).alias("p"), F.col("__q")[i].cast("double").alias("value")) for i, p in enumerate(probs)]
    return sketch.select(F.explode(F.array(*entries)).alias("q")).select("q.*")


def missing_value_strategy(enriched: DataFrame) -> DataFrame:
    """Per column: share missing (0 to 1) and the planned handling, most missing first."""
    names = enriched.columns
    stats = enriched.agg(*[F.avg(_is_missing(enriched, c).cast("double")).alias(f"__m{i}") for i, c in enumerate(names)])
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"__m{i}").alias("missing_pct"),
            F.lit(
                STRATEGY_EDA_ONLY if c in EDA_ONLY_COLUMNS else STRATEGY_TARGET if c == TARGET_COLUMN else STRATEGY_IMPUTE_OR_DROP
            ).alias("strategy"),
        )
        for i, c in enumerate(names)
    ]
    long = stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    w = Window.orderBy(F.col("missing_pct").desc_nulls_last(), F.col("column").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One summary row per table: rows, columns, repeated rows and flight flag rates.

    All figures come from one pass over each table: grouping on the hashes of
    whole rows gives the copies of each distinct row and the sums of its flags.
    """
    parts = []
    for name, df in tables.items():
        flags = [flag for flag in ("CANCELLED", "DIVERTED") if flag in df.columns]
        sums = [F.sum(flag).alias(f"__sum_{flag}") for flag in flags] + [F.count(flag).alias(f"__known_{flag}") for flag in flags]
        grouped = df.groupBy(*_row_identity(df)).agg(F.count(F.lit(1)).alias("__n"), *sums)
        n = F.col("__n")

        def rate(flag: str):
            if flag not in df.columns:
                return F.lit(None).cast("double")
            return F.try_divide(F.sum(f"__sum_{flag}"), F.sum(f"__known_{flag}"))

        parts.append(
            grouped.agg(
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                rate("CANCELLED").cast("double").alias("cancelled_rate"),
                rate("DIVERTED").cast("double").alias("diverted_rate"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                F.lit(len(df.columns)).cast("int").alias("columns"),
                "duplicate_rows",
                "cancelled_rate",
                "diverted_rate",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
