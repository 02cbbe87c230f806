"""Read the flight tables under declared schemas.

Schemas are never inferred. Columns are bound by name, every double column has
NaN turned into null (so that NaN never passes a comparison such as a delay
threshold), codes stay text exactly as stored, and an absent input fails with a
clear error before any job starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import nan_to_null
from tarmac.operators.ordering import global_position
from tarmac.schemas import (
    AIRLINES_SCHEMA,
    AIRPORTS_SCHEMA,
    DEFAULT_ROW_LIMIT,
    FLIGHTS_SCHEMA,
    RECORD_KEY,
    SCHEDULE_SCHEMA,
)
from tarmac.session import path_exists

# Text that counts as a missing value in CSV exports.
CSV_MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column, leaving other columns untouched."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        text = F.when(~text.isin(CSV_MISSING_TOKENS), text)
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            as_double = text.try_cast("double")
            cols.append(
                F.coalesce(text.try_cast("bigint"),
                           F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")))
                .alias(f.name)
            )
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType, as_stored: bool = False) -> DataFrame:
    """Read a parquet or headed CSV table under a declared schema.

    ``as_stored`` keeps NaN apart from null, for jobs that compare whole rows.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    if path.lower().rstrip("/").endswith(".csv"):
        df = _read_csv(spark, path, schema)
    else:
        df = spark.read.schema(schema).parquet(path)
    df = df.select(*[f.name for f in schema.fields])
    return df if as_stored else normalize_missing(df)


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a table of a data folder lies: as parquet, or else as the CSV export ``<dir>/<name>.csv``."""
    stored, exported = table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}.csv"
    return exported if not path_exists(spark, stored) and path_exists(spark, exported) else stored


def read_flights(spark: SparkSession, path: str, as_stored: bool = False) -> DataFrame:
    return read_table(spark, path, FLIGHTS_SCHEMA, as_stored)


def read_airlines(spark: SparkSession, path: str, as_stored: bool = False) -> DataFrame:
    return read_table(spark, path, AIRLINES_SCHEMA, as_stored)


def read_airports(spark: SparkSession, path: str, as_stored: bool = False) -> DataFrame:
    return read_table(spark, path, AIRPORTS_SCHEMA, as_stored)


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SCHEDULE_SCHEMA)


# Rank slack of the approximate cutoff, as a share of all rows.
_CUTOFF_SLACK = 0.002


def scan_first_n(flights: DataFrame, n: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """The first n rows in export order (smallest RECORD_ID); 0 means all rows.

    An approximate quantile of RECORD_ID gives a cutoff whose rank is at least n.
    Only rows up to that cutoff, about n of them, are numbered in order, by ranges
    that run side by side. Rows that share a RECORD_ID follow each other by the other
    columns, nulls first.
    """
    if n is None or n <= 0:
        return flights
    total = flights.count()
    if n >= total:
        return flights
    share = min(1.0, n / total + 2 * _CUTOFF_SLACK)
    found = flights.approxQuantile(RECORD_KEY, [share], _CUTOFF_SLACK / 2)
    first = flights
    if found and share < 1.0:
        narrowed = flights.where(F.col(RECORD_KEY) <= F.lit(found[0]))
        if narrowed.count() >= n:
            first = narrowed
    order = [(RECORD_KEY, False)] + [(c, False) for c in flights.columns if c != RECORD_KEY]
    numbered = global_position(first, order, "__position", "bigint", nulls_first=True)
    return numbered.where(F.col("__position") <= int(n)).drop("__position")


def export_order(df: DataFrame) -> list:
    """RECORD_ID first; the other columns only settle ties between rows that share it, nulls first."""
    return [F.col(RECORD_KEY).asc_nulls_first()] + [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c != RECORD_KEY]


@dataclass
class FlightTables:
    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame


def load_tables(spark: SparkSession, data_dir: str, row_limit: int = 0, as_stored: bool = False) -> FlightTables:
    """The three study tables from a data folder; ``row_limit`` keeps the first rows."""
    flights = read_flights(spark, find_table(spark, data_dir, "flights"), as_stored)
    if row_limit:
        flights = scan_first_n(flights, row_limit)
    return FlightTables(
        flights=flights,
        airlines=read_airlines(spark, find_table(spark, data_dir, "airlines"), as_stored),
        airports=read_airports(spark, find_table(spark, data_dir, "airports"), as_stored),
    )
