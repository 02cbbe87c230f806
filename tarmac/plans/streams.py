"""Streaming jobs over the flight export: the data folder's flights table is the stream source.

The table may be one file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.inputs import study_tables
from tarmac.session import is_folder
from tarmac.sources.tables import table_path
from tarmac.streaming import exports


def flights_source(spark: SparkSession, data_dir: str) -> exports.StreamSource:
    """The flights table as a stream of all files it has when a batch starts."""
    path = table_path(data_dir, "flights")
    if is_folder(spark, path):
        return exports.StreamSource(folder=path)
    return exports.StreamSource(folder=data_dir, glob="flights.parquet")


def airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.airline_delay_stream(spark, flights_source(spark, data_dir))


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.cancellation_stream(spark, flights_source(spark, data_dir))


def monthly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.monthly_delay_stream(spark, flights_source(spark, data_dir))


def modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return exports.incremental_modeling_table(spark, flights_source(spark, data_dir), t["airlines"], t["airports"])
