"""Shared inputs of the jobs: the study tables, the enriched flights and the modeling table."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.enrich import check_reference_tables, enrich_flights
from tarmac.operators.features import modeling_table, row_passes_modeling
from tarmac.sources.tables import find_table, load_tables, read_schedule
from tarmac.session import shared_path


def study_tables(spark: SparkSession, data_dir: str, row_limit: int = 0, as_stored: bool = False) -> dict[str, DataFrame]:
    """The three tables by name; ``as_stored`` keeps NaN apart from null."""
    t = load_tables(spark, data_dir, row_limit, as_stored)
    return {"airlines": t.airlines, "airports": t.airports, "flights": t.flights}


def enriched_flights(spark: SparkSession, data_dir: str, row_limit: int = 0) -> DataFrame:
    t = load_tables(spark, data_dir, row_limit)
    return enrich_flights(t.flights, t.airlines, t.airports)


def modeling_rows(spark: SparkSession, data_dir: str, row_limit: int = 0, with_reference: bool = True) -> DataFrame:
    """The modeling table of a data folder.

    Enrichment keeps exactly one row per flight once the reference keys are
    checked unique, so jobs that never read the carrier or airport details ask
    for ``with_reference=False``: the keys are still checked, but the three
    joins are left out of their plans. The rows are the same.
    """
    t = load_tables(spark, data_dir, row_limit)
    if with_reference:
        return modeling_table(enrich_flights(t.flights, t.airlines, t.airports), flights=t.flights)
    check_reference_tables(t.airlines, t.airports)
    return modeling_table(t.flights, flights=t.flights)


def labelled_rows(spark: SparkSession, data_dir: str, row_limit: int = 0) -> DataFrame:
    """The rows of the modeling table without the busy-route flag.

    The flag is never null, so it does not decide which rows stay. Summaries that do
    not read it take one scan, without counting routes first.
    """
    return row_passes_modeling(checked_flights(spark, data_dir, row_limit))


def checked_flights(spark: SparkSession, data_dir: str, row_limit: int = 0) -> DataFrame:
    """The flights, after checking the reference keys: the rows of the enriched flights
    for jobs that read no reference column."""
    t = load_tables(spark, data_dir, row_limit)
    check_reference_tables(t.airlines, t.airports)
    return t.flights


def schedule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_schedule(spark, find_table(spark, data_dir, "flight_schedule"))


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Where jobs started from a data folder write their tables and reports.

    Outputs go below the shared checkpoint folder, keyed by the data folder's
    path so that runs over different inputs keep apart.
    """
    path = data_dir.rstrip("/")
    tag = f"{path.split('/')[-1] or 'data'}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"
    return shared_path(spark, "outputs", tag, *parts)


def new_output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder of its own for one run, so that tables returned by earlier runs stay readable."""
    return output_dir(spark, data_dir, *parts, uuid.uuid4().hex)
