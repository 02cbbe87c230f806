"""Jobs for reading, validating, enriching and summarising the flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import distributions, enrich, features, quality, rotations, summaries
from tarmac.plans.inputs import checked_flights, enriched_flights, labelled_rows, modeling_rows, new_output_dir, output_dir, study_tables
from tarmac.schemas import AIRPORTS_SCHEMA, FLIGHTS_SCHEMA, MIN_GROUP_FLIGHTS, DEFAULT_ROW_LIMIT
from tarmac.sources.reports import read_report_csv, write_report_csv
from tarmac.sources.tables import (
    find_table,
    read_airlines,
    read_airports,
    read_flights,
    read_table,
    scan_first_n,
    table_path,
)


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flights(spark, find_table(spark, data_dir, "flights"))


def ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export under the declared schema and write the curated flights table.

    The curated table is partitioned by YEAR and MONTH, so jobs over some
    months read only those folders. Each task writes its own files per month
    (no shuffle by month, so a busy month is not funnelled into one task),
    sorted so that a task keeps one month file open at a time. The declared
    schema restores column order and types on reading.
    """
    target = new_output_dir(spark, data_dir, "curated", "flights")
    (
        flights_table(spark, data_dir)
        .sortWithinPartitions("YEAR", "MONTH", "RECORD_ID")
        .write.mode("overwrite")
        .partitionBy("YEAR", "MONTH")
        .parquet(target)
    )
    return read_table(spark, target, FLIGHTS_SCHEMA)


def ingest_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Start from the CSV exports of a folder: write the curated flights, airlines and airports, return the flights.

    Fails if one of the three exports is absent.
    """
    tables = study_tables(spark, export_dir)
    for name in ("airlines", "airports"):
        tables[name].write.parquet(new_output_dir(spark, export_dir, "curated", name))
    return ingest_flights(spark, export_dir)


def scan_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_airlines(spark, find_table(spark, data_dir, "airlines"))


def scan_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_airports(spark, find_table(spark, data_dir, "airports"))


def first_flights(spark: SparkSession, data_dir: str, n: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    return scan_first_n(flights_table(spark, data_dir), n)


def airports_report_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the airports table as a report CSV ordered by code and read it back."""
    target = new_output_dir(spark, data_dir, "reports", "airports")
    write_report_csv(scan_airports(spark, data_dir).orderBy("IATA_CODE"), target)
    return read_report_csv(spark, target, AIRPORTS_SCHEMA)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shapes(study_tables(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(study_tables(spark, data_dir, as_stored=True))


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.column_profile(df, name) for name, df in study_tables(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(flights_table(spark, data_dir), approximate=True)


def flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_rates(flights_table(spark, data_dir))


def delay_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delay_describe(flights_table(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_quantiles(flights_table(spark, data_dir))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_missing_columns(quality.column_profile(flights_table(spark, data_dir), "flights"))


def validate_tables(spark: SparkSession, data_dir: str, write_reports: bool = True) -> DataFrame:
    """Summary row per table; also writes each table's column profile and the delay description.

    The report writes are independent Spark jobs and are submitted together, so
    their many small stages share the cores.
    """
    from concurrent.futures import ThreadPoolExecutor

    tables = study_tables(spark, data_dir)
    if write_reports:
        jobs = [
            (quality.column_profile(df, name), output_dir(spark, data_dir, "reports", f"{name}_profile"))
            for name, df in tables.items()
        ]
        jobs.append((quality.delay_describe(tables["flights"]), output_dir(spark, data_dir, "reports", "arrival_delay_describe")))
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            list(pool.map(lambda job: write_report_csv(*job), jobs))
    return quality.validate_tables(study_tables(spark, data_dir, as_stored=True))


def missing_value_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_strategy(enriched_flights(spark, data_dir))


def enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_flights(spark, data_dir)


def reference_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return enrich.many_to_one_check(t["airlines"], t["airports"])


def enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return enrich.join_row_audit(t["flights"], enrich.enrich_flights(t["flights"], t["airlines"], t["airports"]))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = study_tables(spark, data_dir)
    return enrich.unmatched_codes(t["flights"], t["airlines"], t["airports"])


def completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.completed_flights(flights_table(spark, data_dir))


def _row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.add_row_features(flights_table(spark, data_dir))


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_features(spark, data_dir).select(
        "RECORD_ID", "SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "SCHEDULED_DEPARTURE_MINUTES", "SCHEDULED_ARRIVAL_MINUTES"
    )


def departure_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_features(spark, data_dir).select("RECORD_ID", "SCHEDULED_DEPARTURE_MINUTES", "DEPARTURE_PERIOD")


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_features(spark, data_dir).select("RECORD_ID", "ARRIVAL_DELAY", "IS_DELAYED")


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_features(spark, data_dir).select("RECORD_ID", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "ROUTE")


def distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row_features(spark, data_dir).select("RECORD_ID", "DISTANCE", "DISTANCE_CATEGORY")


def busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.busy_route_flag(features.completed_flights(flights_table(spark, data_dir)))


def flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.modeling_features(features.completed_flights(flights_table(spark, data_dir)))


def modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling_rows(spark, data_dir)


def leakage_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.leakage_safe_features(modeling_rows(spark, data_dir, with_reference=False))


def origin_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.origin_volume_percentile(labelled_rows(spark, data_dir))


def airline_delays(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    return summaries.airline_delay_summary(labelled_rows(spark, data_dir), min_flights)


def airport_criticality(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Airport criticality ranking, also written as the airport criticality report."""
    return written_report(spark, data_dir, "airport_criticality", summaries.airport_criticality(labelled_rows(spark, data_dir), min_flights))


def route_delays(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Route ranking, also written as the route report."""
    return written_report(spark, data_dir, "route_summary", summaries.route_summary(labelled_rows(spark, data_dir), min_flights))


def route_delay_trend(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    """Monthly delayed share of each route with enough flights, against its yearly share."""
    return summaries.route_delay_trend(labelled_rows(spark, data_dir), min_flights)


def top_airlines(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    return summaries.top_ranked(airline_delays(spark, data_dir, min_flights), 15)


def top_critical_airports(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    return summaries.top_critical_airports(airport_criticality(spark, data_dir, min_flights))


def top_routes(spark: SparkSession, data_dir: str, min_flights: int = MIN_GROUP_FLIGHTS) -> DataFrame:
    return summaries.top_ranked(route_delays(spark, data_dir, min_flights), 15)


def delay_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.delay_rate_by(labelled_rows(spark, data_dir), "MONTH")


def delay_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.delay_rate_by(labelled_rows(spark, data_dir), "DAY_OF_WEEK")


def delay_rate_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.delay_rate_by(labelled_rows(spark, data_dir), "DEPARTURE_PERIOD")


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per reason, also written as the cancellation report."""
    return written_report(spark, data_dir, "cancellation_summary", summaries.cancellation_summary(checked_flights(spark, data_dir)))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes per delay cause, also written as the delay-cause report."""
    return written_report(spark, data_dir, "delay_cause_summary", summaries.delay_cause_summary(checked_flights(spark, data_dir)))


def carrier_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and share of attributed minutes per carrier and delay cause."""
    return summaries.carrier_delay_causes(checked_flights(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.delay_histogram(labelled_rows(spark, data_dir))


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.delay_density(labelled_rows(spark, data_dir))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.label_prevalence(labelled_rows(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.table_preview(modeling_rows(spark, data_dir))


def written_report(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as report ``name`` and return it."""
    write_report_csv(df, output_dir(spark, data_dir, "reports", name))
    return df



def tail_rotation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay carried between the legs of one aircraft on one day, per airport."""
    return rotations.tail_rotation_delay(spark.read.parquet(table_path(data_dir, "aircraft_legs")))
