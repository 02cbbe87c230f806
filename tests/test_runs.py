"""Jobs over folder tables, repeated runs, and inputs at the edge of what the models take."""

import os

import pyarrow.parquet as pq
import pytest
from tarmac.operators.features import LeakageError, leakage_safe_features
from tarmac.plans import reports, streams
from tarmac.plans.inputs import labelled_rows, modeling_rows
from tests.compare import mismatch


@pytest.fixture()
def folder_tables(small_dir, scratch):
    """The study tables with the flights as a folder of three part files."""
    for name in ("airlines", "airports"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    flights = pq.read_table(f"{small_dir}/flights.parquet")
    os.makedirs(f"{scratch}/flights.parquet")
    step = flights.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(flights.slice(i * step, step), f"{scratch}/flights.parquet/part-{i}.parquet")
    return scratch


@pytest.mark.parametrize("job", [streams.airline_delays, streams.cancellations, streams.monthly_delays])
def test_streams_read_a_file_and_a_folder_alike(spark, small_dir, folder_tables, job):
    of_file, of_folder = job(spark, small_dir).collect(), job(spark, folder_tables).collect()
    assert of_file and mismatch(of_folder, of_file) is None


def test_incremental_table_reads_a_folder(spark, folder_tables):
    assert streams.modeling_table(spark, folder_tables).count() == modeling_rows(spark, folder_tables).count()


def test_earlier_results_stay_readable(spark, small_dir):
    first = reports.ingest_flights(spark, small_dir)
    count = first.count()
    reports.ingest_flights(spark, small_dir)
    assert first.where("DISTANCE > 0").count() == count


def test_summaries_scan_flights_once(spark, small_dir):
    rows = labelled_rows(spark, small_dir)
    plan = rows.groupBy("MONTH").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    same = modeling_rows(spark, small_dir).select(*rows.columns)
    assert rows.exceptAll(same).isEmpty() and same.exceptAll(rows).isEmpty()


def test_columns_known_after_departure_are_refused(spark, small_dir):
    with pytest.raises(LeakageError):
        leakage_safe_features(labelled_rows(spark, small_dir), ["DISTANCE", "ARRIVAL_TIME"])


def test_approximate_distinct_counts_stay_within_five_percent(spark, small_dir):
    exact = {r["column"]: r["unique_values"] for r in reports.column_profiles(spark, small_dir).where("table_name = 'flights'").collect()}
    for row in reports.approx_flight_profile(spark, small_dir).collect():
        assert abs(row["unique_values"] - exact[row["column"]]) <= 0.05 * exact[row["column"]]
