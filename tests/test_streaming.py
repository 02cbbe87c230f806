import os
import shutil

import pyarrow.parquet as pq
import pytest

from tarmac.plans.inputs import modeling_rows
from tarmac.streaming import exports
from tarmac.plans.inputs import study_tables
from tests.compare import mismatch


@pytest.fixture()
def export_files(small_dir, scratch):
    """The flights table cut into four export files (oldest records first)."""
    table = pq.read_table(f"{small_dir}/flights.parquet")
    parts = f"{scratch}/parts"
    os.makedirs(parts)
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), f"{parts}/export-{i}.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    return parts, landing


def _arrive(parts, landing, names):
    for n in names:
        shutil.copy(f"{parts}/{n}", f"{landing}/{n}")


def test_stream_summaries_survive_restarts(spark, small_dir, export_files, scratch):
    parts, landing = export_files
    source = exports.StreamSource(landing, "*.parquet", files_per_batch=1)
    jobs = {
        "airlines": exports.airline_delay_stream,
        "cancellations": exports.cancellation_stream,
        "months": exports.monthly_delay_stream,
    }
    # Later files first, then the older ones: arrival order must not matter.
    _arrive(parts, landing, ["export-3.parquet", "export-1.parquet"])
    for name, job in jobs.items():
        job(spark, source, f"{scratch}/{name}")
    _arrive(parts, landing, ["export-0.parquet", "export-2.parquet"])
    final = {name: job(spark, source, f"{scratch}/{name}").collect() for name, job in jobs.items()}
    again = {name: job(spark, source, f"{scratch}/{name}").collect() for name, job in jobs.items()}
    whole = exports.StreamSource(small_dir, "flights.parquet")
    for name, job in jobs.items():
        expected = job(spark, whole, f"{scratch}/{name}-whole").collect()
        assert mismatch(final[name], expected) is None
        assert mismatch(again[name], expected) is None


def test_incremental_modeling_table_equals_batch(spark, small_dir, export_files, scratch):
    parts, landing = export_files
    t = study_tables(spark, small_dir)
    source = exports.StreamSource(landing, "*.parquet", files_per_batch=1)
    _arrive(parts, landing, ["export-2.parquet"])
    exports.incremental_modeling_table(spark, source, t["airlines"], t["airports"], f"{scratch}/m")
    _arrive(parts, landing, ["export-0.parquet", "export-1.parquet", "export-3.parquet"])
    got = exports.incremental_modeling_table(spark, source, t["airlines"], t["airports"], f"{scratch}/m")
    assert mismatch(got.collect(), modeling_rows(spark, small_dir).collect()) is None
