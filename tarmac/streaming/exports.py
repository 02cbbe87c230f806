"""Keep delay summaries and the modeling table current while export files arrive.

Each job reads a folder of export files as a file stream. Progress (which
files were read) and aggregation state live in the job's checkpoint folder, so
a restart resumes after the last committed batch without losing or repeating
a file. Aggregates run in complete mode over small key spaces (carriers,
months, cancellation reasons); every batch rewrites the whole current result,
which makes a replayed batch harmless. No watermark is set: flights reported
weeks late still land in their own month, and the state stays as small as the
number of keys.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import delay_label
from tarmac.operators.enrich import ADDED_COLUMNS, enrich_flights
from tarmac.operators.features import BusyRoutes, completed_flights, route_counts, row_passes_modeling
from tarmac.schemas import DERIVED_COLUMNS, FLIGHTS_SCHEMA, LABEL
from tarmac.session import shared_path
from tarmac.sources.tables import normalize_missing

DEFAULT_GLOB = "*.parquet"


@dataclass
class StreamSource:
    """A folder of export files; ``glob`` picks the files, ``files_per_batch`` bounds a batch."""

    folder: str
    glob: str = DEFAULT_GLOB
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(FLIGHTS_SCHEMA).option("pathGlobFilter", self.glob)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", int(self.files_per_batch))
        return normalize_missing(reader.parquet(self.folder))

    def tag(self) -> str:
        return hashlib.sha1(f"{self.folder.rstrip('/')}|{self.glob}".encode()).hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, source: StreamSource) -> str:
    """Checkpoint and output folder of a streaming job over a source, below the shared folder."""
    return shared_path(spark, "streams", job, source.tag())


def _run_complete(agg: DataFrame, folder: str) -> None:
    """Run a complete-mode aggregate over everything available, rewriting the result each batch."""
    target = f"{folder}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _result(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    from tarmac.session import path_exists

    target = f"{folder}/result"
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target)


def airline_delay_stream(spark: SparkSession, source: StreamSource, folder: str | None = None) -> DataFrame:
    """Per carrier over completed flights: flights, mean arrival delay and delayed share."""
    folder = folder or job_folder(spark, "airline_delay_summary", source)
    flights = completed_flights(source.read(spark))
    agg = flights.groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("ARRIVAL_DELAY").alias("delay_sum"),
        F.count("ARRIVAL_DELAY").alias("delay_n"),
        F.sum(delay_label("ARRIVAL_DELAY").cast("bigint")).alias("delayed"),
    )
    _run_complete(agg, folder)
    totals = _result(spark, folder, "AIRLINE string, flights bigint, delay_sum double, delay_n bigint, delayed bigint")
    return totals.select(
        "AIRLINE",
        "flights",
        F.try_divide(F.col("delay_sum"), F.col("delay_n")).alias("avg_arrival_delay"),
        (F.col("delayed") / F.col("flights")).alias("delayed_rate"),
    ).orderBy("AIRLINE")


def cancellation_stream(spark: SparkSession, source: StreamSource, folder: str | None = None) -> DataFrame:
    """Cancelled flights per reason, the missing reason kept as its own row."""
    folder = folder or job_folder(spark, "cancellation_counts", source)
    flights = source.read(spark)
    agg = flights.where(F.col("CANCELLED") == 1).groupBy(F.col("CANCELLATION_REASON").alias("reason")).agg(
        F.count(F.lit(1)).alias("flights")
    )
    _run_complete(agg, folder)
    return _result(spark, folder, "reason string, flights bigint").orderBy(F.col("flights").desc(), F.col("reason").asc_nulls_last())


def monthly_delay_stream(spark: SparkSession, source: StreamSource, folder: str | None = None) -> DataFrame:
    """Per month over rows the modeling table keeps: flights and delayed share."""
    folder = folder or job_folder(spark, "delay_rate_by_month", source)
    rows = row_passes_modeling(source.read(spark))
    agg = rows.groupBy("MONTH").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col(LABEL).cast("bigint")).alias("delayed")
    )
    _run_complete(agg, folder)
    totals = _result(spark, folder, "MONTH bigint, flights bigint, delayed bigint")
    return totals.select("MONTH", "flights", (F.col("delayed") / F.col("flights")).alias("delayed_rate")).orderBy("MONTH")


def incremental_modeling_table(
    spark: SparkSession,
    source: StreamSource,
    airlines: DataFrame,
    airports: DataFrame,
    folder: str | None = None,
) -> DataFrame:
    """Extend the modeling table file by file; the busy flag reflects the final route counts.

    Each batch writes its enriched, featured rows and its route counts under
    its batch id, replacing an earlier attempt of the same batch, so no file
    contributes twice. The busy-route rule is refitted from the summed route
    counts when the table is read, so rows written early carry the flag of the
    latest counts.
    """
    folder = folder or job_folder(spark, "modeling_table", source)
    rows_dir, counts_dir = f"{folder}/rows", f"{folder}/route_counts"
    enriched = enrich_flights(source.read(spark), airlines, airports)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Route counts come from all completed rows, before incomplete rows are dropped.
        route_counts(completed_flights(batch)).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
        row_passes_modeling(batch).write.mode("overwrite").parquet(f"{rows_dir}/batch={batch_id}")

    query = (
        enriched.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_incremental_modeling_table(spark, folder)


def read_incremental_modeling_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modeling rows written so far, with IS_BUSY_ROUTE from the summed route counts."""
    from tarmac.session import path_exists

    columns = [f.name for f in FLIGHTS_SCHEMA.fields] + ADDED_COLUMNS + DERIVED_COLUMNS
    if not path_exists(spark, f"{folder}/rows"):
        added = {c: F.lit(None).cast("double" if c.endswith(("LATITUDE", "LONGITUDE")) else "string") for c in ADDED_COLUMNS}
        empty = row_passes_modeling(spark.createDataFrame([], FLIGHTS_SCHEMA).withColumns(added))
        return empty.withColumn("IS_BUSY_ROUTE", F.lit(None).cast("string")).select(*columns)
    rows = spark.read.parquet(f"{folder}/rows").drop("batch")
    counts = spark.read.parquet(f"{folder}/route_counts").groupBy("ROUTE").agg(F.sum("flights").alias("flights"))
    row = counts.agg(F.percentile("flights", F.lit(0.75)).alias("cutoff"), F.count(F.lit(1)).alias("routes")).first()
    busy = BusyRoutes(counts=counts, cutoff=float(row["cutoff"] or 0.0))
    return busy.apply(rows).select(*columns)
