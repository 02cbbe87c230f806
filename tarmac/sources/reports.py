"""Report files: one headed UTF-8 CSV per report, rows in the given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_report_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a single headed CSV file below ``path``, replacing its contents.

    Reports are small summaries, so they are merged into one partition; a
    coalesce keeps the order an earlier sort gave the partitions. Spark's
    overwrite mode replaces whatever the target held. Array columns are stored
    as JSON text, since CSV has no nested values.
    """
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            from pyspark.sql import functions as F

            df = df.withColumn(f.name, F.to_json(F.col(f.name)))
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        # Codes may start or end with a space.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Quoted empty fields are read as this placeholder first, so that they stay
# apart from unquoted empty fields (nulls), then turned back into "".
_EMPTY_MARK = "\u0001"


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report_csv` under a declared schema.

    The schema is a ``StructType`` or a DDL string. Nulls come back as nulls
    and empty strings as empty strings.
    """
    from pyspark.sql import functions as F

    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
