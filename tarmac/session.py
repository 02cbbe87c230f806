"""Spark session helpers and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tarmac",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session configured for the jobs in this package.

    Adaptive query execution stays on so that shuffle partitions are coalesced
    and skewed joins split at run time; the UI is off because nothing reads it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name it, because executors on other machines read what is
    written there. Only a local session without the setting gets a private
    temporary folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    existing = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and existing.isDefined():
        root = existing.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder that every "
                "executor can reach before running these jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    if not existing.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tarmac", *parts])


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """The same rows, written below the shared folder and read from there.

    They take a fraction of the disk of a checkpoint, which keeps rows uncompressed.
    """
    path = shared_path(df.sparkSession, *parts, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked through the Hadoop file system of the session."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def files_stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number, total size and latest change of the files of a table, which change when its data does."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return 0, 0, 0
    files, count, size, changed = fs.listFiles(hadoop_path, True), 0, 0, 0
    while files.hasNext():
        status = files.next()
        count, size = count + 1, size + status.getLen()
        changed = max(changed, status.getModificationTime())
    return count, size, changed


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
