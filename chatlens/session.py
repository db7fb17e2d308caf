"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on or benefits from. Time buckets are
# computed from epoch microseconds, so results do not depend on the session
# zone, but UTC keeps displayed timestamps honest.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediate results are removed once no plan uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "chatlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, which is then recorded
    as the session's checkpoint folder; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="chatlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df):
    """Write a small, reused intermediate result to the shared checkpoint folder.

    Used for aggregates that several branches of a plan read: the input is
    scanned and aggregated once, and the lineage is cut, so a lost executor
    re-reads the checkpoint instead of recomputing from the raw log.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_subdir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run's output.

    Only the name is made here. The folder itself is created by whatever
    writes to it, on the file system that the shared folder belongs to.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder. For folders that the caller itself made in this run, and no others."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def store(df, name: str):
    """Write an intermediate result below the shared folder and read it back.

    Like ``materialize`` this cuts the lineage, so lost executors cost a read
    instead of a recomputation. The compressed columns suit large results, and
    later readers load only the columns that they use. Shuffle files of the write go
    with it, as nothing needs them any more.
    """
    spark, path = df.sparkSession, new_subdir(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
