"""Spark session settings that suit these jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: exact decimals and dates, adaptive execution
# for skewed keys and partition coalescing, and no web server.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# What Spark sends to Python at once, in bytes.  Its own limit of 10,000 rows says nothing about long texts.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)


def build_session(master: str = "local[*]", app_name: str = "shelfline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` to the launcher and size
    ``shuffle_partitions`` so that one shuffle partition stays near
    128-256 MB; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONFIG)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches, so that memory doesn't grow with their length.

    A limit that the session has already stays.  Each batch is held by the executor and by its Python worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; on a
    cluster the setting is required, since every executor must reach it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="shelfline-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_stage_root(spark: SparkSession) -> str:
    """A folder of its own, below the shared folder, for one run's staged tables."""
    return f"{shared_dir(spark)}/staged/{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Cuts the lineage of a table that several outputs share: the plan above it
    shrinks to a scan, a lost executor recomputes nothing upstream, and later
    reads prune columns and push filters into the files.  ``path`` must be a
    fresh folder of this run (see ``new_stage_root``).
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
