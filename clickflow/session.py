"""Session settings and the shared work folder.

Jobs that write outputs, stream checkpoints or lineage cuts put them under the
folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name
storage every executor can reach (HDFS, S3, ...); the library reads it from the
session and never falls back to a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC rendering, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast of sides measured to
# be small) and Arrow for the pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


MB = 1024 * 1024


def cluster_conf(cores: int, shuffle_bytes: int,
                 partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Partition settings for a cluster of ``cores`` task slots.

    ``shuffle_bytes`` is the largest shuffle a job is expected to write (the
    projected columns of the biggest table, not its whole size).  Shuffle
    partitions are sized to about ``partition_bytes`` each, at least two per
    core and at most sixteen (more only multiplies shuffle blocks); adaptive
    execution then merges small ones and splits skewed ones at run time.
    Scan splits are ``partition_bytes`` of Parquet, so a task's input, and its
    sort or aggregate buffer, fits executor memory and spills gracefully.
    """
    wanted = -(-shuffle_bytes // partition_bytes)
    partitions = max(2 * cores, min(wanted, 16 * cores))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "clickflow",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``checkpoint_dir`` is only applied when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_work_dir(spark):
        set_work_dir(spark, checkpoint_dir)
    return spark


def configured_work_dir(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    except Exception:
        return None


def set_work_dir(spark: SparkSession, path: str) -> None:
    """Name the shared work folder for this session (for tests and local runs)."""
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass


def work_dir(spark: SparkSession) -> str:
    """The shared work folder.

    In local mode, where every executor runs on this machine, a new local
    folder is named when the session names none.  On a cluster an unset
    ``spark.checkpoint.dir`` is an error: a machine-local folder would not be
    visible to the executors.
    """
    value = configured_work_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder that every executor "
                "can reach before running jobs that write outputs or checkpoints")
        import tempfile

        value = tempfile.mkdtemp(prefix="clickflow-")
        set_work_dir(spark, value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
