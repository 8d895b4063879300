"""Spark session settings and shared scratch locations.

Every job in this package is a lazy DataFrame plan; the session decides how
it runs.  The defaults below favour large inputs: adaptive execution
re-plans joins and coalesces shuffle partitions from runtime statistics,
splits skewed join partitions, and lets Spark convert a join to a broadcast
only after it has measured the small side.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "mercato",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's defaults.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to roughly input bytes / 128 MB; adaptive
    execution then coalesces small partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_base(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        # A single-machine session has no shared store; its own disk is the
        # whole cluster, so a private temporary folder is a safe default.
        base = tempfile.mkdtemp(prefix="mercato-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that every "
        "executor can reach (HDFS, S3, ...) before running staged jobs"
    )


def _located(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, S3, local, ...)."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hadoop_path = _located(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint folder.

    Staged jobs hand intermediate results over through it, and streaming
    jobs keep their checkpoints and state tables there when the caller gives
    no location of their own.
    """
    return f"{_checkpoint_base(spark)}/mercato/{name}-{uuid.uuid4().hex[:12]}"
