"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "biaslab") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


# Shuffles begin with at least one part for so many bytes of input.
PART_BYTES = 16 * 2**20


def configure(spark: SparkSession, input_bytes: int = 0) -> None:
    """Session settings every job relies on: UTC times, adaptive execution, and parts of bounded size.

    With a fixed number of parts, each one grows with the input until its task spills. Adaptive
    execution joins those that turn out small.
    """
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if -(-input_bytes // PART_BYTES) > int(now):
        spark.conf.set(parts, str(-(-input_bytes // PART_BYTES)))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def stage_root(spark: SparkSession) -> str:
    """The folder for tables that later sessions find again.

    It is the folder given by `spark.biaslab.stages`, else by `spark.checkpoint.dir`, as
    configured: Spark's own checkpoint folder has a new random part in every session.
    Without either setting the tables last as long as the session's private folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.biaslab.stages", None) or conf.get("spark.checkpoint.dir", None)
    return (root or work_root(spark)).rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written stage tables: the session's checkpoint folder.

    On a cluster this must be set (spark.checkpoint.dir) to a folder every executor
    can reach. Only a local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="biaslab-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
