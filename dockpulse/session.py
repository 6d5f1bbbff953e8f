"""Session set-up and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "dockpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI.

    ``shuffle_partitions`` sets the starting shuffle width (AQE then merges
    small partitions and splits skewed ones); ``rocksdb_state`` keeps streaming
    state in RocksDB, for join state larger than executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting, or a folder given to ``SparkContext.setCheckpointDir``, must be
    on a shared file system on a cluster. Only a local-mode session without
    either gets a fresh folder of its own, which is then recorded in the
    session so every job of the run uses the same one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running stream or merge jobs")
    root = tempfile.mkdtemp(prefix="dockpulse-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
