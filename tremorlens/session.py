"""Session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Times in the data model are UTC; message texts are rendered in UTC.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tremorlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, stored tables and quarantine output below it, so
    they survive the loss of any executor. Without it, the warehouse folder
    is used. Spark's default warehouse is a local folder, so a cluster must set
    one of the two to shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle
            root = None
    if not root:
        # The warehouse is the other shared location every cluster configures.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("neither spark.checkpoint.dir nor a warehouse is set")
        root = f"{warehouse.rstrip('/')}/_tremorlens"
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tremorlens/{name}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, source: str) -> str:
    """Where the result tables built from ``source`` live.

    The same input always maps to the same folder, so running a storing job
    again appends into the same tables and, being idempotent, adds nothing.
    """
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tremorlens/tables/{key}"
