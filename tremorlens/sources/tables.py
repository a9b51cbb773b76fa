"""Loading the stored tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files).

    Column pruning and filters reach the Parquet scan through Catalyst.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table over every core when its scan yields fewer partitions.

    Large tables already split into many scan tasks and pass through
    unchanged; a small table stored as one file would otherwise be decoded
    by a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD API plan the scan themselves
        return df
    return df.repartition(cores) if parts < cores else df
