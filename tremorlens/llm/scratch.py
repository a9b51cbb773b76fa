"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlens.session import run_folder


# Rows that a Python worker is handed at once.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: a row may hold a very long one."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder, with the writer's ``options``, and read it back.

    This fixes values that depend on how rows were dealt to tasks, cuts the
    lineage, and survives the loss of any executor.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
