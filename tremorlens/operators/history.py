"""The history of per-second peaks, with gaps in the stored ones filled from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import hour_bucket
from tremorlens.operators.detect import PRECEDING, THRESHOLD
from tremorlens.operators.rolling import rolling_min

SECOND = ["device_id", "acceleration_time"]
STORED, ARCHIVE = "stored", "archive"


def stored_seconds(peaks: DataFrame) -> DataFrame:
    """Stored peaks (partial ones too) as one row per device and second."""
    return peaks.groupBy("device_id", F.date_trunc("second", "acceleration_time").alias("acceleration_time")).agg(
        F.coalesce(F.sum("count_acceleration"), F.lit(0)).cast("long").alias("count_accel"),
        F.max("peak_acceleration").alias("peak_acceleration"), F.lit(STORED).alias("source"))


def best_seconds(rows: DataFrame) -> DataFrame:
    """Of each device and second the row made from more samples; the stored one if equal.

    Applying it to its own result and the same rows again changes nothing.
    """
    rank = F.struct("count_accel", F.col("source") == STORED)
    return rows.groupBy(*SECOND).agg(
        F.max_by(F.struct("count_accel", "peak_acceleration", "source"), rank).alias("_b")).select(*SECOND, "_b.*")


def with_warnings(seconds: DataFrame, threshold: float = THRESHOLD, preceding: int = PRECEDING) -> DataFrame:
    """Add ``warning_acceleration``: the rolling minimum where it reaches the threshold, else null."""
    hours = seconds.withColumn("_hour", hour_bucket(F.unix_seconds("acceleration_time")))
    rolled = rolling_min(hours, "device_id", "_hour", ["acceleration_time"], "peak_acceleration", preceding)
    return rolled.withColumn("warning_acceleration", F.when(
        F.col("rolling_min") >= F.lit(threshold), F.col("rolling_min"))).drop("_hour", "rolling_min")
