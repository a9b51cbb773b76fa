"""Stored warnings checked against the warnings that the stored peaks call for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import hour_bucket
from tremorlens.operators.detect import PRECEDING, THRESHOLD
from tremorlens.operators.rolling import rolling_min


def expected_warnings(peaks: DataFrame, threshold: float = THRESHOLD,
                      preceding: int = PRECEDING) -> DataFrame:
    """Warnings that the continuous service finds in stored peaks, which it takes as they arrive.

    ``peaks`` has device_id, peak_acceleration, acceleration_time, arrival_time, seq_no.
    """
    hours = peaks.withColumn("_hour", hour_bucket(F.unix_seconds("arrival_time")))
    rolled = rolling_min(hours, "device_id", "_hour", ["arrival_time", "seq_no"], "peak_acceleration", preceding)
    return rolled.where(F.col("rolling_min") >= F.lit(threshold)).select(
        "device_id", F.col("rolling_min").alias("warning_acceleration"),
        F.col("acceleration_time").alias("warning_time"))


def reconcile_warnings(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per device and time: 'both', 'missing' (only expected) or 'unexplained' (only stored).

    Both inputs have device_id, warning_acceleration, warning_time. They are put one
    below the other and grouped, which combines rows before they are sent and spreads
    a device over its times; a full outer join would do neither.
    """
    def side(rows: DataFrame, is_expected: bool) -> DataFrame:
        return rows.select("device_id", "warning_time", "warning_acceleration",
                           F.lit(is_expected).alias("expected"))
    value, is_expected = F.col("warning_acceleration"), F.col("expected")
    both = side(expected, True).unionByName(side(stored, False)).groupBy("device_id", "warning_time").agg(
        F.max(F.when(is_expected, value)).alias("expected_acceleration"),
        F.max(F.when(~is_expected, value)).alias("stored_acceleration"),
        F.bool_or(is_expected).alias("_expected"), F.bool_or(~is_expected).alias("_stored"))
    status = (F.when(F.col("_expected") & F.col("_stored"), "both")
              .when(F.col("_expected"), "missing").otherwise("unexplained"))
    return both.select("device_id", "warning_time", "expected_acceleration", "stored_acceleration",
                       status.alias("status"))
