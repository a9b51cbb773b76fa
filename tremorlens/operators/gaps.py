"""Dropouts inside sensor bursts: seconds a device skipped between two of its
seconds with samples, when the silence is short enough to lie inside one
burst. The previous second of each device comes from the skew-safe running
maximum of ``operators.episodes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import epoch_second, hour_bucket
from tremorlens.operators.episodes import running_max

GAP_COLUMNS = ["device_id", "gap_start", "gap_end", "missing_seconds"]
# Longest silence still counted as a dropout inside a burst, in seconds.
MAX_GAP_SECONDS = 10


def sample_gaps(samples: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per run of missing seconds (1 to ``max_gap_seconds`` long)."""
    secs = (samples.select("device_id", epoch_second("sample_t").alias("_t"))
            .where(F.col("_t").isNotNull() & F.col("device_id").isNotNull()).distinct())
    secs = secs.withColumn("_b", hour_bucket(F.col("_t")))
    secs = running_max(secs, "device_id", "_b", "_t", "_t", "_prev", inclusive=False)
    missing = F.col("_t") - F.col("_prev") - 1
    gaps = secs.where(F.col("_prev").isNotNull() & (missing >= 1) & (missing <= max_gap_seconds))
    return gaps.select("device_id", F.timestamp_seconds(F.col("_prev") + 1).alias("gap_start"),
                       F.timestamp_seconds(F.col("_t") - 1).alias("gap_end"),
                       missing.alias("missing_seconds"))


def late_seconds(late: DataFrame) -> DataFrame:
    """Late records per device and sensor second (from ``late.late_readings``)."""
    return (late.groupBy("device_id", F.timestamp_seconds(epoch_second("sample_t"))
                         .alias("acceleration_time"))
            .agg(F.count(F.lit(1)).alias("late_records"),
                 F.max("behind").alias("max_behind")))
