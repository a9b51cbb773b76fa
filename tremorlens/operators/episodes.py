"""Shaking episodes: runs of a device's warnings without a long quiet gap.

A warning starts a new episode when the device's previous warning is more
than ``gap_seconds`` earlier (or there is none). Both steps are running
maxima over a device's time order: the previous warning time, then the
latest episode start at or before each warning. Each is computed inside
(device, hour) and completed with a carry from the device's earlier hours,
so no task holds all of one device's warnings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.functions.signal import hour_bucket

EPISODE_COLUMNS = ["device_id", "episode_start", "episode_end", "warnings",
                   "max_warning_acceleration"]
GAP_SECONDS = 30


def running_max(df: DataFrame, key: str, bucket: str, order: str, value: Column | str,
                out: str, inclusive: bool) -> DataFrame:
    """``out`` = max of ``value`` over the key's rows up to this one (or before it).

    ``bucket`` must not decrease along ``order`` within a key.
    """
    value = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_v", value)
    frame = (Window.partitionBy(key, bucket).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    d = d.withColumn("_in", F.max("_v").over(frame))
    per_bucket = d.groupBy(key, bucket).agg(F.max("_v").alias("_bm"))
    carry = per_bucket.select(key, bucket, F.max("_bm").over(
        Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    joined = d.join(carry, [key, bucket], "left")
    return joined.withColumn(out, F.greatest("_in", "_carry")).drop("_v", "_in", "_carry")


def shaking_episodes(warnings: DataFrame, gap_seconds: int = GAP_SECONDS,
                     bucket_seconds: int = 3600) -> DataFrame:
    """One row per episode: device, first and last warning time, warnings, strongest value."""
    w = warnings.select("device_id", "warning_acceleration",
                        F.unix_seconds("warning_time").alias("_t"))
    w = w.withColumn("_b", hour_bucket(F.col("_t"), bucket_seconds))
    w = running_max(w, "device_id", "_b", "_t", "_t", "_prev", inclusive=False)
    starts = F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_seconds),
                    F.col("_t"))
    w = running_max(w, "device_id", "_b", "_t", starts, "_start", inclusive=True)
    episodes = w.groupBy("device_id", "_start").agg(
        F.max("_t").alias("_end"), F.count(F.lit(1)).alias("warnings"),
        F.max("warning_acceleration").alias("max_warning_acceleration"))
    return episodes.select("device_id", F.timestamp_seconds("_start").alias("episode_start"),
                           F.timestamp_seconds("_end").alias("episode_end"), "warnings",
                           "max_warning_acceleration")
