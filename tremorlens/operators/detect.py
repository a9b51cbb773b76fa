"""Batch detection: accelerations, per-second peaks, rolling minimum, warnings.

Plan shape: sensor records are narrowed to (device, second, seq_no,
acceleration). Repeated deliveries are removed by an aggregate that combines
copies inside each map task before its shuffle, so even a record delivered
millions of times moves once per task. The per-second aggregate combines
partially before its own, 30-odd times smaller, shuffle. Only peaks are then
partitioned by (device, hour) for the rolling-minimum window: an hour holds
at most 3600 peaks of a device, whatever the raw volume, so no task grows
with a hot device. A few rows per (device, hour) carry the frame across
hour boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import (
    acceleration,
    epoch_second,
    finite,
    hour_bucket,
    sample_timestamp,
    second_timestamp,
)
from tremorlens.operators.rolling import rolling_min

# Warning rule: minimum of the current peak and three before it, inclusive.
THRESHOLD = 0.5
PRECEDING = 3
BUCKET_SECONDS = 3600

PEAK_COLUMNS = ["device_id", "count_accel", "peak_acceleration", "acceleration_time"]
WARNING_COLUMNS = ["device_id", "warning_acceleration", "warning_time"]


SAMPLE_COLUMNS = ["device_id", "x", "y", "z", "sample_t"]


def sample_columns(readings: DataFrame) -> DataFrame:
    """The sample fields of readings: device_id, x, y, z, sample_t."""
    return readings.select(*SAMPLE_COLUMNS)


def sensor_records(readings: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Records usable for detection, narrowed to the columns detection needs.

    Drops records without a device or with a null or non-finite sensor
    time. Output: device_id, seq_no, ingest_time, _sec, _bucket, acceleration.
    """
    kept = readings.where(F.col("device_id").isNotNull() & finite("sample_t"))
    sec = epoch_second("sample_t")
    return kept.select(
        "device_id", "seq_no", "ingest_time",
        sec.alias("_sec"),
        hour_bucket(sec, bucket_seconds).alias("_bucket"),
        acceleration("y", "z").alias("acceleration"),
    ).where(F.col("_sec").isNotNull())


def accelerations(readings: DataFrame) -> DataFrame:
    """Per record: seq_no, ingest_time, device_id, acceleration, sample_tt."""
    return (readings.where(F.col("device_id").isNotNull())
            .select("seq_no", "ingest_time", "device_id",
                    acceleration("y", "z").alias("acceleration"),
                    sample_timestamp("sample_t").alias("sample_tt"))
            .dropDuplicates(["seq_no"]))


def ingest_audit(readings: DataFrame) -> DataFrame:
    """Per record: seq_no, ingest_time, shard_id, device_id, sample_tt."""
    return (readings.select("seq_no", "ingest_time", "shard_id", "device_id",
                            sample_timestamp("sample_t").alias("sample_tt"))
            .dropDuplicates(["seq_no"]))


def bucketed_peaks(records: DataFrame) -> DataFrame:
    """Peaks per (device, second), keeping ``_bucket`` and ``_sec``.

    Repeated deliveries of one record share ``seq_no`` and are counted once.
    """
    unique = records.dropDuplicates(["device_id", "_bucket", "_sec", "seq_no"])
    return unique.groupBy("device_id", "_bucket", "_sec").agg(
        F.count("acceleration").cast("int").alias("count_accel"),
        F.max("acceleration").alias("peak_acceleration"),
    )


def peak_per_second(readings: DataFrame) -> DataFrame:
    """Count and maximum of non-null accelerations per device and second."""
    peaks = bucketed_peaks(sensor_records(readings))
    return peaks.select("device_id", "count_accel", "peak_acceleration",
                        second_timestamp("_sec").alias("acceleration_time"))


def rolled_peaks(peaks: DataFrame, preceding: int = PRECEDING) -> DataFrame:
    """Bucketed peaks with ``rolling_min`` over this and ``preceding`` earlier peaks."""
    return rolling_min(peaks, "device_id", "_bucket", ["_sec"], "peak_acceleration",
                       preceding=preceding)


def rolling_min_peak(readings: DataFrame, preceding: int = PRECEDING) -> DataFrame:
    """Per peak: device_id, acceleration_time, peak_acceleration, rolling_min."""
    rolled = rolled_peaks(bucketed_peaks(sensor_records(readings)), preceding)
    return rolled.select("device_id", second_timestamp("_sec").alias("acceleration_time"),
                         "peak_acceleration", "rolling_min")


def warnings_from_rolled(rolled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Peaks whose rolling minimum reaches the threshold (inclusive)."""
    return rolled.where(F.col("rolling_min") >= F.lit(threshold)).select(
        "device_id", F.col("rolling_min").alias("warning_acceleration"),
        second_timestamp("_sec").alias("warning_time"))


def warnings_from_records(records: DataFrame, threshold: float = THRESHOLD,
                          preceding: int = PRECEDING) -> DataFrame:
    """Sustained-shaking warnings from sensor records (see ``sensor_records``)."""
    return warnings_from_rolled(rolled_peaks(bucketed_peaks(records), preceding), threshold)


def sustained_shaking(readings: DataFrame, threshold: float = THRESHOLD,
                      preceding: int = PRECEDING) -> DataFrame:
    """Which devices saw sustained shaking, and when."""
    return warnings_from_records(sensor_records(readings), threshold, preceding)
