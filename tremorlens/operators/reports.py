"""Inspection queries over the stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEAK_REPORT_COLUMNS = ["device_id", "count_acceleration", "peak_acceleration",
                       "acceleration_time"]


def table_counts(peaks: DataFrame, warnings: DataFrame) -> DataFrame:
    """Row count of each stored table; both rows appear even when empty."""
    return (peaks.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("peak_accel").alias("table"), "row_count")
        .unionByName(warnings.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("warnings").alias("table"), "row_count")))


def warned_devices(warnings: DataFrame) -> DataFrame:
    """Distinct devices with a stored warning (ids compared exactly)."""
    return warnings.select("device_id").distinct()


def devices_per_second(peaks: DataFrame, after, limit: int = 500) -> DataFrame:
    """Stored peak rows per second after ``after`` (not distinct), earliest first."""
    t = F.lit(after).cast("timestamp")
    return (peaks.where(F.col("acceleration_time") > t)
            .groupBy("acceleration_time").agg(F.count(F.lit(1)).alias("device_count"))
            .orderBy("acceleration_time").limit(limit))


def device_warnings(warnings: DataFrame, device: str) -> DataFrame:
    """One device's stored warnings in time order."""
    return (warnings.where(F.col("device_id") == F.lit(device))
            .select("device_id", "warning_acceleration", "warning_time")
            .orderBy(F.col("warning_time").asc_nulls_first(),
                     F.col("warning_acceleration").asc_nulls_first()))


def _peak_order():
    return [F.col("acceleration_time").asc_nulls_first(),
            F.col("count_acceleration").asc_nulls_first(),
            F.col("peak_acceleration").asc_nulls_first()]


def device_peaks(peaks: DataFrame, device: str, limit: int = 400, since=None) -> DataFrame:
    """One device's earliest stored peaks, optionally from ``since`` on (a top-k)."""
    cond = F.col("device_id") == F.lit(device)
    if since is not None:
        cond = cond & (F.col("acceleration_time") >= F.lit(since).cast("timestamp"))
    return peaks.where(cond).select(*PEAK_REPORT_COLUMNS).orderBy(*_peak_order()).limit(limit)


def peaks_at_instant(peaks: DataFrame, at, limit: int = 400) -> DataFrame:
    """All devices' stored peaks for one second, by device (a top-k)."""
    return (peaks.where(F.col("acceleration_time") == F.lit(at).cast("timestamp"))
            .select(*PEAK_REPORT_COLUMNS)
            .orderBy(F.col("device_id").asc_nulls_first(), *_peak_order()[1:]).limit(limit))
