"""Series of each device's peaks by minute, hour and day.

A summary of an interval holds its first, last, least and greatest value, so summaries
of short intervals merge into those of longer ones, and a plot of months keeps every
extreme while it reads few rows. A single value is a summary of its own instant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seconds of a minute, an hour and a day; each divides the next.
RESOLUTIONS = (60, 3600, 86400)
SUMMARY = ["first_time", "first_peak", "last_time", "last_peak", "min_peak", "max_peak", "max_time", "points"]
SERIES_COLUMNS = ["device_id", "resolution", "start", "first_peak", "last_peak", "min_peak", "max_peak",
                  "max_time", "points"]


def instants(peaks: DataFrame) -> DataFrame:
    """Summaries of single times: a device's greatest non-null peak at each ``acceleration_time``."""
    value = F.col("value")
    return (peaks.where("peak_acceleration IS NOT NULL").groupBy("device_id", F.col("acceleration_time").alias("start"))
            .agg(F.max("peak_acceleration").alias("value"))
            .select("device_id", "start", F.col("start").alias("first_time"), value.alias("first_peak"),
                    F.col("start").alias("last_time"), value.alias("last_peak"), value.alias("min_peak"),
                    value.alias("max_peak"), F.col("start").alias("max_time"),
                    F.lit(1).cast("long").alias("points")))


def interval_start(time: str, resolution: int):
    """Start of the interval that holds ``time``; intervals are counted from 1970 in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / F.lit(resolution)) * resolution)


def merge(summaries: DataFrame, resolution: int) -> DataFrame:
    """Summaries of intervals of ``resolution`` seconds, from those of shorter ones inside them.

    They combine before the shuffle, so a device with most of the rows sends few.
    """
    highest = F.struct(-F.col("max_peak"), F.col("max_time"))
    merged = summaries.groupBy("device_id", interval_start("start", resolution).alias("_start")).agg(
        F.min("first_time").alias("first_time"), F.min_by("first_peak", "first_time").alias("first_peak"),
        F.max("last_time").alias("last_time"), F.max_by("last_peak", "last_time").alias("last_peak"),
        F.min("min_peak").alias("min_peak"), F.max("max_peak").alias("max_peak"),
        F.min_by("max_time", highest).alias("max_time"), F.sum("points").alias("points"))
    return merged.select("device_id", F.col("_start").alias("start"), *SUMMARY)


def peak_series(peaks: DataFrame) -> DataFrame:
    """The series of all resolutions, each made from the next finer one."""
    rows, series = instants(peaks), []
    for resolution in RESOLUTIONS:
        rows = merge(rows, resolution)
        series.append(rows.withColumn("resolution", F.lit(resolution)).select(*SERIES_COLUMNS))
    return reduce(DataFrame.unionAll, series)
