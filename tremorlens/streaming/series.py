"""Series of peaks by minute, hour and day, brought up to date as peaks arrive.

Every distinct peak is stored once. A micro-batch then summarises again the minutes it
touches from the stored peaks, the hours from their minutes and the days from their
hours, however late a peak comes. Summaries are appended with the number of their
batch, and a reader takes the newest of each interval. So a batch that is tried again
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens import schemas
from tremorlens.operators import series
from tremorlens.session import use_utc
from tremorlens.sources import results, sinks
from tremorlens.streaming import jobs

# Devices are dealt to so many folders, so that reading one device opens few files.
SHARDS = 16
PEAKS = "device_id string, acceleration_time timestamp, peak_acceleration double, id string, hour string"
SUMMARIES = ("device_id string, start timestamp, first_time timestamp, first_peak double, last_time timestamp, "
             "last_peak double, min_peak double, max_peak double, max_time timestamp, points long, batch long, "
             "month string, shard int")
_INTERVAL = ["device_id", "start"]


def _shard(device: Column) -> Column:
    return F.pmod(F.xxhash64(device), F.lit(SHARDS)).cast("int")


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The last written summary of every interval."""
    last = F.max_by(F.struct(*series.SUMMARY), "batch").alias("last")
    return rows.groupBy(*_INTERVAL, *keys).agg(last).select(*_INTERVAL, *keys, "last.*")


def _keys(rows: DataFrame, key: str) -> list[str]:
    return [r[0] for r in rows.select(key).distinct().collect()]


def store_batch(batch: DataFrame, number: int, out: str) -> None:
    """Store the peaks of a micro-batch and summarise the intervals they fall into."""
    spark = batch.sparkSession
    good, _ = results.decode_results(batch.where(F.col("stream_name") == "peaks-out"))
    values = ["device_id", "acceleration_time", "peak_acceleration"]
    peaks = good.where("acceleration IS NOT NULL").select(
        "device_id", F.col("event_time").alias("acceleration_time"), F.col("acceleration").alias("peak_acceleration"))
    peaks = peaks.distinct().withColumns({"id": results.row_id("peaks", *values),
                                          "hour": F.date_format("acceleration_time", "yyyyMMddHH")}).persist()
    try:
        sinks.append_new(peaks, f"{out}/peaks", partition_by="hour", gather=True)
        second = F.unix_seconds("acceleration_time")
        first, last = peaks.agg(F.min(second), F.max(second)).first()
        if first is None:
            return
        finer = series.instants(sinks.read_parts(spark, f"{out}/peaks", PEAKS, "hour", _keys(peaks, "hour")))
        for resolution in series.RESOLUTIONS:
            touched = peaks.select("device_id", series.interval_start("acceleration_time", resolution).alias("_start"))
            # The span lets the scan skip files that hold other times of the same folders.
            begin, end = first // resolution * resolution, (last // resolution + 1) * resolution
            inside = finer.where((F.col("start") >= F.timestamp_seconds(F.lit(begin)))
                                 & (F.col("start") < F.timestamp_seconds(F.lit(end))))
            inside = inside.withColumn("_start", series.interval_start("start", resolution)).join(
                touched.distinct(), ["device_id", "_start"], "left_semi").drop("_start")
            rows = series.merge(inside, resolution).withColumns({
                "batch": F.lit(number).cast("long"), "month": F.date_format("start", "yyyyMM"),
                "shard": _shard(F.col("device_id"))})
            table = f"{out}/series/resolution={resolution}"
            rows.repartition("month", "shard").sortWithinPartitions("month", "shard", *_INTERVAL).write.mode(
                "append").partitionBy("month", "shard").parquet(table)
            # Months begin with a day, so an interval lies in the month of every longer one around it.
            months = _keys(touched.select(F.date_format("_start", "yyyyMM").alias("month")), "month")
            finer = _newest(sinks.read_parts(spark, table, SUMMARIES, "month", months))
    finally:
        peaks.unpersist()


def series_job(spark: SparkSession, source: str | DataFrame, out: str, available_now: bool = True,
               max_files_per_trigger: int | None = None) -> jobs.Run:
    """Result streams -> series of every device's peaks (see :func:`read_series`)."""
    messages = jobs.read_stream(spark, source, schemas.RESULT_MESSAGES, max_files_per_trigger)
    query = jobs.start_batches(messages, lambda b, n: store_batch(b, n, out), f"{out}/_ck/series", "series",
                               available_now)
    return jobs.run_queries([query], available_now)


def read_series(spark: SparkSession, out: str, resolution: int | None = None,
                device_id: str | None = None) -> DataFrame:
    """The stored series; only the folders of the resolution and device asked for are read."""
    use_utc(spark)
    wanted = series.RESOLUTIONS if resolution is None else [resolution]
    rows = sinks.read_parts(spark, f"{out}/series", f"{SUMMARIES}, resolution int", "resolution", wanted)
    if device_id is not None:
        rows = rows.where((F.col("shard") == _shard(F.lit(device_id))) & (F.col("device_id") == device_id))
    return _newest(rows, "resolution").select(*series.SERIES_COLUMNS)
