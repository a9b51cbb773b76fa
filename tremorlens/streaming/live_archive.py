"""The sensor archive kept up to date from the live input.

Samples are stored once as they arrive. A micro-batch then builds the records of the
seconds it touches again, from all samples stored for them, and appends them with the
number of the batch. A reader takes the newest record of a device and second, so a late
sample changes its record and never adds another one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens import schemas
from tremorlens.functions.signal import epoch_second, finite, second_timestamp
from tremorlens.operators.recording import RECORD_COLUMNS, build_records
from tremorlens.session import use_utc
from tremorlens.sources import sinks, wire
from tremorlens.sources.archive_store import area_of
from tremorlens.streaming import jobs

SAMPLES = ("seq_no long, arrival_time timestamp, device_id string, x double, y double, z double, "
           "sample_t double, second timestamp, hour string")
RECORDS = ("country string, device_id string, second timestamp, x array<double>, y array<double>, "
           "z array<double>, end_t double, rate double, batch long, day string, area string")
_SECOND = ["device_id", "second"]


def _day(time: str) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


def _keys(rows: DataFrame, key: Column) -> list[str]:
    return [r[0] for r in rows.select(key).distinct().collect()]


def _newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The last written record of each second, or of each second in each area."""
    values = [c for c in RECORD_COLUMNS if c not in _SECOND]
    last = F.max_by(F.struct(*values), "batch").alias("last")
    return rows.groupBy(*_SECOND, *keys).agg(last).select(*_SECOND, *keys, "last.*")


def archive_batch(batch: DataFrame, number: int, devices: DataFrame, out: str) -> None:
    """Store the samples of a micro-batch and build the records they belong to."""
    spark = batch.sparkSession
    decoded = wire.decode_all(batch).dropDuplicates(["seq_no"]).persist()
    try:
        bad = decoded.where("reason IS NOT NULL").select(*wire.QUARANTINE_COLUMNS)
        sinks.append_new(bad.withColumn("hour", F.date_format("arrival_time", "yyyyMMddHH")), f"{out}/quarantine",
                         id_col="seq_no", partition_by="hour")
        samples = decoded.where(F.col("reason").isNull() & F.col("device_id").isNotNull() & finite("sample_t"))
        samples = samples.withColumn("second", second_timestamp(epoch_second("sample_t"))).where(
            "second IS NOT NULL").withColumn("hour", F.date_format("second", "yyyyMMddHH")).select(
            "seq_no", "arrival_time", "device_id", "x", "y", "z", "sample_t", "second", "hour")
        sinks.append_new(samples, f"{out}/samples", id_col="seq_no", partition_by="hour", gather=True)

        second = F.unix_seconds("second")
        first, last = samples.agg(F.min(second), F.max(second)).first()
        if first is None:
            return
        inside = F.col("second").between(*(F.timestamp_seconds(F.lit(s)) for s in (first, last)))
        known = sinks.read_parts(spark, f"{out}/samples", SAMPLES, "hour", _keys(samples, F.col("hour")))
        known = known.where(inside).join(samples.select(*_SECOND).distinct(), _SECOND, "left_semi")
        records = build_records(known.drop("second", "hour"), devices).withColumns({
            "batch": F.lit(number).cast("long"), "day": _day("second"), "area": area_of(F.col("country"))})

        # A device that has since been registered elsewhere leaves an empty record where it was.
        stored = sinks.read_parts(spark, f"{out}/records", RECORDS, "day", _keys(samples, _day("second"))).where(inside)
        moved = _newest(stored, "area").where("end_t IS NOT NULL").join(
            records.select(*_SECOND, "batch", "day", F.col("area").alias("now")), _SECOND).where("area <> now")
        empty = moved.select("country", *_SECOND, *(F.lit(None).cast(t).alias(c) for c, t in (
            ("x", "array<double>"), ("y", "array<double>"), ("z", "array<double>"), ("end_t", "double"))),
            "rate", "batch", "day", "area")
        records.unionByName(empty).hint("rebalance", "day", "area").write.mode("append").partitionBy(
            "day", "area").parquet(f"{out}/records")
    finally:
        decoded.unpersist()


def archive_job(spark: SparkSession, source: str | DataFrame, devices: Callable[[], DataFrame], out: str,
                available_now: bool = True, max_files_per_trigger: int | None = None) -> jobs.Run:
    """Raw input records -> archive records (see :func:`read_records`) and ``out/quarantine``.

    ``devices`` is called for every batch, so that records get the countries known then.
    """
    messages = jobs.read_stream(spark, source, schemas.WIRE_MESSAGES, max_files_per_trigger)
    query = jobs.start_batches(messages, lambda b, n: archive_batch(b, n, devices(), out), f"{out}/_ck/archive",
                               "archive", available_now)
    return jobs.run_queries([query], available_now)


def read_records(spark: SparkSession, out: str, country: str | None = None,
                 days: list[dt.date] | None = None) -> DataFrame:
    """Archive records kept so far; only the folders of the days and country asked for are read."""
    use_utc(spark)
    if days is None:
        rows = spark.read.schema(RECORDS).parquet(f"{out}/records")
    else:
        rows = sinks.read_parts(spark, f"{out}/records", RECORDS, "day", days)
    if country is None:  # records that moved are found where they are now
        rows = rows.where("end_t IS NOT NULL")
    else:
        rows = rows.where(F.col("area") == F.lit("x" + country.encode().hex().upper()))
    return _newest(rows).where("end_t IS NOT NULL").select(*RECORD_COLUMNS)
