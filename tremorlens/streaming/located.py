"""Continuous location of warnings while the device registry is itself a stream.

Registry versions can be read before or after the warnings they locate. Both are
stored as they come, one micro-batch after the other in a single query, so neither
can slip past the other. A batch locates its own warnings by all versions known so
far, and locates again the stored warnings that one of its new versions covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens import schemas
from tremorlens.operators.registry import locate, valid_at
from tremorlens.operators.sizing import broadcast_if_small
from tremorlens.session import use_utc
from tremorlens.sources import results, sinks
from tremorlens.streaming import jobs

_WARNING = ["device_id", "warning_acceleration", "warning_time"]
_VERSION = ["device_id", "country", "latitude", "longitude", "effective_from", "effective_to"]
_PLACE = ["latitude", "longitude", "version_from"]
WARNINGS = ("device_id string, warning_acceleration double, warning_time timestamp, warning_id string, "
            "day date")
LOCATED = f"{WARNINGS}, latitude double, longitude double, version_from timestamp, batch long, id string"


def _both(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """One stream of warnings and registry versions."""
    warnings = jobs.warning_records(messages).select(F.lit(True).alias("is_warning"), *_WARNING)
    rows = versions.select(F.lit(False).alias("is_warning"), *_VERSION)
    return warnings.unionByName(rows, allowMissingColumns=True)


def locate_batch(batch: DataFrame, number: int, out: str) -> None:
    """Store a batch's warnings and versions, and the places that follow from them.

    A batch that is tried again finds its rows stored and adds none.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        day = F.to_date("warning_time")
        warnings = (batch.where("is_warning").select(*_WARNING, results.row_id("warnings", *_WARNING).alias("warning_id"),
                                                     day.alias("day")).dropDuplicates(["warning_id"]))
        versions = (batch.where("NOT is_warning").select(*_VERSION, results.row_id("devices", *_VERSION).alias("id"))
                    .dropDuplicates(["id"]))
        sinks.append_new(versions, f"{out}/versions")
        sinks.append_new(warnings, f"{out}/warnings", id_col="warning_id", partition_by="day")

        known = spark.read.schema(WARNINGS).parquet(f"{out}/warnings")
        span = versions.agg(F.min("effective_from"), F.max(F.coalesce("effective_to", F.lit("9999-01-01").cast("timestamp")))).first()
        new = versions.select(*(F.col(c).alias(f"_r_{c}") for c in _VERSION))
        covered = known.where(F.col("day").between(*(F.to_date(F.lit(t)) for t in span))).join(
            broadcast_if_small(new), (F.col("device_id") == F.col("_r_device_id"))
            & valid_at(F.date_trunc("second", "warning_time"), "_r_"), "left_semi")
        touched = warnings.unionByName(covered).dropDuplicates(["warning_id"])
        registry = spark.read.schema(versions.schema).parquet(f"{out}/versions")
        located = locate(touched, registry, "warning_time", touched.columns, with_version=True).withColumns({
            "batch": F.lit(number).cast("long"),
            "id": F.concat("warning_id", F.lit(f":{number}"))})
        sinks.append_new(located, f"{out}/located", partition_by="day")
    finally:
        batch.unpersist()


def locate_job(spark: SparkSession, source: str | DataFrame, registry: str | DataFrame, out: str,
               available_now: bool = True, max_files_per_trigger: int | None = None) -> jobs.Run:
    """Warnings stream and registry stream -> located warnings (see :func:`read_located`).

    Both inputs may keep coming, in any order. A warning of an unknown device is kept
    without a place until a version covers it.
    """
    messages = jobs.read_stream(spark, source, schemas.RESULT_MESSAGES, max_files_per_trigger)
    versions = jobs.read_stream(spark, registry, schemas.DEVICES, max_files_per_trigger)
    query = jobs.start_batches(_both(messages, versions), lambda b, n: locate_batch(b, n, out),
                               f"{out}/_ck/locate", "locate", available_now)
    return jobs.run_queries([query], available_now)


def read_located(spark: SparkSession, out: str) -> DataFrame:
    """Every stored warning once, with the place that all versions read so far give it."""
    use_utc(spark)
    rows = spark.read.schema(LOCATED).parquet(f"{out}/located")
    last = F.max_by(F.struct(*_WARNING, *_PLACE), "batch").alias("last")
    return rows.groupBy("warning_id").agg(last).select("last.*")
