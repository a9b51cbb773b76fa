"""Batch jobs over the stored tables in ``folder``.

Each job takes ``(spark, folder)`` plus optional parameters and returns a
DataFrame. Jobs that publish or store rows also write them, below the run
folder of ``tremorlens.session.run_folder`` unless a target is given.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.operators import (
    alerts,
    detect,
    epicentres,
    episodes,
    gaps,
    history,
    lag,
    late,
    onsets,
    quakes,
    reconcile,
    recording,
    registry,
    reports,
    series,
    stagger,
    tuning,
)
from tremorlens.operators.sizing import broadcast_if_small
from tremorlens.plans import params as P
from tremorlens.session import run_folder, table_folder, use_utc
from tremorlens.sources import archive as arch
from tremorlens.sources import archive_store
from tremorlens.sources import results, sinks, wire
from tremorlens.sources.tables import read_table, spread


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "readings")


# --- detection over readings -------------------------------------------------

def sustained_shaking(spark: SparkSession, folder: str) -> DataFrame:
    """Readings -> per-second peaks -> rolling minimum -> warnings."""
    return detect.sustained_shaking(_readings(spark, folder))


def shaking_episodes(spark: SparkSession, folder: str,
                     gap_seconds: int = episodes.GAP_SECONDS) -> DataFrame:
    """Per device, episodes of sustained shaking: start, end, warnings, strongest value."""
    return episodes.shaking_episodes(detect.sustained_shaking(_readings(spark, folder)),
                                     gap_seconds)


def peak_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Count and maximum of accelerations per device and sensor second."""
    return detect.peak_per_second(_readings(spark, folder))


def rolling_min_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per peak, the minimum over it and up to three peaks before it."""
    return detect.rolling_min_peak(_readings(spark, folder))


def accelerations(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the horizontal acceleration and the sensor timestamp."""
    return detect.accelerations(_readings(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival time, shard, device and sensor time of every record."""
    return detect.ingest_audit(_readings(spark, folder))


def late_readings(spark: SparkSession, folder: str,
                  lateness_seconds: float = P.LATENESS_SECONDS) -> DataFrame:
    """Records arriving too late for the peak stage's wait."""
    return late.late_readings(_readings(spark, folder), lateness_seconds)


def late_seconds(spark: SparkSession, folder: str,
                 lateness_seconds: float = P.LATENESS_SECONDS) -> DataFrame:
    """Per device and second, how many records arrived too late and by how much."""
    return gaps.late_seconds(late.late_readings(_readings(spark, folder), lateness_seconds))


def ingest_lag(spark: SparkSession, folder: str,
               wait_seconds: float = P.LATENESS_SECONDS) -> DataFrame:
    """Per device, how long records take to arrive after their sensor time."""
    return lag.ingest_lag(_readings(spark, folder), wait_seconds)


def stagger_peaks(spark: SparkSession, folder: str,
                  range_seconds: float = P.STAGGER_RANGE_SECONDS) -> DataFrame:
    """Per-second peaks under arrival-driven stagger windows."""
    return stagger.stagger_peaks(_readings(spark, folder), range_seconds)


def stagger_warnings(spark: SparkSession, folder: str,
                     range_seconds: float = P.STAGGER_RANGE_SECONDS) -> DataFrame:
    """Warnings over stagger-window peaks, in window-opening order."""
    return stagger.stagger_warnings(_readings(spark, folder), range_seconds)


def stagger_alerts(spark: SparkSession, folder: str,
                   range_seconds: float = P.STAGGER_RANGE_SECONDS) -> DataFrame:
    """Each device's first warning as the stagger-window service emits it."""
    return stagger.stagger_alerts(stagger.stagger_warnings(_readings(spark, folder),
                                                           range_seconds))


def tune_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings, devices and events that every threshold and frame length would give.

    The peaks that can warn at all are stored once, so that readings are scanned once.
    """
    peaks = detect.bucketed_peaks(detect.sensor_records(_readings(spark, folder)))
    minima = tuning.frame_minima(peaks)
    stored = f"{run_folder(spark, 'tuning')}/minima"
    minima.write.parquet(stored)
    return tuning.compare_settings(spark.read.schema(minima.schema).parquet(stored))


def warning_lead_times(spark: SparkSession, folder: str,
                       gap_seconds: int = quakes.GAP_SECONDS) -> DataFrame:
    """Per earthquake and device, the time from the first warning to its strongest shaking."""
    peaks = detect.bucketed_peaks(detect.sensor_records(_readings(spark, folder)))
    stored = f"{run_folder(spark, 'lead-times')}/peaks"
    peaks.write.parquet(stored)
    peaks = spark.read.schema(peaks.schema).parquet(stored)
    warnings = detect.warnings_from_rolled(detect.rolled_peaks(peaks))
    timed = peaks.withColumn("acceleration_time", detect.second_timestamp("_sec"))
    return quakes.lead_times(timed, warnings, _devices(spark, folder), gap_seconds)


def pick_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """First weak waves at every sensor, and how much sooner than its warnings they come."""
    readings = _readings(spark, folder)
    return onsets.pick_onsets(readings, detect.sustained_shaking(readings))


def encode_peaks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Peaks as peaks-stream JSON messages, written to the peaks stream folder."""
    peaks = detect.peak_per_second(_readings(spark, folder))
    msgs = peaks.select("device_id", "acceleration_time",
                        sinks.peak_message().alias("message"))
    out = out or f"{run_folder(spark, 'streams')}/peaks-out"
    msgs.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def encode_warnings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Warnings as warnings-stream JSON messages, written to the warnings stream folder."""
    warns = detect.sustained_shaking(_readings(spark, folder))
    msgs = warns.select("device_id", "warning_time", sinks.warning_message().alias("message"))
    out = out or f"{run_folder(spark, 'streams')}/warnings-out"
    msgs.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def publish_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Readings as input-stream messages keyed by device, written by shard."""
    r = _readings(spark, folder).where(F.col("device_id").isNotNull()).dropDuplicates(["seq_no"])
    msgs = r.select("seq_no", F.col("device_id").alias("partition_key"),
                    sinks.shard_of(F.col("device_id")).alias("shard"),
                    sinks.reading_message().alias("message"), "sample_t")
    out = out or run_folder(spark, "input-stream")
    sinks.write_messages(msgs, out, device="partition_key")
    return spark.read.parquet(out).select("seq_no", "partition_key", "shard", "message")


# --- the raw input stream ------------------------------------------------------

def _wire(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "wire_messages"))


def decode_messages(spark: SparkSession, folder: str,
                    quarantine: str | None = None) -> DataFrame:
    """Typed sample rows of the raw input records; bad records quarantined.

    Records are decoded once and written to one table split by outcome; the
    accepted part is returned and the rejected part is the quarantine.
    """
    msgs = _wire(spark, folder)
    target = quarantine or f"{run_folder(spark, 'decoded')}/wire_messages"
    rejected = F.col("reason").isNotNull()
    decoded = wire.decode_all(msgs).select(*wire.DECODED_COLUMNS,
                                           F.when(rejected, F.col("data")).alias("data"), "reason")
    return sinks.split_by_outcome(decoded, target).select(*wire.DECODED_COLUMNS)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw input records that cannot be decoded, with the reason."""
    return wire.quarantine_messages(_wire(spark, folder))


def warnings_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Batch detection over the raw input log: decode, peaks, warnings."""
    good, _ = wire.decode_wire(_wire(spark, folder))
    records = detect.sensor_records(good.withColumnRenamed("arrival_time", "ingest_time"))
    return detect.warnings_from_records(records)


# --- registry ---------------------------------------------------------------------

def _devices(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "devices")


def active_devices(spark: SparkSession, folder: str, as_of: str = P.REGISTRY_AS_OF) -> DataFrame:
    """Devices active at ``as_of`` with their location then."""
    return registry.active_devices(_devices(spark, folder), as_of)


def active_device_count(spark: SparkSession, folder: str,
                        as_of: str = P.REGISTRY_AS_OF) -> DataFrame:
    """Number of devices active at ``as_of``."""
    return registry.active_device_count(_devices(spark, folder), as_of)


def active_readings(spark: SparkSession, folder: str, as_of: str = P.REGISTRY_AS_OF) -> DataFrame:
    """Readings of the devices active at ``as_of``."""
    return registry.active_readings(_readings(spark, folder), _devices(spark, folder), as_of)


# --- stored result tables -----------------------------------------------------------

def _results(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return spread(read_table(spark, folder, "result_messages"))


def _warnings(spark: SparkSession, folder: str, mentions: str | None = None) -> DataFrame:
    return results.stored_warnings(_mentioning(_results(spark, folder), mentions))


def _peaks(spark: SparkSession, folder: str, mentions: str | None = None) -> DataFrame:
    return results.stored_peaks(_mentioning(_results(spark, folder), mentions))


def _mentioning(messages: DataFrame, text: str | None) -> DataFrame:
    """Records whose raw JSON can hold ``text`` as a value, before any parsing.

    A record whose decoded device id or time equals ``text`` carries it
    verbatim, unless its JSON escapes characters; records with a backslash are
    therefore kept too. Reports on one device or one second then parse only
    the records that can match instead of the whole stream.
    """
    if text is None:
        return messages
    return messages.where(F.col("data").contains(text) | F.col("data").contains("\\"))


def decode_result_messages(spark: SparkSession, folder: str,
                           quarantine: str | None = None) -> DataFrame:
    """Typed peak and warning rows of the result streams; rejects quarantined.

    Records are decoded once and written to one table split by outcome; the
    accepted part is returned and the rejected part is the quarantine.
    """
    msgs = _results(spark, folder)
    target = quarantine or f"{run_folder(spark, 'decoded')}/result_messages"
    rejected = F.col("reason").isNotNull()
    decoded = results.classify_results(msgs).select(
        *results.DECODED_COLUMNS, "stream_name", "shard_id",
        F.when(rejected, F.col("data")).alias("data"), "reason")
    return sinks.split_by_outcome(decoded, target).select(*results.DECODED_COLUMNS)


def _accepted(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Distinct decoded rows of one kind; rejected records are quarantined."""
    decoded = decode_result_messages(spark, folder)
    return results.distinct_rows(decoded.where(F.col("kind") == kind))


def _stored_by_day(rows: DataFrame, time: str, table: str) -> DataFrame:
    """Append to a table partitioned by day, and read the table."""
    dated = rows.withColumn("day", F.to_date(time))
    sinks.append_new(dated, table, partition_by="day")
    return rows.sparkSession.read.schema(dated.schema).parquet(table).select(*rows.columns)


def store_peaks(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append decoded peaks to ``peak_accel`` once each; returns the table.

    The table is partitioned by day, and only the days being written are
    read back to skip rows already stored.
    """
    table = table or f"{table_folder(spark, folder)}/peak_accel"
    rows = results.peaks_table(_accepted(spark, folder, "peaks")).select(
        *reports.PEAK_REPORT_COLUMNS, "id")
    return _stored_by_day(rows, "acceleration_time", table)


def store_warnings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append decoded warnings to ``warnings`` once each; returns the table."""
    table = table or f"{table_folder(spark, folder)}/warnings"
    cols = ["device_id", "warning_acceleration", "warning_time", "id"]
    rows = results.warnings_table(_accepted(spark, folder, "warnings")).select(*cols)
    return _stored_by_day(rows, "warning_time", table)


def reconcile_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored warnings compared with those that the stored peaks call for."""
    return reconcile.reconcile_warnings(reconcile.expected_warnings(_peaks(spark, folder)),
                                        _warnings(spark, folder))


def peak_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every device's stored peaks as series of minutes, hours and days."""
    return series.peak_series(_peaks(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored result table."""
    return reports.table_counts(_peaks(spark, folder), _warnings(spark, folder))


def warned_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices with a stored warning."""
    return reports.warned_devices(_warnings(spark, folder))


def devices_per_second(spark: SparkSession, folder: str, after: str = P.REPORT_AFTER,
                       limit: int = P.SECONDS_LIMIT) -> DataFrame:
    """Stored peak rows per second after ``after``, earliest first."""
    return reports.devices_per_second(_peaks(spark, folder), after, limit)


def device_warnings(spark: SparkSession, folder: str, device: str = P.REPORT_DEVICE) -> DataFrame:
    """One device's stored warnings in time order."""
    return reports.device_warnings(_warnings(spark, folder, device), device)


def device_peaks(spark: SparkSession, folder: str, device: str = P.REPORT_DEVICE,
                 limit: int = P.PEAKS_LIMIT) -> DataFrame:
    """One device's earliest stored peaks, for plotting."""
    return reports.device_peaks(_peaks(spark, folder, device), device, limit)


def device_peaks_since(spark: SparkSession, folder: str, device: str = P.REPORT_SINCE_DEVICE,
                       since: str = P.REPORT_SINCE, limit: int = P.SECONDS_LIMIT) -> DataFrame:
    """One device's stored peaks from ``since`` on, earliest first."""
    return reports.device_peaks(_peaks(spark, folder, device), device, limit, since)


def peaks_at_instant(spark: SparkSession, folder: str, at: str = P.REPORT_AT,
                     limit: int = P.PEAKS_LIMIT) -> DataFrame:
    """All devices' stored peaks for one second."""
    # Stored times are texts with milliseconds; the instant's text must occur.
    text = pd.Timestamp(at).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    return reports.peaks_at_instant(_peaks(spark, folder, text), at, limit)


# --- alerts -------------------------------------------------------------------------

def locate_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored warning with the device's location at its second."""
    w = _warnings(spark, folder).select("device_id", "warning_acceleration", "warning_time",
                                        "id")
    located = alerts.locate_warnings(w, _devices(spark, folder))
    return located.select("device_id", "warning_acceleration", "warning_time",
                          "latitude", "longitude")


def earthquakes(spark: SparkSession, folder: str, gap_seconds: int = quakes.GAP_SECONDS) -> DataFrame:
    """Catalogue of earthquakes from all stored warnings."""
    return quakes.earthquakes(_warnings(spark, folder), _devices(spark, folder), gap_seconds)


def earthquake_origins(spark: SparkSession, folder: str,
                       gap_seconds: int = quakes.GAP_SECONDS) -> DataFrame:
    """Where and when the earthquakes in the stored warnings began."""
    return epicentres.quake_origins(_warnings(spark, folder), _devices(spark, folder), gap_seconds)


def first_alert_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's earliest-arriving stored warning."""
    return alerts.first_alert_per_device(_warnings(spark, folder))


def _located_first(spark: SparkSession, folder: str) -> DataFrame:
    first = alerts.first_alert_per_device(_warnings(spark, folder))
    return alerts.locate_warnings(first.drop("arrival_time"), _devices(spark, folder))


def located_first_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's first warning with its location at that second."""
    return _located_first(spark, folder).select(
        "device_id", "warning_acceleration", "warning_time", "latitude", "longitude")


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The headline and details texts of every alert."""
    return alerts.alert_messages(_located_first(spark, folder))


def subscriber_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """One clean (protocol, endpoint) row per configured recipient."""
    use_utc(spark)
    return alerts.subscriber_endpoints(read_table(spark, folder, "subscribers"))


def alert_outbox(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every alert message addressed to every recipient, stored once per row."""
    msgs = alerts.alert_messages(_located_first(spark, folder))
    recipients = alerts.subscriber_endpoints(read_table(spark, folder, "subscribers"))
    outbox = alerts.address(msgs, recipients).withColumn(
        "id", results.row_id("outbox", "device_id", "part", "protocol", "endpoint"))
    table = table or f"{table_folder(spark, folder)}/outbox"
    sinks.append_new(outbox, table)
    return spark.read.parquet(table).select(*alerts.OUTBOX_COLUMNS)


def alert_earthquakes(spark: SparkSession, folder: str,
                      gap_seconds: int = quakes.GAP_SECONDS) -> DataFrame:
    """The messages that the first report of every earthquake sends to each recipient."""
    first = quakes.first_reports(_warnings(spark, folder), gap_seconds)
    located = alerts.locate_warnings(first.select("device_id", "warning_acceleration", "warning_time"),
                                     _devices(spark, folder))
    return alerts.address(alerts.alert_messages(located, half_up=True),
                          alerts.subscriber_endpoints(read_table(spark, folder, "subscribers")))


def first_alert_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Only the first device that reports shaking alerts, located."""
    first = alerts.first_alert_overall(_warnings(spark, folder))
    located = alerts.locate_warnings(first, _devices(spark, folder))
    return located.select("device_id", "warning_acceleration", "warning_time",
                          "arrival_time", "latitude", "longitude")


# --- the archive ----------------------------------------------------------------------

def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "archive_records")


def scan_archive(spark: SparkSession, folder: str, country: str = P.COUNTRY,
                 start: str = P.REPLAY_START, end: str = P.REPLAY_END,
                 devices: list[str] | None = None) -> DataFrame:
    """Archive records of one country, time range and device list."""
    return arch.scan_archive(_archive(spark, folder), start, end, devices, country)


def flatten_records(spark: SparkSession, folder: str,
                    quarantine: str | None = None) -> DataFrame:
    """One row per archived sample; rejected records quarantined."""
    samples, bad = arch.flatten_records(_archive(spark, folder))
    quarantine = quarantine or f"{run_folder(spark, 'quarantine')}/archive_records"
    bad.write.mode("errorifexists").parquet(quarantine)
    return samples


def convert_archive(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Store the archive by country and day, each record once, and return what the table holds.

    Rejected records are stored beside it with the reason.
    """
    table = table or f"{table_folder(spark, folder)}/archive"
    archive_store.store_archive(_archive(spark, folder), table, f"{table}-quarantine")
    return archive_store.inventory(archive_store.read_archive(spark, table))


def slice_readings(spark: SparkSession, folder: str, start: str = P.REPLAY_START,
                   end: str = P.REPLAY_END, slice_seconds: int = P.SLICE_SECONDS) -> DataFrame:
    """Archived samples cut into 30 s slices per device and numbered."""
    samples, _ = arch.explode_samples(_archive(spark, folder))
    return arch.slice_samples(samples, start, end, slice_seconds, unique=False).select(
        "device_id", "sample_t", "slice", "Index")


def peaks_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second peaks computed directly from the archive (backfill).

    Repeated records collapse in an aggregate that combines copies before
    its shuffle; the per-second aggregate then combines partially too.
    """
    samples, _ = arch.explode_samples(_archive(spark, folder))
    sec = detect.epoch_second("sample_t")
    keyed = samples.select("country", "device_id", "sample_t", sec.alias("_sec"),
                           detect.acceleration("y", "z").alias("acceleration"))
    keyed = keyed.where(F.col("_sec").isNotNull())
    unique = keyed.dropDuplicates(["device_id", "_sec", "sample_t"])
    peaks = unique.groupBy("device_id", "_sec").agg(
        F.min("country").alias("country"),
        F.count("acceleration").cast("int").alias("count_accel"),
        F.max("acceleration").alias("peak_acceleration"))
    return peaks.select("country", "device_id",
                        detect.second_timestamp("_sec").alias("acceleration_time"),
                        "count_accel", "peak_acceleration")


def backfill_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Stored peaks with missing and partial seconds filled from the archive, and their warnings.

    The seconds are stored by day, each version of one once, so a rerun adds none; the
    best version counts. Bad messages and archive records are quarantined.
    """
    table = table or f"{table_folder(spark, folder)}/history"
    _, bad = arch.split_records(_archive(spark, folder))
    bad.write.mode("errorifexists").parquet(f"{run_folder(spark, 'quarantine')}/archive_records")
    stored = history.stored_seconds(results.peaks_table(_accepted(spark, folder, "peaks")))
    archived = peaks_from_archive(spark, folder).select(
        *history.SECOND, F.col("count_accel").cast("long"), "peak_acceleration",
        F.lit(history.ARCHIVE).alias("source"))
    seconds = history.best_seconds(stored.unionByName(archived))
    rows = seconds.withColumn("id", results.row_id("history", *seconds.columns))
    filled = _stored_by_day(rows, "acceleration_time", table)
    return history.with_warnings(history.best_seconds(filled))


def archive_gaps(spark: SparkSession, folder: str,
                 max_gap_seconds: int = gaps.MAX_GAP_SECONDS) -> DataFrame:
    """Runs of seconds a device skipped inside its bursts in the archive."""
    samples, _ = arch.explode_samples(_archive(spark, folder))
    return gaps.sample_gaps(samples, max_gap_seconds)


def archive_live_input(spark: SparkSession, folder: str) -> DataFrame:
    """Raw input records as records of the sensor archive, one per device and second."""
    return recording.build_records(decode_messages(spark, folder), _devices(spark, folder))


def ingest_archive(spark: SparkSession, folder: str, out: str | None = None,
                   country: str = P.COUNTRY, start: str = P.REPLAY_START,
                   end: str = P.REPLAY_END, as_of: str = P.REGISTRY_AS_OF,
                   slice_seconds: int = P.SLICE_SECONDS) -> DataFrame:
    """Replay the archive of active devices as one input message per sample.

    Rejected records of the whole archive are quarantined; records of the
    country whose samples can reach the range are flattened; samples of devices active at ``as_of``
    inside the range are sliced, numbered and written as messages keyed by
    device, two shards, each device always on the same shard.
    """
    good, bad = arch.split_records(_archive(spark, folder))
    run = out or run_folder(spark, "replay")
    bad.write.mode("errorifexists").parquet(f"{run}/quarantine")
    first_t = F.col("end_t") - (F.size("x") - 1) / F.col("rate")
    good = good.where((F.col("country") == F.lit(country)) & (F.col("end_t") >= arch._epoch(start))
                      & (first_t < arch._epoch(end)))
    active = registry.active_devices(_devices(spark, folder), as_of).select("device_id")
    samples, _ = arch.explode_samples(good.join(broadcast_if_small(active), "device_id", "left_semi"))
    sliced = arch.slice_samples(samples, start, end, slice_seconds, unique=False)
    msgs = sliced.select("device_id", "sample_t", "Index", "x", "y", "z",
                         sinks.reading_message().alias("message"),
                         sinks.shard_of(F.col("device_id")).alias("shard"))
    sinks.write_messages(msgs, f"{run}/messages")
    return spark.read.parquet(f"{run}/messages").select(
        "device_id", "sample_t", "Index", "x", "y", "z", "message")
