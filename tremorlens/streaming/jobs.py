"""Continuous jobs.

Each job builds its streaming queries from a source folder, starts them with
checkpoints under ``out``, and returns a ``Run`` holding the queries. With
``available_now=True`` (finite replays, backfills, tests) the run processes
everything present and stops; otherwise it keeps running on a trigger.
Restarting a job with the same ``out`` resumes from its checkpoints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorlens import schemas
from tremorlens.functions.signal import acceleration, epoch_second, finite, sample_timestamp
from tremorlens.operators import alerts
from tremorlens.session import use_utc
from tremorlens.functions.text import format_time, parse_time
from tremorlens.sources import results, sinks, wire
from tremorlens.streaming import state

LATENESS = "1 second"
# How far behind the newest arrival a record may be read before its stagger window
# is emitted; a later one corrects the window.
ARRIVAL_WAIT = "10 seconds"
# Files of peaks that the warning stage takes at once, so that a backfill is read in parts.
PEAK_FILES = 1000
TRIGGER = "1 second"
WINDOWS = ("device_id STRING, _sec BIGINT, window_start TIMESTAMP, count_accel INT, "
           "peak_acceleration DOUBLE, revision INT, replaces BOOLEAN")


@dataclass
class Run:
    """Started queries of one job, and what they reported."""

    queries: list[StreamingQuery] = field(default_factory=list)

    def wait(self) -> Run:
        for q in self.queries:
            q.awaitTermination()
        return self

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def read_stream(spark: SparkSession, path: str | DataFrame, schema,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming DataFrame over files arriving in ``path``, oldest first.

    A job's source may also be a streaming DataFrame, say from a message
    broker; it is used as it is and needs the columns of ``schema``.
    """
    use_utc(spark)
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _name(name: str, checkpoint: str) -> str:
    """Query names must be unique among active queries; the checkpoint is."""
    return f"{name}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:8]}"


def _start(df: DataFrame, path: str, checkpoint: str, name: str, available_now: bool,
           fmt: str = "parquet", mode: str = "append", **options) -> StreamingQuery:
    w = (df.writeStream.format(fmt).outputMode(mode).queryName(_name(name, checkpoint))
         .option("checkpointLocation", checkpoint).options(**options))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER)
    return w.start(path)


def start_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                  available_now: bool) -> StreamingQuery:
    """Start a query that hands every micro-batch and its number to ``fn``."""
    w = (df.writeStream.foreachBatch(fn).queryName(_name(name, checkpoint))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER)
    return w.start()


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Queries first started meanwhile deal their rows and state to ``count`` partitions for good.

    A micro-batch costs a task and files for each of them, however few records it has.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, count or usual)
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def run_queries(queries: list[StreamingQuery], available_now: bool) -> Run:
    """The started queries, finished if they are to stop at the end of their input."""
    run = Run(queries)
    return run.wait() if available_now else run


# --- stream stages -----------------------------------------------------------------

def _start_unique(df: DataFrame, path: str, checkpoint: str, name: str,
                  available_now: bool) -> StreamingQuery:
    """Append records to ``path``, each ``seq_no`` once, however late it or a copy arrives.

    The table is partitioned by hour of arrival. A copy carries its original's
    arrival time, so a batch is compared with the hours it touches only.
    """
    hour = F.date_format("arrival_time", "yyyyMMddHH").alias("hour")

    def store(batch: DataFrame, _id: int) -> None:
        rows = batch.dropDuplicates(["seq_no"]).persist()  # decoded once, though read twice
        spread = batch.sparkSession.conf.get("spark.sql.shuffle.partitions") != "1"
        try:
            sinks.append_new(rows, path, id_col="seq_no", partition_by="hour", gather=spread)
        finally:
            rows.unpersist()
    return start_batches(df.select("*", hour), store, checkpoint, name, available_now)


def peaks_stream(records: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per device and second, count and maximum, emitted once the wait has passed.

    Input: device_id, seq_no, y, z, sample_t. The watermark trails the newest
    sensor time by ``lateness``; a second is emitted when the watermark
    passes its end, and only records of already-closed seconds are dropped.
    Re-read copies are counted once through the set of their ``seq_no``.
    """
    acc = F.sqrt(F.when(finite("y"), F.col("y")) ** 2 + F.when(finite("z"), F.col("z")) ** 2)
    rows = records.where(F.col("device_id").isNotNull() & finite("sample_t")).select(
        "device_id", "seq_no", sample_timestamp("sample_t").alias("sample_tt"),
        acc.alias("acceleration")).where(F.col("sample_tt").isNotNull())
    agg = (rows.withWatermark("sample_tt", lateness)
           .groupBy("device_id", F.window("sample_tt", "1 second"))
           .agg(F.size(F.collect_set(F.when(F.col("acceleration").isNotNull(), F.col("seq_no"))))
                .cast("int").alias("count_accel"),
                F.max("acceleration").alias("peak_acceleration")))
    return agg.select("device_id", "count_accel", "peak_acceleration",
                      F.col("window.start").alias("acceleration_time"))


def _peak_json_columns(peaks: DataFrame) -> DataFrame:
    return peaks.select(F.col("device_id").alias("DEVICE_ID"),
                        F.col("count_accel").alias("COUNT_ACCEL"),
                        F.col("peak_acceleration").alias("PEAK_ACCELERATION"),
                        format_time("acceleration_time").alias("ACCELERATION_TIME"))


def _warning_json_columns(warnings: DataFrame) -> DataFrame:
    return warnings.select(F.col("device_id").alias("DEVICE_ID"),
                           F.col("warning_acceleration").alias("WARNING_ACCELERATION"),
                           format_time("warning_time").alias("WARNING_TIME"))


PEAKS_JSON = "DEVICE_ID STRING, COUNT_ACCEL INT, PEAK_ACCELERATION DOUBLE, ACCELERATION_TIME STRING"
WARNINGS_JSON = "DEVICE_ID STRING, WARNING_ACCELERATION DOUBLE, WARNING_TIME STRING"
_JSON_SINK = {"ignoreNullFields": "false"}


# --- jobs ---------------------------------------------------------------------------

def decode_stream(spark: SparkSession, source: str, out: str, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> Run:
    """Raw input records -> typed rows (``out/decoded``) and rejects (``out/quarantine``)."""
    msgs = read_stream(spark, source, schemas.WIRE_MESSAGES, max_files_per_trigger)
    good, bad = wire.decode_wire(msgs)
    q1 = _start_unique(good, f"{out}/decoded", f"{out}/_ck/decoded", "decoded", available_now)
    q2 = _start_unique(bad, f"{out}/quarantine", f"{out}/_ck/quarantine", "quarantine",
                       available_now)
    return run_queries([q1, q2], available_now)


def ingest_audit_stream(spark: SparkSession, source: str, out: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> Run:
    """Raw input records -> audit rows (``out/audit``) of every decodable record."""
    msgs = read_stream(spark, source, schemas.WIRE_MESSAGES, max_files_per_trigger)
    good, _ = wire.decode_wire(msgs)
    audit = good.select(
        "seq_no", "arrival_time", "shard_id", "device_id",
        sample_timestamp("sample_t").alias("sample_tt"))
    return run_queries([_start_unique(audit, f"{out}/audit", f"{out}/_ck/audit", "audit", available_now)],
                available_now)


def peaks_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
              max_files_per_trigger: int | None = None, lateness: str = LATENESS) -> Run:
    """Readings -> per-second peaks (``out/peaks``), each emitted once."""
    readings = read_stream(spark, source, schemas.READINGS, max_files_per_trigger)
    peaks = peaks_stream(readings, lateness)
    return run_queries([_start(peaks, f"{out}/peaks", f"{out}/_ck/peaks", "peaks", available_now)],
                available_now)


def _start_windows(records: DataFrame, path: str, checkpoint: str, available_now: bool,
                   range_seconds: float) -> StreamingQuery:
    """Stagger windows of ``device_id, seq_no, ingest_time, y, z, sample_t``."""
    kept = records.where(F.col("device_id").isNotNull() & finite("sample_t")).select(
        "device_id", "seq_no", "ingest_time", epoch_second("sample_t").alias("_sec"),
        acceleration("y", "z").alias("acceleration"))
    kept = kept.where(F.col("_sec").isNotNull()).withWatermark("ingest_time", ARRIVAL_WAIT)
    # One file per device and batch, so that a reader never gets a batch's windows in part.
    windows = state.stream_stagger_windows(kept, range_seconds).repartition("device_id")
    return _start(windows, path, checkpoint, "stagger", available_now)


def stagger_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
                max_files_per_trigger: int | None = None, range_seconds: float = 1.0) -> Run:
    """Readings -> stagger windows (``out/windows``), closed by arrival time.

    Late records correct windows; :func:`read_windows` gives the latest ones.
    """
    readings = read_stream(spark, source, schemas.READINGS, max_files_per_trigger)
    return run_queries([_start_windows(readings, f"{out}/windows", f"{out}/_ck/windows", available_now,
                                range_seconds)], available_now)


def read_windows(spark: SparkSession, out: str) -> DataFrame:
    """Stagger windows that a job wrote below ``out``, as last corrected."""
    use_utc(spark)
    return state.latest_windows(spark.read.schema(WINDOWS).parquet(f"{out}/windows"))


def _ready(spark: SparkSession, folder: str, queries: list[StreamingQuery],
           available_now: bool) -> None:
    """See to it that the next stage can read ``folder``, which ``queries`` write to.

    A replay finishes them first. A live job can't wait for its input to pause, so
    its stages start together, and the folder is made if no query has done so yet.
    """
    if available_now:
        Run(queries).wait()
    else:  # nothing but the folder, as there is no partition to write
        spark.createDataFrame([], "row int, part int").write.mode("append").partitionBy(
            "part").parquet(folder)


def stagger_warnings_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None,
                         range_seconds: float = 1.0) -> Run:
    """Readings -> stagger windows -> warnings (``out/warnings``), in window-opening order.

    Open windows and each device's last peaks are kept in the checkpoints, so a
    restart neither loses nor repeats a warning. Records read late correct windows, and
    these correct warnings: :func:`read_warnings` gives those that stand.
    """
    readings = read_stream(spark, source, schemas.READINGS, max_files_per_trigger)
    first = _start_windows(readings, f"{out}/windows", f"{out}/_ck/windows", available_now, range_seconds)
    _ready(spark, f"{out}/windows", [first], available_now)
    windows = read_stream(spark, f"{out}/windows", WINDOWS, PEAK_FILES)
    second = _start(state.stream_corrected_warnings(windows), f"{out}/warnings", f"{out}/_ck/warnings",
                    "stagger-warnings", available_now)
    return run_queries([first, second], available_now)


def read_warnings(spark: SparkSession, out: str) -> DataFrame:
    """Warnings that ``stagger_warnings_job`` or ``warn_job`` gave below ``out``, as last corrected."""
    use_utc(spark)
    return state.latest_warnings(spark.read.schema(state.CORRECTED_WARNINGS).parquet(f"{out}/warnings"))


def detect_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
               max_files_per_trigger: int | None = None, lateness: str = LATENESS,
               partitions: int | None = None) -> Run:
    """Continuous detection on the raw input stream.

    Three queries: decoding with quarantine, per-second peaks written to the
    peaks stream (``out/peaks-out``, JSON), and the rolling-minimum stage
    reading that stream and writing the warnings stream
    (``out/warnings-out``, JSON). Peaks are stored once and read by the
    warning stage, the way the service's two output streams are consumed.
    The first two use ``partitions`` (the session's number by default); where
    micro-batches are kept small, one is enough.
    """
    msgs = read_stream(spark, source, schemas.WIRE_MESSAGES, max_files_per_trigger)
    good, bad = wire.decode_wire(msgs)
    with state_partitions(spark, partitions):
        queries = [
            _start_unique(bad, f"{out}/quarantine", f"{out}/_ck/quarantine", "quarantine",
                          available_now),
            # One file per device and batch, so that the warning stage never gets a batch's peaks in part.
            _start(_peak_json_columns(peaks_stream(good, lateness)).repartition("DEVICE_ID"),
                   f"{out}/peaks-out", f"{out}/_ck/peaks", "peaks", available_now, fmt="json",
                   **_JSON_SINK),
        ]
    _ready(spark, f"{out}/peaks-out", queries, available_now)
    peaks = read_stream(spark, f"{out}/peaks-out", PEAKS_JSON, PEAK_FILES, fmt="json").select(
        F.col("DEVICE_ID").alias("device_id"),
        F.col("PEAK_ACCELERATION").alias("peak_acceleration"),
        parse_time("ACCELERATION_TIME").alias("acceleration_time"))
    warns = state.stream_rolling_warnings(peaks, ["acceleration_time"])
    queries.append(_start(_warning_json_columns(warns), f"{out}/warnings-out",
                          f"{out}/_ck/warnings", "warnings", available_now, fmt="json",
                          **_JSON_SINK))
    return run_queries(queries, available_now)


def read_json_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a peaks stream folder written by ``detect_job``."""
    use_utc(spark)
    return spark.read.schema(PEAKS_JSON).json(folder).select(
        F.col("DEVICE_ID").alias("device_id"), F.col("COUNT_ACCEL").alias("count_accel"),
        F.col("PEAK_ACCELERATION").alias("peak_acceleration"),
        parse_time("ACCELERATION_TIME").alias("acceleration_time"))


def read_json_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a warnings stream folder written by ``detect_job``."""
    use_utc(spark)
    return spark.read.schema(WARNINGS_JSON).json(folder).select(
        F.col("DEVICE_ID").alias("device_id"),
        F.col("WARNING_ACCELERATION").alias("warning_acceleration"),
        parse_time("WARNING_TIME").alias("warning_time"))


def _result_records(spark: SparkSession, source: str, max_files_per_trigger, start=None):
    msgs = read_stream(spark, source, schemas.RESULT_MESSAGES, max_files_per_trigger)
    if start is not None and start != "earliest":
        msgs = msgs.where(F.col("arrival_time") >= F.lit(start).cast("timestamp"))
    return msgs


def rolling_warnings_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> Run:
    """Stored peaks stream -> distinct peaks -> warnings (``out/warnings``), frames in arrival order.

    Equal decoded peaks are one peak, which arrives with its earliest copy.
    """
    msgs = _result_records(spark, source, max_files_per_trigger)
    good, _ = results.decode_results(msgs.where(F.col("stream_name") == "peaks-out"))
    values = ["device_id", "count_accel", "acceleration", "event_time"]
    once = state.stream_earliest_copies(good.select(*values, "arrival_time", "seq_no"), values,
                                        "event_time")
    once = once.select("device_id", F.col("acceleration").alias("peak_acceleration"),
                       F.col("event_time").alias("acceleration_time"), "arrival_time", "seq_no")
    first = _start(once.repartition("device_id"), f"{out}/peaks", f"{out}/_ck/peaks",
                   "distinct-peaks", available_now)
    _ready(spark, f"{out}/peaks", [first], available_now)
    peaks = read_stream(spark, f"{out}/peaks", once.schema, PEAK_FILES)
    warns = state.stream_rolling_warnings(peaks, ["arrival_time", "seq_no"])
    second = _start(warns, f"{out}/warnings", f"{out}/_ck/warnings", "warnings", available_now)
    return run_queries([first, second], available_now)


def warning_records(msgs: DataFrame) -> DataFrame:
    """Accepted rows of the warnings stream."""
    good, _ = results.decode_results(msgs.where(F.col("stream_name") == "warnings-out"))
    return good.select("device_id", F.col("acceleration").alias("warning_acceleration"),
                       F.col("event_time").alias("warning_time"), "arrival_time", "seq_no")


def first_alerts_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> Run:
    """Warnings stream -> each device's first warning (``out/alerts``), once ever."""
    msgs = _result_records(spark, source, max_files_per_trigger)
    first = state.stream_first_alerts(warning_records(msgs))
    return run_queries([_start(first, f"{out}/alerts", f"{out}/_ck/alerts", "alerts", available_now)],
                available_now)


def store_batch(batch: DataFrame, tables: str) -> None:
    """Store one micro-batch of result records, idempotently.

    Accepted rows go to ``peak_accel`` and ``warnings`` under a stable id;
    rows whose id a table already holds are skipped, so a retried batch or a
    redelivered record adds nothing. Rejected records go to ``quarantine``.
    Tables are partitioned by date, and a batch reads back only the dates it
    touches. The batch is decoded once and kept in memory for its outputs.
    """
    decoded = results.classify_results(batch).persist()
    try:
        good = decoded.where(F.col("reason").isNull())
        peaks = results.peaks_table(results.distinct_rows(good.where(F.col("kind") == "peaks")))
        warns = results.warnings_table(
            results.distinct_rows(good.where(F.col("kind") == "warnings")))
        peaks = peaks.select(
            F.lit("peak_accel").alias("table"), "device_id", "count_acceleration",
            F.col("peak_acceleration").alias("acceleration"),
            F.col("acceleration_time").alias("event_time"), "id")
        warns = warns.select(
            F.lit("warnings").alias("table"), "device_id",
            F.lit(None).cast("int").alias("count_acceleration"),
            F.col("warning_acceleration").alias("acceleration"),
            F.col("warning_time").alias("event_time"), "id")
        bad = (decoded.where(F.col("reason").isNotNull()).select(*results.REJECT_COLUMNS)
               .dropDuplicates(["seq_no"]).withColumn("id", F.col("seq_no").cast("string")))
        for rows, name, day in ((peaks, "peak_accel", "event_time"),
                                (warns, "warnings", "event_time"),
                                (bad, "quarantine", "arrival_time")):
            sinks.append_new(rows.withColumn("day", F.to_date(day)), f"{tables}/{name}",
                             partition_by="day")
    finally:
        decoded.unpersist()


def consume_job(spark: SparkSession, source: str, out: str, available_now: bool = True,
                max_files_per_trigger: int | None = None, start=None) -> Run:
    """Result streams -> ``peak_accel`` and ``warnings`` tables in ``out/tables``.

    ``start`` is 'earliest' (every record) or an arrival time standing for
    the moment the job starts: records that arrived before it are skipped.
    After the first run the checkpoint, not ``start``, decides where reading
    resumes: the position of the first start is kept and used ever after.
    """
    position = f"{out}/start"
    first = sinks.read_if_exists(spark, position)
    if first is None:
        spark.createDataFrame([(start and str(start),)], "start string").write.parquet(position)
    else:
        start = first.first()["start"]
    msgs = _result_records(spark, source, max_files_per_trigger, start)
    tables = f"{out}/tables"
    q = start_batches(msgs, lambda b, _id: store_batch(b, tables), f"{out}/_ck/consume",
                       "consume", available_now)
    return run_queries([q], available_now)


def read_stored(spark: SparkSession, out: str) -> DataFrame:
    """Rows both tables of ``consume_job`` hold."""
    cols = ["table", "device_id", "count_acceleration", "acceleration", "event_time"]
    frames = [sinks.read_if_exists(spark, f"{out}/tables/{t}") for t in ("peak_accel", "warnings")]
    frames = [f.select(*cols) for f in frames if f is not None]
    if not frames:
        return spark.createDataFrame([], "table STRING, device_id STRING, count_acceleration INT, "
                                         "acceleration DOUBLE, event_time TIMESTAMP")
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def alert_batch(batch: DataFrame, devices: DataFrame, recipients: DataFrame, outbox: str,
                half_up: bool = False) -> None:
    """Locate, word and address one micro-batch of first alerts, idempotently."""
    located = alerts.locate_warnings(batch.select("device_id", "warning_acceleration",
                                                  "warning_time"), devices)
    msgs = alerts.address(alerts.alert_messages(located, half_up), recipients)
    rows = msgs.withColumn("id", results.row_id("outbox", "device_id", "part", "protocol",
                                                "endpoint"))
    sinks.append_new(rows, outbox)


def alert_job(spark: SparkSession, source: str, devices: Callable[[], DataFrame],
              subscribers: DataFrame,
              out: str, available_now: bool = True,
              max_files_per_trigger: int | None = None) -> Run:
    """Warnings stream -> first alert per device -> located messages to every
    recipient, appended once each to ``out/outbox``.

    ``devices`` is called for every batch, so that it sees the registry as it is then.
    """
    msgs = _result_records(spark, source, max_files_per_trigger)
    first = state.stream_first_alerts(warning_records(msgs))
    recipients = alerts.subscriber_endpoints(subscribers)
    outbox = f"{out}/outbox"
    q = start_batches(first, lambda b, _id: alert_batch(b, devices(), recipients, outbox),
                       f"{out}/_ck/alerts", "alert", available_now)
    return run_queries([q], available_now)


def warn_job(spark: SparkSession, source: str | DataFrame, devices: Callable[[], DataFrame],
             subscribers: DataFrame, out: str, available_now: bool = True,
             max_files_per_trigger: int | None = None, range_seconds: float = 1.0) -> Run:
    """The whole service: raw input records -> peaks -> warnings -> alerts to every subscriber.

    Below ``out``: ``quarantine`` (undecodable records with the reason), ``peak_accel``
    (the peak of every stagger window), ``warnings`` (see :func:`read_warnings`) and
    ``outbox``. A device alerts once ever, on its first warning in window-opening order,
    which its state remembers across restarts. ``devices`` is called for every batch, so
    that an alert is located by the registry as it is then. ``source`` is a folder or
    any stream with the columns of ``schemas.WIRE_MESSAGES``.

    Peaks and warnings are committed by stream files, each row once. A batch that is
    tried again writes the same warnings and messages under the same ids, and the
    tables skip them.
    """
    good, bad = wire.decode_wire(read_stream(spark, source, schemas.WIRE_MESSAGES, max_files_per_trigger))
    queries = [
        _start_unique(bad, f"{out}/quarantine", f"{out}/_ck/quarantine", "quarantine", available_now),
        _start_windows(good.withColumnRenamed("arrival_time", "ingest_time"), f"{out}/peak_accel",
                       f"{out}/_ck/peaks", available_now, range_seconds)]
    _ready(spark, f"{out}/peak_accel", queries, available_now)
    recipients = alerts.subscriber_endpoints(subscribers)

    def warn(batch: DataFrame, _id: int) -> None:
        batch = batch.persist()
        try:
            rows = batch.withColumns({
                "id": results.row_id("warnings", "device_id", "warning_time", "window_start", "version"),
                "day": F.to_date("warning_time")})
            sinks.append_new(rows, f"{out}/warnings", partition_by="day")
            alert_batch(batch.where("first"), devices(), recipients, f"{out}/outbox", half_up=True)
        finally:
            batch.unpersist()
    windows = read_stream(spark, f"{out}/peak_accel", WINDOWS, PEAK_FILES)
    queries.append(start_batches(state.stream_corrected_warnings(windows), warn, f"{out}/_ck/warnings",
                                  "warn", available_now))
    return run_queries(queries, available_now)


__all__ = ["Run", "alert_job", "consume_job", "decode_stream", "detect_job", "first_alerts_job",
           "ingest_audit_stream", "peaks_job", "read_json_peaks", "read_json_warnings", "read_stored",
           "read_stream", "read_warnings", "read_windows", "rolling_warnings_job", "stagger_job",
           "stagger_warnings_job", "store_batch", "warn_job"]
