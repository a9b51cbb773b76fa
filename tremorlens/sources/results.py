"""Decoding the detection service's result streams (``result_messages``).

Stream ``peaks-out`` carries peak rows and ``warnings-out`` warning rows as
JSON objects with upper-case, case-sensitive keys in any order; times are
``yyyy-MM-dd HH:mm:ss.SSS`` text in UTC. Other stream names are rejected, as
are records that are not one JSON object, lack a device id, or lack a
parseable time. Fields are bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.jsonobj import object_text
from tremorlens.functions.signal import finite_or_null
from tremorlens.functions.text import parse_time
from tremorlens.schemas import RESULT_PAYLOAD

# Stream name -> kind of row it carries.
STREAM_KINDS = {"peaks-out": "peaks", "warnings-out": "warnings"}
DECODED_COLUMNS = ["seq_no", "arrival_time", "kind", "device_id", "count_accel",
                   "acceleration", "event_time"]
REJECT_COLUMNS = ["seq_no", "stream_name", "shard_id", "arrival_time", "data", "reason"]


def _text_of(v: Column) -> Column:
    """A JSON string as is, a JSON number as its text; null otherwise."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "STRING", F.variant_get(v, "$", "string")).when(
        kind.startswith("BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE"),
        F.variant_get(v, "$", "string"))


def _count_of(v: Column) -> Column:
    """A JSON number that is a whole 32-bit count, else null."""
    kind = F.schema_of_variant(v)
    numeric = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return F.when(numeric, F.try_variant_get(v, "$", "int"))


def classify_results(messages: DataFrame) -> DataFrame:
    """Decode every record; ``reason`` is null for accepted ones.

    The parse runs once per record behind a one-row ``inline`` generator, so
    filters on decoded fields never re-parse the text.
    """
    kind = F.col("stream_name")
    mapped = F.lit(None).cast("string")
    for name, k in STREAM_KINDS.items():
        mapped = F.when(kind == name, F.lit(k)).otherwise(mapped)
    staged = messages.withColumn("kind", mapped).withColumn(
        "_text", F.when(F.col("kind").isNotNull(), object_text(F.col("data"))))
    staged = staged.withColumn("_p", F.from_json(F.col("_text"), RESULT_PAYLOAD))
    p = F.col("_p")
    is_peak = F.col("kind") == "peaks"
    device = _text_of(p["DEVICE_ID"])
    event_time = parse_time(F.when(is_peak, p["ACCELERATION_TIME"]).otherwise(p["WARNING_TIME"]))
    reason = (F.when(F.col("kind").isNull(), F.lit("unknown stream"))
              .when(F.col("_text").isNull(), F.lit("json"))
              .when(device.isNull(), F.lit("device_id"))
              .when(event_time.isNull(), F.lit("time")))
    fields = F.struct(
        device.alias("device_id"),
        F.when(is_peak, _count_of(p["COUNT_ACCEL"])).alias("count_accel"),
        # The texts "NaN" and "Infinity" would pass for numbers.
        finite_or_null(F.when(is_peak, p["PEAK_ACCELERATION"])
                       .otherwise(p["WARNING_ACCELERATION"])).alias("acceleration"),
        event_time.alias("event_time"),
        reason.alias("reason"))
    return staged.select(*messages.columns, "kind", F.inline(F.array(fields)))


def decode_results(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split result records into accepted typed rows and rejected rows (row-wise)."""
    c = classify_results(messages)
    good = c.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
    bad = c.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return good, bad


def decode_result_messages(messages: DataFrame) -> DataFrame:
    """One typed row per accepted record (records sharing ``seq_no`` once)."""
    good, _ = decode_results(messages)
    return good.dropDuplicates(["seq_no"])


def stored_rows(messages: DataFrame, kind: str) -> DataFrame:
    """Rows a result table stores for one kind, one per distinct decoded value.

    Copies under one ``seq_no`` and producer retries with equal values are one
    row, which arrives with its earliest copy (``arrival_time``, ``seq_no``).
    Output: device_id, count_accel, acceleration, event_time, arrival_time, seq_no.
    """
    good, _ = decode_results(messages.where(F.col("stream_name").isin(
        [n for n, k in STREAM_KINDS.items() if k == kind])))
    return distinct_rows(good)


def distinct_rows(good: DataFrame) -> DataFrame:
    """Accepted rows of one kind, one per distinct decoded value, earliest copy."""
    first = F.min(F.struct("arrival_time", "seq_no")).alias("_first")
    return (good.groupBy("device_id", "count_accel", "acceleration", "event_time").agg(first)
            .select("device_id", "count_accel", "acceleration", "event_time",
                    F.col("_first.arrival_time").alias("arrival_time"),
                    F.col("_first.seq_no").alias("seq_no")))


def row_id(table: str, *cols: str) -> Column:
    """Stable text id of a stored row: a hash of its table and values."""
    return F.sha2(F.to_json(F.struct(F.lit(table).alias("table"), *[F.col(c) for c in cols]),
                            {"ignoreNullFields": "false"}), 256)


def stored_peaks(messages: DataFrame) -> DataFrame:
    """The ``peak_accel`` table: device_id, count_acceleration, peak_acceleration,
    acceleration_time, id (plus arrival_time and seq_no of the first copy)."""
    return peaks_table(stored_rows(messages, "peaks"))


def peaks_table(rows: DataFrame) -> DataFrame:
    """``peak_accel`` rows from distinct decoded peak rows."""
    s = rows.select(
        "device_id", F.col("count_accel").alias("count_acceleration"),
        F.col("acceleration").alias("peak_acceleration"),
        F.col("event_time").alias("acceleration_time"), "arrival_time", "seq_no")
    return s.withColumn("id", row_id("peak_accel", "device_id", "count_acceleration",
                                     "peak_acceleration", "acceleration_time"))


def stored_warnings(messages: DataFrame) -> DataFrame:
    """The ``warnings`` table: device_id, warning_acceleration, warning_time, id
    (plus arrival_time and seq_no of the first copy)."""
    return warnings_table(stored_rows(messages, "warnings"))


def warnings_table(rows: DataFrame) -> DataFrame:
    """``warnings`` rows from distinct decoded warning rows."""
    s = rows.select(
        "device_id", F.col("acceleration").alias("warning_acceleration"),
        F.col("event_time").alias("warning_time"), "arrival_time", "seq_no")
    return s.withColumn("id", row_id("warnings", "device_id", "warning_acceleration",
                                     "warning_time"))
