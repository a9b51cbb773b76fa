"""Stagger windows: arrival-driven partial peaks per device and second.

For each key (device, second) the first record opens a window at its
``ingest_time`` o; the window takes the key's records with
``o <= ingest_time < o + R``; the first record at or after ``o + R`` opens
the next one. A late record therefore opens a new, partial window for its
second instead of being dropped.

Openings depend on the previous opening, so they are found by folding each
key's arrival-ordered records with the SQL ``aggregate`` higher-order
function. A key holds one device-second of samples (plus resends), so the
folded list is bounded by the sample rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.functions.signal import hour_bucket, second_timestamp
from tremorlens.operators.detect import BUCKET_SECONDS, PRECEDING, THRESHOLD, sensor_records
from tremorlens.operators.rolling import rolling_min

STAGGER_COLUMNS = ["device_id", "acceleration_time", "window_start", "count_accel",
                   "peak_acceleration"]

# Fold state: finished windows, and the open window's start, count and peak.
_FOLD = """
aggregate(
  _arrivals,
  named_struct('done', CAST(array() AS ARRAY<STRUCT<start: BIGINT, n: INT, peak: DOUBLE>>),
               'start', CAST(NULL AS BIGINT), 'n', 0, 'peak', CAST(NULL AS DOUBLE)),
  (acc, r) -> IF(acc.start IS NULL OR r.t >= acc.start + {range_us},
    named_struct(
      'done', IF(acc.start IS NULL, acc.done,
                 concat(acc.done, array(named_struct('start', acc.start, 'n', acc.n, 'peak', acc.peak)))),
      'start', r.t, 'n', IF(r.a IS NULL, 0, 1), 'peak', r.a),
    named_struct('done', acc.done, 'start', acc.start,
                 'n', acc.n + IF(r.a IS NULL, 0, 1),
                 'peak', CASE WHEN r.a IS NULL THEN acc.peak
                              WHEN acc.peak IS NULL OR r.a > acc.peak THEN r.a
                              ELSE acc.peak END)),
  acc -> IF(acc.start IS NULL, acc.done,
            concat(acc.done, array(named_struct('start', acc.start, 'n', acc.n, 'peak', acc.peak)))))
"""


def stagger_windows(records: DataFrame, range_seconds: float = 1.0) -> DataFrame:
    """Window rows from sensor records; keeps ``_sec`` for later stages.

    Output: device_id, _sec, window_start, count_accel, peak_acceleration.
    """
    range_us = int(round(range_seconds * 1_000_000))
    unique = records.dropDuplicates(["device_id", "_bucket", "_sec", "seq_no"])
    arrivals = unique.groupBy("device_id", "_bucket", "_sec").agg(
        F.array_sort(F.collect_list(F.struct(
            F.unix_micros("ingest_time").alias("t"),
            F.col("acceleration").alias("a")))).alias("_arrivals"))
    folded = arrivals.select("device_id", "_sec",
                             F.explode(F.expr(_FOLD.format(range_us=range_us))).alias("w"))
    return folded.select(
        "device_id", "_sec",
        F.timestamp_micros(F.col("w.start")).alias("window_start"),
        F.col("w.n").alias("count_accel"),
        F.col("w.peak").alias("peak_acceleration"))


def stagger_peaks(readings: DataFrame, range_seconds: float = 1.0) -> DataFrame:
    """One row per stagger window with its count and peak."""
    w = stagger_windows(sensor_records(readings), range_seconds)
    return w.select("device_id", second_timestamp("_sec").alias("acceleration_time"),
                    "window_start", "count_accel", "peak_acceleration")


def stagger_warnings(readings: DataFrame, range_seconds: float = 1.0,
                     threshold: float = THRESHOLD, preceding: int = PRECEDING,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Warnings over stagger-window rows, in window-opening order per device.

    The deployed service emits window rows as windows close, so its frame
    follows window openings (then sensor second), not sensor time.
    """
    w = stagger_windows(sensor_records(readings, bucket_seconds), range_seconds)
    w = w.withColumn("_ws", F.unix_micros("window_start")).withColumn(
        "_bucket", hour_bucket(F.floor(F.col("_ws") / F.lit(1_000_000)), bucket_seconds))
    rolled = rolling_min(w, "device_id", "_bucket",
                         ["_ws", "_sec"], "peak_acceleration", preceding=preceding)
    return rolled.where(F.col("rolling_min") >= F.lit(threshold)).select(
        "device_id", F.col("rolling_min").alias("warning_acceleration"),
        second_timestamp("_sec").alias("warning_time"), "window_start")


def stagger_alerts(warnings: DataFrame) -> DataFrame:
    """Per device, its first stagger-window warning: the one the service emits
    first (earliest window opening, then sensor second).

    ``min_by`` aggregates partially before its exchange.
    """
    first = F.min_by(F.struct("warning_acceleration", "warning_time", "window_start"),
                     F.struct("window_start", "warning_time"))
    return (warnings.groupBy("device_id").agg(first.alias("_f"))
            .select("device_id", "_f.warning_acceleration", "_f.warning_time",
                    "_f.window_start"))
