"""Detection replayed under many settings, to choose the threshold and the frame.

Peaks are made once. The least value over a frame of one more peak follows from the
shorter frame's, so all frame lengths come from one window pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.operators.quakes import GAP_SECONDS, quiet_splits
from tremorlens.operators.rolling import rolling_minima

THRESHOLDS = (0.25, 0.5, 0.75, 1.0, 1.5, 2.0)
MOST_PRECEDING = 5
SETTING = ["threshold", "preceding"]


def frame_minima(peaks: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                 most_preceding: int = MOST_PRECEDING) -> DataFrame:
    """``device_id, _sec, minima`` of peaks that can warn under some setting.

    ``peaks`` come from ``detect.bucketed_peaks``; ``minima[p]`` is the least non-null peak
    over this one and ``p`` before it.
    """
    framed = rolling_minima(peaks, "device_id", "_bucket", ["_sec"], "peak_acceleration", most_preceding)
    return (framed.select("device_id", "_sec", "minima")
            .where(F.array_max("minima") >= F.lit(float(min(thresholds)))))


def compare_settings(minima: DataFrame, thresholds: Sequence[float] = THRESHOLDS,
                     most_preceding: int = MOST_PRECEDING, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per setting: warnings, devices that warned, events of two devices or more and of one.

    ``minima`` is read twice (see :func:`frame_minima`), so store it first. Warnings are
    reduced to one row per setting and second, with the least and the greatest device:
    an event is confirmed where these differ over its seconds.
    """
    spark = minima.sparkSession
    frames = F.posexplode("minima").alias("preceding", "least")
    levels = F.array(*(F.lit(float(t)) for t in thresholds))

    per_device = (minima.select("device_id", frames).groupBy("device_id", "preceding")
                  .agg(F.max("least").alias("least")))
    devices = (per_device.select("preceding", "least", F.explode(levels).alias("threshold"))
               .where("least >= threshold").groupBy(*SETTING).agg(F.count("*").alias("devices")))

    seconds = (minima.select("device_id", "_sec", frames)
               .select("device_id", "_sec", "preceding", F.explode(F.filter(
                   levels, lambda t: F.col("least") >= t)).alias("threshold"))
               .groupBy(*SETTING, "_sec").agg(F.count("*").alias("n"), F.min("device_id").alias("lo"),
                                              F.max("device_id").alias("hi")))
    runs = quiet_splits(seconds.select("*", F.struct(*SETTING).alias("setting"),
                                       (F.col("_sec") * 1_000_000).alias("_t")), "setting", gap_seconds)
    events = runs.groupBy(*SETTING, "_start").agg(
        F.sum("n").alias("n"), (F.min("lo") < F.max("hi")).alias("confirmed"))
    counted = events.groupBy(*SETTING).agg(
        F.sum("n").alias("warnings"), F.count_if("confirmed").alias("confirmed_events"),
        F.count_if(~F.col("confirmed")).alias("lone_events"))

    every = spark.createDataFrame([(float(t), p) for t in thresholds for p in range(most_preceding + 1)],
                                  "threshold double, preceding int")
    return (every.join(counted, SETTING, "left").join(devices, SETTING, "left")
            .select(*SETTING, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
                "warnings", "devices", "confirmed_events", "lone_events"))))
