"""Onsets: the first weak waves at a sensor, picked by how fast its power grows.

The power of the last second is compared with that of the ten seconds before it. The
spans slide over single samples, so they are summed with numpy, by device and hour; each
hour also gets the samples shortly before it. Whether a device is still active from an
earlier hour is carried over by Spark, one value per hour.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlens.functions.signal import epoch_second, finite, second_timestamp

# Seconds of the short span, and of the span before it.
SHORT, LONG = 1.0, 10.0
LEAST_SAMPLES = 64
RISES, FALLS = 4.0, 1.5
WARNED_WITHIN = 60
BUCKET_SECONDS = 3600
_PICKED = "device_id string, _hour long, onset_t double, ratio double, opens boolean, active boolean"


def _sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of ``values[begin:end]`` for each pair, added directly so that no digits cancel."""
    pairs = np.column_stack([begin, end]).ravel()
    return np.where(end > begin, np.add.reduceat(np.append(values, 0.0), pairs)[::2], 0.0)


def power_ratios(times: np.ndarray, power: np.ndarray) -> np.ndarray:
    """Mean power of the short span that ends at each time over that of the span before; NaN if undefined."""
    now = np.arange(1, len(times) + 1)
    short = np.searchsorted(times, times - SHORT, side="right")
    long = np.searchsorted(times, times - (SHORT + LONG), side="right")
    before = _sums(power, long, short) / np.maximum(short - long, 1)
    usable = (short - long >= LEAST_SAMPLES) & (before > 0)
    return np.where(usable, _sums(power, short, now) / (now - short) / np.where(usable, before, 1.0), np.nan)


def _pick(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Onsets of one device and hour, then a row with the state that the hour leaves, if it sets one.

    ``opens`` marks an onset that counts only if no earlier hour left the device active.
    """
    rows = rows.sort_values("sample_t")
    ratio = power_ratios(rows["sample_t"].to_numpy(), rows["power"].to_numpy())
    deciding = rows["own"].to_numpy() & ~((ratio >= FALLS) & (ratio < RISES))
    times, ratio = rows["sample_t"].to_numpy()[deciding], ratio[deciding]
    active = ratio >= RISES
    onset = active & ~np.append(False, active[:-1])
    found = pd.DataFrame({"onset_t": times[onset], "ratio": ratio[onset], "opens": np.flatnonzero(onset) == 0,
                          "active": None})
    if len(active):
        found.loc[len(found)] = [None, None, None, bool(active[-1])]
    return found.assign(device_id=key[0], _hour=key[1])[["device_id", "_hour", "onset_t", "ratio", "opens", "active"]]


def pick_onsets(readings: DataFrame, warnings: DataFrame) -> DataFrame:
    """One row per onset, with the device's first warning within a minute of it, if any.

    ``warnings`` are those of the same readings, at whole seconds.
    """
    usable = F.col("device_id").isNotNull() & finite("sample_t") & finite("y") & finite("z")
    first = F.min(F.struct("ingest_time", "seq_no", (F.col("y") * F.col("y") + F.col("z") * F.col("z")).alias("power")))
    samples = readings.where(usable & epoch_second("sample_t").isNotNull()).groupBy("device_id", "sample_t").agg(
        first["power"].alias("power"))
    own = F.floor(F.col("sample_t") / BUCKET_SECONDS)
    reached = F.floor((F.col("sample_t") + SHORT + LONG) / BUCKET_SECONDS)
    hours = samples.withColumn("_hour", F.explode(F.array_distinct(F.array(own, reached)))).withColumn(
        "own", F.col("_hour") == own)
    picked = hours.groupBy("device_id", "_hour").applyInPandas(_pick, _PICKED)

    # A range frame, since the rows of one hour share their place in the order.
    earlier = Window.partitionBy("device_id").orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.last("active", ignorenulls=True).over(earlier), F.lit(False))
    onsets = picked.withColumn("_still", active).where("onset_t IS NOT NULL AND NOT (opens AND _still)")

    # Warnings are met by the minute: those within 60 s lie in the onset's minute or the next.
    second = epoch_second("onset_t")
    minute = F.floor(second / WARNED_WITHIN)
    near = onsets.select("device_id", "onset_t", "ratio", second.alias("_sec"),
                         F.explode(F.array(minute, minute + 1)).alias("_minute"))
    warned = warnings.select("device_id", F.unix_seconds("warning_time").alias("_warned")).withColumn(
        "_minute", F.floor(F.col("_warned") / WARNED_WITHIN))
    in_time = F.when(F.col("_warned").between(F.col("_sec"), F.col("_sec") + WARNED_WITHIN), F.col("_warned"))
    matched = near.join(warned, ["device_id", "_minute"], "left").groupBy("device_id", "onset_t", "ratio", "_sec").agg(
        F.min(in_time).alias("_warned"))
    return matched.select("device_id", "onset_t", "ratio", second_timestamp("_warned").alias("warning_time"),
                          (F.col("_warned") - F.col("_sec")).cast("int").alias("lead_seconds"))
