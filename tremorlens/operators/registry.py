"""Device registry: versions of a device's location with validity intervals.

A version is valid on ``[effective_from, effective_to)``; a null end means
still valid. Versions may overlap; the one with the latest ``effective_from``
wins, then the smaller latitude, then the smaller longitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRY_COLUMNS = ["device_id", "country", "latitude", "longitude",
                    "effective_from", "effective_to"]


def valid_at(t: Column, prefix: str = "") -> Column:
    """The registry row named by ``prefix`` covers instant ``t``."""
    f, e = F.col(f"{prefix}effective_from"), F.col(f"{prefix}effective_to")
    return (f <= t) & (e.isNull() | (t < e))


def _preference() -> Column:
    """Orders candidate versions so that ``max`` picks the winner.

    Latest start first, then smaller latitude, then smaller longitude; a
    missing coordinate never beats a known one.
    """
    return F.struct(F.col("effective_from"),
                    F.coalesce(-F.col("latitude"), F.lit(float("-inf"))).alias("lat"),
                    F.coalesce(-F.col("longitude"), F.lit(float("-inf"))).alias("lon"))


def active_devices(devices: DataFrame, as_of) -> DataFrame:
    """One row per device active at ``as_of``, located by its winning version."""
    t = F.lit(as_of).cast("timestamp")
    valid = devices.where(valid_at(t)).select(*REGISTRY_COLUMNS)
    best = valid.groupBy("device_id").agg(
        F.max_by(F.struct("country", "latitude", "longitude"), _preference()).alias("_w"))
    return best.select("device_id", "_w.country", "_w.latitude", "_w.longitude")


def active_device_count(devices: DataFrame, as_of) -> DataFrame:
    """One row: as_of and the number of distinct devices active then."""
    t = F.lit(as_of).cast("timestamp")
    n = devices.where(valid_at(t)).agg(F.countDistinct("device_id").alias("device_count"))
    return n.select(t.alias("as_of"), "device_count")
