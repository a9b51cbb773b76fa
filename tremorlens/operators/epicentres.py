"""Where and when an earthquake began, from the first warnings of several located devices.

Waves are taken to run along the sphere at one speed. For a given place the best
origin time is the mean of all warning times less their travel times, and the misfit
is the standard deviation of these. The place with the least misfit is searched on
the whole sphere: a set of starting places, dense around the devices, and from the
best of them damped Gauss-Newton steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlens.operators.quakes import EARTH_RADIUS_KM, GAP_SECONDS, quake_times
from tremorlens.operators.registry import locate

WAVE_KM_PER_SECOND = 3.5
# Fewer warnings than this leave the place open.
LEAST_WARNINGS = 4
STARTS = 160
STEPS = 60
ORIGIN = "latitude double, longitude double, origin_time timestamp, misfit double"


def unit(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Points of the unit sphere, one per row."""
    a, b = np.radians(latitude), np.radians(longitude)
    return np.stack((np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)), -1)


def angles(places: np.ndarray, stations: np.ndarray) -> np.ndarray:
    """Angle between each place and each station; exact for small ones too."""
    cross = np.linalg.norm(np.cross(places[:, None], stations[None]), axis=-1)
    return np.arctan2(cross, places @ stations.T)


def _plane(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two directions at right angles to each place and to each other."""
    axis = np.where(np.abs(places[:, 2:]) < 0.9, [0.0, 0.0, 1.0], [1.0, 0.0, 0.0])
    east = np.cross(axis, places)
    east /= np.linalg.norm(east, axis=1, keepdims=True)
    return east, np.cross(places, east)


def _starts(stations: np.ndarray) -> np.ndarray:
    """Places all over the sphere, the stations, and rings of growing size around their middle."""
    n = np.arange(2000) + 0.5
    up, turn = np.arccos(1 - n / 1000), np.pi * (1 + 5**0.5) * n
    sphere = np.stack((np.sin(up) * np.cos(turn), np.sin(up) * np.sin(turn), np.cos(up)), -1)
    middle = stations.mean(0)
    middle = middle / np.linalg.norm(middle) if np.linalg.norm(middle) > 1e-9 else stations[0]
    east, north = _plane(middle[None])
    size, bearing = (a.ravel()[:, None] for a in np.meshgrid(
        np.geomspace(1e-4, np.pi / 2, 30), np.linspace(0, 2 * np.pi, 24, endpoint=False)))
    rings = np.cos(size) * middle + np.sin(size) * (np.cos(bearing) * east + np.sin(bearing) * north)
    near = stations[:: max(1, len(stations) // 500)]
    return np.concatenate([sphere, rings, near, middle[None]])


def least_misfit(stations: np.ndarray, seconds: np.ndarray,
                 speed: float = WAVE_KM_PER_SECOND) -> tuple[np.ndarray, float, float]:
    """Place (unit vector), origin second and misfit of an earthquake felt at ``stations``."""
    per_radian = EARTH_RADIUS_KM / speed

    def errors(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        origin = seconds - per_radian * angles(places, stations)
        return origin - origin.mean(1, keepdims=True), origin.mean(1)

    places = _starts(stations)
    places = places[np.argsort([e.std() for block in np.array_split(places, 8) for e in errors(block)[0]])[:STARTS]]
    residual, _ = errors(places)
    least, damping = residual.std(1), np.full(len(places), 1e-3)
    for _ in range(STEPS):
        east, north = _plane(places)
        sine = np.maximum(np.sin(angles(places, stations)), 1e-12)
        # How each error changes with a step to the east and to the north.
        slope = per_radian * np.stack((east @ stations.T / sine, north @ stations.T / sine), -1)
        slope -= slope.mean(1, keepdims=True)
        normal = slope.transpose(0, 2, 1) @ slope
        scale = np.trace(normal, axis1=1, axis2=2) + 1e-12
        step = -np.linalg.solve(normal + (damping * scale)[:, None, None] * np.eye(2),
                                (slope.transpose(0, 2, 1) @ residual[..., None]))[..., 0]
        moved = places + step[:, :1] * east + step[:, 1:] * north
        moved /= np.linalg.norm(moved, axis=1, keepdims=True)
        found, _ = errors(moved)
        better = found.std(1) < least
        places = np.where(better[:, None], moved, places)
        residual = np.where(better[:, None], found, residual)
        least = np.where(better, found.std(1), least)
        damping = np.clip(np.where(better, damping / 5, damping * 4), 1e-12, 1e9)
    best = int(np.argmin(least))
    return places[best], float(errors(places[best:best + 1])[1][0]), float(least[best])


def estimate_origins(warnings: DataFrame, key: str, speed: float = WAVE_KM_PER_SECOND) -> DataFrame:
    """Per earthquake ``key``: latitude, longitude, origin_time and misfit in seconds.

    ``warnings`` has one row per earthquake and device: ``key``, latitude, longitude and
    warning_time. Rows without a place are ignored; earthquakes with fewer than
    ``LEAST_WARNINGS`` others give no row. A group holds three numbers per device.
    """
    def estimate(rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < LEAST_WARNINGS:
            return pd.DataFrame(columns=[key, "latitude", "longitude", "origin_time", "misfit"])
        first = rows["_t"].min()
        place, origin, misfit = least_misfit(
            unit(rows["latitude"].to_numpy(), rows["longitude"].to_numpy()),
            (rows["_t"] - first).to_numpy() / 1e6, speed)
        return pd.DataFrame({key: rows[key].iloc[:1], "latitude": np.degrees(np.arcsin(np.clip(place[2], -1, 1))),
                             "longitude": np.degrees(np.arctan2(place[1], place[0])),
                             "origin_time": pd.to_datetime(int(first + round(origin * 1e6)), unit="us"),
                             "misfit": misfit})
    located = warnings.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        key, "latitude", "longitude", F.unix_micros("warning_time").alias("_t"))
    kind = warnings.schema[key].dataType.simpleString()
    # Few bytes but much work: with a number given, Spark doesn't merge small partitions into one task.
    tasks = int(warnings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return located.repartition(tasks, key).groupBy(key).applyInPandas(estimate, f"{key} {kind}, {ORIGIN}")


def quake_origins(warnings: DataFrame, devices: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Origins of the earthquakes in stored warnings, from each device's first warning in them."""
    first = (warnings.join(quake_times(warnings, gap_seconds), "warning_time")
             .groupBy("quake_start", "device_id").agg(F.min("warning_time").alias("warning_time")))
    return estimate_origins(locate(first, devices, "warning_time", first.columns), "quake_start")
