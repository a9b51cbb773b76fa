"""Acceleration, per-second peaks, the row-count frame and stagger windows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tremorlens.operators import detect, stagger
from tremorlens.operators.rolling import rolling_min
from tremorlens.schemas import READINGS

T0 = 1578199140  # 2020-01-05 04:39:00 UTC
BASE = dt.datetime(2020, 1, 5, 4, 39, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)  # collected timestamps are UTC wall times


def _readings(spark, rows):
    """rows: (seq_no, device, seconds after T0, x, y, z, arrival ms after T0)."""
    data = [(s, "shardId-0", BASE + dt.timedelta(milliseconds=a), 0, d, x, y, z,
             None if t is None else T0 + t) for s, d, t, x, y, z, a in rows]
    return spark.createDataFrame(data, READINGS)


def _secs(ts):
    return int((ts.replace(tzinfo=None) - NAIVE).total_seconds())


def test_peaks_ignore_x_and_truncate_to_the_second(spark):
    rows = [(1, "001", 0.0, 9.0, 0.375, 0.5, 0), (2, "001", 0.5, 0.0, -0.75, 1.0, 10),
            (3, "001", 0.75, 0.0, None, 1.0, 20), (4, "001", 0.9996, 0.0, 0.1875, 0.25, 30),
            (5, "001", 1.0, 0.0, 0.0, 0.5, 40), (6, "001", 2.0, 0.0, None, None, 50),
            (6, "001", 2.0, 0.0, None, None, 50),  # a record delivered twice
            (7, None, 1.0, 0.0, 5.0, 5.0, 60), (8, "001", None, 0.0, 5.0, 5.0, 70),
            (9, "001", float("nan"), 0.0, 5.0, 5.0, 80),
            (10, "001", 1.5, 0.0, float("nan"), 9.0, 90)]
    got = detect.peak_per_second(_readings(spark, rows)).collect()
    assert sorted((_secs(r.acceleration_time), r.count_accel, r.peak_acceleration) for r in got) \
        == [(0, 3, 1.25), (1, 1, 0.5), (2, 0, None)]


# Peaks per device as (second, value); expected warnings as (second, value).
FRAMES = {
    "001": ([(s, 0.625) for s in range(5)], [(s, 0.625) for s in range(5)]),
    "005": ([(0, 0.25), (1, 0.625), (2, 0.75), (3, 1.0), (4, 0.5), (5, 0.25)], [(4, 0.5)]),
    "007": ([(0, 0.25), (1, 0.625), (2, 0.625), (3, 0.625), (4, 0.25)], []),
    "016": ([(0, 0.25), (1, 0.75), (2, 0.75), (10, 0.75), (20, 0.75)], [(20, 0.75)]),
}


@pytest.mark.parametrize("bucket_seconds", [1, 2, 7, 3600])
def test_four_row_frame_warns_inclusively_across_gaps(spark, bucket_seconds):
    rows = [(d, T0 + s, (T0 + s) // bucket_seconds, v)
            for d, (peaks, _) in FRAMES.items() for s, v in peaks]
    peaks = spark.createDataFrame(rows, "device_id string, _sec long, _bucket long, "
                                        "peak_acceleration double")
    got = detect.warnings_from_rolled(detect.rolled_peaks(peaks)).collect()
    expected = sorted((d, s, v) for d, (_, w) in FRAMES.items() for s, v in w)
    assert len(expected) == 7
    assert sorted((r.device_id, _secs(r.warning_time), r.warning_acceleration) for r in got) \
        == expected


def test_bucketed_frame_equals_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for d in ("a", "b", "007"):
        sec = 0
        for _ in range(200):
            sec += rng.choice([1, 1, 1, 2, 5, 40, 3000])
            v = None if rng.random() < 0.1 else rng.choice([0.125, 0.25, 0.5, 0.75, 1.0])
            rows.append((d, sec, v))
    df = spark.createDataFrame(rows, "device_id string, _sec long, peak_acceleration double")
    w = Window.partitionBy("device_id").orderBy("_sec").rowsBetween(-3, 0)
    plain = {(r.device_id, r._sec): r.m for r in
             df.select("device_id", "_sec", F.min("peak_acceleration").over(w).alias("m")).collect()}
    for width in (1, 3, 60, 3600):
        b = df.withColumn("_bucket", F.floor(F.col("_sec") / width))
        got = {(r.device_id, r._sec): r.rolling_min for r in
               rolling_min(b, "device_id", "_bucket", ["_sec"], "peak_acceleration").collect()}
        assert got == plain, width


def test_stagger_windows_open_on_arrival(spark):
    # One device and sensor second; arrival in ms -> acceleration (as |y|).
    arrivals = [(0, 0.25), (400, 0.75), (900, 0.5), (1000, 0.125), (1700, 1.0), (2100, 0.375)]
    rows = [(i, "009", 0.5, 9.8, v, 0.0, a) for i, (a, v) in enumerate(arrivals)]
    readings = _readings(spark, rows)

    def windows(r):
        got = stagger.stagger_peaks(readings, r).collect()
        return sorted((round((x.window_start.replace(tzinfo=None) - NAIVE).total_seconds() * 1000), x.count_accel,
                       x.peak_acceleration) for x in got)

    assert windows(1.0) == [(0, 3, 0.75), (1000, 2, 1.0), (2100, 1, 0.375)]
    assert windows(2.0) == [(0, 5, 1.0), (2100, 1, 0.375)]
    assert detect.peak_per_second(readings).collect()[0].count_accel == 6


def test_accelerations_and_audit_keep_one_row_per_record(spark):
    rows = [(1, "005", 0.0004, 0.0, 3.0, 4.0, 0), (1, "005", 0.0004, 0.0, 3.0, 4.0, 0),
            (2, None, 1.0, 0.0, 3.0, 4.0, 5), (3, "005", float("inf"), 0.0, 3.0, float("inf"), 9)]
    r = _readings(spark, rows)
    acc = {x.seq_no: x for x in detect.accelerations(r).collect()}
    assert sorted(acc) == [1, 3]
    assert acc[1].acceleration == 5.0 and acc[1].sample_tt.replace(tzinfo=None) == NAIVE
    assert acc[3].acceleration is None and acc[3].sample_tt is None
    audit = {x.seq_no: x for x in detect.ingest_audit(r).collect()}
    assert sorted(audit) == [1, 2, 3] and audit[2].device_id is None


def test_hot_device_spreads_over_tasks(spark):
    # One device carries most rows across many hours; its peaks must not
    # land in a single partition.
    rows = [(i, "007", float(h * 3600 + s), 9.8, 0.5, 0.0, 0)
            for i, (h, s) in enumerate((h, s) for h in range(24) for s in range(0, 3600, 300))]
    rows += [(10_000, "001", 0.5, 9.8, 0.5, 0.0, 0)]
    peaks = detect.bucketed_peaks(detect.sensor_records(_readings(spark, rows)))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # small test data would be coalesced into one task
    try:
        parts = (peaks.where(F.col("device_id") == "007")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        spark.conf.set(key, before)
    assert parts > 1


def test_ingest_lag_matches_exact_quantiles(spark, data_dir):
    import os

    import numpy as np
    import pandas as pd

    from tremorlens.operators.lag import ingest_lag
    from tremorlens.sources.tables import read_table
    readings = read_table(spark, os.path.join(data_dir, "sf0.01"), "readings")
    got = {r.device_id: r for r in ingest_lag(readings).collect()}
    pdf = readings.toPandas().drop_duplicates("seq_no")
    pdf = pdf[pdf.device_id.notna() & np.isfinite(pdf.sample_t)]
    arrival = pd.to_datetime(pdf.ingest_time, utc=True)
    epoch = pd.Timestamp("1970-01-01", tz="UTC")
    pdf = pdf.assign(lag=(arrival - epoch).dt.total_seconds() - pdf.sample_t)
    assert set(got) == set(pdf.device_id)
    for device, g in pdf.groupby("device_id"):
        row = got[device]
        values = np.sort(g.lag.to_numpy())
        assert row.records == len(values) and abs(row.lag_max - values[-1]) < 1e-6
        assert row.over_wait == int((values > 1.0).sum())
        for q, approx in ((0.5, row.lag_p50), (0.95, row.lag_p95)):
            rank = np.searchsorted(values, approx, side="right") / len(values)
            assert abs(rank - q) <= 0.01 + 1.0 / len(values), (device, q)


@pytest.mark.parametrize("bucket_seconds", [1, 4, 3600])
def test_shaking_episodes_match_brute_force(spark, bucket_seconds):
    from tremorlens.operators.episodes import shaking_episodes
    rng = random.Random(3)
    rows = []
    for d in ("001", "007", "016"):
        t = 0
        for _ in range(60):
            t += rng.choice([1, 1, 1, 2, 5, 31, 45, 400])
            rows.append((d, rng.choice([0.5, 0.625, 1.0]), T0 + t))
    warnings = spark.createDataFrame(
        [(d, v, BASE + dt.timedelta(seconds=t - T0)) for d, v, t in rows],
        "device_id string, warning_acceleration double, warning_time timestamp")
    expected = []
    for d in ("001", "007", "016"):
        mine = sorted((t, v) for dd, v, t in rows if dd == d)
        cur = None
        for t, v in mine:
            if cur is None or t - cur[1] > 30:
                if cur:
                    expected.append((d, *cur))
                cur = [t, t, 0, v]
            cur[1], cur[2], cur[3] = t, cur[2] + 1, max(cur[3], v)
        expected.append((d, *cur))
    got = shaking_episodes(warnings, 30, bucket_seconds).collect()
    assert sorted((r.device_id, _secs(r.episode_start) + T0, _secs(r.episode_end) + T0,
                   r.warnings, r.max_warning_acceleration) for r in got) == \
        sorted(tuple(e) for e in expected)
