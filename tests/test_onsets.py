"""Onsets against a plain sample-by-sample version."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tests.test_streaming import _reading
from tremorlens.operators import detect, onsets
from tremorlens.plans import batch
from tremorlens.schemas import READINGS


def _plain(readings, warnings):
    devices, warned = {}, {}
    for w in warnings:
        warned.setdefault(w.device_id, []).append((w.warning_time - dt.datetime(1970, 1, 1)).total_seconds())
    for r in sorted(readings, key=lambda r: (r.ingest_time, r.seq_no)):
        if r.device_id is not None and all(v is not None and math.isfinite(v) for v in (r.sample_t, r.y, r.z)):
            devices.setdefault(r.device_id, {}).setdefault(r.sample_t, r.y * r.y + r.z * r.z)
    out = []
    for device, power in devices.items():
        active, times = False, sorted(power)
        low = 0
        for i, t in enumerate(times):
            while times[low] <= t - 11:
                low += 1
            span = times[low:i + 1]
            short = [power[s] for s in span if s > t - 1]
            long = [power[s] for s in span if s <= t - 1]
            ratio = None
            if len(long) >= 64 and sum(long) > 0:
                ratio = (sum(short) / len(short)) / (sum(long) / len(long))
            if not active and ratio is not None and ratio >= 4:
                active, second = True, math.floor(int(t * 1000) / 1000)
                hits = [w for w in warned.get(device, []) if second <= w <= second + 60]
                out.append((device, t, round(ratio, 9), int(min(hits) - second) if hits else None))
            elif active and (ratio is None or ratio < 1.5):
                active = False
    return sorted(out, key=repr)


def _picked(rows):
    for r in rows:
        second = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(r.onset_t))
        assert (r.warning_time is None) == (r.lead_seconds is None)
        assert r.warning_time is None or r.warning_time == second + dt.timedelta(seconds=r.lead_seconds)
    return sorted(((r.device_id, r.onset_t, round(r.ratio, 9), r.lead_seconds) for r in rows), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_onsets_equal_a_plain_version(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    want = _plain(spark.read.parquet(f"{folder}/readings.parquet").collect(),
                  batch.sustained_shaking(spark, folder).collect())
    assert _picked(batch.pick_onsets(spark, folder).collect()) == want


def test_a_device_stays_active_across_hours_and_hears_of_its_warning(spark):
    # Made-up shaking that doubles again and again from 1250 s to 1290 s, past the hour at 1260 s, then stops;
    # a second one follows at 1400 s, and a device without samples enough for a comparison.
    rows = []
    for i in range(1200 * 32, 1450 * 32):
        t = i / 32
        y = 0.0625 * (1.5 ** (t // 1 - 1249) if 1250 <= t < 1260 else 4 if 1260 <= t < 1290 else 16 if 1400 <= t < 1410 else 1)
        rows.append(_reading(i, "1", t, y, int(t * 1000)))
    rows += [_reading(10 ** 6 + i, "2", 1200.0 + i, 1.0 if i > 30 else 0.001, i) for i in range(60)]
    rows += [rows[5], (7, "s", None, 0, None, 0.0, 0.0, 0.0, None)]
    readings = spark.createDataFrame(rows, READINGS)
    warnings = detect.sustained_shaking(readings)
    got = _picked(onsets.pick_onsets(readings, warnings).collect())
    assert got == _plain([r for r in readings.collect() if r.device_id], warnings.collect())
    assert [g[0] for g in got] == ["1", "1"] and all(g[3] is not None for g in got)


def test_no_readings_give_no_onsets(spark):
    readings = spark.createDataFrame([], READINGS)
    assert onsets.pick_onsets(readings, detect.sustained_shaking(readings)).count() == 0
