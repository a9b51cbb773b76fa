"""Archive records from live messages: against a plain version, late samples, moved devices."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from tests.test_service import ADDED, DEVICES, REGISTERED, _message
from tests.test_streaming import BASE, T0
from tremorlens.schemas import WIRE_MESSAGES
from tremorlens.session import run_folder
from tremorlens.streaming import live_archive


def _plain(samples, registry):
    seconds = {}
    for r in samples:
        if r.device_id is not None and r.sample_t is not None:
            seconds.setdefault((r.device_id, math.floor(int(r.sample_t * 1000) / 1000)), []).append(r)
    out = []
    for (device, second), rows in seconds.items():
        end = max(r.sample_t for r in rows)
        places = {}
        for r in sorted(rows, key=lambda r: (r.arrival_time, r.seq_no)):
            places.setdefault(math.floor((end - r.sample_t) * 32 + 0.5), r)
        order = [places.get(p) for p in range(max(places), -1, -1)]
        now = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)
        valid = [v for v in registry if v.device_id == device and v.effective_from <= now
                 and (v.effective_to is None or now < v.effective_to)]
        far = float("inf")
        valid.sort(key=lambda v: (-v.effective_from.timestamp(), far if v.latitude is None else v.latitude,
                                  far if v.longitude is None else v.longitude, v.country is None, v.country or ""))
        country = (valid[0].country if valid else None) or "unknown"
        out.append((country, device, now, *([s and s[a] for s in order] for a in "xyz"), end, 32.0))
    return sorted(out, key=repr)


def test_late_samples_change_their_record_and_moved_devices_leave_none_behind(spark):
    # Made-up messages: a gap in a second, filled late, and one that isn't JSON.
    first = [_message(1, "1", 0.0, 0.5, 1), _message(2, "1", 0.0625, 0.25, 1), _message(3, "2", 0.0, 0.125, 1),
             (4, "s", "1", BASE, bytearray(b"{broken"))]
    late = [_message(5, "1", 0.03125, 0.75, 90), _message(2, "1", 0.0625, 0.25, 1), _message(6, "2", 0.5, 1.0, 90)]
    run, registry = run_folder(spark, "live-archive"), list(REGISTERED)
    for rows in (first, late):
        spark.createDataFrame(rows, WIRE_MESSAGES).coalesce(1).write.mode("append").parquet(f"{run}/source")
        live_archive.archive_job(spark, f"{run}/source", lambda: spark.createDataFrame(registry, DEVICES), run)
        if rows is first:
            assert [r.y for r in live_archive.read_records(spark, run, "mx").collect()] == [[0.5, None, 0.25]]
            assert [r.device_id for r in live_archive.read_records(spark, run, "unknown").collect()] == ["2"]
            registry.append(ADDED)
    found = {r.device_id: r for r in live_archive.read_records(spark, run, "mx", [BASE.date()]).collect()}
    assert found["1"].y == [0.5, 0.75, 0.25] and found["1"].end_t == T0 + 0.0625
    assert len(found["2"].y) == 17 and found["2"].y[0] == 0.125 and found["2"].y[-1] == 1.0
    assert live_archive.read_records(spark, run, "unknown").count() == 0
    assert live_archive.read_records(spark, run).count() == 2
    live_archive.archive_batch(spark.createDataFrame(late, WIRE_MESSAGES), 1, spark.createDataFrame(registry, DEVICES), run)
    assert live_archive.read_records(spark, run).count() == 2
    assert [r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["json"]
    files = live_archive.read_records(spark, run, days=[BASE.date()]).inputFiles()
    assert files and all("day=2020-01-05" in f for f in files)
