"""First alerts, registry lookups, alert texts and the outbox."""

from __future__ import annotations

import datetime as dt

from tremorlens.operators import registry

BASE = dt.datetime(2020, 1, 5, 4, 39, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)  # collected timestamps are UTC wall times


def _t(seconds):
    return None if seconds is None else BASE + dt.timedelta(seconds=seconds)


def _warnings(spark):
    # (device, value, warning second, arrival second, seq_no); case B's warnings.
    rows = [("001", 0.625, s, s + 1, 10 + s) for s in range(5)]
    rows += [("005", 0.5, 4, 5, 30), ("016", 0.75, 20, 21, 40), ("016", 0.75, 20, 21, 41)]
    return spark.createDataFrame(
        [(d, v, _t(w), _t(a), q) for d, v, w, a, q in rows],
        "device_id string, warning_acceleration double, warning_time timestamp, "
        "arrival_time timestamp, seq_no long")


def _registry(spark):
    rows = [("001", "mx", 16.5, -98.5, -100, None), ("005", "mx", 17.0, -99.0, -100, 4),
            ("005", "mx", 18.0, -99.5, 4, None), ("005", "mx", 18.0, -99.5, 4, None)]
    return spark.createDataFrame(
        [(d, c, la, lo, _t(f), _t(e)) for d, c, la, lo, f, e in rows],
        "device_id string, country string, latitude double, longitude double, "
        "effective_from timestamp, effective_to timestamp")


def _subscribers(spark):
    # Made-up recipients for the test.
    rows = [(" SMS ", "+15550000001, +15550000002,,"), ("sms", "+15550000002"),
            ("Email", "Duty@Example.org"), ("push", "token-1"), (None, "+15550000003"),
            ("email", None)]
    return spark.createDataFrame(rows, "protocol string, endpoints string")


def test_active_devices_pick_the_latest_version(spark):
    reg = _registry(spark)
    at = "2020-01-05 04:39:05"
    got = sorted(tuple(r) for r in registry.active_devices(reg, at).collect())
    assert got == [("001", "mx", 16.5, -98.5), ("005", "mx", 18.0, -99.5)]
    assert registry.active_device_count(reg, at).collect()[0].device_count == 2
    before = registry.active_devices(reg, "2020-01-05 04:39:01").collect()
    assert {r.device_id: r.latitude for r in before} == {"001": 16.5, "005": 17.0}
