"""Earthquakes, lead times, settings, reconciled warnings, the stored archive and filled history on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tremorlens.operators import history, reconcile, tuning

BASE = dt.datetime(2020, 1, 5, 23, 59, 0)
WARNING = "device_id string, warning_acceleration double, warning_time timestamp"
DEVICES = ("device_id string, country string, latitude double, longitude double, "
           "effective_from timestamp, effective_to timestamp")


def at(seconds: float) -> dt.datetime:
    return (BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc)


def plain(when: dt.datetime) -> float:
    return (when.replace(tzinfo=None) - BASE).total_seconds()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.tuples(st.sampled_from("ab"), st.integers(0, 400)),
                       st.sampled_from([None, 0.125, 0.25, 0.5, 2.5]), min_size=1, max_size=40))
def test_settings_equal_a_plain_replay(spark, peaks):
    rows = [(d, s // 50, s, v) for (d, s), v in peaks.items()]  # short buckets, so that frames cross them
    table = spark.createDataFrame(rows, "device_id string, _bucket long, _sec long, peak_acceleration double")
    got = {tuple(r[:2]): tuple(r[2:]) for r in tuning.compare_settings(
        tuning.frame_minima(table, (0.25, 2.0), 2), (0.25, 2.0), 2).collect()}
    for threshold, preceding in got:
        warned = []
        for device in "ab":
            own = [v for _, v in sorted((s, v) for (d, s), v in peaks.items() if d == device)]
            secs = sorted(s for d, s in peaks if d == device)
            for i, s in enumerate(secs):
                frame = [v for v in own[max(0, i - preceding):i + 1] if v is not None]
                if frame and min(frame) >= threshold:
                    warned.append((s, device))
        events = []
        for s, device in sorted(warned):
            if not events or s - events[-1][-1][0] > 60:
                events.append([])
            events[-1].append((s, device))
        of_two = sum(len({d for _, d in e}) > 1 for e in events)
        assert got[threshold, preceding] == (len(warned), len({d for _, d in warned}), of_two, len(events) - of_two)
    assert len(got) == 6


def test_reconciled_status(spark):
    expected = spark.createDataFrame([("1", 0.5, at(0)), ("1", 0.75, at(0)), ("1", 0.5, at(1))], WARNING)
    stored = spark.createDataFrame([("1", None, at(0)), ("01", 0.5, at(1)), ("01", None, at(1))], WARNING)
    got = {(r.device_id, plain(r.warning_time)): tuple(r[2:]) for r in reconcile.reconcile_warnings(expected, stored).collect()}
    assert got == {("1", 0): (0.75, None, "both"), ("1", 1): (0.5, None, "missing"), ("01", 1): (None, 0.5, "unexplained")}


def test_history_keeps_the_fuller_second_and_refills_unchanged(spark):
    stored = spark.createDataFrame(  # two partial rows of one second, one equal to the archive, one without values
        [("1", 10, 0.5, at(0)), ("1", 12, 0.75, at(0.25)), ("1", 32, 0.5, at(1)), ("1", None, None, at(2))],
        "device_id string, count_acceleration int, peak_acceleration double, acceleration_time timestamp")
    archived = spark.createDataFrame(
        [("1", at(0), 32, 1.0, "archive"), ("1", at(1), 32, 9.0, "archive"), ("01", at(2), 1, 0.25, "archive")],
        "device_id string, acceleration_time timestamp, count_accel long, peak_acceleration double, source string")
    filled = history.best_seconds(history.stored_seconds(stored).unionByName(archived))
    got = {(r.device_id, plain(r.acceleration_time)): tuple(r[2:]) for r in history.with_warnings(filled).collect()}
    assert got == {("1", 0): (32, 1.0, "archive", 1.0), ("1", 1): (32, 0.5, "stored", 0.5),
                   ("1", 2): (0, None, "stored", 0.5), ("01", 2): (1, 0.25, "archive", None)}
    again = history.best_seconds(filled.unionByName(archived))
    assert sorted(again.collect()) == sorted(filled.collect())
