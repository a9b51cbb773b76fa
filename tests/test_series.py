"""Series of peaks: late, repeated and greater values, cuts, restarts, and what a reader opens."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.test_streaming import BASE, NAIVE
from tremorlens.operators import series as operator
from tremorlens.schemas import RESULT_MESSAGES
from tremorlens.session import run_folder
from tremorlens.sources import results
from tremorlens.streaming import series


def _peak(seq, device, second, value, arrival):
    time = (NAIVE + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
    data = json.dumps({"DEVICE_ID": device, "COUNT_ACCEL": 32, "PEAK_ACCELERATION": value, "ACCELERATION_TIME": time})
    return (seq, "peaks-out", "s", BASE + dt.timedelta(seconds=arrival), data)


# Made-up peaks: a repeat, a greater value for a known time, a null, two days, and a late hour.
PEAKS = [_peak(1, "a", 0, 0.5, 1), _peak(2, "a", 30.25, 0.125, 31), _peak(3, "a", 61, 0.75, 62), _peak(3, "a", 61, 0.75, 62),
         _peak(4, "b", 61, None, 62), _peak(5, "A", 61, 0.25, 62), _peak(6, "a", 90_000, 0.75, 90_001),
         _peak(7, "a", 30.25, 0.875, 90_002), _peak(8, "a", -5000, 0.0, 90_003),
         (9, "peaks-out", "s", BASE, "{broken"), (10, "warnings-out", "s", BASE, "{}")]


@pytest.mark.parametrize("cuts", [(), (3,), (2, 7, 8)])
def test_series_follow_from_the_peaks_however_they_arrive(spark, cuts):
    run = run_folder(spark, "series")
    for a, b in zip((0, *cuts), (*cuts, len(PEAKS))):
        spark.createDataFrame(PEAKS[a:b], RESULT_MESSAGES).coalesce(1).write.mode("append").parquet(f"{run}/source")
        series.series_job(spark, f"{run}/source", run)
    want = operator.peak_series(results.stored_peaks(spark.createDataFrame(PEAKS, RESULT_MESSAGES)))
    got = series.read_series(spark, run)
    assert sorted(got.collect()) == sorted(want.collect())
    minute = {r.start: r for r in series.read_series(spark, run, 60, "a").collect()}[NAIVE]
    assert (minute.first_peak, minute.last_peak, minute.min_peak, minute.max_peak, minute.points) == (
        0.5, 0.875, 0.5, 0.875, 2)
    assert {r["sum(points)"] for r in got.groupBy("resolution").sum("points").collect()} == {6}


def test_a_batch_tried_again_changes_nothing_and_one_device_is_read_alone(spark):
    run = run_folder(spark, "series")
    batch = spark.createDataFrame(PEAKS, RESULT_MESSAGES)
    series.store_batch(batch, 0, run)
    once = sorted(series.read_series(spark, run).collect())
    series.store_batch(batch, 0, run)
    assert sorted(series.read_series(spark, run).collect()) == once
    opened = series.read_series(spark, run, 3600, "a").inputFiles()
    assert opened and all("resolution=3600" in f for f in opened)
    plan = series.read_series(spark, run, 3600, "a")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan


def test_no_peaks_give_no_series(spark):
    run = run_folder(spark, "series")
    series.store_batch(spark.createDataFrame(PEAKS[-2:], RESULT_MESSAGES), 0, run)
    assert series.read_series(spark, run).count() == 0
