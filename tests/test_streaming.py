"""Continuous jobs on small streams built by the tests.

Input files are written in arrival order with increasing modification
times, the order a file source replays them in, one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from tremorlens.operators import stagger
from tremorlens.schemas import READINGS, RESULT_MESSAGES, WIRE_MESSAGES
from tremorlens.sources import sinks
from tremorlens.streaming import jobs

T0 = 1578199140
BASE = dt.datetime(2020, 1, 5, 4, 39, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)  # collected timestamps are UTC wall times


def _write_batches(spark, batches, schema, folder):
    """One Parquet file per batch, modification times in batch order."""
    os.makedirs(folder, exist_ok=True)
    now = time.time() - 1000
    for i, rows in enumerate(batches):
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/b")
        part = [f for f in os.listdir(tmp + "/b") if f.startswith("part-")][0]
        target = os.path.join(folder, f"batch-{i:04d}.parquet")
        shutil.copyfile(os.path.join(tmp, "b", part), target)
        os.utime(target, (now + 10 * i, now + 10 * i))


def _reading(seq, device, t, y, arrival_ms):
    return (seq, "shardId-0", BASE + dt.timedelta(milliseconds=arrival_ms), 0, device, 9.8, y,
            0.0, T0 + t)


def _sec(ts):
    return int((ts.replace(tzinfo=None) - NAIVE).total_seconds())


def _peak_record(seq, device, second, value, arrival):
    data = json.dumps({"DEVICE_ID": device, "COUNT_ACCEL": 32, "PEAK_ACCELERATION": value,
                       "ACCELERATION_TIME": (NAIVE + dt.timedelta(seconds=second))
                       .strftime("%Y-%m-%d %H:%M:%S.000")})
    return (seq, "peaks-out", "shardId-0", BASE + dt.timedelta(seconds=arrival), data)


def test_stream_warnings_survive_restarts(spark):
    peaks = {"001": [0.625] * 5, "005": [0.25, 0.625, 0.75, 1.0, 0.5, 0.25],
             "007": [0.25, 0.625, 0.625, 0.625, 0.25]}
    records = []
    for d, values in peaks.items():
        for s, v in enumerate(values):
            records.append(_peak_record(len(records), d, s, v, 10 * s + len(records)))
    records.append(_peak_record(99, "005", 3, 1.0, 200))  # a producer retry
    records.sort(key=lambda r: r[3])
    work = tempfile.mkdtemp()
    _write_batches(spark, [records[:7]], RESULT_MESSAGES, f"{work}/src")
    jobs.rolling_warnings_job(spark, f"{work}/src", f"{work}/out")
    _write_batches(spark, [records[7:12], records[12:]], RESULT_MESSAGES, f"{work}/more")
    for f in sorted(os.listdir(f"{work}/more")):
        shutil.copy2(os.path.join(f"{work}/more", f), os.path.join(f"{work}/src", "x" + f))
    jobs.rolling_warnings_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    got = sorted((r.device_id, _sec(r.warning_time), r.warning_acceleration)
                 for r in spark.read.parquet(f"{work}/out/warnings").collect())
    assert got == [("001", s, 0.625) for s in range(5)] + [("005", 4, 0.5)]


def test_a_repeated_peak_counts_at_its_earliest_copy(spark):
    records = [_peak_record(s, "001", s, v, 10 * s) for s, v in enumerate(
        [0.25, 0.75, 0.75, 0.75, 0.75, 0.75, 0.75], start=1)]
    again = _peak_record(50, "001", 1, 0.25, 45)  # read before the copy that arrived first
    work = tempfile.mkdtemp()
    _write_batches(spark, [[again] + records], RESULT_MESSAGES, f"{work}/src")
    jobs.rolling_warnings_job(spark, f"{work}/src", f"{work}/out")
    warned = spark.read.parquet(f"{work}/out/warnings").collect()
    assert sorted(_sec(r.warning_time) for r in warned) == [5, 6, 7]


def test_first_alerts_once_across_restarts(spark):
    def warning(seq, device, second, arrival):
        data = json.dumps({"DEVICE_ID": device, "WARNING_ACCELERATION": 0.5,
                           "WARNING_TIME": (NAIVE + dt.timedelta(seconds=second))
                           .strftime("%Y-%m-%d %H:%M:%S.000")})
        return (seq, "warnings-out", "shardId-0", BASE + dt.timedelta(seconds=arrival), data)

    work = tempfile.mkdtemp()
    _write_batches(spark, [[warning(1, "001", 3, 4), warning(2, "001", 2, 4)]],
                   RESULT_MESSAGES, f"{work}/src")
    jobs.first_alerts_job(spark, f"{work}/src", f"{work}/out")
    _write_batches(spark, [[warning(3, "001", 5, 6), warning(4, "005", 6, 7)]],
                   RESULT_MESSAGES, f"{work}/more")
    for f in os.listdir(f"{work}/more"):
        shutil.copy2(os.path.join(f"{work}/more", f), os.path.join(f"{work}/src", "x" + f))
    jobs.first_alerts_job(spark, f"{work}/src", f"{work}/out")
    got = sorted((r.device_id, _sec(r.warning_time))
                 for r in spark.read.parquet(f"{work}/out/alerts").collect())
    assert got == [("001", 3), ("005", 6)]


def test_stream_stagger_equals_batch(spark):
    rows = [_reading(i, "009", 0.5, y, a) for i, (a, y) in enumerate(
        [(0, 0.25), (400, 0.75), (900, 0.5), (1000, 0.125), (1700, 1.0), (2100, 0.375)])]
    rows += [_reading(10, "010", 1.5, 0.5, 1500), _reading(11, "010", 1.7, 0.5, 2600),
             _reading(12, "011", 50.0, 0.0, 60_000)]  # the last one closes every window
    work = tempfile.mkdtemp()
    # Record 2 is read again in the next micro-batch; it must count once.
    _write_batches(spark, [rows[:3], [rows[2]] + rows[3:7], rows[7:]], READINGS, f"{work}/src")
    jobs.stagger_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    got = sorted((r.device_id, r._sec - T0, r.count_accel, r.peak_acceleration)
                 for r in spark.read.parquet(f"{work}/out/windows").collect())
    batch = stagger.stagger_peaks(spark.createDataFrame(rows[:-1], READINGS)).collect()
    expected = sorted((r.device_id, _sec(r.acceleration_time), r.count_accel,
                       r.peak_acceleration) for r in batch)
    assert got == expected


def test_detect_job_matches_batch_detection(spark):
    rng_rows, seq = [], 0
    for s in range(8):
        for k in range(4):
            seq += 1
            y = 0.75 if 2 <= s <= 6 else 0.125
            payload = json.dumps({"Index": k, "device_id": "007", "x": 9.8, "y": y, "z": 0.0,
                                  "sample_t": T0 + s + k / 4})
            rng_rows.append((seq, "shardId-1", "007", BASE + dt.timedelta(seconds=s + k / 4 + 0.1),
                             bytearray(payload.encode())))
    # A truncated payload, made up for the test.
    rng_rows.append((999, "shardId-1", "007", BASE + dt.timedelta(seconds=3), bytearray(b"{oops")))
    flush = json.dumps({"Index": 0, "device_id": "zz", "x": 0, "y": 0, "z": 0,
                        "sample_t": T0 + 3600})
    last = [(1000, "shardId-1", "zz", BASE + dt.timedelta(seconds=3600),
             bytearray(flush.encode()))]
    work = tempfile.mkdtemp()
    _write_batches(spark, [rng_rows[:10], rng_rows[10:], last], WIRE_MESSAGES, f"{work}/src")
    jobs.detect_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    got = sorted((r.device_id, _sec(r.warning_time), r.warning_acceleration)
                 for r in jobs.read_json_warnings(spark, f"{work}/out/warnings-out").collect())
    # Strong shaking from second 2 to 6: four strong peaks in a row first at 5.
    assert got == [("007", s, 0.75) for s in range(5, 7)]
    quarantined = spark.read.parquet(f"{work}/out/quarantine").collect()
    assert [r.seq_no for r in quarantined] == [999]
    peaks_text = spark.read.text(f"{work}/out/peaks-out").collect()[0].value
    assert set(json.loads(peaks_text)) == {"DEVICE_ID", "COUNT_ACCEL", "PEAK_ACCELERATION",
                                           "ACCELERATION_TIME"}


def test_consume_is_idempotent(spark):
    peak = {"DEVICE_ID": "005", "COUNT_ACCEL": 32, "PEAK_ACCELERATION": 0.75,
            "ACCELERATION_TIME": "2020-01-05 04:39:01.000"}
    rows = [(1, "peaks-out", "s", BASE, json.dumps(peak)),
            (2, "peaks-out", "s", BASE + dt.timedelta(seconds=1), json.dumps(peak)),
            (3, "diag-out", "s", BASE, "{}")]
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows[:1], rows[1:]], RESULT_MESSAGES, f"{work}/src")
    jobs.consume_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    assert jobs.read_stored(spark, f"{work}/out").count() == 1
    batch = spark.createDataFrame(rows, RESULT_MESSAGES)
    jobs.store_batch(batch, f"{work}/out/tables")  # a retried micro-batch adds nothing
    assert jobs.read_stored(spark, f"{work}/out").count() == 1
    assert spark.read.parquet(f"{work}/out/tables/quarantine").where(
        F.col("reason") == "unknown stream").count() == 1


def test_consume_from_a_start_position(spark):
    def warning(seq, second, arrival):
        data = json.dumps({"DEVICE_ID": "005", "WARNING_ACCELERATION": 0.5,
                           "WARNING_TIME": (NAIVE + dt.timedelta(seconds=second))
                           .strftime("%Y-%m-%d %H:%M:%S.000")})
        return (seq, "warnings-out", "s", BASE + dt.timedelta(seconds=arrival), data)

    rows = [warning(1, 1, 1), warning(2, 2, 2), warning(3, 3, 10), warning(4, 4, 11)]
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows[:2], rows[2:]], RESULT_MESSAGES, f"{work}/src")
    start = (NAIVE + dt.timedelta(seconds=10)).strftime("%Y-%m-%d %H:%M:%S")
    jobs.consume_job(spark, f"{work}/src", f"{work}/late", max_files_per_trigger=1, start=start)
    got = sorted(_sec(r.event_time) for r in jobs.read_stored(spark, f"{work}/late").collect())
    assert got == [3, 4]
    jobs.consume_job(spark, f"{work}/src", f"{work}/all", start="earliest")
    assert jobs.read_stored(spark, f"{work}/all").count() == 4


def test_small_micro_batches_write_one_file_of_peaks(spark):
    work, usual = tempfile.mkdtemp(), spark.conf.get("spark.sql.shuffle.partitions")
    batches = [[(100 * b + d, "s", str(d), BASE + dt.timedelta(seconds=60 * b), bytearray(json.dumps(
        {"device_id": str(d), "y": 0.75, "z": 0.0, "sample_t": T0 + 60 * b}).encode())) for d in range(20)]
        for b in range(3)]
    _write_batches(spark, batches, WIRE_MESSAGES, f"{work}/src")
    jobs.detect_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1, partitions=1)
    peaks = spark.read.json(f"{work}/out/peaks-out")
    assert peaks.count() == 40  # those of the last minute are still open
    # Each minute's peaks are emitted once the next one is read.
    assert len(peaks.where("DEVICE_ID IS NOT NULL").select(F.input_file_name()).distinct().collect()) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_detect_job_runs_continuously(spark):
    def record(seq, s, k, y, device="007"):
        payload = json.dumps({"Index": k, "device_id": device, "x": 9.8, "y": y, "z": 0.0,
                              "sample_t": T0 + s + k / 4})
        return (seq, "shardId-1", device, BASE + dt.timedelta(seconds=s + k / 4 + 0.1),
                bytearray(payload.encode()))

    first = [record(10 * s + k, s, k, 0.75) for s in range(4) for k in range(4)]
    later = [record(10 * s + k, s, k, 0.75) for s in range(4, 6) for k in range(4)]
    later.append(record(999, 3600, 0, 0.0, "zz"))  # a much later sample closes the seconds
    work = tempfile.mkdtemp()
    _write_batches(spark, [first], WIRE_MESSAGES, f"{work}/src")
    run = jobs.detect_job(spark, f"{work}/src", f"{work}/out", available_now=False)
    try:
        _write_batches(spark, [later], WIRE_MESSAGES, f"{work}/more")
        for f in os.listdir(f"{work}/more"):
            shutil.copy2(os.path.join(f"{work}/more", f), os.path.join(f"{work}/src", "x" + f))
        for q in run.queries:
            q.processAllAvailable()
        run.queries[2].processAllAvailable()
    finally:
        run.stop()
    got = sorted(_sec(r.warning_time)
                 for r in jobs.read_json_warnings(spark, f"{work}/out/warnings-out").collect())
    assert got == list(range(6))


def test_two_continuous_jobs_share_a_session(spark):
    def warning(seq, device, second):
        data = json.dumps({"DEVICE_ID": device, "WARNING_ACCELERATION": 0.5,
                           "WARNING_TIME": (NAIVE + dt.timedelta(seconds=second))
                           .strftime("%Y-%m-%d %H:%M:%S.000")})
        return (seq, "warnings-out", "s", BASE + dt.timedelta(seconds=second + 1), data)

    work = tempfile.mkdtemp()
    _write_batches(spark, [[warning(1, "001", 1), warning(2, "005", 2)]], RESULT_MESSAGES,
                   f"{work}/src")
    runs = [jobs.consume_job(spark, f"{work}/src", f"{work}/a", available_now=False),
            jobs.first_alerts_job(spark, f"{work}/src", f"{work}/b", available_now=False)]
    try:
        for run in runs:
            for q in run.queries:
                q.processAllAvailable()
    finally:
        for run in runs:
            run.stop()
    assert jobs.read_stored(spark, f"{work}/a").count() == 2
    assert spark.read.parquet(f"{work}/b/alerts").count() == 2


def test_a_shard_delayed_by_half_an_hour_loses_no_record(spark):
    def record(seq, minute):
        return (seq, f"s{seq % 2}", "1", BASE + dt.timedelta(minutes=minute),
                bytearray(b'{"device_id":"1","sample_t":1578199140}'))
    work = tempfile.mkdtemp()
    _write_batches(spark, [[record(1, 0)], [record(2, 90), record(2, 90)], [record(3, 60), record(2, 90)],
                           [record(1, 0), record(4, 91)]], WIRE_MESSAGES, f"{work}/src")
    jobs.ingest_audit_stream(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    assert sorted(r.seq_no for r in spark.read.parquet(f"{work}/out/audit").collect()) == [1, 2, 3, 4]


def test_a_restart_with_a_later_start_position_skips_nothing(spark):
    rows = [_peak_record(i, "1", i, 0.5, i) for i in range(1, 5)]
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows[:2]], RESULT_MESSAGES, f"{work}/src")
    jobs.consume_job(spark, f"{work}/src", f"{work}/out", start=str(NAIVE + dt.timedelta(seconds=2)))
    _write_batches(spark, [rows[:2], rows[2:]], RESULT_MESSAGES, f"{work}/more")
    shutil.copy2(f"{work}/more/batch-0001.parquet", f"{work}/src/batch-0001.parquet")
    jobs.consume_job(spark, f"{work}/src", f"{work}/out", start=str(NAIVE + dt.timedelta(seconds=4)))
    got = sorted(_sec(r.event_time) for r in jobs.read_stored(spark, f"{work}/out").collect())
    assert got == [2, 3, 4]


def test_stagger_windows_take_two_interleaved_shards(spark):
    rows = [_reading(i, "1", 0.5, i / 10, arrival) for i, arrival in enumerate(
        [100, 900, 300, 1200, 700, 2500, 1050, 2300], start=1)]
    flush = _reading(99, "~", 9999.0, 0.0, 3_600_000)
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows[:2], rows[2:4], rows[4:6], rows[6:], [flush]], READINGS, f"{work}/src")
    jobs.stagger_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    got = sorted((r.window_start, r.count_accel, r.peak_acceleration)
                 for r in spark.read.parquet(f"{work}/out/windows").collect())
    want = sorted((r.window_start, r.count_accel, r.peak_acceleration) for r in stagger.stagger_peaks(
        spark.createDataFrame(rows, READINGS)).collect())
    assert got == want and sum(w[1] for w in want) == 8


def test_stagger_windows_take_records_read_long_after_their_arrival(spark):
    rows = [_reading(1, "1", 0.5, 0.25, 100), _reading(2, "1", 0.5, 0.5, 1300)]
    later = _reading(3, "2", 60.5, 0.5, 60_000)
    # One falls into an emitted window, one shifts the openings, one has a second of its own; one is a copy.
    late = [_reading(4, "1", 0.5, 0.75, 900), _reading(5, "1", 0.5, 0.125, 50),
            _reading(6, "3", 2.5, 1.0, 2600), rows[0]]
    flush = _reading(99, "~", 9999.0, 0.0, 3_600_000)
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows, [later], [later], late[:1], late[1:], [flush]], READINGS, f"{work}/src")
    jobs.stagger_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    columns = ["device_id", "window_start", "count_accel", "peak_acceleration"]
    got = jobs.read_windows(spark, f"{work}/out").select(*columns).collect()
    want = stagger.stagger_peaks(spark.createDataFrame([*rows, later, *late], READINGS)).select(*columns).collect()
    assert sorted(got) == sorted(want) and sum(w.count_accel for w in want) == 6


def test_stagger_warnings_equal_batch_across_a_restart(spark):
    rows, seq = [], 0
    for s in range(12):
        for device, y in (("1", 0.75 if s % 7 else 0.25), ("2", 0.625)):
            for k in range(2):
                seq += 1
                # Every fifth record is delayed by 2.5 s and opens a window of its own.
                arrival = 1000 * s + 400 * k + seq + (2500 if seq % 5 == 0 else 0)
                rows.append(_reading(seq, device, s + k / 2, y, arrival))
    rows.sort(key=lambda r: r[2])
    flush = _reading(999, "~", 9999.0, 0.0, 3_600_000)
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows[:9], rows[9:20]], READINGS, f"{work}/src")
    jobs.stagger_warnings_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    _write_batches(spark, [rows[20:31], rows[31:], [flush]], READINGS, f"{work}/more")
    for f in sorted(os.listdir(f"{work}/more")):
        shutil.copy2(os.path.join(f"{work}/more", f), os.path.join(f"{work}/src", "x" + f))
    jobs.stagger_warnings_job(spark, f"{work}/src", f"{work}/out", max_files_per_trigger=1)
    columns = ["device_id", "warning_acceleration", "warning_time", "window_start"]
    got = spark.read.parquet(f"{work}/out/warnings").select(*columns).collect()
    want = stagger.stagger_warnings(spark.createDataFrame(rows, READINGS)).select(*columns).collect()
    assert sorted(got) == sorted(want) and len(want) > 20


def test_stagger_state_covers_many_seconds(spark):
    rows = [_reading(i, "1", float(i), 0.5, 1000 * i + 100) for i in range(50)]
    work = tempfile.mkdtemp()
    _write_batches(spark, [rows], READINGS, f"{work}/src")
    run = jobs.stagger_job(spark, f"{work}/src", f"{work}/out")
    kept = max(s["numRowsTotal"] for p in run.queries[0].recentProgress for s in p["stateOperators"])
    assert 1 <= kept <= 2


def test_stored_records_are_one_file_per_hour_and_batch(spark):
    work = tempfile.mkdtemp()
    payload = F.encode(F.format_string('{"device_id":"1","y":0.5,"z":0.5,"sample_t":%d}', "id"), "UTF-8")
    spark.range(0, 4000, 1, 8).select(
        F.col("id").alias("seq_no"), F.lit("s").alias("shard_id"), F.lit("1").alias("partition_key"),
        F.timestamp_seconds(F.col("id") * 60).alias("arrival_time"), payload.alias("data")).write.parquet(f"{work}/src")
    jobs.ingest_audit_stream(spark, f"{work}/src", f"{work}/out")
    audit = spark.read.parquet(f"{work}/out/audit")
    assert audit.count() == 4000
    assert len(audit.inputFiles()) == audit.select("hour").distinct().count() == 67


def test_stored_ids_are_not_broadcast(spark, capsys):
    ids = spark.range(5)
    missing = sinks._missing(spark.range(8), ids, "id")
    missing.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(r.id for r in missing.collect()) == [5, 6, 7]
