"""The continuous service from raw sensor messages to addressed alerts, live and replayed."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import BASE, T0, _reading, _write_batches
from tremorlens.functions.jsonobj import object_text
from tremorlens.operators import stagger
from tremorlens.schemas import DEVICES as DEVICE_VERSIONS
from tremorlens.schemas import READINGS, RESULT_MESSAGES, WIRE_MESSAGES
from tremorlens.session import run_folder
from tremorlens.streaming import jobs, located

# Made-up devices and recipients.
DEVICES = ("device_id string, country string, latitude double, longitude double, "
           "effective_from timestamp, effective_to timestamp")
REGISTERED = [("1", "mx", 19.0078125, -99.5, BASE - dt.timedelta(days=9), None)]
ADDED = ("2", "mx", 16.25, -95.5, BASE - dt.timedelta(days=1), None)
SUBSCRIBERS = [(" SMS", "+100, +200"), ("email", "A@example.org"), ("pager", "7")]


def _message(seq, device, second, y, arrival):
    body = json.dumps({"Index": 0, "device_id": device, "x": 9.8, "y": y, "z": 0.0, "sample_t": T0 + second})
    return (seq, "s", device, BASE + dt.timedelta(seconds=arrival), bytearray(body.encode()))


def _messages():
    """Three devices shake, each a bit later; some records are delayed, copied or broken."""
    rows = []
    for s in range(12):
        for i, device in enumerate(("1", "2", "3")):
            for k in range(2):
                seq = len(rows) + 1
                rows.append(_message(seq, device, s + k / 2, 0.6015625 if s > 2 + i else 0.125,
                                     s + k / 2 + (2.5 if seq % 7 == 0 else 0.01 * i)))
    rows += [rows[30], (900, "s", "1", BASE + dt.timedelta(seconds=4), bytearray(b"{broken"))]
    return sorted(rows, key=lambda r: (r[3], r[0]))


def test_a_live_service_warns_while_messages_keep_coming(spark):
    run = run_folder(spark, "live")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 50).load()
    source = ticks.select(
        F.col("value").alias("seq_no"), F.lit("s").alias("shard_id"), F.lit("1").alias("partition_key"),
        F.col("timestamp").alias("arrival_time"),
        F.to_json(F.struct(F.lit("1").alias("device_id"), F.lit(0.75).alias("y"), F.lit(0.0).alias("z"),
                           F.unix_seconds("timestamp").cast("double").alias("sample_t"))).cast("binary").alias("data"))
    began = time.time()
    service = jobs.warn_job(spark, source, lambda: spark.createDataFrame(REGISTERED, DEVICES),
                            spark.createDataFrame(SUBSCRIBERS, "protocol string, endpoints string"), run,
                            available_now=False)
    try:
        assert time.time() - began < 20 and all(q.isActive for q in service.queries)
        sent = 0
        while not sent and time.time() - began < 90:
            time.sleep(1)
            sent = (jobs.sinks.read_if_exists(spark, f"{run}/outbox") or spark.range(0)).count()
        assert sent == 2 * 3 and all(q.isActive for q in service.queries)
    finally:
        service.stop()


def test_a_late_record_raises_and_withdraws_warnings(spark):
    calm = [_reading(i, "1", i + 0.5, 0.25 if i == 3 else 0.75, 1000 * i + 600) for i in range(1, 8)]
    other = _reading(50, "2", 90.5, 0.125, 90_000)
    # Read a minute after they arrived: one lifts a peak, one splits another in two.
    late = [_reading(60, "1", 3.5, 0.9, 3700), _reading(61, "1", 6.5, 0.125, 5000)]
    flush = _reading(99, "~", 9999.0, 0.0, 3_600_000)
    run = run_folder(spark, "late")
    for batch in ([*calm], [other], [other], late, [flush]):
        spark.createDataFrame(batch, READINGS).coalesce(1).write.mode("append").parquet(f"{run}/source")
        jobs.stagger_warnings_job(spark, f"{run}/source", run)
        if batch == [other]:
            before = sorted(jobs.read_warnings(spark, run).collect())
    want = stagger.stagger_warnings(spark.createDataFrame([*calm, other, *late], READINGS))
    got = sorted(jobs.read_warnings(spark, run).collect())
    assert got == sorted(want.collect())
    assert set(got) - set(before) and set(before) - set(got)


def test_only_json_objects_are_taken(spark):
    # Deliberately malformed texts, made up for the test.
    good = ['{"a":1}', ' {"a":NaN,"b":-Infinity}\n', '{"a":"INF +I \\" +INF"}', '{}']
    bad = ["{'a':1}", '{"a":+INF}', '{"a":-INF}', '{"a":INF}', '{"a":+Infinity}', '{"a":\'b\'}', '{"a":1}{}']
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    kept = [r[0] for r in texts.select(object_text(F.col("t"))).collect()]
    assert kept == good + [None] * len(bad)


def test_versions_read_after_their_warnings_locate_them(spark):
    def warning(seq, device, second, value=0.5):
        data = json.dumps({"DEVICE_ID": device, "WARNING_ACCELERATION": value, "WARNING_TIME": (
            BASE + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S.500")})
        return (seq, "warnings-out", "s", BASE + dt.timedelta(seconds=second), data)

    old = ("1", "mx", 1.0, 1.0, BASE - dt.timedelta(days=3), None)
    new = ("1", "mx", 2.0, None, BASE + dt.timedelta(seconds=5), BASE + dt.timedelta(seconds=9))
    other = ("2", "mx", 3.0, 3.0, BASE, None)
    steps = [([warning(1, "1", 4), warning(2, "1", 5)], []), ([warning(3, "2", 0), warning(4, "1", 4)], [old]),
             ([], [new, old]), ([warning(5, "1", 9, None)], [other])]
    run = run_folder(spark, "located")
    for messages, versions in steps:
        for rows, schema, name in ((messages, RESULT_MESSAGES, "source"), (versions, DEVICE_VERSIONS, "registry")):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        located.locate_job(spark, f"{run}/source", f"{run}/registry", run)
    last = spark.createDataFrame(steps[-1][0], RESULT_MESSAGES)
    located.locate_batch(located._both(last, spark.createDataFrame([other], DEVICE_VERSIONS)), 3, run)  # tried again
    got = sorted((r.device_id, r.warning_time.second, r.latitude, r.longitude, r.version_from)
                 for r in located.read_located(spark, run).collect())
    naive = [v[4].replace(tzinfo=None) for v in (old, new, other)]
    assert got == [("1", 4, 1.0, 1.0, naive[0]), ("1", 5, 2.0, None, naive[1]), ("1", 9, 1.0, 1.0, naive[0]),
                   ("2", 0, 3.0, 3.0, naive[2])]
