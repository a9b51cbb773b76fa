"""Decoding stream records, the result streams and the archive."""

from __future__ import annotations

import datetime as dt
import json

from tremorlens.schemas import RESULT_MESSAGES, WIRE_MESSAGES
from tremorlens.sources import results, sinks

T = dt.datetime(2020, 1, 5, 4, 39, tzinfo=dt.timezone.utc)

# Raw payloads, deliberately broken where the name says so (made up for the test).
PAYLOADS = {
    1: b'{"Index":0,"device_id":"005","x":0.0,"y":0.375,"z":0.5,"sample_t":1578199140.0}',
    2: b'{"Index":40000,"device_id":"005","y":1}',
    3: b'{"index":1,"device_id":5,"extra":1}',
    4: b'{"Index":1,"device_id":"005","y":NaN,"z":1, "x":-Infinity}',
    5: b'{bad',
    6: b'  {"y":"1.5","device_id":5.5, "sample_t": 1e3}  ',
    7: b'[{"y":1}]',
    8: b'{"y":1} trailing',
    9: b'',
    10: b'  \n ',
    11: b'\xff\xfe{"y":1}',
    12: b'{"Index":3000000000,"device_id":true,"x":{"deep":[1,2]},"z":2}',
    13: b'{"y":1}{"y":2}',
    14: b'"just a string"',
}


def _wire(spark):
    rows = [(k, "shardId-0", "005", T, bytearray(v)) for k, v in PAYLOADS.items()]
    rows.append((1, "shardId-0", "005", T, bytearray(PAYLOADS[1])))  # read twice
    return spark.createDataFrame(rows, WIRE_MESSAGES)


def test_reading_messages_round_trip(spark):
    rows = spark.createDataFrame(
        [(3, "007", 1.0, float("nan"), None, 1578199140.5)],
        "Index int, device_id string, x double, y double, z double, sample_t double")
    text = rows.select(sinks.reading_message().alias("m")).collect()[0].m
    assert json.loads(text) == {"Index": 3, "device_id": "007", "x": 1.0, "y": None, "z": None,
                                "sample_t": 1578199140.5}


def _results(spark):
    # Result-stream records, some broken on purpose (made up for the test).
    peak = {"DEVICE_ID": "005", "COUNT_ACCEL": 32, "PEAK_ACCELERATION": 0.75,
            "ACCELERATION_TIME": "2020-01-05 04:39:01.000"}
    rows = [
        (1, "peaks-out", json.dumps(peak), 0),
        (2, "peaks-out", json.dumps(dict(reversed(list(peak.items())))), 5),  # a retry
        (3, "peaks-out", json.dumps({**peak, "COUNT_ACCEL": 0, "PEAK_ACCELERATION": None}), 1),
        (4, "warnings-out", json.dumps({"WARNING_TIME": "2020-01-05 04:39:04.000",
                                        "DEVICE_ID": "005", "WARNING_ACCELERATION": 0.5}), 2),
        (5, "warnings-out", json.dumps({"DEVICE_ID": None, "WARNING_ACCELERATION": 0.5,
                                        "WARNING_TIME": "2020-01-05 04:39:04.000"}), 2),
        (6, "warnings-out", '{"DEVICE_ID":"005","WARNING_ACC', 3),
        (7, "diag-out", json.dumps(peak), 3),
        (8, "warnings-out", json.dumps({"DEVICE_ID": "005", "WARNING_ACCELERATION": "0.5",
                                        "WARNING_TIME": "2020-01-05 04:39:09"}), 4),
    ]
    return spark.createDataFrame(
        [(s, n, "shardId-0", T + dt.timedelta(seconds=a), d) for s, n, d, a in rows],
        RESULT_MESSAGES)


def test_result_records_are_routed_and_stored_once(spark):
    msgs = _results(spark)
    good = {r.seq_no: r for r in results.decode_result_messages(msgs).collect()}
    assert sorted(good) == [1, 2, 3, 4]
    assert good[4].kind == "warnings" and good[4].count_accel is None
    _, bad = results.decode_results(msgs)
    assert {r.seq_no: r.reason for r in bad.collect()} == {
        5: "device_id", 6: "json", 7: "unknown stream", 8: "time"}
    peaks = results.stored_peaks(msgs).collect()
    assert len(peaks) == 2 and len({p.id for p in peaks}) == 2
    first = [p for p in peaks if p.count_acceleration == 32][0]
    assert first.seq_no == 1
    again = {p.id for p in results.stored_peaks(msgs).collect()}
    assert again == {p.id for p in peaks}


def test_storing_again_adds_nothing(spark, tmp_path):
    msgs = _results(spark)
    table = str(tmp_path / "peak_accel")
    rows = results.stored_peaks(msgs).select("device_id", "count_acceleration",
                                             "peak_acceleration", "acceleration_time", "id")
    sinks.append_new(rows, table)
    sinks.append_new(rows, table)
    stored = spark.read.parquet(table)
    assert stored.count() == 2 and stored.select("id").distinct().count() == 2


def test_result_messages_round_trip(spark):
    peaks = spark.createDataFrame(
        [("007", 32, None, T), ("5", 0, 0.1 + 0.2, T)],
        "device_id string, count_accel int, peak_acceleration double, acceleration_time timestamp")
    texts = [r.m for r in peaks.select(sinks.peak_message().alias("m")).collect()]
    decoded = [json.loads(t) for t in texts]
    assert decoded[0] == {"DEVICE_ID": "007", "COUNT_ACCEL": 32, "PEAK_ACCELERATION": None,
                          "ACCELERATION_TIME": "2020-01-05 04:39:00.000"}
    assert decoded[1]["PEAK_ACCELERATION"] == 0.1 + 0.2


def test_scan_tables(spark, tmp_path):
    tables = str(tmp_path)
    empty = sinks.scan_results(spark, tables, "warnings")
    assert empty.count() == 0 and empty.columns == ["device_id", "warning_acceleration",
                                                    "warning_time", "id"]
    rows = results.stored_warnings(_results(spark)).select(
        "device_id", "warning_acceleration", "warning_time", "id")
    sinks.append_new(rows, f"{tables}/warnings")
    assert sinks.scan_results(spark, tables, "warnings").count() == 1
