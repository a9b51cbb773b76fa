"""Odd records, empty inputs and stored order. All rows here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tremorlens import schemas
from tremorlens.functions.jsonobj import object_text
from tremorlens.plans import batch
from tremorlens.sources import results, sinks

T0 = datetime(2020, 1, 6, tzinfo=timezone.utc)


@pytest.mark.parametrize("text, good", [
    ('{"a":1}', True), (' \n{"a":{"b":[1,2]}}\t', True), ('{"a":NaN,"b":-Infinity}', True), ("{}", True),
    ('{"a":"]"}', True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":"\\q"}', False), ('{"a":"\\u12"}', False), ('{"a":"x\ty"}', False), ('{"a":', False),
    ("[1]", False), ("5", False), ("", False), ('{"a":' * 20000 + "1" + "}" * 20000, False)])
def test_only_whole_json_objects_are_accepted(spark, text, good):
    df = spark.createDataFrame([(text,)], "t string").select(object_text(F.col("t")))
    assert df.first()[0] == (text if good else None)
    assert "Python" not in df._jdf.queryExecution().toString()


def _results(spark, rows):
    return spark.createDataFrame([(i, s, "0", T0, d) for i, (s, d) in enumerate(rows)],
                                 schemas.RESULT_MESSAGES)


def _peak(device, value):
    return "peaks-out", (f'{{"DEVICE_ID":{device},"COUNT_ACCEL":1,"PEAK_ACCELERATION":{value},'
                         '"ACCELERATION_TIME":"2020-01-06 00:00:00.000"}')


def test_texts_are_not_numbers_and_escaped_ids_are_found(spark, tmp_path):
    rows = [_peak('"a"', '"NaN"'), _peak('"b"', '"Infinity"'), _peak('"mx\\/5"', 0.5)]
    df = _results(spark, rows)
    got = {r.device_id: r.acceleration for r in results.decode_result_messages(df).collect()}
    assert got == {"a": None, "b": None, "mx/5": 0.5}
    df.write.parquet(f"{tmp_path}/result_messages.parquet")
    assert batch.device_peaks(spark, str(tmp_path), "mx/5").count() == 1


def test_storing_without_warnings_and_quarantine(spark, tmp_path):
    _results(spark, [_peak('"a"', 1), ("warnings-out", '{"DEVICE_ID":')]).write.parquet(
        f"{tmp_path}/result_messages.parquet")
    assert batch.store_warnings(spark, str(tmp_path)).count() == 0
    assert batch.store_peaks(spark, str(tmp_path)).count() == 1
    batch.decode_result_messages(spark, str(tmp_path), f"{tmp_path}/split")
    bad = spark.read.parquet(f"{tmp_path}/split").where("outcome = 'quarantine'")
    assert [r.reason for r in bad.collect()] == ["json"]


def test_messages_lie_in_sensor_time_order_on_disk(spark, tmp_path):
    df = spark.range(3000).selectExpr("cast(id % 7 AS string) AS device_id",
                                      "cast(id * 7919 % 3001 AS double) AS sample_t")
    df = df.withColumn("shard", sinks.shard_of(F.col("device_id"))).withColumn(
        "message", F.to_json(F.struct("sample_t")))
    sinks.write_messages(df, f"{tmp_path}/m")
    for file in (tmp_path / "m").glob("shard=*/*.parquet"):
        times: dict[str, list[float]] = {}
        for r in spark.read.parquet(str(file)).coalesce(1).collect():
            times.setdefault(r.device_id, []).append(json.loads(r.message)["sample_t"])
        assert all(t == sorted(t) for t in times.values())
