"""Jobs without a SQL statement, checked by round trips and brute force."""

from __future__ import annotations

import json
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tremorlens.plans import batch
from tremorlens.sources.tables import read_table


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _num(v):
    """A JSON number as the decoder keeps it: finite floats, else None."""
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def _brute_decode(data):
    """Strict reference decoder for one raw record: (reason, fields)."""
    if data is None:
        return "encoding", None
    try:
        text = bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    if text.strip(" \t\n\r") == "":
        return "empty", None
    try:
        obj = json.loads(text, parse_constant=lambda c: float(c.replace("Infinity", "inf")))
    except ValueError:
        return "json", None
    if not isinstance(obj, dict):
        return "json", None
    idx = obj.get("Index")
    idx = idx if isinstance(idx, int) and not isinstance(idx, bool) \
        and -2**31 <= idx < 2**31 else None
    dev = obj.get("device_id")
    dev = dev if isinstance(dev, str) else (str(dev) if isinstance(dev, int)
                                            and not isinstance(dev, bool) else None)
    return None, (idx, dev, *[_num(obj.get(k)) for k in ("x", "y", "z", "sample_t")])


def test_decode_matches_a_strict_reference_decoder(spark, data_dir):
    folder = _folder(data_dir)
    raw = read_table(spark, folder, "wire_messages").toPandas().drop_duplicates("seq_no")
    expected_good, expected_bad = {}, {}
    for seq, data in zip(raw.seq_no, raw.data):
        reason, fields = _brute_decode(data)
        if reason:
            expected_bad[seq] = reason
        else:
            expected_good[seq] = fields
    got = {r.seq_no: (r.Index, r.device_id, r.x, r.y, r.z, r.sample_t)
           for r in batch.decode_messages(spark, folder).collect()}
    bad = {r.seq_no: r.reason for r in batch.quarantine_messages(spark, folder).collect()}
    assert bad == expected_bad
    assert got == expected_good


def test_published_readings_round_trip(spark, data_dir):
    folder = _folder(data_dir)
    out = batch.publish_readings(spark, folder)
    readings = read_table(spark, folder, "readings").where(F.col("device_id").isNotNull()) \
        .dropDuplicates(["seq_no"]).toPandas().set_index("seq_no")
    got = out.toPandas()
    assert len(got) == len(readings) and got.seq_no.is_unique
    assert (got.groupby("partition_key").shard.nunique() == 1).all()
    for row in got.itertuples():
        msg = json.loads(row.message)
        assert list(msg) == ["Index", "device_id", "x", "y", "z", "sample_t"]
        src = readings.loc[row.seq_no]
        assert msg["device_id"] == src.device_id == row.partition_key
        for k in ("x", "y", "z", "sample_t"):
            v = src[k]
            assert msg[k] == (None if v is None or not np.isfinite(v) else v)


def test_encoded_peaks_and_warnings_round_trip(spark, data_dir):
    folder = _folder(data_dir)
    peaks = {(r.device_id, r.acceleration_time): r
             for r in batch.peak_per_second(spark, folder).collect()}
    for r in batch.encode_peaks(spark, folder).collect():
        msg = json.loads(r.message)
        p = peaks[(r.device_id, r.acceleration_time)]
        assert msg == {"DEVICE_ID": p.device_id, "COUNT_ACCEL": p.count_accel,
                       "PEAK_ACCELERATION": p.peak_acceleration,
                       "ACCELERATION_TIME": p.acceleration_time.strftime("%Y-%m-%d %H:%M:%S.000")}
    warns = {(r.device_id, r.warning_time): r.warning_acceleration
             for r in batch.sustained_shaking(spark, folder).collect()}
    encoded = batch.encode_warnings(spark, folder).collect()
    assert len(encoded) == len(warns)
    for r in encoded:
        msg = json.loads(r.message)
        assert msg["WARNING_ACCELERATION"] == warns[(r.device_id, r.warning_time)]


def test_archive_replay_keeps_active_devices_and_round_trips(spark, data_dir):
    folder = _folder(data_dir)
    out = batch.ingest_archive(spark, folder).toPandas()
    active = {r.device_id for r in batch.active_devices(spark, folder).collect()}
    assert set(out.device_id) <= active
    assert not out.duplicated(["device_id", "sample_t"]).any()
    for row in out.to_dict("records"):
        msg = json.loads(row["message"])
        assert msg["device_id"] == row["device_id"] and msg["sample_t"] == row["sample_t"]
        assert msg["Index"] == row["Index"]
    sliced = batch.slice_readings(spark, folder).toPandas()
    mx = sliced.merge(out[["device_id", "sample_t", "Index"]], on=["device_id", "sample_t"])
    assert len(mx) == len(out)


def test_stagger_warnings_match_brute_force(spark, data_dir):
    folder = _folder(data_dir)
    windows = batch.stagger_peaks(spark, folder).toPandas()
    windows = windows.sort_values(["device_id", "window_start", "acceleration_time"])
    expected = set()
    for device, g in windows.groupby("device_id"):
        vals = list(g.peak_acceleration)
        for i, row in enumerate(g.itertuples()):
            frame = [v for v in vals[max(0, i - 3):i + 1] if not pd.isna(v)]
            if frame and min(frame) >= 0.5:
                expected.add((device, min(frame), row.acceleration_time, row.window_start))
    got = {(r.device_id, r.warning_acceleration, pd.Timestamp(r.warning_time),
            pd.Timestamp(r.window_start))
           for r in batch.stagger_warnings(spark, folder).collect()}
    assert got == {(d, v, pd.Timestamp(t), pd.Timestamp(w)) for d, v, t, w in expected}


def test_first_alert_overall_is_the_earliest_stored_warning(spark, data_dir):
    from tremorlens.sources import results
    folder = _folder(data_dir)
    stored = results.stored_warnings(read_table(spark, folder, "result_messages")).toPandas()
    first = stored.sort_values(["arrival_time", "seq_no"]).iloc[0]
    got = batch.first_alert_overall(spark, folder).collect()
    assert len(got) == 1
    assert (got[0].device_id, got[0].warning_acceleration) == \
        (first.device_id, first.warning_acceleration)
    located = {r.device_id: (r.latitude, r.longitude)
               for r in batch.located_first_alerts(spark, folder).collect()}
    assert (got[0].latitude, got[0].longitude) == located[first.device_id]


def test_stagger_alerts_are_each_devices_first_window_warning(spark, data_dir):
    folder = _folder(data_dir)
    warns = batch.stagger_warnings(spark, folder).toPandas()
    expected = {d: (g.sort_values(["window_start", "warning_time"]).iloc[0])
                for d, g in warns.groupby("device_id")}
    got = {r.device_id: r for r in batch.stagger_alerts(spark, folder).collect()}
    assert set(got) == set(expected)
    for d, row in got.items():
        e = expected[d]
        assert row.warning_acceleration == e.warning_acceleration
        assert pd.Timestamp(row.window_start) == pd.Timestamp(e.window_start)
