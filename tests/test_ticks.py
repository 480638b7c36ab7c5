"""Tick operators: gate, gas flag, fan-out, dedup, device segments, snapshot."""

import datetime as dt

from sensorlake.operators import ticks as tk
from sensorlake.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def ticks(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ticks"])


def test_fanout_drops_failed_pair_only(spark):
    df = ticks(spark, [(1, 1, T0, 21.0, None, 1, 5.0, 6.0), (2, 1, T0, 0.0, 0.0, 0, 0.0, 0.0)])
    got = sorted((r.tick_id, r.topic, r.reading) for r in tk.tick_fanout(df).collect())
    assert [t for i, t, _ in got if i == 1] == ["light", "pressure", "sound"]
    assert len([t for i, t, _ in got if i == 2]) == 5
    assert (2, "pressure", 1.0) in got and (1, "pressure", 0.0) in got


def test_gas_flag(spark):
    df = ticks(spark, [(1, 1, T0, None, None, 0, None, None), (2, 1, T0, None, None, 1, None, None),
                       (3, 1, T0, None, None, None, None, None), (4, 1, T0, None, None, 7, None, None)])
    assert sorted((r.tick_id, r.gas_status) for r in tk.gas_flag_decode(df).collect()) == \
        [(1, 1), (2, 0), (3, None), (4, 0)]


def test_dedup_treats_nulls_as_equal(spark):
    df = ticks(spark, [(5, 1, T0, None, 1.0, 1, 2.0, 3.0), (3, 1, T0, None, 1.0, 1, 2.0, 3.0),
                       (4, 1, T0, 9.0, 1.0, 1, 2.0, 3.0)])
    assert sorted(r.tick_id for r in tk.ticks_dedup(df).collect()) == [3, 4]


def test_device_segments_pick_device_in_service(spark):
    devices = spark.createDataFrame([
        ("tmp-1", 1, "temperature", "a", "t", None, dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 10, 5)),
        ("tmp-1b", 1, "temperature", "b", "t", None, dt.datetime(2025, 3, 10, 5), None),
        ("tmp-x", 1, "temperature", "c", "t", None, dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)),
    ], SCHEMAS["devices"])
    # local time = UTC - 5 h: 09:00 UTC is 04:00 local (old device), 11:00 UTC is 06:00 local (replacement)
    df = ticks(spark, [(1, 1, dt.datetime(2025, 3, 10, 9), 20.0, 50.0, 1, 1.0, 1.0),
                       (2, 1, dt.datetime(2025, 3, 10, 11), 20.0, 50.0, 1, 1.0, 1.0),
                       (3, 2, dt.datetime(2025, 3, 10, 11), 20.0, 50.0, 1, 1.0, 1.0)])
    got = {(r.tick_id, r.topic): r.sensor_id for r in tk.device_enrichment(df, devices).collect()}
    assert got[(1, "temperature")] == "tmp-1"
    assert got[(2, "temperature")] == "tmp-1b"
    assert got[(3, "temperature")] is None
    assert len(got) == 15


def test_last_valid_snapshot_keeps_null_light(spark):
    df = ticks(spark, [(1, 1, T0, 20.0, 50.0, 1, None, 4.0), (2, 1, T0 - dt.timedelta(hours=1), 21.0, 51.0, 0, 1.0, 1.0),
                       (3, 1, T0 + dt.timedelta(hours=1), None, 52.0, 0, 1.0, 1.0)])
    r = tk.last_valid_snapshot(df).first()
    assert (r.tick_id, r.light, r.sound, r.gas_status) == (1, None, 4.0, 0)
