"""Edge cases of the column functions: strict JSON, wall-clock time, text repair, audit lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.json import json_number, json_string, normalized_text, parse_object, with_key
from sensorlake.functions.text import repaired_utf8
from sensorlake.functions.time import (
    audit_time_text,
    device_stamp,
    epoch_seconds_ntz,
    payload_ts,
    seconds_between,
    shift_of_hour,
    trunc_hour,
)
from sensorlake.plans.shift_query import column_label, two_decimals


def one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr.alias("y")).first()["y"]


@pytest.mark.parametrize("text,is_object", [
    ('{"a": 1}', True), (' {"a": 1}\r', True), ("{}", True), ('{"a": NaN}', False), ('{"a":1,"a":2}', False),
    ('{"a": 1', False), ("not json", False), ("", False), ("42", False), ("[1,2]", False), ("null", False),
    ('{"a":1} trailing', False),
])
def test_parse_object_is_strict(spark, text, is_object):
    assert (one(spark, text, "string", parse_object(F.col("x"))) is not None) == is_object


def test_normalized_text_is_idempotent(spark):
    rows = [('{"b": "x", "a": 1.50, "n": {"k": [1, 2]}}',), ("not json",), ("[1]",)]
    df = spark.createDataFrame(rows, "p string")
    once = df.select(normalized_text("p").alias("p"))
    twice = once.select(normalized_text("p").alias("p"))
    assert [r.p for r in once.collect()] == [r.p for r in twice.collect()]
    assert once.collect()[1].p == "{}"


def test_typed_values(spark):
    df = spark.createDataFrame([('{"m": "18", "b": true, "i": 3, "d": 2.5, "s": "x", "n": null}',)], "p string")
    v = parse_object("p")
    r = df.select(json_number(v, "m").alias("m"), json_number(v, "b").alias("b"), json_number(v, "i").alias("i"),
                  json_number(v, "d").alias("d"), json_string(v, "s").alias("s"), json_string(v, "i").alias("si"),
                  json_number(v, "n").alias("n"), json_number(v, "missing").alias("z")).first()
    assert (r.m, r.b, r.i, r.d, r.s, r.si, r.n, r.z) == (None, None, 3.0, 2.5, "x", None, None, None)


def test_with_key_replaces_stale_source_topic(spark):
    import json
    df = spark.createDataFrame([('{"a": 1, "source_topic": "old"}', "sound")], "p string, t string")
    out = df.select(with_key(parse_object("p"), "source_topic", F.col("t")).alias("j")).first().j
    assert json.loads(out) == {"a": 1, "source_topic": "sound"}


@pytest.mark.parametrize("text,want", [
    ("2025-07-24T19:05:03Z", dt.datetime(2025, 7, 24, 19, 5, 3)),
    ("junk", None), ("2025-02-30T01:02:03Z", None), ("2025-07-24T19:05:03", None), ("2025-07-24 19:05:03Z", None),
])
def test_payload_ts(spark, text, want):
    assert one(spark, text, "string", payload_ts(F.col("x"))) == want


def test_device_stamp_ignores_session_zone(spark):
    # 2025-03-09 02:xx does not exist in New York (the test session's zone).
    assert one(spark, dt.datetime(2025, 3, 25, 2, 5, 3, 999999), "timestamp_ntz", device_stamp(F.col("x"))) \
        == "2025-03-24T21:05:03Z"
    assert one(spark, dt.datetime(2025, 3, 9, 7, 30, 0), "timestamp_ntz", device_stamp(F.col("x"))) \
        == "2025-03-09T02:30:00Z"


def test_time_arithmetic_in_session_dst_gap(spark):
    gap = dt.datetime(2025, 3, 9, 2, 30, 0, 250000)
    assert one(spark, gap, "timestamp_ntz", trunc_hour(F.col("x"))) == dt.datetime(2025, 3, 9, 2, 0)
    assert one(spark, gap, "timestamp_ntz", audit_time_text(F.col("x"))) == "2025-03-09T02:30:00.250000"
    assert one(spark, gap, "timestamp_ntz", seconds_between(F.col("x"), F.expr("TIMESTAMP_NTZ'2025-03-09 01:30:00'"))) \
        == 3600.25
    epoch = (gap - dt.datetime(1970, 1, 1)).total_seconds()
    assert one(spark, epoch, "double", epoch_seconds_ntz(F.col("x"))) == gap


def test_epoch_seconds_truncate_to_microseconds(spark):
    got = one(spark, "1753383903.2500009", "string", epoch_seconds_ntz(F.col("x").cast("decimal(38,9)")))
    assert got == dt.datetime(2025, 7, 24, 19, 5, 3, 250000)


def test_shifts_cover_the_day(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "h int")
    got = [r.s for r in df.select(shift_of_hour("h").alias("s")).collect()]
    assert got == ["manana"] * 12 + ["tarde"] * 6 + ["noche"] * 6


def test_repaired_utf8_drops_bad_bytes_and_replacement_chars(spark):
    raw = bytearray(b"ab\xffc\xef\xbf\xbdd\r")
    assert one(spark, raw, "binary", repaired_utf8(F.col("x"))) == "abcd\r"


@pytest.mark.parametrize("x,want", [
    (1.005, "1.00"), (2.675, "2.67"), (0.125, "0.13"), (1234.5, "1234.50"), (0.0, "0.00"), (None, ""),
    (-0.125, "-0.13"), (1234567.891, "1234567.89"),
])
def test_two_decimals(spark, x, want):
    assert one(spark, x, "double", two_decimals(F.col("x"))) == want


def test_column_label():
    assert column_label("sensor_id") == "Sensor Id"
    assert column_label("temperature_celsius") == "Temperature Celsius"
