"""Changes over time and batches of shift queries, on small rows made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest

from sensorlake.operators import history
from sensorlake.plans.archive_jobs import write_archive
from sensorlake.plans.shift_requests import answer_requests, judged_requests
from sensorlake.sources.archive import read_partitioned_archive
from sensorlake.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 3, 9)
READING = "topic string, event_ts timestamp_ntz, sensor_id string, reading double"


def test_a_key_that_changes_its_type_shows_with_its_first_day(spark):
    payloads = ['{"a": 1, "A": "1"}', '{"a": 1.5, "n": {"a": true}}', '{"a": "1", "l": [1], "b": false, "z": null}', '{"a": NaN}', "7", None]
    rows = [(i, "light", 0, i, None, p, DAY + dt.timedelta(days=i)) for i, p in enumerate(payloads)]
    rows += [rows[2], (9, "sensor-test", 0, 9, None, '{"a": 1}', DAY)]
    got = history.payload_type_history(spark.createDataFrame(rows, SCHEMAS["sensor_messages"])).collect()
    days = [(DAY + dt.timedelta(days=i)).date() for i in range(3)]
    assert {tuple(r) for r in got} == {
        ("light", "a", "number", days[0], days[1], 2), ("light", "A", "string", days[0], days[0], 1),
        ("light", "n", "object", days[1], days[1], 1), ("light", "a", "string", days[2], days[2], 1),
        ("light", "l", "array", days[2], days[2], 1), ("light", "b", "boolean", days[2], days[2], 1), ("light", "z", "null", days[2], days[2], 1)}


def test_drift_equals_a_fitted_line(spark):
    rng = random.Random(2)
    rows = [("light", DAY + dt.timedelta(seconds=rng.randrange(20 * 86400), microseconds=7), f" S{i % 3} ".upper() if i % 2 else f"s{i % 3}",
             rng.random() * 9 + i % 3) for i in range(600)]
    odd = [("light", None, "s1", 1.0), ("light", DAY, None, 1.0), ("light", DAY, "s1", None), ("sound", DAY, "once", 1.0), ("sound", DAY, "once", 3.0)]
    got = {r.sensor: r for r in history.sensor_drift(spark.createDataFrame(rows + odd, READING)).collect()}
    hours = {}
    for _, at, _, value in [*rows, odd[1]][:600]:
        hours.setdefault(at.replace(minute=0, second=0, microsecond=0), []).append(value)
    assert got.keys() == {"s0", "s1", "s2"}
    for sensor, row in got.items():
        own = [(at, value) for _, at, name, value in rows if name.strip().lower() == sensor]
        days = np.array([(at - DAY).total_seconds() / 86400 for at, _ in own])
        off = np.array([value - np.mean(hours[at.replace(minute=0, second=0, microsecond=0)]) for at, value in own])
        assert row.readings == len(own)
        assert row.mean_deviation == pytest.approx(off.mean(), abs=1e-9)
        assert row.drift_per_day == pytest.approx(np.polyfit(days, off, 1)[0], abs=1e-9)


def test_a_replaced_device_is_compared_with_the_next_one(spark):
    def device(name, installed, removed=None):
        return (name, 1, "light", "roof", "lux", None, DAY + dt.timedelta(days=installed), removed and DAY + dt.timedelta(days=removed))
    devices = spark.createDataFrame([device("A", 0, 10), device("Ab", 10, 12), device("Ac", 11), device("B", 5, 30)], SCHEMAS["devices"])
    times = [("A", 2.9, 9.0), ("a ", 3, 1.0), ("A", 9.9, 2.0), ("A", 10, 50.0), ("AB", 10, 5.0), ("ab", 16.9, 7.0), ("ab", 17, 70.0)]
    readings = spark.createDataFrame([("light", DAY + dt.timedelta(days=at), name, value) for name, at, value in times], READING)
    got = {r.old_sensor_id: tuple(r)[1:] for r in history.device_replacement_check(readings, devices).collect()}
    assert got == {"A": ("Ab", "light", 2, 2, 1.5, 6.0)}


def test_requests_are_answered_from_their_hours_only(spark, tmp_path):
    day = DAY.date()
    lines = [(topic, day + dt.timedelta(days=d), hr, f'{{"sensor_id": "{topic}-{d}-{hr}", "light_intensity": {hr}}}')
             for topic in ("light", "sound") for d in (0, 1) for hr in (0, 11, 12, 17, 18, 23)]
    lines += [lines[1], ("light", day, 11, "no json")]
    write_archive(spark.createDataFrame(lines, "topic string, dt date, hr int, line string"), str(tmp_path / "archive"))
    asked = [("light", day, "manana"), (" Light", day, "mañana"), ("sound", day, "noche"), ("light", dt.date(2020, 1, 1), "tarde"),
             ("co2", day, "noche"), ("light", day, "madrugada"), ("light", None, "noche")]
    requests = spark.createDataFrame(asked, "topic string, dt date, shift string")
    answers = answer_requests(read_partitioned_archive(spark, str(tmp_path / "archive")), requests)
    got = sorted((r.topic, r.dt, r.shift, r.sensor_id or "", r.reading) for r in answers.collect())
    assert got == sorted([("light", day, "manana", "", None), ("light", day, "manana", "light-0-0", 0.0)]
                         + [("light", day, "manana", "light-0-11", 11.0)] * 2
                         + [("sound", day, "noche", f"sound-0-{hr}", None) for hr in (18, 23)], key=lambda r: (*r[:4], r[4] or 0))
    assert "dynamicpruning" in answers._jdf.queryExecution().optimizedPlan().toString().lower()
    reasons = {(r.topic, r.shift): r.reason for r in judged_requests(requests).where("reason is not null").collect()}
    assert reasons == {("co2", "noche"): "unknown sensor co2", ("light", "madrugada"): "unknown shift madrugada",
                       ("light", "noche"): "sensor, date and shift are all required"}
