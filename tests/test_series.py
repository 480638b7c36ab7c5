"""Series, notifications, display texts and archive withdrawal on small made-up rows."""

import datetime as dt
import random
import uuid
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from sensorlake.operators import series
from sensorlake.operators.alerts import notifications
from sensorlake.operators.reports import firmware_fault_rates
from sensorlake.plans import archive_jobs as aj
from sensorlake.plans.shift_query import report_cells, two_decimals

NOON = dt.datetime(2025, 3, 3, 12)


def _minutes(n):
    return NOON + dt.timedelta(minutes=n)


def test_two_decimals_round_the_exact_value(spark):
    rng = random.Random(3)
    values = [0.125, -0.125, 1.005, 2.675, -0.004, -0.0, 0.995, 0.999, 99.995, 2.0 ** 49 + 0.25, 2.0 ** 49 + 0.125, 1e20,
              123456789012345678901.0, 2.0 ** 53, 5e-324]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 14) for _ in range(300)] + [rng.randint(-999, 999) / 8 for _ in range(50)]
    got = spark.createDataFrame([(v,) for v in values], "x double").select("x", two_decimals(F.col("x")).alias("t")).collect()
    for row in got:
        wanted = f"{abs(Decimal(row.x)).quantize(Decimal('0.01'), ROUND_HALF_UP):f}"
        assert row.t == ("-" if row.x < 0 else "") + wanted


def test_cells_of_odd_numbers_and_nulls(spark):
    shown = {1e21: "1e+21", -1.5e300: "-1.5e+300", 8.41e21: "8.41e+21", float("nan"): "NaN", float("-inf"): "-Infinity", None: ""}
    rows = spark.createDataFrame([(i, " a ", x) for i, x in enumerate(shown)], "row_id long, sensor_id string, light double")
    got = {(r.row_id, r.label): r.text for r in report_cells(rows, "row_id").collect()}
    assert got == {(i, "Light"): t for i, t in enumerate(shown.values())} | {(i, "Sensor Id"): " a " for i in range(len(shown))}


def test_sliding_windows_hold_each_reading_twice(spark):
    rows = [(" S1 ", _minutes(1), 10.0), ("s1", _minutes(6), 20.0), ("s1", _minutes(10), 60.0), (None, NOON, 1.0)]
    got = series.sliding_average(spark.createDataFrame(rows, "sensor_id string, event_ts timestamp_ntz, reading double")).collect()
    assert {(r.window_start, r.n, r.avg_level, r.max_level) for r in got} == {
        (_minutes(-5), 1, 10.0, 10.0), (_minutes(0), 2, 15.0, 20.0), (_minutes(5), 2, 40.0, 60.0), (_minutes(10), 1, 60.0, 60.0)}
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=10) for r in got)


def test_hourly_series_weighs_by_time_and_fills_gaps(spark):
    rows = [(1, 7, _minutes(30), 10.0), (2, 7, _minutes(45), 20.0), (3, 7, _minutes(45), 30.0), (4, 7, _minutes(210), 50.0)]
    ticks = spark.createDataFrame([(*r[:3], None, None, None, r[3], None) for r in rows],
                                  "tick_id long, station_id long, ts timestamp_ntz, temperature double, humidity double, "
                                  "gas_pin int, light double, sound double")
    got = sorted((r.hour, r.readings, r.avg_value) for r in series.held_hourly_series(ticks).collect())
    local = NOON - dt.timedelta(hours=5)
    assert got == [(local, 2, 20.0), (local + dt.timedelta(hours=1), 0, 30.0), (local + dt.timedelta(hours=2), 0, 30.0),
                   (local + dt.timedelta(hours=3), 1, 40.0)]


def test_forecast_learns_only_from_the_past(spark):
    start = dt.datetime(2025, 3, 24)
    rows = [("light", start - dt.timedelta(hours=24), 10.0), ("light", start - dt.timedelta(hours=12), 30.0), ("light", start, 99.0)]
    readings = spark.createDataFrame(rows, "topic string, event_ts timestamp_ntz, reading double")
    got = {r.hour: r for r in series.forecast_hours(series.learn_daily_course(readings, start), readings, start).collect()}
    assert len(got) == 168
    assert [got[start + dt.timedelta(hours=h)].forecast for h in (0, 5, 12)] == [10.0, 20.0, 30.0]
    assert got[start].actual == 99.0 and got[start + dt.timedelta(hours=1)].actual is None


def test_notifications_equal_a_plain_loop(spark):
    rng = random.Random(5)
    hour = 3_600_000_000
    alarms = [(i, f"g-{rng.choice('aab')}", rng.randrange(200) * hour // 2) for i in range(150)]
    wanted, last = {}, {}
    for i, sensor, at in sorted(alarms, key=lambda a: (a[1], a[2], a[0])):
        if sensor not in last or at >= last[sensor][1] + 12 * hour:
            last[sensor] = (i, at)
            wanted[i] = 0
        else:
            wanted[last[sensor][0]] += 1
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = notifications(spark.createDataFrame(alarms * 2, "message_id long, sensor string, at long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.message_id: r.held_back for r in got} == wanted and len(got) == len(wanted)


def test_firmware_of_the_device_in_service(spark):
    good = '{"timestamp": "2025-03-03T12:00:00Z", "sensor_id": "x", "light_intensity": 3.5}'
    rows = [(1, "light", "st-1", good, _minutes(-1)), (2, "light", "st-1", "bad", _minutes(1)), (2, "light", "st-1", "bad", _minutes(1)),
            (3, "light", "st-1", good, _minutes(2)), (4, "light", None, good, NOON), (5, "light", "st-9", good, NOON)]
    messages = spark.createDataFrame(rows, "message_id long, topic string, msg_key string, payload string, arrival_ts timestamp_ntz")
    devices = spark.createDataFrame([("a", 1, "light", "x", "y", None, _minutes(-9), NOON), ("b", 1, "light", "x", "y", "v2.1", NOON, None)],
                                    "sensor_id string, station_id long, topic string, location string, device_type string, "
                                    "firmware string, installed_at timestamp_ntz, removed_at timestamp_ntz")
    stations = spark.createDataFrame([(1, "st-1")], "station_id long, station_code string")
    got = firmware_fault_rates(messages, devices, stations).collect()
    assert {(r.firmware_release, r.messages, r.faulty, r.fault_rate) for r in got} == {(None, 1, 0, 0.0), ("v2", 2, 1, 0.5)}


def test_withdrawal_leaves_all_other_lines(spark, tmp_path):
    day = dt.date(2025, 3, 3)
    gone, stays = '{"sensor_id": " L-1 "}', ['{"sensor_id": "l-2"}', '{"sensor_id": "l-1", "x": NaN}', "l-1"]
    rows = [("light", day, 1, line) for line in [gone, gone, *stays, stays[0]]] + [("light", day, 2, gone), ("light", day, 3, stays[0])]
    aj.write_archive(spark.createDataFrame(rows, "topic string, dt date, hr int, line string"), str(tmp_path / "archive"))
    table = aj.ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:8]}")
    table.register(str(tmp_path / "archive"))
    sensors = spark.createDataFrame([("l-1",)], "sensor string")
    report = table.withdraw(sensors, str(tmp_path / "first"))
    assert {(r.hr, r.withdrawn) for r in report.collect()} == {(1, 2), (2, 1)}
    wanted = sorted([(1, line) for line in [*stays, stays[0]]] + [(3, stays[0])])
    assert sorted((r.hr, r.line) for r in table.lines().collect()) == wanted
    assert table.withdraw(sensors, str(tmp_path / "second")).count() == 0
    assert sorted((r.hr, r.line) for r in table.lines().collect()) == wanted
