"""Sessions from a stream equal those of the whole table, whatever the order and the batches."""

import datetime as dt
import random

from conftest import rows_of
from sensorlake.operators.analytics import station_activity_sessions
from sensorlake.sources.tables import SCHEMAS
from sensorlake.streaming.sessions import KEY, current_sessions, start_sessions


def test_late_ticks_join_and_extend_sessions(spark, tmp_path):
    """Made-up ticks around midnight, some of them exactly half an hour apart, in an order of their own."""
    rng, start = random.Random(6), dt.datetime(2025, 3, 9, 20, 0, 0, 5)
    rows, at = [], start
    for i in range(240):
        at += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 30, 31, 200]), microseconds=rng.choice([0, 0, 1]))
        rows.append((i, i % 3 if i % 7 else 0, at, rng.choice([None, 1.0]), 2.0, 1, None, None))
    rows += rows[:9]
    rng.shuffle(rows)
    ticks = spark.createDataFrame([*rows, (999, 1, None, 1.0, 1.0, 1, 1.0, 1.0)], SCHEMAS["ticks"])
    folder, base = tmp_path / "ticks", str(tmp_path)
    for part in range(4):
        spark.createDataFrame(rows[part::4], SCHEMAS["ticks"]).coalesce(1).write.mode("append").parquet(str(folder))
        for _ in range(2 if part == 2 else 1):  # a restart without new ticks changes nothing
            stream = spark.readStream.schema(SCHEMAS["ticks"]).option("maxFilesPerTrigger", 1).parquet(str(folder))
            start_sessions(stream, f"{base}/days", f"{base}/ck")
    wanted = station_activity_sessions(ticks.where("ts is not null"))
    assert rows_of(current_sessions(spark, f"{base}/days"), wanted.columns) == rows_of(wanted)


def test_a_station_has_one_state_a_week(spark, tmp_path):
    rows = [(i, 1, dt.datetime(2025, 3, 3 + i, 12), 1.0, 2.0, 1, None, None) for i in range(7)]  # Monday to Sunday
    spark.createDataFrame(rows, SCHEMAS["ticks"]).write.parquet(str(tmp_path / "ticks"))
    start_sessions(spark.readStream.schema(SCHEMAS["ticks"]).parquet(str(tmp_path / "ticks")), str(tmp_path / "weeks"), str(tmp_path / "ck"))
    states = spark.read.parquet(str(tmp_path / "weeks"))
    assert (states.count(), states.select(*KEY).distinct().count()) == (7, 1)
