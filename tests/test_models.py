"""Station clustering groups stations of one cycle shape; the anomaly score flags an injected outlier."""

import datetime as dt
import random

from sensorlake.operators import models
from sensorlake.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 3, 5)


def made_up_ticks(spark):
    """Invented ticks: stations 1-4 peak at noon, stations 5-8 peak at midnight (local)."""
    rnd = random.Random(1)
    rows, tid = [], 1
    for st in range(1, 9):
        for h in range(0, 72):
            hour = h % 24
            peak = 12 if st <= 4 else 0
            level = 10.0 * (1 - min(abs(hour - peak), 24 - abs(hour - peak)) / 12) + st
            ts = T0 + dt.timedelta(hours=h)
            rows.append((tid, st, ts, level + rnd.random() * 0.1, 50.0, 1, level * 3, level / 2))
            tid += 1
    return spark.createDataFrame(rows, SCHEMAS["ticks"])


def test_clusters_follow_cycle_shape(spark):
    out = {r.station_id: r.cluster for r in models.station_profile_clusters(made_up_ticks(spark), k=2).collect()}
    assert len({out[s] for s in range(1, 5)}) == 1
    assert len({out[s] for s in range(5, 9)}) == 1
    assert out[1] != out[5]


def test_outlier_scores_high(spark):
    ticks = made_up_ticks(spark)
    model = models.reading_model(ticks)
    readings = spark.createDataFrame(
        [(1, "sound", dt.datetime(2025, 3, 4, 12), "snd-1", 6.0), (2, "sound", dt.datetime(2025, 3, 4, 12), "snd-1", 500.0)],
        "message_id long, topic string, event_ts timestamp_ntz, sensor_id string, reading double")
    got = {r.message_id: r.unusual for r in models.score_readings(readings, model).collect()}
    assert got == {1: False, 2: True}
