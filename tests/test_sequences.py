"""Skew-safe ordered analytics equal a brute-force pass over each key."""

import datetime as dt
import random

import pandas as pd

from sensorlake.operators import analytics
from sensorlake.sources.tables import SCHEMAS

BASE = dt.datetime(2025, 3, 3)


def made_up_ticks(seed=7, stations=3, n=400):
    """Invented ticks over several days, with ties, null pairs and a retransmission."""
    rnd = random.Random(seed)
    rows, tid = [], 1
    for st in range(1, stations + 1):
        t = BASE
        for _ in range(n):
            t = t + dt.timedelta(seconds=rnd.choice([0, 1, 30, 400, 2000, 7200, 40000]),
                                 microseconds=rnd.randrange(0, 3))
            temp = None if rnd.random() < 0.1 else float(rnd.randrange(10, 30))
            hum = None if rnd.random() < 0.1 else float(rnd.randrange(40, 90))
            rows.append((tid, st, t, temp, hum, rnd.choice([0, 1, None]), 1.5, 2.5))
            tid += 1
    rows.append((tid, 1, rows[5][2], *rows[5][3:]))  # a retransmission of tick 6
    return rows


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ticks"])


def test_gaps_match_brute_force(spark):
    rows = made_up_ticks()
    got = sorted((r.station_id, r.gap_start, r.gap_end) for r in
                 analytics.reading_gap_detection(ticks_df(spark, rows)).collect())
    want = []
    pdf = pd.DataFrame(rows, columns=["tick_id", "station_id", "ts", "t", "h", "g", "l", "s"])
    for st, grp in pdf.groupby("station_id"):
        ts = sorted(set(grp["ts"]))
        want += [(st, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 300]
    assert got == sorted(want)


def test_sessions_match_brute_force(spark):
    rows = made_up_ticks(seed=3)
    got = sorted((r.station_id, r.session_start, r.session_end, r.ticks, r.valid_ticks) for r in
                 analytics.station_activity_sessions(ticks_df(spark, rows)).collect())
    want = []
    for st in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == st), key=lambda r: (r[2], r[0]))
        cur = None
        for r in mine:
            valid = r[3] is not None and r[4] is not None
            if cur is None or (r[2] - cur[2]).total_seconds() > 1800:
                if cur:
                    want.append(tuple(cur))
                cur = [st, r[2], r[2], 0, 0]
            cur[2] = r[2]
            cur[3] += 1
            cur[4] += valid
        want.append(tuple(cur))
    assert got == sorted(want)


def test_ewma_matches_brute_force(spark):
    rows = made_up_ticks(seed=11)
    got = {r.tick_id: r.smoothed for r in analytics.ewma_temperature(ticks_df(spark, rows)).collect()}
    seen, want = set(), {}
    for st in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == st), key=lambda r: (r[2], r[0]))
        s = None
        for r in mine:
            key = r[1:]
            if key in seen or r[3] is None:
                seen.add(key)
                continue
            seen.add(key)
            s = r[3] if s is None else 0.2 * r[3] + 0.8 * s
            want[r[0]] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_ewma_carries_on_across_batches_of_one_busy_hour(spark):
    rows = [(i, 1, BASE + dt.timedelta(seconds=i), float(i * 7 % 23), 50.0, 0, 1.5, 2.5) for i in range(5000)]
    rows.append((9999, 2, BASE, 4.0, 50.0, 0, 1.5, 2.5))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = {r.tick_id: r.smoothed for r in analytics.ewma_temperature(ticks_df(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    smoothed = rows[0][3]
    for row in rows[:-1]:
        smoothed = 0.2 * row[3] + 0.8 * smoothed
        assert abs(got[row[0]] - smoothed) < 1e-9
    assert got[9999] == 4.0 and len(got) == len(rows)


def test_last_valid_at_each_tick_matches_brute_force(spark):
    rows = made_up_ticks(seed=5)
    got = {r.tick_id: r.source_tick_id for r in analytics.last_valid_at_each_tick(ticks_df(spark, rows)).collect()}
    want = {}
    for st in {r[1] for r in rows}:
        last = None
        for r in sorted((r for r in rows if r[1] == st), key=lambda r: (r[2], r[0])):
            if r[3] is not None and r[4] is not None:
                last = r[0]
            want[r[0]] = last
    assert got == want


def readings_df(spark, rows):
    schema = "message_id long, topic string, event_ts timestamp_ntz, sensor_id string, reading double"
    return spark.createDataFrame(rows, schema)


def test_zscore_matches_brute_force(spark):
    rnd = random.Random(2)
    rows, t = [], BASE
    for i in range(600):
        t += dt.timedelta(seconds=rnd.choice([1, 60, 3600]))
        val = 50.0 + rnd.gauss(0, 1) if rnd.random() > 0.03 else 90.0
        rows.append((i, "sound", t, rnd.choice(["snd-1", " SND-1 "]), val))
    got = {r.message_id: r.z for r in analytics.rolling_zscore_anomalies(readings_df(spark, rows)).collect()}
    want = {}
    vals = [r[4] for r in rows]
    for i in range(60, len(rows)):
        w = pd.Series(vals[i - 60:i])
        mu, sd = w.mean(), w.std(ddof=0)
        if sd > 0 and abs(vals[i] - mu) > 3 * sd:
            want[i] = (vals[i] - mu) / sd
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_gas_episodes_match_brute_force(spark):
    rnd = random.Random(4)
    rows, t = [], BASE
    for i in range(500):
        t += dt.timedelta(seconds=rnd.choice([0, 5, 30, 61, 90000]))
        rows.append((i, "pressure", t, "gas-1", float(rnd.random() < 0.6)))
    got = sorted((r.start_ts, r.end_ts, r.readings) for r in
                 analytics.gas_alert_episodes(readings_df(spark, rows)).collect())
    want, cur, prev = [], None, None
    for r in rows:
        on = r[4] == 1.0
        if on and cur is not None and prev is not None and prev[4] == 1.0 \
                and (r[2] - prev[2]).total_seconds() <= 60:
            cur[1], cur[2] = r[2], cur[2] + 1
        elif on:
            if cur:
                want.append(tuple(cur))
            cur = [r[2], r[2], 1]
        else:
            if cur:
                want.append(tuple(cur))
            cur = None
        prev = r
    if cur:
        want.append(tuple(cur))
    assert got == sorted(want)
