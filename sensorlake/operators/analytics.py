"""Ordered analytics over ticks and readings: gaps, sessions, carried-forward
snapshots, smoothing, alert episodes and rolling anomalies.

All of them are computed per key (station or sensor) in time order, using the
skew-safe helpers in ``sequence``: windows run per (key, hour).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import seconds_between, trunc_hour
from sensorlake.operators.readings import normalized_sensor
from sensorlake.operators.sequence import global_index, preceding_window_stats, running_last, with_previous
from sensorlake.operators.ticks import SNAPSHOT_COLUMNS, gas_status, pair_valid, ticks_dedup


def reading_gap_detection(ticks: DataFrame, min_gap_s: float = 300.0) -> DataFrame:
    """Silences longer than ``min_gap_s`` between consecutive distinct tick times of a station."""
    times = ticks.select("station_id", "ts").distinct().withColumn("_hour", trunc_hour("ts"))
    prev = with_previous(times, ["station_id"], "_hour", ["ts"], ["ts"])
    gaps = prev.select("station_id", F.col("prev.ts").alias("gap_start"), F.col("ts").alias("gap_end"))
    gaps = gaps.withColumn("gap_s", seconds_between("gap_end", "gap_start"))
    return gaps.filter(F.col("gap_start").isNotNull() & (F.col("gap_s") > min_gap_s))


def station_activity_sessions(ticks: DataFrame, gap_s: float = 1800.0) -> DataFrame:
    """Sessions of each station's ticks, split by more than ``gap_s`` seconds of silence."""
    t = ticks.select("station_id", "tick_id", "ts", pair_valid().alias("valid")).withColumn("_hour", trunc_hour("ts"))
    prev = with_previous(t, ["station_id"], "_hour", ["ts", "tick_id"], ["ts"])
    starts = prev.withColumn(
        "_start", F.col("prev").isNull() | (seconds_between(F.col("ts"), F.col("prev.ts")) > gap_s))
    sess = running_last(starts, ["station_id"], "_hour", ["ts", "tick_id"],
                        F.when(F.col("_start"), F.col("ts")), "session_start")
    return sess.groupBy("station_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("valid"), F.lit(1))).alias("valid_ticks"),
    )


def last_valid_at_each_tick(ticks: DataFrame) -> DataFrame:
    """For every tick, the values of its station's latest valid tick at or before it."""
    snap = F.struct(F.col("tick_id").alias("source_tick_id"), "temperature", "humidity",
                    gas_status().alias("gas_status"), "light", "sound")
    t = ticks.withColumn("_hour", trunc_hour("ts"))
    out = running_last(t, ["station_id"], "_hour", ["ts", "tick_id"], F.when(pair_valid(), snap), "_snap")
    return out.select("tick_id", "station_id", "_snap.source_tick_id",
                      *[F.col(f"_snap.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def _ewma_batches(alpha: float):
    """mapInPandas body: smooth rows sorted by (station_id, _hour, ts, tick_id).

    Each (station, hour) starts from its carry (the smoothed value before that
    hour) or, for a station's first hour, from its first value.  pandas' grouped
    ``ewm(adjust=False)`` runs the recurrence for all groups of a batch at once.
    Where a group goes on in the next batch, only its last smoothed value is kept.
    """
    keys = ["station_id", "_hour"]

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        seeds = pdf.loc[~pdf.duplicated(keys) & pdf["_carry"].notna()]
        seeds = seeds.assign(temperature=seeds["_carry"], _seed=True)
        both = pd.concat([seeds, pdf.assign(_seed=False)], ignore_index=True).sort_values(keys, kind="stable")
        both["smoothed"] = both.groupby(keys, sort=False)["temperature"].transform(
            lambda x: x.ewm(alpha=alpha, adjust=False).mean())
        return both.loc[~both["_seed"], ["tick_id", "station_id", "ts", "temperature", "smoothed"]]

    def run(batches):
        group, value = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            if tuple(pdf.iloc[0][keys]) == group:
                pdf = pdf.assign(_carry=[value, *pdf["_carry"].iloc[1:]])
            out = smooth(pdf)
            group, value = tuple(pdf.iloc[-1][keys]), out["smoothed"].iloc[-1]
            yield out
    return run


def ewma_temperature(ticks: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smoothed temperature per station over its deduplicated ticks, in time order.

    s_first = x_first and s_k = alpha * x_k + (1 - alpha) * s_{k-1}.  Rows are
    distributed by station-hour and smoothed in sorted Arrow batches; an hour's starting value is the
    smoothed value at the end of the station's previous hour, found by folding
    per-hour summaries: an hour of n values maps a carry c to
    (1-alpha)^n * c + sum_j alpha (1-alpha)^(n-1-j) x_j, an exact, stable
    affine step (the weights shrink, never grow).
    """
    t = (ticks_dedup(ticks).filter(F.col("temperature").isNotNull())
         .select("tick_id", "station_id", "ts", "temperature").withColumn("_hour", trunc_hour("ts")))
    beta = 1.0 - alpha
    w = Window.partitionBy("station_id", "_hour").orderBy("ts", "tick_id")
    whole_hour = Window.partitionBy("station_id", "_hour")
    pos = t.withColumn("_j", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(whole_hour))
    hours = pos.groupBy("station_id", "_hour", "_n").agg(
        F.sum(F.lit(alpha) * F.pow(F.lit(beta), F.col("_n") - 1 - F.col("_j")) * F.col("temperature")).alias("_c"),
        F.min_by("temperature", F.struct("ts", "tick_id")).alias("_x0"),
    )

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_hour")
        carries, s = [], None
        for n, c, x0 in zip(pdf["_n"], pdf["_c"], pdf["_x0"]):
            if s is None:
                carries.append(None)
                # first hour: start from its first value, then step the rest
                s = (beta ** n) * x0 + c
            else:
                carries.append(s)
                s = (beta ** n) * s + c
        return pd.DataFrame({"station_id": pdf["station_id"].to_numpy(), "_hour": pdf["_hour"].to_numpy(),
                             "_carry": pd.array(carries, dtype="Float64")})

    carry = hours.groupBy("station_id").applyInPandas(
        fold, "station_id long, _hour timestamp_ntz, _carry double")
    seeded = (t.join(carry, ["station_id", "_hour"], "left")
              .repartition("station_id", "_hour")
              .sortWithinPartitions("station_id", "_hour", "ts", "tick_id"))
    return seeded.mapInPandas(
        _ewma_batches(alpha), "tick_id long, station_id long, ts timestamp_ntz, temperature double, smoothed double")


def gas_alert_episodes(readings: DataFrame, max_gap_s: float = 60.0) -> DataFrame:
    """Runs of consecutive gas-present readings per sensor, split by gaps over ``max_gap_s``."""
    r = (readings.filter((F.col("topic") == "pressure") & F.col("event_ts").isNotNull()
                         & F.col("sensor_id").isNotNull() & F.col("reading").isNotNull())
         .select(normalized_sensor().alias("sensor"), "event_ts", "message_id", "reading")
         .withColumn("_hour", trunc_hour("event_ts")))
    order = ["event_ts", "message_id"]
    prev = with_previous(r, ["sensor"], "_hour", order, ["event_ts", "reading"])
    on = F.col("reading") == 1.0
    start = on & (F.col("prev").isNull() | (F.col("prev.reading") != 1.0)
                  | (seconds_between(F.col("event_ts"), F.col("prev.event_ts")) > max_gap_s))
    alerts = prev.filter(on).withColumn("_start", start)
    ep = running_last(alerts, ["sensor"], "_hour", order,
                      F.when(F.col("_start"), F.struct("event_ts", "message_id")), "_ep")
    return ep.groupBy("sensor", "_ep").agg(
        F.max("event_ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
    ).select("sensor", F.col("_ep.event_ts").alias("start_ts"), "end_ts", "readings")


def rolling_zscore_anomalies(readings: DataFrame, n: int = 60, threshold: float = 3.0) -> DataFrame:
    """Sound readings more than ``threshold`` population std from the mean of their sensor's previous ``n``."""
    r = (readings.filter((F.col("topic") == "sound") & F.col("event_ts").isNotNull()
                         & F.col("sensor_id").isNotNull() & F.col("reading").isNotNull())
         .select("message_id", normalized_sensor().alias("sensor"), "event_ts", "reading")
         .withColumn("_hour", trunc_hour("event_ts")))
    idx = global_index(r, ["sensor"], "_hour", ["event_ts", "message_id"], "_idx")
    stats = preceding_window_stats(idx, ["sensor"], "_idx", "reading", n)
    z = (F.col("reading") - F.col("prev_mean")) / F.col("prev_std")
    return (stats.filter((F.col("prev_n") == n) & (F.col("prev_std") > 0)
                         & (F.abs(F.col("reading") - F.col("prev_mean")) > threshold * F.col("prev_std")))
            .select("message_id", "sensor", "event_ts", "reading", z.alias("z")))
