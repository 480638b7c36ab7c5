"""Regular time series: sliding averages, gap-free hourly values and an hourly forecast."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import device_local, epoch_micros, from_epoch_micros, trunc_hour, wall_clock
from sensorlake.operators.readings import normalized_sensor
from sensorlake.operators.ticks import tick_fanout

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def _floor(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def sliding_average(readings: DataFrame, minutes: int = 10, slide: int = 5) -> DataFrame:
    """Count, mean and maximum per sensor over windows of ``minutes`` that start every ``slide`` minutes.

    Readings are summed per slide first, and only those sums are copied into the
    windows that cover them.  ``minutes`` must be a multiple of ``slide``.
    """
    r = readings.filter(F.col("event_ts").isNotNull() & F.col("sensor_id").isNotNull() & F.col("reading").isNotNull())
    r = r.select(normalized_sensor().alias("sensor"), _floor(epoch_micros("event_ts"), slide * _MINUTE).alias("at"), "reading")
    sums = r.groupBy("sensor", "at").agg(F.count("*").alias("n"), F.sum("reading").alias("total"), F.max("reading").alias("top"))
    starts = F.array(*[F.col("at") - i * slide * _MINUTE for i in range(minutes // slide)])
    windows = sums.withColumn("start", F.explode(starts)).groupBy("sensor", "start").agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("avg_level"), F.max("top").alias("max_level"))
    return windows.select("sensor", from_epoch_micros("start").alias("window_start"),
                          from_epoch_micros(F.col("start") + minutes * _MINUTE).alias("window_end"),
                          "n", "avg_level", "max_level")


def held_hourly_series(ticks: DataFrame) -> DataFrame:
    """Per station, topic and local hour, the mean of the values held, weighted by how long they held.

    A reading holds until the next one, the last until its hour ends, and hours without
    readings are filled in.  Hours are summed on their own, so a busy station is spread
    over many tasks; what the hour before leaves behind comes from one row per hour.
    """
    fan = tick_fanout(ticks.filter(F.col("ts").isNotNull()))
    fan = fan.groupBy("station_id", "topic", "ts").agg(F.max_by("reading", "tick_id").alias("reading"))
    fan = fan.select("station_id", "topic", epoch_micros(device_local("ts")).alias("at"), "reading")
    fan = fan.withColumn("hour", _floor(F.col("at"), _HOUR))
    in_hour = Window.partitionBy("station_id", "topic", "hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_hour), F.col("hour") + _HOUR)
    hours = fan.withColumn("held", F.col("reading") * (until - F.col("at"))).groupBy("station_id", "topic", "hour").agg(
        F.count("*").alias("readings"), F.sum("held").alias("held"), F.min("at").alias("first"),
        F.max_by("reading", "at").alias("last"))
    by_hour = Window.partitionBy("station_id", "topic").orderBy("hour")
    before = F.lag("last").over(by_hour)
    mean = F.when(before.isNull(), F.col("held") / (F.col("hour") + _HOUR - F.col("first"))).otherwise(
        (F.col("held") + before * (F.col("first") - F.col("hour"))) / _HOUR)
    following = F.coalesce(F.lead("hour").over(by_hour), F.col("hour") + _HOUR)
    hours = hours.select("*", mean.alias("mean"), following.alias("following"))
    filled = hours.withColumn("at", F.explode(F.sequence("hour", F.col("following") - _HOUR, F.lit(_HOUR))))
    own = F.col("at") == F.col("hour")
    return filled.select("station_id", "topic", from_epoch_micros("at").alias("hour"),
                         F.when(own, F.col("readings")).otherwise(0).alias("readings"),
                         F.when(own, F.col("mean")).otherwise(F.col("last")).alias("avg_value"))


def learn_daily_course(readings: DataFrame, before: _dt.datetime) -> DataFrame:
    """(topic, hour_of_day, expected): mean of the readings taken before ``before``, for all 24 hours.

    An hour of day without readings takes the mean of all the topic's readings.  Readings
    are summed to one row per topic and hour of day, so the model is small at any scale.
    """
    past = readings.filter((F.col("event_ts") < wall_clock(before)) & F.col("reading").isNotNull())
    sums = past.groupBy("topic", F.hour("event_ts").alias("hour_of_day")).agg(
        F.count("*").alias("n"), F.sum("reading").alias("total"))
    overall = sums.groupBy("topic").agg((F.sum("total") / F.sum("n")).alias("mean"))
    grid = overall.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return grid.join(sums, ["topic", "hour_of_day"], "left").select(
        "topic", "hour_of_day", F.coalesce(F.col("total") / F.col("n"), F.col("mean")).alias("expected"))


def forecast_hours(course: DataFrame, readings: DataFrame, start: _dt.datetime, hours: int = 168) -> DataFrame:
    """The expected mean of each topic in every hour from ``start``, beside the mean then measured, if any."""
    first = wall_clock(start)
    after = course.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    after = after.withColumn("hour", from_epoch_micros(epoch_micros(first) + F.col("i") * F.lit(_HOUR)))
    after = after.filter(F.hour("hour") == F.col("hour_of_day"))
    end = wall_clock(start + _dt.timedelta(hours=hours))
    measured = readings.filter((F.col("event_ts") >= first) & (F.col("event_ts") < end))
    measured = measured.groupBy("topic", trunc_hour("event_ts").alias("hour")).agg(F.avg("reading").alias("actual"))
    return after.join(measured, ["topic", "hour"], "left").select("topic", "hour", F.col("expected").alias("forecast"), "actual")
