"""How payloads, sensors and devices change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS
from sensorlake.functions.json import parse_object
from sensorlake.functions.time import trunc_hour
from sensorlake.operators.readings import dedup_messages, normalized_sensor

#: JSON types by how Spark names the type of a variant.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
SECONDS_A_DAY = 86400


def payload_type_history(messages: DataFrame) -> DataFrame:
    """Since when, until when and how often each payload key of a topic has held each JSON type.

    A key that appears with a second type has changed, or is written differently by some
    stations.  Copies of a message count once; only keys and types are shuffled, not payloads.
    They compress so well that Spark would merge partitions far too large to sort in memory.
    """
    kinds = None
    for name, kind in JSON_TYPES.items():
        kinds = (F if kinds is None else kinds).when(F.col("type").startswith(name), kind)
    known = messages.where(F.col("topic").isin(*READING_TOPICS))
    known = known.select("message_id", "topic", "arrival_ts", parse_object("payload").try_cast("map<string,variant>").alias("_keys"))
    typed = known.select("message_id", "topic", F.to_date("arrival_ts").alias("day"), F.transform(
        F.map_entries("_keys"), lambda e: F.struct(e["key"].alias("key"), F.schema_of_variant(e["value"]).alias("type"))).alias("keys"))
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = dedup_messages(typed, partitions).select("topic", "day", F.inline("keys"))
    return each.groupBy("topic", "key", kinds.otherwise("number").alias("value_type")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("messages"))


def sensor_drift(readings: DataFrame) -> DataFrame:
    """How each sensor departs from the fleet's hourly mean, on average and per day.

    ``drift_per_day`` is the slope of the least-squares line of the deviations over time.
    Readings are first summed per sensor and hour, so neither a busy sensor nor a busy hour
    gathers in one task; sensors with readings at a single time have no line and no row.
    """
    hour = trunc_hour("event_ts")
    rows = readings.where("event_ts is not null and sensor_id is not null and reading is not null").select(
        normalized_sensor().alias("sensor"), "topic", "event_ts", hour.alias("hour"), "reading")
    inside = F.extract(F.lit("SECOND"), F.col("event_ts")).cast("double") + 60 * F.minute("event_ts")
    sums = rows.withColumn("t", inside / SECONDS_A_DAY).groupBy("sensor", "topic", "hour").agg(
        F.count("*").alias("n"), F.sum("reading").alias("y"), F.sum("t").alias("t"), F.sum(F.col("t") * F.col("t")).alias("tt"),
        F.sum(F.col("t") * F.col("reading")).alias("ty"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    fleet = sums.groupBy("topic", "hour").agg((F.sum("y") / F.sum("n")).alias("mean"))
    day = F.datediff(F.to_date("hour"), F.lit("2000-01-01").cast("date")) + F.hour("hour") / 24
    hours = sums.join(fleet, ["topic", "hour"]).withColumn("day", day)
    origin = hours.groupBy("sensor", "topic").agg((F.sum(F.col("day") * F.col("n") + F.col("t")) / F.sum("n")).alias("middle"))
    hours = hours.join(origin, ["sensor", "topic"]).withColumn("d", F.col("day") - F.col("middle"))
    y = F.col("y") - F.col("n") * F.col("mean")
    ty = F.col("ty") - F.col("t") * F.col("mean") + F.col("d") * y
    tt = F.col("tt") + 2 * F.col("d") * F.col("t") + F.col("n") * F.col("d") * F.col("d")
    lines = hours.groupBy("sensor", "topic").agg(
        F.sum("n").alias("readings"), (F.sum(y) / F.sum("n")).alias("mean_deviation"), (F.sum(ty) / F.sum(tt)).alias("drift_per_day"),
        (F.min("first") < F.max("last")).alias("line")).where("line").drop("line")
    near = {c: F.when(F.abs(c) < 1e-9, 0.0).otherwise(F.col(c)) for c in ("mean_deviation", "drift_per_day")}
    return lines.withColumns(near)


def replaced_devices(devices: DataFrame) -> DataFrame:
    """Each removed device with its successor: the next one installed for the same station and topic."""
    old = devices.where("removed_at is not null").select("station_id", "topic", F.col("sensor_id").alias("old_sensor_id"), "removed_at")
    new = devices.select("station_id", "topic", F.col("sensor_id").alias("new_sensor_id"), "installed_at")
    later = old.join(new, ["station_id", "topic"]).where("installed_at >= removed_at and new_sensor_id != old_sensor_id")
    first = F.min(F.struct("installed_at", "new_sensor_id")).alias("next")
    return later.groupBy("old_sensor_id", "topic", "removed_at").agg(first).select(
        "old_sensor_id", "next.new_sensor_id", "topic", "removed_at", "next.installed_at")


def device_replacement_check(readings: DataFrame, devices: DataFrame, days: int = 7) -> DataFrame:
    """Readings and their mean in the last ``days`` of a replaced device and the first ones of its successor."""
    pairs = replaced_devices(devices)
    length = F.expr(f"INTERVAL {days} DAYS")
    before = pairs.select("old_sensor_id", "topic", normalized_sensor("old_sensor_id").alias("sensor"), F.lit("before").alias("when"),
                          (F.col("removed_at") - length).alias("start"), F.col("removed_at").alias("end"))
    after = pairs.select("old_sensor_id", "topic", normalized_sensor("new_sensor_id").alias("sensor"), F.lit("after").alias("when"),
                         F.col("installed_at").alias("start"), (F.col("installed_at") + length).alias("end"))
    rows = readings.where("reading is not null").select(normalized_sensor().alias("sensor"), "topic", "event_ts", "reading")
    found = rows.join(before.unionByName(after), ["sensor", "topic"]).where("event_ts >= start and event_ts < end")
    sums = found.groupBy("old_sensor_id").agg(*[
        made for when in ("before", "after") for made in (
            F.count(F.when(F.col("when") == when, 1)).alias(f"readings_{when}"),
            F.avg(F.when(F.col("when") == when, F.col("reading"))).alias(f"mean_{when}"))])
    return pairs.join(sums, "old_sensor_id", "left").select(
        "old_sensor_id", "new_sensor_id", "topic", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readings_before", "readings_after")],
        "mean_before", "mean_after")
