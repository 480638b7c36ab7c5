"""Wide station ticks: validity gate, gas decoding, fan-out to topic readings,
retransmission dedup, device enrichment and the last-valid snapshot.

A tick is ``(tick_id, station_id, ts, temperature, humidity, gas_pin, light,
sound)`` with ``ts`` a UTC instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.catalog import MEASUREMENT_BY_TOPIC, TICK_COLUMN_BY_TOPIC
from sensorlake.functions.time import device_local, device_stamp

TICK_VALUE_COLUMNS = ("temperature", "humidity", "gas_pin", "light", "sound")


def pair_valid() -> Column:
    """Both halves of the temperature-humidity pair were read (zero counts as read)."""
    return F.col("temperature").isNotNull() & F.col("humidity").isNotNull()


def gas_status(pin: str | Column = "gas_pin") -> Column:
    """Active-low gas pin to a gas-present flag: 0 -> 1, other -> 0, null -> null."""
    p = F.col(pin) if isinstance(pin, str) else pin
    return F.when(p == 0, F.lit(1)).when(p.isNotNull(), F.lit(0)).cast("int")


def paired_validity_gate(ticks: DataFrame) -> DataFrame:
    """Null temperature and humidity together when either is missing; flag validity."""
    valid = pair_valid()
    return ticks.select(
        "tick_id", "station_id", "ts",
        F.when(valid, F.col("temperature")).alias("temperature"),
        F.when(valid, F.col("humidity")).alias("humidity"),
        "gas_pin", "light", "sound",
        valid.alias("valid"),
    )


def gas_flag_decode(ticks: DataFrame) -> DataFrame:
    return ticks.select("tick_id", gas_status().alias("gas_status"))


def tick_fanout(ticks: DataFrame) -> DataFrame:
    """One long reading per tick and topic with a value (five rows, or three after a failed pair)."""
    gated = paired_validity_gate(ticks).withColumn("gas_status", gas_status().cast("double"))
    long = gated.unpivot(
        ["tick_id", "station_id", "ts"],
        [F.col(c).cast("double").alias(t) for t, c in TICK_COLUMN_BY_TOPIC.items()],
        "topic", "reading",
    )
    return long.filter(F.col("reading").isNotNull())


def ticks_dedup(ticks: DataFrame) -> DataFrame:
    """Drop retransmitted ticks: equal station, ts and values (nulls equal), keep the least tick_id.

    The grouping key includes the sample time, so even a station sending a
    large share of all ticks spreads over many groups.
    """
    keys = ["station_id", "ts", *TICK_VALUE_COLUMNS]
    return (ticks.groupBy(*keys).agg(F.min("tick_id").alias("tick_id"))
            .select("tick_id", "station_id", "ts", *TICK_VALUE_COLUMNS))


def local_time_stamp(ticks: DataFrame) -> DataFrame:
    return ticks.select("tick_id", device_stamp("ts").alias("stamp"))


DEVICE_FIELDS = ("sensor_id", "location", "device_type")


def device_segments(devices: DataFrame, fields: tuple[str, ...] = DEVICE_FIELDS) -> DataFrame:
    """Per (station_id, topic), time segments with one device in service each, described by ``fields``.

    Segment bounds are all installation and removal times; within a segment
    the set of devices in service is fixed, and the one with the latest
    installed_at (then greatest sensor_id) is chosen.  Segments do not
    overlap, so joining readings to them matches at most one row, and the
    big side needs no deduplication afterwards.  This works on the devices
    table only, which is small.
    """
    key = ["station_id", "topic"]
    bounds = (devices.select(*key, F.col("installed_at").alias("seg_start"))
              .unionByName(devices.filter(F.col("removed_at").isNotNull())
                           .select(*key, F.col("removed_at").alias("seg_start")))
              .distinct())
    w = Window.partitionBy(*key).orderBy("seg_start")
    segs = bounds.withColumn("seg_end", F.lead("seg_start").over(w))
    d = devices.select(*key, "sensor_id", F.struct(*fields).alias("d"), "installed_at", "removed_at")
    cand = segs.join(d, key).filter(
        (F.col("installed_at") <= F.col("seg_start"))
        & (F.col("removed_at").isNull() | (F.col("seg_start") < F.col("removed_at"))))
    best = F.max_by("d", F.struct("installed_at", "sensor_id"))
    return (cand.groupBy(*key, "seg_start", "seg_end").agg(best.alias("d"))
            .select(*key, "seg_start", "seg_end", *[f"d.{f}" for f in fields]))


def attach_devices(readings: DataFrame, devices: DataFrame, at: Column,
                   fields: tuple[str, ...] = DEVICE_FIELDS) -> DataFrame:
    """Left-join each reading (station_id, topic) to the device in service at time ``at``."""
    segs = device_segments(devices, fields).alias("s")
    r = readings.withColumn("_at", at).alias("r")
    cond = ((F.col("r.station_id") == F.col("s.station_id")) & (F.col("r.topic") == F.col("s.topic"))
            & (F.col("s.seg_start") <= F.col("r._at"))
            & (F.col("s.seg_end").isNull() | (F.col("r._at") < F.col("s.seg_end"))))
    joined = r.join(segs, cond, "left")
    return joined.select("r.*", *[f"s.{f}" for f in fields]).drop("_at")


def device_enrichment(ticks: DataFrame, devices: DataFrame) -> DataFrame:
    """Tick fan-out rows with the sensor id, location and device type in service at the tick."""
    fan = tick_fanout(ticks)
    return attach_devices(fan, devices, device_local("ts"))


def encode_payload(topic: Column, stamp: Column, reading: Column) -> Column:
    """JSON reading payload of a topic, with JSON nulls for missing device fields."""
    expr = None
    for t, key in MEASUREMENT_BY_TOPIC.items():
        value = reading.cast("int") if key == "gas_status" else reading
        s = F.struct(stamp.alias("timestamp"), F.col("sensor_id"), F.col("location"),
                     value.alias(key), F.col("device_type"))
        j = F.to_json(s, {"ignoreNullFields": "false"})
        expr = F.when(topic == t, j) if expr is None else expr.when(topic == t, j)
    return expr


def published_messages(ticks: DataFrame, devices: DataFrame) -> DataFrame:
    """Enriched long readings with their device-clock stamp and JSON payload."""
    enriched = device_enrichment(ticks, devices).withColumn("event_time", device_stamp("ts"))
    return enriched.withColumn(
        "payload", encode_payload(F.col("topic"), F.col("event_time"), F.col("reading")))


def message_encode(ticks: DataFrame, devices: DataFrame) -> DataFrame:
    return published_messages(ticks, devices).select("tick_id", "topic", "payload")


SNAPSHOT_COLUMNS = ("temperature", "humidity", "gas_status", "light", "sound")


def last_valid_snapshot(ticks: DataFrame) -> DataFrame:
    """Per station, the values of its latest tick (by ts, then tick_id) with both pair values.

    A plain grouped ``max_by``: partial aggregation keeps one candidate per
    station per task before the shuffle, and on a stream the state is one row
    per station.
    """
    valid = ticks.filter(pair_valid()).withColumn("gas_status", gas_status())
    snap = F.struct("tick_id", "ts", *SNAPSHOT_COLUMNS)
    return (valid.groupBy("station_id").agg(F.max_by(snap, F.struct("ts", "tick_id")).alias("s"))
            .select("station_id", "s.tick_id", "s.ts", *[f"s.{c}" for c in SNAPSHOT_COLUMNS]))
