"""Messages to typed readings: dedup, strict parsing, typing and rejects.

A *message* row is ``(message_id, topic, kafka_partition, kafka_offset,
msg_key, payload, arrival_ts)``.  A *reading* is one message parsed into
event time, sensor fields and the value of its topic's measurement.
All functions work on batch and streaming DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.catalog import COMMON_READING_KEYS, MEASUREMENT_BY_TOPIC, READING_TOPICS
from sensorlake.functions.json import (
    has_key,
    json_number,
    json_string,
    object_keys,
    once,
    parse_any,
    parse_object,
)
from sensorlake.functions.time import epoch_seconds_ntz, payload_ts

READING_COLUMNS = (
    "message_id", "topic", "arrival_ts", "event_ts", "sensor_id", "location", "device_type", "reading",
)


def dedup_messages(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per message_id; redelivered copies are identical, so any copy will do.

    The hash shuffle is on message_id, which has no hot values.  It comes first:
    copies are rare, so looking for them before it would sort all that a task
    reads, in memory, and remove next to nothing.  ``partitions`` keeps that many
    for rows that take far more memory than they take in the shuffle.
    """
    return messages.repartition(*[partitions] if partitions else [], "message_id").dropDuplicates(["message_id"])


def reading_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages of the five reading topics (stray topics dropped)."""
    return dedup_messages(messages.filter(F.col("topic").isin(*READING_TOPICS)))


def measurement_value(v: Column, topic: Column) -> Column:
    """The JSON number under the topic's measurement key, as double."""
    expr = None
    for t, key in MEASUREMENT_BY_TOPIC.items():
        expr = (F.when(topic == t, json_number(v, key)) if expr is None
                else expr.when(topic == t, json_number(v, key)))
    return expr


def parse_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse message rows of the reading topics into readings, one for each row.

    Extra message columns named in ``keep`` ride along.  The payload is parsed
    once into a variant column; Spark keeps that projection separate, so the
    parse is not repeated per extracted field.
    """
    base = messages.select(
        "message_id", "topic", "arrival_ts", *keep, parse_object("payload").alias("_v"))
    v = F.col("_v")
    return base.select(
        "message_id", "topic", "arrival_ts",
        payload_ts(json_string(v, "timestamp")).alias("event_ts"),
        json_string(v, "sensor_id").alias("sensor_id"),
        json_string(v, "location").alias("location"),
        json_string(v, "device_type").alias("device_type"),
        measurement_value(v, F.col("topic")).alias("reading"),
        *keep,
    )


def readings_extract(messages: DataFrame, keep: tuple[str, ...] = (),
                     topics: tuple[str, ...] = READING_TOPICS) -> DataFrame:
    """Typed readings, one per distinct message_id of ``topics``.

    Topics are filtered at the scan, and copies are dropped after parsing, so
    only narrow typed rows are shuffled, never payloads.
    """
    return dedup_messages(parse_readings(messages.filter(F.col("topic").isin(*topics)), keep))


def normalized_sensor(sensor_id: str | Column = "sensor_id") -> Column:
    """Sensor id trimmed and lower-cased, so case and padding do not split a sensor."""
    c = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    return F.lower(F.trim(c))


def reading_timestamp_typing(messages: DataFrame) -> DataFrame:
    """raw_ts text of each payload and its wall-clock typing (null when malformed)."""
    base = reading_messages(messages).select("message_id", parse_object("payload").alias("_v"))
    raw = json_string(F.col("_v"), "timestamp")
    return base.select("message_id", raw.alias("raw_ts")).select(
        "message_id", "raw_ts", payload_ts("raw_ts").alias("event_ts"))


def generic_payload_decode(messages: DataFrame) -> DataFrame:
    """Decode the generic ``{timestamp: epoch seconds, value}`` payload form.

    Only objects whose ``timestamp`` and ``value`` are both JSON numbers give a
    row; the epoch time becomes a UTC wall-clock timestamp.  Numbers that are no
    time between the years 1 and 9999, such as nanoseconds, give no row.
    """
    base = reading_messages(messages).select("message_id", "topic", parse_object("payload").alias("_v"))
    v = F.col("_v")
    ts_num = F.when(json_number(v, "timestamp").isNotNull(),
                    F.try_variant_get(v, "$.timestamp", "decimal(38,9)"))
    out = base.select("message_id", "topic", ts_num.alias("_secs"), json_number(v, "value").alias("value"))
    return (out.filter(F.col("_secs").isNotNull() & F.col("value").isNotNull())
            .select("message_id", "topic", epoch_seconds_ntz("_secs").alias("event_utc"), "value")
            .filter(F.col("event_utc").isNotNull()))


QUARANTINE_REASONS = (
    "unknown_topic", "not_json", "not_object", "generic_form", "bad_timestamp", "bad_measurement",
)


def quarantine_reason(topic: Column, parsed: Column) -> Column:
    """First reason a message, its payload parsed by ``parse_any``, cannot become a reading; null when it can."""
    obj = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    return (F.when(~topic.isin(*READING_TOPICS), F.lit("unknown_topic"))
            .when(parsed.isNull(), F.lit("not_json"))
            .when(obj.isNull(), F.lit("not_object"))
            .when(~has_key(obj, "sensor_id") & has_key(obj, "value"), F.lit("generic_form"))
            .when(payload_ts(json_string(obj, "timestamp")).isNull(), F.lit("bad_timestamp"))
            .when(measurement_value(obj, topic).isNull(), F.lit("bad_measurement")))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Distinct messages that cannot become readings, with the first failing reason."""
    reason = once(parse_any("payload"), lambda v: quarantine_reason(F.col("topic"), v))
    judged = messages.select("message_id", "topic", reason.alias("reason"), "payload")
    return dedup_messages(judged.filter(F.col("reason").isNotNull()))


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per topic, payload keys outside the reading schema and expected keys that are missing."""
    base = reading_messages(messages).select("topic", parse_object("payload").alias("_v"))
    base = base.filter(F.col("_v").isNotNull())
    expected = None
    for t, key in MEASUREMENT_BY_TOPIC.items():
        arr = F.array(*[F.lit(k) for k in (*COMMON_READING_KEYS, key)])
        expected = F.when(F.col("topic") == t, arr) if expected is None else expected.when(F.col("topic") == t, arr)
    keyed = base.select("topic", object_keys(F.col("_v")).alias("keys"), expected.alias("expected"))
    extra = keyed.select("topic", F.explode(F.array_except("keys", "expected")).alias("key"),
                         F.lit("extra").alias("kind"))
    missing = keyed.select("topic", F.explode(F.array_except("expected", "keys")).alias("key"),
                           F.lit("missing").alias("kind"))
    return (extra.unionByName(missing).groupBy("topic", "key", "kind")
            .agg(F.count(F.lit(1)).alias("messages")))
