"""Typing archive lines into readings, with the topic taken from the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.catalog import MEASUREMENT_BY_TOPIC
from sensorlake.functions.json import NUMBER, json_string, normalized_text, parse_object, quoted_number, with_members
from sensorlake.functions.time import payload_ts
from sensorlake.operators.readings import measurement_value
from sensorlake.sources.archive import damage_tolerant_scan, with_path_partition


def archive_typed_scan(archive_lines: DataFrame) -> DataFrame:
    """Every repaired, non-blank archive line typed as a reading of its folder's topic.

    A line that is not a JSON object gives a row with all reading fields null;
    duplicates are kept.
    """
    return typed_lines(with_path_partition(damage_tolerant_scan(archive_lines)), ("topic", "dt", "hr"))


def typed_lines(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Repaired ``lines`` (topic, line and others) typed as readings of their topic, behind the columns ``keep``."""
    base = lines.select("topic", *[c for c in keep if c != "topic"], parse_object("line").alias("_v"))
    v = F.col("_v")
    return base.select(
        *keep,
        payload_ts(json_string(v, "timestamp")).alias("event_ts"),
        json_string(v, "sensor_id").alias("sensor_id"),
        json_string(v, "location").alias("location"),
        json_string(v, "device_type").alias("device_type"),
        measurement_value(v, F.col("topic")).alias("reading"),
    )


def measurement_key(topic: str | Column = "topic") -> Column:
    """The payload key that holds the measurement of a topic; null for other topics."""
    keys = F.create_map(*[F.lit(text) for pair in MEASUREMENT_BY_TOPIC.items() for text in pair])
    return keys[F.col(topic) if isinstance(topic, str) else topic]


def with_repaired_line(lines: DataFrame) -> DataFrame:
    """Add ``repaired`` to ``lines`` (topic, line): the line with its measurement as a number instead of quoted text.

    Null where the measurement is not a quoted number.  Only the quotes are taken out of the
    line, unless its key stands in it several times or is written with escapes; then the
    object is written anew with the same keys and values.
    """
    parsed = lines.withColumns({"_v": parse_object("line"), "_key": measurement_key()})
    parsed = parsed.withColumn("_number", quoted_number(F.col("_v"), F.col("_key")))
    quoted = F.concat(F.lit('(?<!\\\\)("'), "_key", F.lit(f'"[ \\t\\r\\n]*:[ \\t\\r\\n]*)"({NUMBER})"'))
    unquoted = F.regexp_replace("line", quoted, F.lit("$1$2"))
    anew = with_members(F.col("_v"), F.create_map("_key", "_number"))
    repaired = F.when(F.col("_number").isNotNull(), F.when(normalized_text(unquoted) == anew, unquoted).otherwise(anew))
    return parsed.withColumn("repaired", repaired).drop("_v", "_key", "_number")
