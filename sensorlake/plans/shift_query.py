"""The shift query: every archived reading of one sensor kind, on one local
date, within one shift, typed; plus its JSON export and report view.

Arguments are validated before anything is read.  Only the shift's hour
folders are scanned: on the archive table that is a pushed-down path-prefix
filter, on files a single brace-glob scan.  No data passes through the
Spark driver and the plan has no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.catalog import MEASUREMENT_BY_TOPIC, SHIFT_HOURS, canonical_shift, canonical_topic
from sensorlake.functions.json import json_number, json_string, parse_object
from sensorlake.functions.text import is_blank, repaired_utf8
from sensorlake.functions.time import ntz_text, payload_ts
from sensorlake.session import read_table, run_dir
from sensorlake.sources import tables
from sensorlake.sources.archive import ARCHIVE_ROOT, lines_in_hours, parse_date, read_archive_files


def validate(topic: str, date: str | _dt.date, shift: str) -> tuple[str, _dt.date, range]:
    """Check the three arguments; returns (topic, date, hours) or raises ValueError.

    Order of checks: missing argument, unknown shift, unknown sensor, bad date.
    """
    if topic is None or date is None or shift is None or "" in (topic, date, shift):
        raise ValueError("sensor, date and shift are all required")
    shift_name = canonical_shift(shift)
    topic_name = canonical_topic(topic)
    day = parse_date(date)
    lo, hi = SHIFT_HOURS[shift_name]
    return topic_name, day, range(lo, hi)


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, "^\\s+|\\s+\\z", "")


def shift_readings(lines: DataFrame, topic: str) -> DataFrame:
    """Type repaired archive text lines (column ``line``) as readings of ``topic``.

    Blank lines give no row; a line that is not a JSON object gives an
    all-null row; extra keys are ignored.
    """
    measurement = MEASUREMENT_BY_TOPIC[topic]
    kept = lines.filter(~is_blank("line")).select(parse_object(_trimmed(F.col("line"))).alias("_v"))
    v = F.col("_v")
    return kept.select(
        payload_ts(json_string(v, "timestamp")).alias("timestamp"),
        json_string(v, "sensor_id").alias("sensor_id"),
        json_string(v, "location").alias("location"),
        json_string(v, "device_type").alias("device_type"),
        json_number(v, measurement).alias(measurement),
    )


def shift_query_lines(archive_lines: DataFrame, topic: str, date: str | _dt.date, shift: str,
                      root: str = ARCHIVE_ROOT) -> DataFrame:
    """The shift query over an archive table ``(file_path, line_no, raw)``."""
    topic_name, day, hours = validate(topic, date, shift)
    rows = lines_in_hours(archive_lines, topic_name, day, hours, root)
    return shift_readings(rows.select(repaired_utf8("raw").alias("line")), topic_name)


def shift_query_files(spark: SparkSession, archive_root: str, topic: str, date: str | _dt.date,
                      shift: str) -> DataFrame:
    """The shift query over archive text files in ``<root>/<topic>/<date>--<HH>/``."""
    topic_name, day, hours = validate(topic, date, shift)
    lines = read_archive_files(spark, archive_root, topic_name, day, hours)
    return shift_readings(lines.select(repaired_utf8("line").alias("line")), topic_name)


def shift_query(spark: SparkSession, data_dir: str, topic: str = "temperature", date: str = "2025-03-15",
                shift: str = "noche") -> DataFrame:
    """All readings of ``topic`` archived on ``date`` during ``shift``, from the archive table."""
    validate(topic, date, shift)
    return shift_query_lines(tables.load(spark, data_dir, "archive_lines"), topic, date, shift)


def export_json(readings: DataFrame) -> DataFrame:
    """One JSON object per row holding its non-null fields; timestamps as wall-clock text."""
    fields = []
    for f in readings.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            c = ntz_text(c)
        fields.append(c.alias(f.name))
    return readings.select(F.to_json(F.struct(*fields)).alias("json"))


def shift_query_export(spark: SparkSession, data_dir: str, topic: str = "temperature",
                       date: str = "2025-03-15", shift: str = "noche") -> DataFrame:
    """Write the shift query's rows as a JSON-lines folder and return what was written."""
    out = run_dir(spark, "shift_query_export")
    export_json(shift_query(spark, data_dir, topic, date, shift)).write.text(out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def column_label(name: str) -> str:
    """Report header of a column: '_' becomes a space and each word is capitalised."""
    return " ".join(w[:1].upper() + w[1:] for w in name.replace("_", " ").split(" "))


def two_decimals(x: Column) -> Column:
    """Number as text with two decimals, rounding the exact binary value, ties away from zero.

    The fraction is cut in two parts whose hundredfold is exact, so no rounding happens
    before the last one.  From 1e21 on, the fewest digits that read back as the number are
    shown with an exponent.  Missing values become ''.
    """
    size = F.abs(x)
    rest = F.when(size < float(1 << 53), size - F.floor(size)).otherwise(0.0)
    high = F.floor(rest * float(1 << 26)) / float(1 << 26)
    below = F.floor(high * 100)
    up = (rest - high) * 100 >= 0.5 - (high * 100 - below)
    cents = below + up.cast("long")
    millions = F.floor((size - rest) / float(1 << 20))
    units = (size - rest - millions * float(1 << 20)).try_cast("long") + F.floor(cents / 100)
    whole = millions.try_cast("decimal(16,0)") * F.lit(1 << 20) + units
    plain = F.concat(F.when(x < 0, "-").otherwise(""), whole.cast("decimal(22,0)").cast("string"), F.lit("."),
                     F.lpad((cents % 100).cast("string"), 2, "0"))
    digits = [F.format_string(f"%.{n}e", x) for n in range(17)]
    shortest = F.coalesce(*[F.when(d.cast("double") == x, d) for d in digits])
    odd = F.isnan(x) | (size == float("inf"))
    return F.when(x.isNull(), "").when(odd, x.cast("string")).when(size >= 1e21, shortest).otherwise(plain)


def shown_columns(readings: DataFrame) -> list[Column]:
    """Each column as display text under its label: numbers to two decimals, '' for nulls."""
    cols = []
    for f in readings.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float", "decimal", "integer", "long"):
            c = two_decimals(c.cast("double"))
        elif f.dataType.typeName() in ("timestamp_ntz", "timestamp"):
            c = F.coalesce(ntz_text(c), F.lit(""))
        else:
            c = F.coalesce(c.cast("string"), F.lit(""))
        cols.append(c.alias(column_label(f.name)))
    return cols


def report_view(readings: DataFrame) -> DataFrame:
    """The readings as a display table."""
    return readings.select(*shown_columns(readings))


def shift_report_view(spark: SparkSession, data_dir: str, topic: str = "temperature", date: str = "2025-03-15",
                      shift: str = "noche") -> DataFrame:
    """The shift query's rows in display form: labelled headers, two-decimal numbers, '' for nulls."""
    return report_view(shift_query(spark, data_dir, topic, date, shift))


def report_cells(rows: DataFrame, key: str) -> DataFrame:
    """(key, label, text): every cell of ``rows`` but the key's, as the display table shows it."""
    cells = rows.select(key, *shown_columns(rows.drop(key)))
    return cells.unpivot(key, cells.columns[1:], "label", "text")


def report_view_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report rows as the labels and texts of the monitoring table."""
    return report_cells(read_table(spark, data_dir, "report_rows"), "row_id")
