"""Declared schemas of the telemetry tables and readers that apply them.

Reading with a declared schema skips inference and fails fast when a file
drifts from the layout the jobs expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "topic_catalog": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("file_prefix", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]),
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("tz_name", T.StringType()),
        T.StructField("commissioned_at", T.TimestampNTZType()),
        T.StructField("retired_at", T.TimestampNTZType()),
    ]),
    "devices": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("installed_at", T.TimestampNTZType()),
        T.StructField("removed_at", T.TimestampNTZType()),
    ]),
    "ticks": T.StructType([
        T.StructField("tick_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("gas_pin", T.IntegerType()),
        T.StructField("light", T.DoubleType()),
        T.StructField("sound", T.DoubleType()),
    ]),
    "sensor_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("arrival_ts", T.TimestampNTZType()),
    ]),
    "audit_lines": T.StructType([
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "archive_lines": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files, oldest first.

    Offline stand-in for a topic subscription that starts at the earliest
    offsets: every file present is read once, and the checkpoint of the
    consuming query remembers which files were taken.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if os.path.isfile(path):
        # A single-file table: stream the folder, keeping only that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
