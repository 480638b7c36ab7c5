"""Telemetry publishing: wide ticks to JSON reading messages on topics.

The transport is a parameter: ``"files"`` writes a folder per topic (an
offline stand-in for a broker), ``"kafka"`` writes ``(topic, value)`` records
with Spark's Kafka sink when its connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.ticks import published_messages
from sensorlake.session import run_dir
from sensorlake.sources import tables

PUBLISHED_COLUMNS = ["tick_id", "topic", "event_time", "sensor_id", "location", "device_type", "reading"]


def publish(messages: DataFrame, transport: str = "files", path: str | None = None,
            options: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Send each message's JSON payload to its topic; ``mode`` says what becomes of files already at ``path``."""
    if transport == "kafka":
        (messages.select("topic", F.col("payload").alias("value"))
         .write.format("kafka").options(**(options or {})).save())
    elif transport == "files":
        if path is None:
            raise ValueError("a path is required for the files transport")
        (messages.select(*PUBLISHED_COLUMNS, "payload").hint("rebalance", "topic")
         .write.mode(mode).partitionBy("topic").parquet(path))
    else:
        raise ValueError(f"unknown transport {transport!r}")


def telemetry_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn ticks into topic messages, publish them to a folder per topic, return what was published."""
    out = run_dir(spark, "telemetry_publisher")
    msgs = published_messages(tables.load(spark, data_dir, "ticks"), tables.load(spark, data_dir, "devices"))
    publish(msgs, "files", out)
    return spark.read.parquet(out).select(*PUBLISHED_COLUMNS)
