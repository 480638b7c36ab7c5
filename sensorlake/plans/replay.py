"""Replaying topic partitions from stored offsets, as a consumer does after a restart."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.readings import dedup_messages

OFFSET_COLUMNS = ["topic", "kafka_partition", "start_offset"]


def store_offsets(starts: DataFrame, path: str) -> None:
    """Persist the start offset of each (topic, partition)."""
    starts.select(*OFFSET_COLUMNS).write.mode("overwrite").parquet(path)


def load_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*OFFSET_COLUMNS)


def replay_from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct messages at or after their partition's start offset; partitions without a start are skipped."""
    s = starts.select(*OFFSET_COLUMNS)
    m = messages.join(s, ["topic", "kafka_partition"]).filter(F.col("kafka_offset") >= F.col("start_offset"))
    return dedup_messages(m).select("message_id", "topic", "kafka_partition", "kafka_offset", "payload")


def kafka_starting_offsets(starts: DataFrame) -> str:
    """The ``startingOffsets`` option of a Kafka source resuming at the stored offsets.

    One row per topic partition comes to the Spark driver: partition
    metadata, not data.
    """
    spec: dict[str, dict[str, int]] = {}
    for r in starts.select(*OFFSET_COLUMNS).collect():
        spec.setdefault(r["topic"], {})[str(r["kafka_partition"])] = int(r["start_offset"])
    return json.dumps(spec)
