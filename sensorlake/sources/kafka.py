"""The collector's topics read live from Kafka, with the columns of the messages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS


def kafka_options(servers: str, topics: tuple[str, ...] = READING_TOPICS, starting_offsets: str = "earliest") -> dict[str, str]:
    """Source options; ``starting_offsets`` may come from ``plans.replay.kafka_starting_offsets``."""
    return {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting_offsets}


def message_rows(records: DataFrame) -> DataFrame:
    """Kafka records as message rows; partition and offset make the id, so a redelivery keeps it."""
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"), "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"), F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"))


def read_kafka(spark: SparkSession, servers: str, topics: tuple[str, ...] = READING_TOPICS,
               starting_offsets: str = "earliest") -> DataFrame:
    """A stream of message rows for any streaming job; needs Spark's Kafka package on the class path."""
    return message_rows(spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting_offsets)).load())
