"""Named consumer groups: streaming queries over the topics, each with a place of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS
from sensorlake.sources.kafka import read_kafka
from sensorlake.sources.message_log import read_log
from sensorlake.streaming.runner import run_available


def read_topics(spark: SparkSession, source: str, topics: tuple[str, ...] = READING_TOPICS,
                starting_offsets: str = "earliest") -> DataFrame:
    """A stream of message rows from a broker (``kafka://host:port,...``) or from the log in a folder."""
    if starting_offsets not in ("earliest", "latest"):
        raise ValueError(f"starting offsets are earliest or latest, not {starting_offsets!r}")
    read, place = (read_kafka, source.removeprefix("kafka://")) if source.startswith("kafka://") else (read_log, source)
    return read(spark, place, topics, starting_offsets)


def run_group(messages: DataFrame, root: str, name: str) -> None:
    """Let the group ``name`` receive everything that the topics hold by now, then stop.

    The group's checkpoint keeps its offsets: a later run goes on behind them, and only the
    first one looks at the starting offsets.  The file sink takes each batch once.
    """
    run_available(messages.writeStream.format("parquet").option("path", f"{root}/{name}/records"), f"{root}/{name}/_checkpoint")


def received(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All records that the group has received."""
    return spark.read.parquet(f"{root}/{name}/records").select(F.lit(name).alias("group_name"), "*")
