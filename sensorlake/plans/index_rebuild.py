"""Search-index documents made again from the archive, for readings that the topics no longer hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS
from sensorlake.functions.json import json_string, object_keys, parse_object, quoted_number, with_members
from sensorlake.operators.archive import measurement_key
from sensorlake.operators.readings import measurement_value
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.sources.archive import damage_tolerant_scan, with_path_partition
from sensorlake.streaming.jobs import bulk_lines


def archived_documents(archive_lines: DataFrame) -> DataFrame:
    """(doc_id, file_path, line_no, source_topic, document) for each archived reading.

    A document is the line's object with ``source_topic`` set to the topic of its folder, and
    with a measurement that was archived as text as a number.  Its id is its place in the
    archive, so that indexing it again replaces it.  Lines that are no object, and the empty
    objects that stand for unreadable messages, give none.
    """
    lines = with_path_partition(damage_tolerant_scan(archive_lines)).filter(F.col("topic").isin(*READING_TOPICS))
    parsed = lines.select("file_path", "line_no", F.col("topic").alias("source_topic"), parse_object("line").alias("_v"))
    parsed = parsed.filter(F.size(object_keys(F.col("_v"))) > 0)
    key = measurement_key("source_topic")
    number = F.create_map(key, quoted_number(F.col("_v"), key))
    topic = F.create_map(F.lit("source_topic"), F.to_variant_object(F.array("source_topic")).cast("array<variant>")[0])
    changed = F.map_concat(topic, F.map_filter(number, lambda _, value: value.isNotNull()))
    return parsed.select(F.concat_ws(":", "file_path", "line_no").alias("doc_id"), "file_path", "line_no", "source_topic",
                         with_members(F.col("_v"), changed).alias("document"))


def rebuild_index(archive_lines: DataFrame, path: str) -> DataFrame:
    """Write the archive's documents to the new folder ``path``, also as bulk files; returns them as an index holds them."""
    archived_documents(archive_lines).write.parquet(f"{path}/documents")
    documents = archive_lines.sparkSession.read.parquet(f"{path}/documents")
    bulk_lines(documents).write.text(f"{path}/bulk")
    return documents.dropDuplicates(["doc_id"])


def index_rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index from the archive; returns the main fields of its documents."""
    documents = rebuild_index(tables.load(spark, data_dir, "archive_lines"), run_dir(spark, "index_rebuild"))
    v = F.col("_v")
    return documents.withColumn("_v", parse_object("document")).select(
        "file_path", "line_no", "source_topic", json_string(v, "timestamp").alias("timestamp"),
        json_string(v, "sensor_id").alias("sensor_id"), measurement_value(v, F.col("source_topic")).alias("reading"))
