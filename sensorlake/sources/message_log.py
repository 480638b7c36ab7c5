"""The topics' records kept in files, read as a stream by offset.

A log is a folder of segments, each written at once: ``segment=<n>/topic=<t>/kafka_partition=<p>``.
The stream takes a record by its offset in its topic partition, as it would from a broker, so
several readers can follow one log, each with its own place in its checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sensorlake.catalog import READING_TOPICS
from sensorlake.sources.tables import SCHEMAS

FORMAT = "message_log"
FILE = re.compile(r"(.*/segment=\d+)/topic=([^/]+)/kafka_partition=(\d+)/[^/_.][^/]*\.parquet$")


def append_segment(messages: DataFrame, root: str, number: int) -> None:
    """Write message rows as segment ``number`` of the log at ``root``; readers see it once it is whole.

    Redelivered copies of a record have its offset, so the one shuffle that deals rows out by
    ranges of offsets also brings copies together, and the log holds each record once.
    """
    place = ["topic", "kafka_partition", "kafka_offset"]
    records = messages.repartitionByRange(*place).dropDuplicates([*place, "message_id"]).sortWithinPartitions(*place)
    records.write.mode("overwrite").partitionBy("topic", "kafka_partition").parquet(f"{root}/segment={number}")


@dataclass
class Part(InputPartition):
    """The records of one file from offset ``first`` up to, but not including, ``end``."""

    path: str
    topic: str
    partition: int
    first: int
    end: int


class MessageLogReader(DataSourceStreamReader):
    """Offsets are the next one of each topic partition, such as ``{"light/0": 17}``."""

    def __init__(self, root: str, topics: list[str], starting_offsets: str):
        self.root, self.topics, self.starting_offsets = root, topics, starting_offsets
        self.files: dict[str, Part] = {}

    def _files(self) -> list[Part]:
        """The files of whole segments with the offsets that they hold; a file's footer is read once."""
        store, root = pyarrow.fs.FileSystem.from_uri(self.root)
        found = [f.path for f in store.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True))]
        whole = {path.removesuffix("/_SUCCESS") for path in found if path.endswith("/_SUCCESS")}
        for path in found:
            at = FILE.match(path)
            if path in self.files or not at or at[1] not in whole or unquote(at[2]) not in self.topics:
                continue
            footer = pyarrow.parquet.read_metadata(path, filesystem=store)
            column = footer.schema.names.index("kafka_offset")
            offsets = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
            if offsets:
                self.files[path] = Part(path, unquote(at[2]), int(at[3]), min(o.min for o in offsets), max(o.max for o in offsets) + 1)
        return list(self.files.values())

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.starting_offsets == "latest" else {}

    def latestOffset(self) -> dict:
        ends: dict[str, int] = {}
        for file in self._files():
            key = f"{file.topic}/{file.partition}"
            ends[key] = max(ends.get(key, 0), file.end)
        return ends

    def partitions(self, start: dict, end: dict) -> list[Part]:
        parts = []
        for f in self._files():
            key = f"{f.topic}/{f.partition}"
            first, last = max(f.first, start.get(key, 0)), min(f.end, end.get(key, 0))
            if first < last:
                parts.append(Part(f.path, f.topic, f.partition, first, last))
        return parts

    def read(self, partition: Part) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(self.root)
        wanted = SCHEMAS["sensor_messages"].names
        offset = pa.compute.field("kafka_offset")
        with store.open_input_file(partition.path) as opened:
            for batch in pyarrow.parquet.ParquetFile(opened).iter_batches():
                rows = pa.Table.from_batches([batch]).filter((offset >= partition.first) & (offset < partition.end))
                rows = rows.append_column("topic", pa.array([partition.topic] * len(rows), pa.string()))
                rows = rows.append_column("kafka_partition", pa.array([partition.partition] * len(rows), pa.int32()))
                yield from rows.select(wanted).to_batches()


class MessageLog(DataSource):
    """Options: path, topics (separated by commas) and startingOffsets (earliest or latest)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return SCHEMAS["sensor_messages"]

    def streamReader(self, schema: StructType) -> MessageLogReader:
        return MessageLogReader(self.options["path"], self.options["topics"].split(","), self.options["startingOffsets"])


def read_log(spark: SparkSession, root: str, topics: tuple[str, ...] = READING_TOPICS, starting_offsets: str = "earliest") -> DataFrame:
    """A stream of the message rows of ``topics`` in the log at ``root``, as ``kafka.read_kafka`` gives from a broker."""
    spark.dataSource.register(MessageLog)
    return spark.readStream.format(FORMAT).options(path=root, topics=",".join(topics), startingOffsets=starting_offsets).load()
