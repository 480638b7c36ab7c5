"""Log files that grow in place, read as a stream of the lines that have been completed.

Spark's own file source takes a file once, as it is when first seen.  This one keeps the
length up to which each log was read, and reads only what was appended since.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "growing_logs"
SCHEMA = "log_file string, block long, nth long, line string"
BLOCK_BYTES = 64 << 20
CHUNK_BYTES = 1 << 20


@dataclass
class Block(InputPartition):
    """The bytes of one log from ``first`` up to, but not including, ``end``."""

    log_file: str
    first: int
    end: int


class GrowingLogsReader(DataSourceStreamReader):
    """Offsets are the lengths read of each log, such as ``{"light_data.txt": 1024}``.

    A line belongs to the block that holds its line feed.  Its beginning may lie further
    ahead in the file, so a line cut by the end of a batch is taken whole by a later one.
    """

    def __init__(self, root: str, block_bytes: int):
        self.root, self.block_bytes = root.rstrip("/"), block_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, root = pyarrow.fs.FileSystem.from_uri(self.root)
        found = store.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {f.path[len(root) + 1:]: f.size for f in found if f.is_file}

    def partitions(self, start: dict, end: dict) -> list[Block]:
        lost = [log for log, length in start.items() if end.get(log, 0) < length]
        if lost:
            raise ValueError(f"logs have become shorter than what was read of them: {', '.join(sorted(lost))}")
        return [Block(log, first, min(first + self.block_bytes, length)) for log, length in end.items()
                for first in range(start.get(log, 0), length, self.block_bytes)]

    def read(self, partition: Block) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(self.root)
        with store.open_input_file(f"{root}/{partition.log_file}") as log:
            begun: list[bytes] = []  # pieces of the line that goes on in the next chunk
            nth = 0
            for at in range(partition.first, partition.end, CHUNK_BYTES):
                *ended, rest = log.read_at(min(CHUNK_BYTES, partition.end - at), at).split(b"\n")
                if ended:
                    before = [] if nth else [_line_before(log, partition.first)]
                    ended[0] = b"".join([*before, *begun, ended[0]])
                    yield _rows(partition, nth, ended)
                    nth, begun = nth + len(ended), []
                begun.append(rest)


def _line_before(log: pa.NativeFile, end: int) -> bytes:
    """What stands between the last line feed before ``end`` and ``end``."""
    parts: list[bytes] = []
    while end > 0:
        first = max(0, end - CHUNK_BYTES)
        _, feed, rest = log.read_at(end - first, first).rpartition(b"\n")
        parts.append(rest)
        if feed:
            break
        end = first
    return b"".join(reversed(parts))


def _rows(block: Block, nth: int, lines: list[bytes]) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays([
        pa.array([block.log_file] * n, pa.string()), pa.array([block.first] * n, pa.int64()),
        pa.array(range(nth + 1, nth + n + 1), pa.int64()), pa.array([line.decode("utf-8", "replace") for line in lines], pa.string()),
    ], names=["log_file", "block", "nth", "line"])


class GrowingLogs(DataSource):
    """Options: path, the folder of the logs, and blockBytes, how much of a log one task reads."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> GrowingLogsReader:
        return GrowingLogsReader(self.options["path"], int(self.options.get("blockBytes", BLOCK_BYTES)))


def read_growing_logs(spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """A stream of the completed lines of all logs below ``root``: log_file, block, nth and line.

    ``nth`` is the line's number, from 1, among those that end in its block of the log.  Only
    a line feed ends a line.  Bytes that are no UTF-8 become replacement characters.
    """
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format(FORMAT).options(path=root, blockBytes=block_bytes).load()
