"""Scans of the hourly archive.

The archive holds one JSON line per message under
``sensordata/<topic>/<yyyy-MM-dd--HH>/<prefix>-...txt``, where the hour is the
local arrival hour.  An archive is handled either as a table of lines
``(file_path, line_no, raw)`` or as the text files themselves.  In both, files
whose name starts with '.' are in-progress parts and are never read.
"""

from __future__ import annotations

import datetime as _dt
import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorlake.functions.text import is_blank, repaired_utf8

# <topic>/<yyyy-MM-dd>--<HH>/<file name> at the end of an archive path.
_PATH_RE = "([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})--([0-9]{2})/([^/]*)\\z"
ARCHIVE_ROOT = "sensordata"


def path_topic(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, _PATH_RE, 1), F.lit(""))


def path_date(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, _PATH_RE, 2), F.lit("")).try_cast("date")


def path_hour(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, _PATH_RE, 3), F.lit("")).try_cast("int")


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def is_hidden(path: Column) -> Column:
    """True for in-progress part files (name starting with '.')."""
    return file_name(path).startswith(".")


def path_below(root: str, path: Column) -> Column:
    """The part of a file's path that follows the folder ``root``."""
    return F.substring_index(path, root.rstrip("/").removeprefix("file:") + "/", -1)


def hour_folder(root: str, topic: str, date: _dt.date, hour: int) -> str:
    return f"{root}/{topic}/{date.isoformat()}--{hour:02d}/"


def parse_date(date: str | _dt.date) -> _dt.date:
    """Strict yyyy-MM-dd date; raises ValueError for anything else."""
    if isinstance(date, _dt.datetime):
        raise ValueError("a date, not a timestamp, is required")
    if isinstance(date, _dt.date):
        return date
    if not isinstance(date, str) or len(date) != 10:
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}")
    try:
        return _dt.date.fromisoformat(date)
    except ValueError as exc:
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}") from exc


def lines_in_hours(archive_lines: DataFrame, topic: str, date: _dt.date, hours: range,
                   root: str = ARCHIVE_ROOT) -> DataFrame:
    """Archive lines of one topic and date whose hour folder is in ``hours``.

    The folder test is a disjunction of path-prefix predicates, which Parquet
    receives as pushed filters, so only row groups of those folders are read.
    """
    prefixes = [hour_folder(root, topic, date, h) for h in hours]
    cond = None
    for p in prefixes:
        c = F.col("file_path").startswith(p)
        cond = c if cond is None else (cond | c)
    return archive_lines.filter(cond & ~is_hidden(F.col("file_path")))


def archive_hour_scan(archive_lines: DataFrame, topic: str, date: str | _dt.date, first_hour: int,
                      last_hour: int, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Raw lines of one topic, date and inclusive hour range; missing hours add nothing."""
    day = parse_date(date)
    if not (0 <= first_hour <= last_hour <= 23):
        raise ValueError(f"bad hour range {first_hour}..{last_hour}")
    rows = lines_in_hours(archive_lines, topic, day, range(first_hour, last_hour + 1), root)
    return rows.select("file_path", "line_no", path_hour(F.col("file_path")).alias("hr"), "raw")


def damage_tolerant_scan(archive_lines: DataFrame) -> DataFrame:
    """Archive lines as repaired text, skipping hidden files and blank lines.

    Invalid UTF-8 bytes and every U+FFFD are removed; a trailing '\\r' stays.
    """
    visible = archive_lines.filter(~is_hidden(F.col("file_path")))
    repaired = visible.select("file_path", "line_no", repaired_utf8("raw").alias("line"))
    return repaired.filter(~is_blank("line"))


def with_path_partition(df: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add topic, dt and hr taken from the archive folder of each path."""
    p = F.col(path_col)
    return df.withColumns({"topic": path_topic(p), "dt": path_date(p), "hr": path_hour(p)})


def read_archive_files(spark: SparkSession, root: str, topic: str, date: _dt.date, hours: range) -> DataFrame:
    """Text lines ``(file_path, line)`` of hour folders of an archive on disk.

    One scan over a brace glob of the wanted folders; hidden files are skipped
    by Spark's file listing, and files that cannot be read are passed over.  Missing
    folders are ignored, and no folder at all gives an empty result with the same columns.
    """
    hour_set = ",".join(f"{h:02d}" for h in hours)
    pattern = f"{root.rstrip('/')}/{topic}/{date.isoformat()}--{{{hour_set}}}/*"
    try:
        df = spark.read.option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True).option("lineSep", "\n").text(pattern)
    except AnalysisException:
        return spark.createDataFrame([], "file_path string, line string")
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_partitioned_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines ``(line, topic, dt, hr)`` of an archive written in topic=/dt=/hr= folders."""
    df = spark.read.option("basePath", root).option("lineSep", "\n").schema("value string, topic string, dt string, hr string").text(root)
    return df.select(F.col("value").alias("line"), "topic", F.col("dt").cast("date").alias("dt"),
                     F.col("hr").cast("int").alias("hr"))


def recover_archive(spark: SparkSession, root: str, skipped: str) -> DataFrame:
    """(file_path, line) of the gzipped archive files below ``root`` that can be read to their end.

    The others give no line at all; ``skipped`` receives a table of their paths and errors.
    Text is repaired and blank lines are dropped, as in ``damage_tolerant_scan``.  A gzip file
    cannot be split, so one task reads each; it holds the packed bytes and a block of lines.
    """

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """(path, raw, error): the lines of each file that can be read to its end, or one row with the error."""
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    with gzip.open(io.BytesIO(content)) as file:
                        while file.read(1 << 20):
                            pass
                except (EOFError, OSError, zlib.error) as problem:
                    yield pd.DataFrame({"path": [path], "raw": [None], "error": [f"{type(problem).__name__}: {problem}"]})
                    continue
                with gzip.open(io.BytesIO(content)) as file:
                    while lines := list(islice(file, 10_000)):
                        yield pd.DataFrame({"path": path, "raw": [line.removesuffix(b"\n") for line in lines], "error": None})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").load(root)
    named = files.select(F.regexp_replace(path_below(root, F.col("path")), r"\.gz\z", "").alias("path"), "content")
    read = named.mapInPandas(unpacked, "path string, raw binary, error string")
    read.filter("error is not null").select(F.col("path").alias("file_path"), "error").write.parquet(skipped)
    lines = read.filter("error is null").select(F.col("path").alias("file_path"), repaired_utf8("raw").alias("line"))
    return lines.filter(~is_blank("line"))
