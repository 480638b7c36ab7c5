"""Archive maintenance jobs: layout migration, compaction and backfill from logs.

Archives written here use ``topic=<t>/dt=<yyyy-MM-dd>/hr=<h>/`` folders of
text files with one JSON line each, which Spark prunes by folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sensorlake.catalog import AUDIT_TOPICS
from sensorlake.functions.json import json_string, normalized_text, parse_object
from sensorlake.functions.text import repaired_utf8
from sensorlake.operators.archive import typed_lines, with_repaired_line
from sensorlake.operators.readings import normalized_sensor
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.sources.archive import is_hidden, read_partitioned_archive, with_path_partition
from sensorlake.sources.audit import audit_line_parse

PARTITIONS = ["topic", "dt", "hr"]
# Upper bound of lines per written file, so one busy hour never makes one huge file
# in the migration (compaction deliberately writes one file per hour).
MAX_LINES_PER_FILE = 5_000_000


def migrated_lines(archive_lines: DataFrame) -> DataFrame:
    """Lines of the `<topic>/<date>--<HH>` archive as (topic, dt, hr, line) with repaired, trimmed text."""
    visible = archive_lines.filter(~is_hidden(F.col("file_path")))
    text = F.regexp_replace(repaired_utf8("raw"), "^\\s+|\\s+\\z", "")
    lines = with_path_partition(visible.select("file_path", text.alias("line")))
    return lines.filter((F.col("line") != "") & F.col("topic").isNotNull() & F.col("dt").isNotNull()) \
        .select(*PARTITIONS, "line")


def by_folder(lines: DataFrame) -> DataFrame:
    """Hash-distribute rows by hour folder, so that one task writes each folder.

    Tasks write different folders in parallel, instead of every input task opening a
    file in every folder it touches.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(n, *PARTITIONS)


def write_archive(lines: DataFrame, root: str, mode: str = "errorifexists", one_file: bool = False) -> None:
    """Write (topic, dt, hr, line) rows as text under topic=/dt=/hr= folders.

    A small hour becomes one file, and Spark splits a large one by size over several
    tasks, unless ``one_file`` asks for a single file whatever its size.
    """
    lines = lines.select("line", *PARTITIONS)
    placed = by_folder(lines) if one_file else lines.hint("rebalance", *PARTITIONS)
    writer = placed.withColumnRenamed("line", "value").write.mode(mode)
    if not one_file:
        writer = writer.option("maxRecordsPerFile", MAX_LINES_PER_FILE)
    writer.partitionBy(*PARTITIONS).text(root)


def archive_layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the `<topic>/<date>--<HH>` archive into topic=/dt=/hr= folders; the source is only read."""
    out = f"{run_dir(spark, 'archive_layout_migration')}/archive"
    write_archive(migrated_lines(tables.load(spark, data_dir, "archive_lines")), out)
    return read_partitioned_archive(spark, out).select(*PARTITIONS, "line")


class ArchiveTable:
    """A partitioned text archive registered as a catalog table.

    Compaction writes each hour that has several files as one new file elsewhere, and
    then points that partition at it with one ``ALTER TABLE ... SET LOCATION``.  Readers
    see a partition's old files or its new one, never both and never none; hours with a
    single file are not touched.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def register(self, location: str) -> None:
        self.spark.sql(f"CREATE TABLE {self.name} (value STRING, topic STRING, dt DATE, hr INT) "
                       f"USING text OPTIONS (lineSep '\n') PARTITIONED BY (topic, dt, hr) LOCATION '{location}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def lines(self) -> DataFrame:
        return self.spark.table(self.name).withColumnRenamed("value", "line")

    def compact(self, target: str) -> int:
        """Merge the files of every hour that has more than one into ``target``; returns the number of hours.

        The list of split hours comes to the driver: partition metadata, not data.
        """
        files = self.lines().select(*PARTITIONS, F.col("_metadata.file_path").alias("file")).distinct()
        split = files.groupBy(*PARTITIONS).agg(F.count("*").alias("files")).filter("files > 1").drop("files")
        hours = split.collect()
        if hours:
            listed = self.spark.createDataFrame(hours, split.schema)
            write_archive(self.lines().join(F.broadcast(listed), PARTITIONS), target, one_file=True)
        self._move(hours, target)
        return len(hours)

    def repair_numbers(self, target: str) -> DataFrame:
        """Write measurements that stand as quoted text as numbers; returns the repaired lines per partition.

        Only partitions that hold such lines are written again, under ``target``, and each
        changes over at once, as in compaction.
        """
        lines = with_repaired_line(self.lines())
        counts = lines.filter("repaired is not null").groupBy(*PARTITIONS).agg(F.count("*").alias("repaired"))
        counts.write.parquet(f"{target}/repaired")
        counts = self.spark.read.parquet(f"{target}/repaired")
        hours = F.broadcast(counts.select(*PARTITIONS))  # at most one row for each partition
        rewritten = lines.join(hours, PARTITIONS, "left_semi")
        write_archive(rewritten.withColumn("line", F.coalesce("repaired", "line")), f"{target}/archive")
        self._move(counts.collect(), f"{target}/archive")
        return counts

    def withdraw(self, sensors: DataFrame, target: str) -> DataFrame:
        """Take out every line that a sensor in ``sensors`` (sensor) reported; returns withdrawn lines per partition.

        Only partitions that hold such lines are written again, under ``target``, and each
        changes over at once, as in compaction.  A partition left without lines is dropped.
        The old files stay until their owner removes them.
        """
        reported = json_string(parse_object("line"), "sensor_id")
        tagged = self.lines().withColumn("sensor", normalized_sensor(reported))
        counts = tagged.join(sensors, "sensor", "left_semi").groupBy(*PARTITIONS).agg(F.count("*").alias("withdrawn"))
        counts.write.parquet(f"{target}/withdrawn")
        counts = self.spark.read.parquet(f"{target}/withdrawn")
        left = tagged.join(sensors, "sensor", "left_anti").join(counts, PARTITIONS, "left_semi")
        write_archive(left, f"{target}/archive")
        written = existing_partitions(self.spark, f"{target}/archive")
        kept = [] if written is None else counts.join(written, PARTITIONS, "left_semi").collect()
        self._move(kept, f"{target}/archive")
        for h in counts.collect():
            if (h.topic, h.dt, h.hr) not in {(k.topic, k.dt, k.hr) for k in kept}:
                self.spark.sql(f"ALTER TABLE {self.name} DROP PARTITION ({_partition(h)})")
        self.spark.catalog.refreshTable(self.name)
        return counts

    def _move(self, hours: list[Row], root: str) -> None:
        """Point the partitions of ``hours`` at their folders under ``root``."""
        for h in hours:
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION ({_partition(h)}) "
                           f"SET LOCATION '{root}/topic={h.topic}/dt={h.dt}/hr={h.hr}'")
        self.spark.catalog.refreshTable(self.name)


def _partition(hour: Row) -> str:
    return f"topic='{hour.topic}', dt=DATE'{hour.dt}', hr={hour.hr}"


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive, then merge each hour folder's files into one; report line counts."""
    base = run_dir(spark, "archive_compaction")
    src = f"{base}/archive"
    write_archive(migrated_lines(tables.load(spark, data_dir, "archive_lines")), src)
    table = ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:12]}")
    table.register(src)
    before = table.lines().groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("lines_before"))
    before.write.parquet(f"{base}/before")
    table.compact(f"{base}/compacted")
    after = (table.lines().withColumn("_f", F.col("_metadata.file_path")).groupBy(*PARTITIONS)
             .agg(F.count(F.lit(1)).alias("lines_after"), F.count_distinct("_f").cast("int").alias("files_after")))
    counts = spark.read.parquet(f"{base}/before")
    return counts.join(after, PARTITIONS, "full_outer").select(
        *PARTITIONS, F.coalesce("lines_before", F.lit(0)).alias("lines_before"),
        F.coalesce("lines_after", F.lit(0)).alias("lines_after"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"))


def archive_station_withdrawal(spark: SparkSession, data_dir: str, station_id: int = 1000) -> DataFrame:
    """Withdraw all that one station's devices, past ones included, reported; returns the lines left."""
    base = run_dir(spark, "archive_withdrawal")
    write_archive(migrated_lines(tables.load(spark, data_dir, "archive_lines")), f"{base}/archive")
    table = ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:12]}")
    table.register(f"{base}/archive")
    devices = tables.load(spark, data_dir, "devices").filter(F.col("station_id") == station_id)
    table.withdraw(devices.select(normalized_sensor().alias("sensor")).distinct(), f"{base}/rewritten")
    return table.lines().select(*PARTITIONS, "line")


def archive_number_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair hours whose numbers were written as text; returns every line of the archive, typed."""
    base = run_dir(spark, "archive_number_repair")
    write_archive(migrated_lines(tables.load(spark, data_dir, "archive_lines")), f"{base}/archive")
    table = ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:12]}")
    table.register(f"{base}/archive")
    table.repair_numbers(f"{base}/rewritten")
    return typed_lines(table.lines(), tuple(PARTITIONS))


def existing_partitions(spark: SparkSession, root: str) -> DataFrame | None:
    """(topic, dt, hr) folders already present under ``root``, listed without reading file contents."""
    try:
        files = spark.read.format("binaryFile").load(root)
    except AnalysisException:
        return None
    return files.select(*PARTITIONS).distinct() if "topic" in files.columns else None


def backfill_lines(audit_lines: DataFrame, topics: tuple[str, ...] = AUDIT_TOPICS) -> DataFrame:
    """Archive rows rebuilt from audit lines: arrival hour folders and normalised JSON objects."""
    p = audit_line_parse(audit_lines).filter(F.col("topic").isin(*topics) & F.col("arrival_ts").isNotNull())
    return p.select("topic", F.to_date("arrival_ts").alias("dt"), F.hour("arrival_ts").alias("hr"),
                    normalized_text("value").alias("line"))


def backfill_archive(spark: SparkSession, audit_lines: DataFrame, root: str) -> DataFrame:
    """Append rebuilt lines for hour folders missing under ``root``; existing folders are left alone."""
    rows = backfill_lines(audit_lines)
    present = existing_partitions(spark, root)
    if present is not None:
        rows = rows.join(present, PARTITIONS, "left_anti")
    write_archive(rows, root, mode="append")
    return rows


def archive_backfill_from_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the logged topics' hourly archive from the audit logs into an empty archive."""
    root = f"{run_dir(spark, 'archive_backfill')}/archive"
    backfill_archive(spark, tables.load(spark, data_dir, "audit_lines"), root)
    return read_partitioned_archive(spark, root).select(*PARTITIONS, "line")
