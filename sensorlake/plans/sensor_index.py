"""An index of the archive by sensor: which hours hold lines of a sensor, and how many.

One sensor's lines lie in few of an archive's hour folders.  The index names them, so that a
lookup opens no other folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.json import json_string, parse_object
from sensorlake.plans.archive_jobs import PARTITIONS, ArchiveTable, migrated_lines, write_archive
from sensorlake.session import run_dir
from sensorlake.sources import tables

DAYS = ["topic", "dt"]


def sensor_key(sensor_id: Column) -> Column:
    """A sensor id without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(sensor_id, "^\\s+|\\s+\\z", ""))


def with_sensor(lines: DataFrame) -> DataFrame:
    """``lines`` with the sensor that reported each; null where the line names none."""
    return lines.withColumn("sensor", sensor_key(json_string(parse_object("line"), "sensor_id")))


class SensorIndex:
    """The index of one archive table, itself a table partitioned by topic and day.

    An update writes the days it touches elsewhere and then points the table at them, so a
    reader finds each day's old entries or its new ones.  Days are sorted by sensor, which
    lets Parquet pass over the rest of a day.
    """

    def __init__(self, archive: ArchiveTable):
        self.archive, self.spark, self.name = archive, archive.spark, f"{archive.name}_sensors"

    def build(self, location: str) -> None:
        """Index the whole archive in a new folder."""
        self._write(self._counted(self.archive.lines()), location)
        self.spark.sql(f"CREATE TABLE {self.name} (sensor STRING, hr INT, lines BIGINT, topic STRING, dt DATE) "
                       f"USING parquet PARTITIONED BY (topic, dt) LOCATION '{location}'")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def update(self, hours: DataFrame, target: str) -> None:
        """Index the lines of changed ``hours`` (topic, dt, hr) again, in the new folder ``target``.

        Only those hours are read from the archive; the other hours of their days keep their entries.
        """
        hours = F.broadcast(hours.select(*PARTITIONS).distinct())  # at most one row for each partition
        kept = self.rows().join(F.broadcast(hours.select(*DAYS).distinct()), DAYS, "left_semi").join(hours, PARTITIONS, "left_anti")
        self._write(self._counted(self.archive.lines().join(hours, PARTITIONS, "left_semi")).unionByName(kept), target)
        written = self.spark.read.schema("sensor string, hr int, lines long, topic string, dt date").parquet(target)
        filled = {tuple(day) for day in written.select(*DAYS).distinct().collect()}
        for topic, dt in hours.select(*DAYS).distinct().collect():
            day = f"PARTITION (topic='{topic}', dt=DATE'{dt}')"
            if (topic, dt) in filled:
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {day}")
                self.spark.sql(f"ALTER TABLE {self.name} {day} SET LOCATION '{target}/topic={topic}/dt={dt}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {day}")
        self.spark.catalog.refreshTable(self.name)

    def rows(self) -> DataFrame:
        """(sensor, topic, dt, hr, lines): one row for each sensor and hour with lines of it."""
        return self.spark.table(self.name).select("sensor", *PARTITIONS, "lines")

    def lines(self, sensor: str) -> DataFrame:
        """The archive's lines of one sensor, read from the hours indexed for it."""
        wanted = sensor_key(F.lit(sensor))
        hours = self.rows().filter(F.col("sensor") == wanted).select(*PARTITIONS)
        found = self.archive.lines().join(F.broadcast(hours), PARTITIONS, "left_semi")  # at most one row for each partition
        return with_sensor(found).filter(F.col("sensor") == wanted).select(*PARTITIONS, "line")

    def _counted(self, lines: DataFrame) -> DataFrame:
        named = with_sensor(lines).filter("sensor is not null")
        return named.groupBy("sensor", *PARTITIONS).agg(F.count("*").alias("lines"))

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.hint("rebalance", *DAYS).sortWithinPartitions(*DAYS, "sensor").write.partitionBy(*DAYS).parquet(path)


def archive_sensor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the partitioned archive by sensor; returns the index."""
    base = run_dir(spark, "archive_sensor_index")
    write_archive(migrated_lines(tables.load(spark, data_dir, "archive_lines")), f"{base}/archive")
    archive = ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:12]}")
    archive.register(f"{base}/archive")
    index = SensorIndex(archive)
    index.build(f"{base}/sensors")
    return index.rows()
