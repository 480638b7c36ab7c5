"""Audit logs followed while they grow: each line goes into a table once, as soon as it is complete."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.sources.growing_logs import BLOCK_BYTES, read_growing_logs
from sensorlake.streaming.runner import run_available


def append_lines(batch: DataFrame, batch_id: int, root: str, run: int) -> None:
    """Number the lines of a batch within their logs and add them to the table at ``root``.

    The lines of a log before this batch are known from counts kept for each batch.  Folders
    are named by the batch and overwritten, so a batch that is run again gives the same rows.
    """
    spark = batch.sparkSession
    batch = batch.persist(StorageLevel.DISK_ONLY)
    try:
        sizes = batch.groupBy("log_file", "block").agg(F.max("nth").alias("lines"))
        so_far = Window.partitionBy("log_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.withColumn("before", F.coalesce(F.sum("lines").over(so_far), F.lit(0))).drop("lines")
        if batch_id > 0:
            counts = spark.read.schema("log_file string, lines long, batch int").parquet(f"{root}/counts").filter(F.col("batch") < batch_id)
            earlier = counts.groupBy("log_file").agg(F.sum("lines").alias("earlier"))
            starts = starts.join(earlier, "log_file", "left").withColumn("before", F.col("before") + F.coalesce("earlier", F.lit(0)))
        placed = batch.join(starts, ["log_file", "block"])
        placed.select("log_file", (F.col("before") + F.col("nth")).alias("line_no"), F.lit(run).alias("run_no"), "line").write.mode(
            "overwrite").parquet(f"{root}/lines/batch={batch_id}")
        sizes.groupBy("log_file").agg(F.sum("lines").alias("lines")).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")
    finally:
        batch.unpersist()


def follow_logs(spark: SparkSession, logs: str, root: str, checkpoint: str, run: int, block_bytes: int = BLOCK_BYTES) -> None:
    """Take the lines completed since the last run from the logs below ``logs``, marked with the number ``run``.

    The checkpoint keeps how far each log was read.  A run without growth adds nothing.
    """
    lines = read_growing_logs(spark, logs, block_bytes)
    run_available(lines.writeStream.foreachBatch(lambda batch, i: append_lines(batch, i, root, run)), checkpoint)


def followed_lines(spark: SparkSession, root: str) -> DataFrame:
    """(log_file, line_no, run_no, line): every line taken so far."""
    schema = "log_file string, line_no long, run_no int, line string"
    return spark.read.schema(schema).parquet(f"{root}/lines").select("log_file", "line_no", "run_no", "line")
