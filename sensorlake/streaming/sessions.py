"""Activity sessions kept up to date while ticks arrive, late ones included.

State is kept per station and week, as the stretches of that week without a long silence.
A week holds few of them however many ticks it has, a late tick touches its own week only,
and nothing is ever dropped.  Sessions are the stretches put together across weeks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sensorlake.functions.time import seconds_between
from sensorlake.operators.ticks import pair_valid
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.streaming.runner import run_available

GAP_S = 1800.0
EPOCH, MICROSECOND = dt.datetime(1970, 1, 1), dt.timedelta(microseconds=1)
KEY = ["station_id", "week"]
STRETCH = [*KEY, "session_start", "session_end", "ticks", "valid_ticks"]
STRETCH_SCHEMA = ("station_id long, week date, session_start timestamp_ntz, session_end timestamp_ntz, "
                  "ticks long, valid_ticks long")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def joined_stretches(rows: pd.DataFrame, gap_s: float) -> pd.DataFrame:
    """The rows of STRETCH columns with those put together that are at most ``gap_s`` seconds apart."""
    rows = rows.sort_values([*KEY, "session_start"], ignore_index=True)
    same = (rows[KEY] == rows[KEY].shift()).all(axis=1)
    reached = rows.groupby(KEY, dropna=False)["session_end"].cummax().shift()
    apart = (rows["session_start"] - reached) > pd.Timedelta(seconds=gap_s)
    groups = rows.groupby((~same | apart).cumsum())
    return groups.agg({"station_id": "first", "week": "first", "session_start": "first", "session_end": "max", "ticks": "sum",
                       "valid_ticks": "sum"})


def micros(time: dt.datetime) -> int:
    return (time - EPOCH) // MICROSECOND


class StationWeek(StatefulProcessor):
    """Keeps the stretches of one station and week, and gives all of them whenever ticks come in."""

    def __init__(self, gap_s: float):
        self.gap_s = gap_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stretches = handle.getListState("stretches", "started long, ended long, ticks long, valid_ticks long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        more = ((micros(r.session_start), micros(r.session_end), r.ticks, r.valid_ticks) for r in rows)
        joined: list[tuple[int, int, int, int]] = []
        for start, end, ticks, valid in sorted([*map(tuple, self.stretches.get()), *more]):
            if joined and start - joined[-1][1] <= self.gap_s * 1_000_000:
                first, reached, before, valid_before = joined.pop()
                start, end, ticks, valid = first, max(reached, end), before + ticks, valid_before + valid
            joined.append((start, end, ticks, valid))
        self.stretches.put(joined)
        for start, end, ticks, valid in joined:
            yield Row(station_id=key[0], week=key[1], session_start=EPOCH + start * MICROSECOND, session_end=EPOCH + end * MICROSECOND,
                      ticks=ticks, valid_ticks=valid)

    def close(self) -> None:
        pass


@contextmanager
def rocks_db(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which state of several values needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_sessions(ticks: DataFrame, root: str, checkpoint: str, gap_s: float = GAP_S) -> None:
    """Follow a stream of ticks; each batch writes the weeks that it changes under ``root``.

    The ticks of a station and week are put together within each task first, so even a
    station with much of the traffic sends few rows to the task that keeps its state.
    A batch that is run again replaces its own files.
    """

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield joined_stretches(batch, gap_s)[STRETCH]

    week = F.trunc(F.to_date("ts"), "week").alias("week")
    single = ticks.where("ts is not null").select("station_id", week, F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("ticks"), pair_valid().cast("long").alias("valid_ticks"))
    weeks = single.mapInPandas(together, STRETCH_SCHEMA).groupBy(*KEY).transformWithState(
        StationWeek(gap_s), STRETCH_SCHEMA, "Update", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    with rocks_db(ticks.sparkSession):
        run_available(weeks.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def current_sessions(spark: SparkSession, root: str, gap_s: float = GAP_S) -> DataFrame:
    """The sessions of all ticks so far, with the columns of the batch form.

    The latest state of every week counts.  Windows run over a station's stretches, which
    are few for each week, not over its ticks.
    """
    weeks = spark.read.schema(f"{STRETCH_SCHEMA}, batch long").parquet(root)
    latest = F.max("batch").over(Window.partitionBy(*KEY))
    weeks = weeks.withColumn("latest", latest).where("batch = latest")
    in_time = Window.partitionBy("station_id").orderBy("session_start")
    before = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (seconds_between(F.col("session_start"), before) > gap_s), 1).otherwise(0)
    numbered = weeks.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_time))
    return numbered.groupBy("station_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("ticks").alias("ticks"), F.sum("valid_ticks").alias("valid_ticks")).drop("session")


def live_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's activity sessions from its ticks as a stream."""
    base = run_dir(spark, "live_sessions")
    start_sessions(tables.load_stream(spark, data_dir, "ticks"), f"{base}/weeks", f"{base}/_checkpoint")
    return current_sessions(spark, f"{base}/weeks")
