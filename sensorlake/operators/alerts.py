"""Gas notifications that are not repeated for a sensor within a waiting time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import epoch_micros, from_epoch_micros
from sensorlake.operators.readings import normalized_sensor

WAIT_S = 43_200


def gas_alarms(readings: DataFrame) -> DataFrame:
    """(message_id, sensor, at) of the readings that report gas; ``at`` is the arrival in microseconds."""
    found = readings.filter((F.col("topic") == "pressure") & (F.col("reading") == 1) & F.col("sensor_id").isNotNull())
    return found.select("message_id", normalized_sensor().alias("sensor"), epoch_micros("arrival_ts").alias("at"))


def notifications(alarms: DataFrame, wait_s: int = WAIT_S) -> DataFrame:
    """(message_id, sensor, sent_at, held_back): the alarms that notify, with how many each of them holds back.

    A sensor's first alarm notifies, and so does the first one at least ``wait_s`` after its
    last notification.  Which alarm that is depends on all before it, so a sensor's
    alarms pass through one task in order; they are sorted by Spark, which spills, and
    the task keeps nothing but the last notification.
    """
    wait = wait_s * 1_000_000

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sensor, message, sent = None, 0, 0
        for batch in batches:
            rows = []
            for name, alarms in batch.groupby("sensor", sort=False):
                at, ids = alarms["at"].to_numpy(), alarms["message_id"].to_numpy()
                here = 0
                if name == sensor:
                    here = int(np.searchsorted(at, sent + wait))
                    rows.append((message, name, sent, here))
                while here < len(at):
                    sensor, message, sent = name, int(ids[here]), int(at[here])
                    following = int(np.searchsorted(at, sent + wait))
                    rows.append((message, name, sent, following - here - 1))
                    here = following
            yield pd.DataFrame(rows, columns=["message_id", "sensor", "at", "held_back"])

    ordered = alarms.dropDuplicates(["message_id"]).repartition("sensor").sortWithinPartitions("sensor", "at", "message_id")
    parts = ordered.select("message_id", "sensor", "at").mapInPandas(send, "message_id long, sensor string, at long, held_back long")
    sums = parts.groupBy("message_id", "sensor", "at").agg(F.sum("held_back").alias("held_back"))
    return sums.select("message_id", "sensor", from_epoch_micros("at").alias("sent_at"), "held_back")
