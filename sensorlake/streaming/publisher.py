"""Continuous publishing of station ticks, with a device register that changes meanwhile."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.time import device_local
from sensorlake.operators.ticks import published_messages
from sensorlake.plans.publisher import PUBLISHED_COLUMNS, publish
from sensorlake.streaming.runner import run_available

#: The device register as it stands at a local time.
Register = Callable[[dt.datetime], DataFrame]


def start_publisher(ticks: DataFrame, register: Register, root: str, checkpoint: str, kafka: dict[str, str] | None = None) -> None:
    """Publish the messages of a stream of ticks, each naming the device in service when the tick was taken.

    The register is read anew for each batch, as of its latest tick, so replaced devices are
    taken up without a restart; it must list every device installed by that time, removed
    ones included.  Messages go to a folder per batch and topic under ``root``, which a batch
    that is run again replaces, or with ``kafka`` options to a broker, at least once.
    """

    def send(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max(device_local("ts"))).first()[0]
        if now is None:
            return
        messages = published_messages(batch, register(now))
        if kafka:
            publish(messages, "kafka", options=kafka)
        else:
            publish(messages, "files", f"{root}/batch={batch_id}", mode="overwrite")

    run_available(ticks.writeStream.foreachBatch(send), checkpoint)


def published(spark: SparkSession, root: str) -> DataFrame:
    """All messages published to folders under ``root``."""
    return spark.read.parquet(root).select(*PUBLISHED_COLUMNS, "payload")
