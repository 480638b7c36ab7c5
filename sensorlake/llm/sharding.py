"""Byte-balanced shards by Karmarkar-Karp differencing; equal texts stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.store import stored

UNITS = 1 << 16
ROWS_PER_BUCKET = 1 << 14


def karmarkar_karp(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, such that the shards' sums are close.

    Each size starts as a partial partition with one filled part.  The two partial
    partitions of largest spread are combined in opposite order, largest part on
    smallest, until one is left.
    """
    heap = []
    for item, size in enumerate(sizes):
        parts = [(size, [item])] + [(0, []) for _ in range(shards - 1)]
        heap.append((-size, item, parts))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        _, order, second = heapq.heappop(heap)
        joined = []
        for (a, ours), (b, theirs) in zip(first, reversed(second)):
            more, less = (ours, theirs) if len(ours) >= len(theirs) else (theirs, ours)
            more.extend(less)
            joined.append((a + b, more))
        joined.sort(key=lambda part: -part[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], order, joined))
    where = [0] * len(sizes)
    for shard, (_, items) in enumerate(heap[0][2] if heap else []):
        for item in items:
            where[item] = shard
    return where


def byte_size(text: str) -> F.Column:
    """UTF-8 bytes of a text column plus one; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _unit(text: str) -> F.Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), F.lit(UNITS)).cast("int")


def shard_plan(sizes: DataFrame, shards: int) -> DataFrame:
    """(unit, shard) for a table of (unit, size).

    Units number at most UNITS whatever the corpus holds, so their sums fit the
    driver and the plan fits a broadcast.
    """
    sums = sizes.groupBy("unit").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "unit").collect()
    where = karmarkar_karp([row["size"] for row in sums], shards)
    plan = [(row["unit"], shard) for row, shard in zip(sums, where)]
    return sizes.sparkSession.createDataFrame(plan, "unit int, shard int")


def assign_shards(docs: DataFrame, shards: int, text: str = "text", output: str = "shard") -> DataFrame:
    """``docs`` with the shard (0 to shards - 1) of every row, balanced by bytes.

    Rows of equal text (null counts as empty) always share a shard: they fall into one
    of UNITS hashed units, and differencing places whole units.  A text that holds more
    than a shard's share of all bytes fills its shard alone.  Rows never move: the plan
    is joined to them by broadcast.  A column named like
    ``output`` is replaced, and an empty table stays empty.
    """
    plan = shard_plan(docs.select(_unit(text).alias("unit"), byte_size(text).alias("size")), shards)
    rows = docs.select(F.struct("*").alias("row"), _unit(text).alias("unit")).join(F.broadcast(plan), "unit")
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != output]
    return rows.select(*kept, F.col("shard").alias(output))


def number_slots(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Each shard's rows are split by a hash of ``keys`` into buckets of bounded size.
    Buckets are numbered in parallel, each after all rows of the buckets before it.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(*keys))
    numbered = rows.withColumn("inside", inside).join(starts, ["shard", "bucket"])
    return numbered.withColumn("slot", F.col("start") + F.col("inside") - 1).drop("bucket", "start", "inside")


def shard_index(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, shard and slot."""
    rows = stored(docs.select("doc_id", byte_size("text").alias("size"),
                              F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                              _unit("text").alias("unit")), "shard-sizes")
    placed = rows.join(F.broadcast(shard_plan(rows, shards)), "unit").drop("unit")
    return number_slots(placed, ["doc_id", "text_crc32", "size"])
