"""Sampling and sketches against exact answers on the message table."""

import math
import os

from pyspark.sql import functions as F

from sensorlake.operators import readings as rd
from sensorlake.operators import reports
from sensorlake.sources import tables


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    m = tables.load(spark, os.path.join(data_root, "sf0.1"), "sensor_messages")
    a = reports.stratified_message_sample(m)
    b = reports.stratified_message_sample(m)
    ids_a = sorted(r.message_id for r in a.select("message_id").collect())
    assert ids_a == sorted(r.message_id for r in b.select("message_id").collect())
    assert len(ids_a) == len(set(ids_a))
    n = {r.topic: r["count"] for r in rd.dedup_messages(m).groupBy("topic").count().collect()}
    k = {r.topic: r["count"] for r in a.groupBy("topic").count().collect()}
    for topic, total in n.items():
        got = k.get(topic, 0)
        assert abs(got - 0.01 * total) <= 3 * math.sqrt(0.01 * total) + 1
        assert total < 100 or got >= 1


def test_distinct_sensor_estimate_within_five_percent(spark, data_root):
    m = tables.load(spark, os.path.join(data_root, "sf0.01"), "sensor_messages")
    r = rd.readings_extract(m)
    est = reports.approx_distinct_sensors_daily(r)
    exact = (r.filter(F.col("sensor_id").isNotNull())
             .groupBy("topic", F.to_date("arrival_ts").alias("day"))
             .agg(F.countDistinct(rd.normalized_sensor()).alias("exact")))
    rows = est.join(exact, ["topic", "day"], "full_outer").collect()
    assert rows and all(abs(x.sensors - x.exact) <= 0.05 * x.exact for x in rows)
