"""Models of fleet behaviour: station daily-cycle clusters and a reading anomaly score."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import device_local
from sensorlake.operators.readings import normalized_sensor
from sensorlake.operators.ticks import tick_fanout
from sensorlake.session import shared_dir

PROFILE_MEASURES = ("temperature", "light", "sound")


def station_profiles(ticks: DataFrame, measures: tuple[str, ...] = PROFILE_MEASURES) -> DataFrame:
    """One row per station: its mean reading per local hour of day for each measure, as a shape.

    Each measure's 24 hourly means are centred and scaled by the station's own
    spread over the day, so stations cluster by the shape of their cycle, not
    its level.  Hours without data take the station's mean (0 after scaling).
    """
    fan = tick_fanout(ticks).filter(F.col("topic").isin(*measures))
    hourly = fan.groupBy("station_id", "topic", F.hour(device_local("ts")).alias("h")).agg(
        F.avg("reading").alias("m"))
    w = Window.partitionBy("station_id", "topic")
    scaled = hourly.withColumn(
        "z", F.coalesce(F.try_divide(F.col("m") - F.avg("m").over(w), F.stddev_pop("m").over(w)), F.lit(0.0)))
    keyed = scaled.withColumn("k", F.concat_ws("_", "topic", F.col("h").cast("string")))
    names = [f"{t}_{h}" for t in measures for h in range(24)]
    wide = keyed.groupBy("station_id").pivot("k", names).agg(F.first("z"))
    return wide.fillna(0.0, subset=names)


def station_profile_clusters(ticks: DataFrame, k: int = 4, seed: int = 17, max_iter: int = 30) -> DataFrame:
    """Stations grouped by daily-cycle shape with k-means (Lloyd iterations run by Spark ML)."""
    # k-means passes over its input once per iteration: cut the lineage so the
    # per-station profile table (one small row per station) is computed once.
    shared_dir(ticks.sparkSession)
    profiles = station_profiles(ticks).checkpoint(eager=True)
    features = [c for c in profiles.columns if c != "station_id"]
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    n = vec.select(F.count(F.lit(1))).first()[0]
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vec)
    centers = model.clusterCenters()
    out = model.transform(vec)
    return out.select("station_id", F.col("cluster").cast("int").alias("cluster"),
                      F.lit(len(centers)).alias("clusters"))


def reading_model(ticks: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Normal behaviour per topic and local hour of day: median and scaled MAD of tick readings.

    Trained on the wide ticks (after the validity gate); the model has at most
    five topics x 24 hours of rows.
    """
    fan = tick_fanout(ticks).withColumn("hour_of_day", F.hour(device_local("ts")))
    acc = int(1 / relative_error)
    med = fan.groupBy("topic", "hour_of_day").agg(
        F.percentile_approx("reading", 0.5, acc).alias("median"), F.count(F.lit(1)).alias("n"))
    dev = fan.join(F.broadcast(med), ["topic", "hour_of_day"]).withColumn(
        "_ad", F.abs(F.col("reading") - F.col("median")))
    mad = dev.groupBy("topic", "hour_of_day").agg(F.percentile_approx("_ad", 0.5, acc).alias("mad"))
    return med.join(mad, ["topic", "hour_of_day"]).withColumn("scale", F.col("mad") * F.lit(1.4826))


def score_readings(readings: DataFrame, model: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each reading against its topic-hour norm; flags scores above ``threshold``.

    Messages carry the device's local wall clock, so their event hour is
    already local.  The model is bounded at 120 rows, so it is broadcast.
    """
    r = readings.filter(F.col("reading").isNotNull() & F.col("event_ts").isNotNull()).withColumn(
        "hour_of_day", F.hour("event_ts"))
    scored = r.join(F.broadcast(model), ["topic", "hour_of_day"], "left")
    score = F.try_divide(F.abs(F.col("reading") - F.col("median")), F.col("scale"))
    return scored.select("message_id", "topic", normalized_sensor().alias("sensor"), "event_ts", "reading",
                         "median", score.alias("score"), (F.coalesce(score, F.lit(0.0)) > threshold).alias("unusual"))
