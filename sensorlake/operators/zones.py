"""Time-zone normalisation of payload times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.catalog import DEFAULT_STATION_ZONE


def reading_utc_normalize(readings: DataFrame, stations: DataFrame,
                          default_zone: str = DEFAULT_STATION_ZONE) -> DataFrame:
    """Read each payload wall-clock time in its station's zone and express it in UTC.

    Readings must carry msg_key; the station is the one whose station_code
    equals it.  Unknown stations and stations without a zone use
    ``default_zone``.  ``convert_timezone`` applies each zone's own rules for
    that date and ignores the session time zone.
    """
    st = stations.select(F.col("station_code").alias("msg_key"), "tz_name").dropDuplicates(["msg_key"])
    r = readings.filter(F.col("event_ts").isNotNull()).join(st, "msg_key", "left")
    tz = F.coalesce(F.col("tz_name"), F.lit(default_zone))
    return r.select("message_id", F.col("event_ts").alias("local_ts"),
                    F.convert_timezone(tz, F.lit("UTC"), F.col("event_ts")).alias("utc_ts"),
                    tz.alias("tz_used"))
