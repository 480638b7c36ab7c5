"""Batch jobs: read the telemetry tables under ``data_dir`` and return one report.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is
collected.  Readings are parsed inside each job from ``sensor_messages``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS
from sensorlake.operators import analytics, history, readings as rd, reports, series, ticks as tk
from sensorlake.session import run_dir
from sensorlake.sources import tables


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "sensor_messages")


def _readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (),
              topics: tuple[str, ...] = READING_TOPICS) -> DataFrame:
    return rd.readings_extract(_messages(spark, data_dir), keep, topics)


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "ticks")


# --- messages and readings -------------------------------------------------

def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivered message_id."""
    return rd.dedup_messages(_messages(spark, data_dir))


def reading_timestamp_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.reading_timestamp_typing(_messages(spark, data_dir))


def generic_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.generic_payload_decode(_messages(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.payload_schema_drift(_messages(spark, data_dir))


def hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_sensor_stats(_readings(spark, data_dir))


def shift_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shift_sensor_summary(_readings(spark, data_dir))


def clock_skew_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clock_skew_by_station(_readings(spark, data_dir, ("msg_key",)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(_readings(spark, data_dir))


def topic_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.topic_location_rollup(_readings(spark, data_dir))


def top_noisy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_noisy_sensors(_readings(spark, data_dir, topics=("sound",)))


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.key_skew_report(_messages(spark, data_dir))


def approx_distinct_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_sensors_daily(_readings(spark, data_dir))


def approx_sound_percentiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_sound_percentiles_hourly(_readings(spark, data_dir, topics=("sound",)))


def stratified_message_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stratified_message_sample(_messages(spark, data_dir))


def retired_station_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.retired_station_traffic(_messages(spark, data_dir), tables.load(spark, data_dir, "stations"))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.silent_devices(tables.load(spark, data_dir, "devices"), _readings(spark, data_dir))


def unknown_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_sensor_messages(_readings(spark, data_dir), tables.load(spark, data_dir, "devices"))


def message_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.message_device_join(_readings(spark, data_dir), tables.load(spark, data_dir, "devices"),
                                       tables.load(spark, data_dir, "stations"))


def messages_to_wide_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.messages_to_wide_ticks(_readings(spark, data_dir, ("msg_key",)))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.offset_gap_report(_messages(spark, data_dir))


def gas_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.gas_alert_episodes(_readings(spark, data_dir, topics=("pressure",)))


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_zscore_anomalies(_readings(spark, data_dir, topics=("sound",)))


def reading_utc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload wall-clock times as true UTC instants, using each station's zone."""
    from sensorlake.operators.zones import reading_utc_normalize as run
    return run(_readings(spark, data_dir, ("msg_key",)), tables.load(spark, data_dir, "stations"))


def sliding_sound_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute sound levels per sensor, every five minutes."""
    return series.sliding_average(_readings(spark, data_dir, topics=("sound",)))


def firmware_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which firmware releases send unusually many messages that cannot become readings."""
    return reports.firmware_fault_rates(_messages(spark, data_dir), tables.load(spark, data_dir, "devices"),
                                        tables.load(spark, data_dir, "stations"))


# --- ticks -----------------------------------------------------------------

def paired_validity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.paired_validity_gate(_ticks(spark, data_dir))


def gas_flag_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.gas_flag_decode(_ticks(spark, data_dir))


def tick_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.tick_fanout(_ticks(spark, data_dir))


def ticks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.ticks_dedup(_ticks(spark, data_dir))


def local_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.local_time_stamp(_ticks(spark, data_dir))


def device_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    out = tk.device_enrichment(_ticks(spark, data_dir), tables.load(spark, data_dir, "devices"))
    return out.select("tick_id", "topic", "sensor_id", "location", "device_type")


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.message_encode(_ticks(spark, data_dir), tables.load(spark, data_dir, "devices"))


def last_valid_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return tk.last_valid_snapshot(_ticks(spark, data_dir))


def last_valid_at_each_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.last_valid_at_each_tick(_ticks(spark, data_dir))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_station_summary(_ticks(spark, data_dir))


def paired_read_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.paired_read_failure_rate(_ticks(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(_ticks(spark, data_dir))


def station_uptime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_uptime_daily(_ticks(spark, data_dir))


def temp_humidity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temp_humidity_correlation(_ticks(spark, data_dir))


def reading_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reading_gap_detection(_ticks(spark, data_dir))


def station_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.station_activity_sessions(_ticks(spark, data_dir))


def ewma_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ewma_temperature(_ticks(spark, data_dir))


def dashboard_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values per station and topic without gaps, weighted by how long each value held."""
    return series.held_hourly_series(_ticks(spark, data_dir))


# --- logs and archive ------------------------------------------------------

def audit_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorlake.sources.audit import audit_line_parse as parse
    return parse(tables.load(spark, data_dir, "audit_lines"))


def audit_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_duplicate_lines(tables.load(spark, data_dir, "audit_lines"))


def audit_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_archive_reconciliation(tables.load(spark, data_dir, "audit_lines"),
                                                tables.load(spark, data_dir, "archive_lines"))


def archive_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.archive_partition_inventory(tables.load(spark, data_dir, "archive_lines"))


def damage_tolerant_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorlake.sources.archive import damage_tolerant_scan as scan
    return scan(tables.load(spark, data_dir, "archive_lines"))


def archive_hour_scan(spark: SparkSession, data_dir: str, topic: str = "sound", date: str = "2025-03-10",
                      first_hour: int = 6, last_hour: int = 13) -> DataFrame:
    """Raw archive lines of one topic, date and hour range (defaults: sound, 2025-03-10, 06-13)."""
    from sensorlake.sources.archive import archive_hour_scan as scan
    return scan(tables.load(spark, data_dir, "archive_lines"), topic, date, first_hour, last_hour)


def archive_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from sensorlake.operators.archive import archive_typed_scan as scan
    return scan(tables.load(spark, data_dir, "archive_lines"))


# --- models ------------------------------------------------------------------

def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by the shape of their daily temperature, light and sound cycle."""
    from sensorlake.operators.models import station_profile_clusters as run
    return run(_ticks(spark, data_dir))


def reading_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-topic, per-hour norms on the ticks and score every reading message against them."""
    from sensorlake.operators.models import reading_model, score_readings
    return score_readings(_readings(spark, data_dir), reading_model(_ticks(spark, data_dir)))


def hourly_reading_forecast(spark: SparkSession, data_dir: str, start: _dt.datetime = _dt.datetime(2025, 3, 24)) -> DataFrame:
    """Learn each topic's daily course before ``start``, save it, and forecast the week from there with it."""
    readings = _readings(spark, data_dir, topics=("temperature", "humidity", "light", "sound"))
    saved = f"{run_dir(spark, 'hourly_forecast')}/course"
    series.learn_daily_course(readings, start).write.parquet(saved)
    return series.forecast_hours(spark.read.parquet(saved), readings, start)


# --- changes over time -----------------------------------------------------------

def payload_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which JSON types each payload key has held, since when and how often."""
    return history.payload_type_history(_messages(spark, data_dir))


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that move away from the rest of the fleet."""
    return history.sensor_drift(_readings(spark, data_dir, topics=("temperature", "humidity", "light", "sound")))


def device_replacement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the successor of each replaced device reads as it did."""
    return history.device_replacement_check(_readings(spark, data_dir), tables.load(spark, data_dir, "devices"))
