"""Aggregate reports over readings, ticks, messages and logs.

Each report is one or two grouped aggregations; Spark combines partial
aggregates inside each task before shuffling, so a station or sensor with a
large share of the data adds one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.catalog import AUDIT_TOPICS, READING_TOPICS
from sensorlake.functions.json import parse_any
from sensorlake.functions.text import is_blank
from sensorlake.functions.time import (
    device_local,
    exact_seconds_between,
    seconds_between,
    shift_of_hour,
    shift_rank,
    trunc_hour,
    trunc_second,
)
from sensorlake.operators.readings import dedup_messages, normalized_sensor, quarantine_reason
from sensorlake.operators.sequence import with_previous
from sensorlake.operators.ticks import (
    attach_devices,
    gas_status,
    pair_valid,
    paired_validity_gate,
    tick_fanout,
    ticks_dedup,
)
from sensorlake.sources.archive import damage_tolerant_scan, is_hidden, with_path_partition
from sensorlake.sources.audit import audit_line_parse


def _hour(c: str) -> F.Column:
    return trunc_hour(c)


def _complete(readings: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return readings.filter(cond)


def hourly_sensor_stats(readings: DataFrame) -> DataFrame:
    """Per sensor, topic and event hour: count, min, max and mean reading."""
    r = _complete(readings, "event_ts", "sensor_id", "reading")
    return (r.groupBy(normalized_sensor().alias("sensor"), "topic", _hour("event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("reading").alias("min_reading"),
                 F.max("reading").alias("max_reading"), F.avg("reading").alias("avg_reading")))


def shift_sensor_summary(readings: DataFrame) -> DataFrame:
    """Per sensor, topic, arrival date and arrival shift: rows, readings and mean."""
    r = readings.filter(F.col("sensor_id").isNotNull())
    return (r.groupBy(normalized_sensor().alias("sensor"), "topic", F.to_date("arrival_ts").alias("dt"),
                      shift_of_hour(F.hour("arrival_ts")).alias("shift"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count("reading").alias("readings"),
                 F.avg("reading").alias("avg_reading")))


def local_day(ts: str = "ts") -> F.Column:
    return F.to_date(device_local(ts))


def daily_station_summary(ticks: DataFrame) -> DataFrame:
    """Per station and device-local day, over deduplicated and gated ticks."""
    g = paired_validity_gate(ticks_dedup(ticks))
    return (g.groupBy("station_id", local_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.count(F.when(F.col("valid"), F.lit(1))).alias("valid_ticks"),
                 F.avg("temperature").alias("avg_temperature"), F.avg("humidity").alias("avg_humidity"),
                 F.avg("light").alias("avg_light"), F.avg("sound").alias("avg_sound"),
                 F.count(F.when(gas_status() == 1, F.lit(1))).alias("gas_ticks")))


def paired_read_failure_rate(ticks: DataFrame) -> DataFrame:
    """Share of ticks per station and local day whose temperature-humidity pair failed."""
    t_null, h_null = F.col("temperature").isNull(), F.col("humidity").isNull()
    out = (ticks.groupBy("station_id", local_day().alias("day"))
           .agg(F.count(F.lit(1)).alias("ticks"),
                F.count(F.when(t_null | h_null, F.lit(1))).alias("failed"),
                F.count(F.when(t_null != h_null, F.lit(1))).alias("half_failed")))
    return out.withColumn("failure_rate", F.col("failed") / F.col("ticks"))


def clock_skew_by_station(readings: DataFrame) -> DataFrame:
    """Per message key, arrival minus payload time in seconds (readings must carry msg_key)."""
    r = readings.filter(F.col("event_ts").isNotNull()).withColumn(
        "_d", seconds_between("arrival_ts", "event_ts"))
    return r.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("_d").alias("min_delay_s"), F.max("_d").alias("max_delay_s"),
        F.avg("_d").alias("avg_delay_s"), F.count(F.when(F.col("_d") < 0, F.lit(1))).alias("ahead"),
        F.count(F.when(F.col("_d") > 3600, F.lit(1))).alias("over_hour"))


def hour_of_day_profile(ticks: DataFrame) -> DataFrame:
    """Mean and sample std of each station's readings per topic and local hour of day."""
    fan = tick_fanout(ticks)
    return (fan.groupBy("station_id", "topic", F.hour(device_local("ts")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("reading").alias("avg_reading"),
                 F.stddev_samp("reading").alias("stddev_reading")))


def late_arrival_report(readings: DataFrame) -> DataFrame:
    """Per topic and arrival date: messages archived in a later hour or shift than taken."""
    r = readings.filter(F.col("event_ts").isNotNull())
    a, e = F.col("arrival_ts"), F.col("event_ts")
    a_day, e_day = F.to_date(a), F.to_date(e)
    later_shift = (a_day > e_day) | ((a_day == e_day) & (shift_rank(F.hour(a)) > shift_rank(F.hour(e))))
    delay_floor = F.floor(exact_seconds_between(a, e)).cast("long")
    return (r.groupBy("topic", a_day.alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(trunc_hour(a) > trunc_hour(e), F.lit(1))).alias("later_hour"),
                 F.count(F.when(later_shift, F.lit(1))).alias("later_shift"),
                 F.count(F.when(a < e, F.lit(1))).alias("early"),
                 F.max(delay_floor).alias("max_delay_s")))


def station_uptime_daily(ticks: DataFrame) -> DataFrame:
    """Per station and local day: distinct active hours and seconds.

    Seconds are deduplicated first (a grouped, partially aggregated step); the
    second step sees at most 86,400 rows per station-day.
    """
    local = device_local("ts")
    secs = ticks.select("station_id", trunc_second(local).alias("_s")).distinct()
    out = secs.groupBy("station_id", F.to_date("_s").alias("day")).agg(
        F.size(F.collect_set(F.hour("_s"))).alias("active_hours"),
        F.count(F.lit(1)).alias("active_seconds"))
    return out.withColumn("uptime", F.col("active_hours") / F.lit(24.0))


def topic_location_rollup(readings: DataFrame) -> DataFrame:
    """Counts and means by topic and normalised location, with topic subtotals and a grand total."""
    r = readings.filter(F.col("reading").isNotNull()).withColumn("place", F.lower(F.trim("location")))
    out = r.rollup("topic", "place").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n"), F.avg("reading").alias("avg_reading"))
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return out.select("topic", "place", level.alias("level"), "n", "avg_reading")


def top_noisy_sensors(readings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sound sensors with the highest maximum level per event day."""
    r = _complete(readings.filter(F.col("topic") == "sound"), "event_ts", "sensor_id", "reading")
    per = r.groupBy(F.to_date("event_ts").alias("day"), normalized_sensor().alias("sensor")).agg(
        F.max("reading").alias("max_level"))
    w = Window.partitionBy("day").orderBy(F.col("max_level").desc(), F.col("sensor").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("day", "rank", "sensor", "max_level"))


def key_skew_report(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` message keys carrying most records, with their share of all records."""
    counts = messages.groupBy("msg_key").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("msg_key").asc_nulls_first()).limit(k)
    total = messages.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.col("records").desc(), F.col("msg_key").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "msg_key", "records",
                      (F.col("records") / total).alias("share"))


def approx_distinct_sensors_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct sensors per topic and arrival day."""
    r = readings.filter(F.col("sensor_id").isNotNull())
    return r.groupBy("topic", F.to_date("arrival_ts").alias("day")).agg(
        F.approx_count_distinct(normalized_sensor(), rsd).alias("sensors"))


def approx_sound_percentiles_hourly(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of sound level per event hour (exact count)."""
    r = _complete(readings.filter(F.col("topic") == "sound"), "event_ts", "reading")
    q = F.percentile_approx("reading", [0.5, 0.95], accuracy)
    return (r.groupBy(_hour("event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hour", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def stratified_message_sample(messages: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of distinct messages, with at least one from every topic.

    The decision is a seeded hash of message_id, so it does not depend on
    partitioning or order, copies of a message agree, and sampling happens
    before the dedup shuffle, which then moves only the sample.  A topic whose
    messages all miss the sample gives the one that came nearest.  These, one
    number for each topic, are broadcast: messages are never gathered by topic.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("message_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    nearest = messages.groupBy(F.col("topic").alias("_topic")).agg(F.min(u).alias("_least"))
    picked = messages.join(F.broadcast(nearest), F.col("topic").eqNullSafe(F.col("_topic"))).filter((u < fraction) | (u == F.col("_least")))
    return picked.dropDuplicates(["message_id"]).select("message_id", "topic", "msg_key", "payload", "arrival_ts")


def temp_humidity_correlation(ticks: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and humidity per station over deduplicated valid ticks."""
    t = ticks_dedup(ticks).filter(pair_valid())
    x, y = F.col("temperature"), F.col("humidity")
    # covariance over the product of standard deviations; null for n < 2 or a constant series
    corr = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return t.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), corr.alias("corr"))


def retired_station_traffic(messages: DataFrame, stations: DataFrame) -> DataFrame:
    """Messages that stations sent after their retirement, per station."""
    retired = (stations.filter(F.col("retired_at").isNotNull())
               .select("station_id", "station_code", "retired_at"))
    late = (messages.join(retired, messages["msg_key"] == retired["station_code"])
            .filter(F.col("arrival_ts") > F.col("retired_at"))
            .dropDuplicates(["message_id"]))
    return late.groupBy("station_id", "retired_at").agg(
        F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_after"),
        F.max("arrival_ts").alias("last_after"))


def silent_devices(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Devices in service with no reading naming them (ids compared trimmed and lower-cased)."""
    heard = readings.filter(F.col("sensor_id").isNotNull()).select(normalized_sensor().alias("_id")).distinct()
    active = devices.filter(F.col("removed_at").isNull()).withColumn("_id", normalized_sensor())
    return active.join(heard, "_id", "left_anti").select("sensor_id", "station_id", "topic")


def unknown_sensor_messages(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Readings whose sensor id names no registered device."""
    known = devices.select(normalized_sensor().alias("_id")).distinct()
    r = readings.filter(F.col("sensor_id").isNotNull()).withColumn("_id", normalized_sensor())
    return r.join(known, "_id", "left_anti").select("message_id", "topic", "sensor_id")


def message_device_join(readings: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with their registered device's station and location and that station's site and zone."""
    dev = devices.groupBy(normalized_sensor().alias("_id")).agg(
        F.max_by(F.struct("station_id", F.col("location").alias("registered_location")), "sensor_id").alias("d"))
    dev = dev.select("_id", "d.station_id", "d.registered_location")
    st = stations.select("station_id", "site_name", "tz_name")
    enriched = dev.join(st, "station_id", "left")
    r = readings.withColumn("_id", normalized_sensor())
    out = r.join(enriched, "_id", "left")
    return out.select("message_id", "topic", "sensor_id", "reading", "station_id", "site_name", "tz_name",
                      "registered_location")


MEASUREMENT_COLUMNS = {
    "temperature": "temperature_celsius", "humidity": "humidity_percent", "pressure": "gas_status",
    "light": "light_intensity", "sound": "sound_level",
}


def messages_to_wide_ticks(readings: DataFrame) -> DataFrame:
    """One wide row per (msg_key, event second) from long readings (readings carry msg_key)."""
    r = readings.filter(F.col("msg_key").isNotNull() & F.col("event_ts").isNotNull())
    aggs = [F.max_by(F.when(F.col("topic") == t, F.col("reading")),
                     F.when(F.col("topic") == t, F.col("message_id"))).alias(c)
            for t, c in MEASUREMENT_COLUMNS.items()]
    return r.groupBy("msg_key", "event_ts").agg(*aggs, F.size(F.collect_set("topic")).alias("topics"))


def offset_gap_report(messages: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Missing offsets between consecutive delivered offsets of each topic partition."""
    offs = messages.select("topic", "kafka_partition", "kafka_offset").distinct()
    offs = offs.withColumn("_b", F.floor(F.col("kafka_offset") / bucket_size))
    prev = with_previous(offs, ["topic", "kafka_partition"], "_b", ["kafka_offset"], ["kafka_offset"])
    gaps = prev.filter(F.col("prev").isNotNull() & (F.col("kafka_offset") > F.col("prev.kafka_offset") + 1))
    return gaps.select("topic", "kafka_partition", (F.col("prev.kafka_offset") + 1).alias("gap_start"),
                       (F.col("kafka_offset") - 1).alias("gap_end"),
                       (F.col("kafka_offset") - F.col("prev.kafka_offset") - 1).alias("missing"))


#: A log's lines are compared in parts of so many.
LINES_PER_PART = 100_000


def audit_duplicate_lines(audit_lines: DataFrame, window_s: float = 900.0) -> DataFrame:
    """Lines repeating an earlier line of the same log (same topic and payload) within ``window_s``.

    Mostly the nearest earlier copy of a line is the previous line with the same topic and
    payload; the search for it runs per (log, topic, payload) in parts of LINES_PER_PART lines.  Where that one is too old or, as times may run backwards in a log, stamped
    later, the lines of the same stretches of time are looked through.
    """
    p = audit_line_parse(audit_lines).filter(
        F.col("topic").isNotNull() & F.col("value").isNotNull() & F.col("arrival_ts").isNotNull())
    keys = ["log_file", "topic", "value"]
    parted = p.withColumn("_part", F.floor(F.col("line_no") / LINES_PER_PART))
    prev = with_previous(parted, keys, "_part", ["line_no"], ["line_no", "arrival_ts"])
    prev = prev.filter(F.col("prev").isNotNull())

    def in_time(earlier: str) -> Column:
        return seconds_between(F.col("arrival_ts"), F.col(earlier)).between(0, window_s)

    near = prev.filter(in_time("prev.arrival_ts")).select("log_file", "line_no", F.col("prev.line_no").alias("first_line_no"), "topic")
    stretch = F.floor(seconds_between(F.col("arrival_ts"), F.lit("2000-01-01").cast("timestamp_ntz")) / window_s)
    others = p.select(*keys, stretch.alias("stretch"), F.col("line_no").alias("first_line_no"), F.col("arrival_ts").alias("first_ts"))
    open_lines = prev.filter(~in_time("prev.arrival_ts")).select(
        *keys, "line_no", "arrival_ts", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    found = open_lines.join(others, [*keys, "stretch"]).filter((F.col("first_line_no") < F.col("line_no")) & in_time("first_ts"))
    far = found.groupBy("log_file", "line_no", "topic").agg(F.max("first_line_no").alias("first_line_no"))
    return near.unionByName(far)


def audit_archive_reconciliation(audit_lines: DataFrame, archive_lines: DataFrame,
                                 topics: tuple[str, ...] = AUDIT_TOPICS) -> DataFrame:
    """Per topic and hour, records in the audit logs versus the archive (full outer)."""
    audit = (audit_line_parse(audit_lines)
             .filter(F.col("topic").isin(*topics) & F.col("arrival_ts").isNotNull())
             .groupBy("topic", _hour("arrival_ts").alias("hour")).agg(F.count(F.lit(1)).alias("audit_lines")))
    arch = with_path_partition(damage_tolerant_scan(archive_lines)).filter(F.col("topic").isin(*topics))
    d = F.col("dt")
    arch_hour = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.col("hr"), F.lit(0), F.lit(0))
    arch = arch.groupBy("topic", arch_hour.alias("hour")).agg(F.count(F.lit(1)).alias("archive_lines"))
    out = audit.join(arch, ["topic", "hour"], "full_outer")
    a, b = F.coalesce("audit_lines", F.lit(0)), F.coalesce("archive_lines", F.lit(0))
    return out.select("topic", "hour", a.alias("audit_lines"), b.alias("archive_lines"), (a - b).alias("difference"))


def archive_partition_inventory(archive_lines: DataFrame) -> DataFrame:
    """Files, hidden files, lines, blank lines and invalid-UTF-8 lines per archive hour folder."""
    text = F.col("raw").cast("string")
    per_file = (with_path_partition(archive_lines).filter(F.col("topic").isNotNull() & F.col("dt").isNotNull())
                .groupBy("topic", "dt", "hr", "file_path")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count(F.when(is_blank(text), F.lit(1))).alias("blank_lines"),
                     F.count(F.when(~F.is_valid_utf8(text), F.lit(1))).alias("bad_utf8_lines")))
    return per_file.groupBy("topic", "dt", "hr").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(is_hidden(F.col("file_path")), F.lit(1))).alias("hidden_files"),
        F.sum("lines").alias("lines"), F.sum("blank_lines").alias("blank_lines"),
        F.sum("bad_utf8_lines").alias("bad_utf8_lines"))


def firmware_fault_rates(messages: DataFrame, devices: DataFrame, stations: DataFrame) -> DataFrame:
    """Per topic and firmware release, the share of messages that cannot become readings.

    A message's sender is the device in service at its arrival, at the station that the
    message key names.  A release is the firmware up to its first point; devices without a
    known firmware form a group of their own.  Payloads are judged before copies are
    dropped, so they are not shuffled.
    """
    sent = messages.filter(F.col("topic").isin(*READING_TOPICS) & F.col("msg_key").isNotNull())
    sent = sent.select("message_id", "topic", "msg_key", "arrival_ts", parse_any("payload").alias("_v"))
    faulty = quarantine_reason(F.col("topic"), F.col("_v")).isNotNull()
    judged = dedup_messages(sent.select("message_id", "topic", F.col("msg_key").alias("station_id"), "arrival_ts",
                                        faulty.alias("faulty")))
    # messages name stations by code, so the devices' stations are named by code here too
    codes = stations.select("station_id", "station_code").distinct()
    coded = devices.join(codes, "station_id").withColumn("station_id", F.col("station_code"))
    senders = attach_devices(judged, coded, F.col("arrival_ts"), ("sensor_id", "firmware"))
    release = F.substring_index("firmware", ".", 1)
    counts = senders.filter(F.col("sensor_id").isNotNull()).groupBy("topic", release.alias("firmware_release")).agg(
        F.count("*").alias("messages"), F.count_if("faulty").alias("faulty"))
    return counts.withColumn("fault_rate", F.col("faulty") / F.col("messages"))
