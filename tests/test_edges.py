"""Edge cases on small made-up rows: odd payloads, redelivery, late data and small batches."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from sensorlake.functions.json import parse_object
from sensorlake.operators import readings as rd
from sensorlake.operators import reports
from sensorlake.plans import archive_jobs as aj
from sensorlake.sources.archive import read_archive_files
from sensorlake.sources.kafka import kafka_options

NOON = dt.datetime(2025, 3, 3, 12)


def _payload(hour, value, key="temperature_celsius"):
    return f'{{"timestamp": "2025-03-03T{hour:02d}:10:00Z", "sensor_id": "t-1", "{key}": {value}}}'


def _messages(spark, rows):
    """rows: (message_id, topic, payload)"""
    full = [(i, t, 0, i, "st-1", p, NOON) for i, t, p in rows]
    return spark.createDataFrame(full, "message_id long, topic string, kafka_partition int, kafka_offset long, "
                                       "msg_key string, payload string, arrival_ts timestamp_ntz")


def test_text_after_a_json_value_is_no_json(spark):
    texts = ['{"a":1}', ' {"a":1} \n', '{"a":1}{"b":2}', '{"a":1} x', '{"a":1},{"b":2}', '[1]', '', None, '{"a":']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in rows.filter(parse_object("t").isNotNull()).collect()}
    assert got == {0, 1}


def test_quarantine_reasons(spark):
    texts = [("temperature", "12 volts", "not_json"), ("temperature", '"x" y', "not_json"), ("temperature", "12", "not_object"),
             ("other", "{}", "unknown_topic"), ("temperature", '{"timestamp": 1, "value": 2}', "generic_form"),
             ("temperature", '{"sensor_id": "a"}', "bad_timestamp")]
    got = rd.message_quarantine(_messages(spark, [(i, t, p) for i, (t, p, _) in enumerate(texts)])).collect()
    assert {r.message_id: r.reason for r in got} == {i: why for i, (_, _, why) in enumerate(texts)}


def test_times_out_of_range_give_no_row(spark):
    rows = [(1, "light", '{"timestamp": 1740000000.5, "value": 3}'), (2, "light", '{"timestamp": 1740000000000000000, "value": 3}'),
            (3, "light", '{"timestamp": 1e30, "value": 3}')]
    got = rd.generic_payload_decode(_messages(spark, rows)).collect()
    assert [(r.message_id, r.event_utc.year) for r in got] == [(1, 2025)]


def test_compaction_merges_split_hours_only(spark, tmp_path):
    day = dt.date(2025, 3, 3)
    for part in (1, 2, 3):
        hours = (1, 2) if part == 1 else (1,)
        rows = spark.createDataFrame([("light", day, h, f"{part}-{h}") for h in hours], "topic string, dt date, hr int, line string")
        aj.write_archive(rows, str(tmp_path / "archive"), mode="append")
    table = aj.ArchiveTable(spark, f"archive_{uuid.uuid4().hex[:8]}")
    table.register(str(tmp_path / "archive"))
    before = sorted(r.line for r in table.lines().collect())
    assert table.compact(str(tmp_path / "new")) == 1
    after = table.lines().select("hr", "line", F.col("_metadata.file_path").alias("f")).collect()
    assert sorted(r.line for r in after) == before
    assert len({r.f for r in after if r.hr == 1}) == 1
    assert table.compact(str(tmp_path / "newer")) == 0


def test_kafka_options_name_topics_and_offsets():
    got = kafka_options("broker:9092", ("light", "sound"), '{"light":{"0":5}}')
    assert got["subscribe"] == "light,sound" and got["startingOffsets"] == '{"light":{"0":5}}'


def test_every_topic_is_in_the_sample(spark):
    rows = [(i, f"topic-{i % 20}", "{}") for i in range(2000)] * 2
    got = reports.stratified_message_sample(_messages(spark, rows)).collect()
    assert {r.topic for r in got} == {f"topic-{i}" for i in range(20)}
    assert len({r.message_id for r in got}) == len(got) < 60


def test_unreadable_archive_files_are_passed_over(spark, tmp_path):
    folder = tmp_path / "light" / "2025-03-03--12"
    folder.mkdir(parents=True)
    (folder / "a.txt").write_text("one\ntwo\n")
    (folder / "b.txt.gz").write_bytes(b"made up for the test: no gzip data")
    got = read_archive_files(spark, str(tmp_path), "light", dt.date(2025, 3, 3), range(12, 14))
    assert sorted(r.line for r in got.collect()) == ["one", "two"]
