"""How archives are written and read as files, and what plans do with payloads."""

import datetime as dt

from sensorlake.operators.readings import message_quarantine
from sensorlake.plans.archive_jobs import ArchiveTable, write_archive
from sensorlake.sources.archive import read_archive_files, read_partitioned_archive
from sensorlake.sources.tables import SCHEMAS


def test_only_a_line_feed_ends_a_line(spark, tmp_path):
    day, text = dt.date(2025, 3, 3), 'one\rtwo'
    write_archive(spark.createDataFrame([("light", day, 4, text)], "topic string, dt date, hr int, line string"), str(tmp_path / "a"))
    assert [r.line for r in read_partitioned_archive(spark, str(tmp_path / "a")).collect()] == [text]
    table = ArchiveTable(spark, "archive_with_returns")
    table.register(str(tmp_path / "a"))
    assert [r.line for r in table.lines().collect()] == [text]
    folder = tmp_path / "files" / "light" / "2025-03-03--04"
    folder.mkdir(parents=True)
    (folder / "x.txt").write_bytes(b"one\rtwo\nthree\r\n")
    got = read_archive_files(spark, str(tmp_path / "files"), "light", day, range(3, 6)).collect()
    assert sorted(r.line for r in got) == [text, "three\r"]


def test_quarantine_parses_a_payload_a_few_times_at_most(spark):
    messages = spark.createDataFrame([(1, "light", 0, 1, None, "{}", dt.datetime(2025, 3, 3))], SCHEMAS["sensor_messages"])
    plan = message_quarantine(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json(") + plan.count("end of payload") <= 8
