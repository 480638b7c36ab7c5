"""Repair of quoted numbers, the sensor index and documents from the archive, on made-up lines."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.operators.archive import with_repaired_line
from sensorlake.plans.archive_jobs import ArchiveTable, write_archive
from sensorlake.plans.index_rebuild import rebuild_index
from sensorlake.plans.sensor_index import SensorIndex

DAY = dt.date(2025, 3, 3)
LINES = "topic string, dt date, hr int, line string"


def _archive(spark, path, name, rows):
    write_archive(spark.createDataFrame([(topic, DAY, hr, line) for topic, hr, line in rows], LINES), f"{path}/archive")
    table = ArchiveTable(spark, name)
    table.register(f"{path}/archive")
    return table


def test_only_whole_numbers_under_the_topics_key_lose_their_quotes(spark):
    cases = {
        '{"sound_level" : "1.50", "other": "2"}': '{"sound_level" : 1.50, "other": "2"}',
        '{"sound_level":"-3e2","n":1.0}': '{"sound_level":-3e2,"n":1.0}',
        '{"sound_\\u006cevel":"7","a":[1]}': '{"a":[1],"sound_level":7}',
        '{"a":{"sound_level":"1"},"sound_level":"2"}': '{"a":{"sound_level":"1"},"sound_level":2}',
    }
    unchanged = ['{"sound_level":"1 "}', '{"sound_level":"01"}', '{"sound_level":"NaN"}', '{"sound_level":2}', '{"sound_level":""}',
                 '{"light_intensity":"2"}', '{"a":{"sound_level":"1"}}', '{"sound_level":"1","sound_level":"1"}', '["1"]', "x", None]
    rows = [("sound", line) for line in [*cases, *unchanged]] + [("audit", '{"sound_level":"1"}'), (None, '{"sound_level":"1"}')]
    got = with_repaired_line(spark.createDataFrame(rows, "topic string, line string")).collect()
    assert {r.line: r.repaired for r in got if r.repaired is not None} == cases


def test_repair_rewrites_only_hours_with_quoted_numbers(spark, tmp_path):
    quoted, plain = '{"light_intensity":"5"}', '{"light_intensity":6}'
    table = _archive(spark, tmp_path, "archive_quoted", [("light", 1, quoted), ("light", 1, quoted), ("light", 1, "x"), ("light", 2, plain)])
    assert [tuple(r) for r in table.repair_numbers(str(tmp_path / "first")).collect()] == [("light", DAY, 1, 2)]
    for _ in range(2):
        got = table.lines().select("hr", "line", F.col("_metadata.file_path").contains("/first/").alias("new")).collect()
        fixed = '{"light_intensity":5}'
        assert sorted(map(tuple, got)) == [(1, "x", True), (1, fixed, True), (1, fixed, True), (2, plain, False)]
        assert table.repair_numbers(str(tmp_path / f"again{_}")).count() == 0


def test_an_updated_index_equals_a_new_one(spark, tmp_path):
    def line(sensor):
        return json.dumps({"sensor_id": sensor})

    table = _archive(spark, tmp_path, "archive_indexed", [
        ("light", 1, line("A")), ("light", 1, line(" a\t")), ("light", 2, line("b")), ("light", 2, line(7)), ("light", 2, "x"),
        ("sound", 2, line("b")), ("sound", 3, line("a"))])
    index = SensorIndex(table)
    index.build(str(tmp_path / "index"))
    assert sorted((r.sensor, r.topic, r.hr, r.lines) for r in index.rows().collect()) == [
        ("a", "light", 1, 2), ("a", "sound", 3, 1), ("b", "light", 2, 1), ("b", "sound", 2, 1)]
    hours = table.withdraw(spark.createDataFrame([("b",)], "sensor string"), str(tmp_path / "withdrawn"))
    index.update(hours, str(tmp_path / "second"))
    added = spark.createDataFrame([("pressure", DAY, 5, line("c")), ("light", DAY, 9, line("A"))], LINES)
    write_archive(added, str(tmp_path / "archive"), mode="append")
    spark.sql("MSCK REPAIR TABLE archive_indexed")
    index.update(added, str(tmp_path / "third"))
    want = [("a", "light", 1, 2), ("a", "light", 9, 1), ("a", "sound", 3, 1), ("c", "pressure", 5, 1)]
    assert sorted((r.sensor, r.topic, r.hr, r.lines) for r in index.rows().collect()) == want
    found = index.lines("A ")
    assert sorted((r.topic, r.hr, r.line) for r in found.collect()) == [
        ("light", 1, line(" a\t")), ("light", 1, line("A")), ("light", 9, line("A")), ("sound", 3, line("a"))]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString().lower()


def test_documents_keep_all_keys_and_their_ids(spark, tmp_path):
    path = "sensordata/sound/2025-03-03--04/a.txt"
    texts = ['{"sound_level":"4.5","extra":{"k":[1,null]},"source_topic":"x"}', "{}", "[1]", '{"timestamp":"t","sound_level":"loud"}', " ", "\xff{"]
    rows = [(path, i, text.encode("latin-1")) for i, text in enumerate(texts, 1)]
    rows += [rows[0], (path.replace("sound/", "audit/"), 1, b'{"a":1}'), (path.replace("a.txt", ".a.txt"), 1, b'{"a":1}')]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, raw binary")
    want = {f"{path}:1": {"sound_level": 4.5, "extra": {"k": [1, None]}, "source_topic": "sound"},
            f"{path}:4": {"timestamp": "t", "sound_level": "loud", "source_topic": "sound"}}
    for run in ("first", "second"):
        got = rebuild_index(lines, str(tmp_path / run)).collect()
        assert len(got) == 2 and {r.doc_id: json.loads(r.document) for r in got} == want
    bulk = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "first" / "bulk")).collect()]
    assert {b["index"]["_id"] for b in bulk if "index" in b} == want.keys()
