"""Consumer groups, index delivery and file recovery on small made-up rows."""

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from sensorlake.sources.archive import recover_archive
from sensorlake.sources.message_log import append_segment
from sensorlake.streaming import groups

SCHEMA = ("message_id long, topic string, kafka_partition int, kafka_offset long, msg_key string, payload string, "
          "arrival_ts timestamp_ntz")


def _segment(spark, root, number, offsets, topic="light"):
    rows = [(i, topic, i % 2, i // 2, None, "{}", dt.datetime(2025, 3, 3)) for i in offsets]
    append_segment(spark.createDataFrame(rows, SCHEMA), f"{root}/log", number)


def _follow(spark, root, name, start):
    groups.run_group(groups.read_topics(spark, f"{root}/log", ("light",), start), root, name)
    return sorted(r.message_id for r in groups.received(spark, root, name).collect())


def test_groups_go_on_where_they_stopped(spark, tmp_path):
    root = str(tmp_path)
    _segment(spark, root, 0, range(5))
    assert _follow(spark, root, "all", "earliest") == [0, 1, 2, 3, 4]
    assert _follow(spark, root, "new", "latest") == []
    _segment(spark, root, 1, range(5, 9))
    _segment(spark, root, 2, range(100, 103), topic="sound")
    _segment(spark, root, 3, range(9, 11))
    (tmp_path / "log" / "segment=3" / "_SUCCESS").unlink()  # still being written
    for _ in range(2):
        assert _follow(spark, root, "all", "earliest") == list(range(9))
        assert _follow(spark, root, "new", "latest") == [5, 6, 7, 8]
    (tmp_path / "log" / "segment=3" / "_SUCCESS").touch()
    assert _follow(spark, root, "new", "latest") == [5, 6, 7, 8, 9, 10]


def test_a_segment_keeps_redelivered_records_once(spark, tmp_path):
    root = str(tmp_path)
    _segment(spark, root, 0, [3, 0, 1, 3, 2, 3, 0])
    assert _follow(spark, root, "all", "earliest") == [0, 1, 2, 3]


def test_only_known_starting_offsets_are_taken(spark, tmp_path):
    with pytest.raises(ValueError):
        groups.read_topics(spark, str(tmp_path), ("light",), "middle")


def _client(folder):
    """Made up for the test: refuses id 1, is busy once for id 2, and stores the rest in files."""

    class Client:
        busy = True

        def store(self, index, documents):
            failed = {1: (False, "no date")} if 1 in documents else {}
            if 2 in documents and self.busy:
                failed[2], self.busy = (True, "busy"), False
            for i in documents.keys() - failed.keys():
                with open(f"{folder}/{index}-{i}", "w") as out:
                    out.write(documents[i])
            return failed

    return Client()


def test_files_cut_short_give_no_line_and_are_reported(spark, tmp_path):
    folder = tmp_path / "files" / "light" / "2025-03-03--12"
    folder.mkdir(parents=True)
    # deliberately corrupted text, made up for the test
    whole = gzip.compress("one\r\n\ntw�o\nthree".encode() + b"\xff\n")
    (folder / "a.txt.gz").write_bytes(whole)
    (folder / ".b.txt.gz").write_bytes(whole)
    (folder / "c.txt.gz").write_bytes(gzip.compress(b"x" + bytes(range(256)) * 99)[:-12])
    (folder / "d.txt.gz").write_bytes(b"no gzip data")
    got = recover_archive(spark, str(tmp_path / "files"), str(tmp_path / "skipped")).collect()
    assert sorted((r.file_path, r.line) for r in got) == [("light/2025-03-03--12/a.txt", t) for t in ("one\r", "three", "two")]
    skipped = spark.read.parquet(str(tmp_path / "skipped")).select(F.substring("file_path", -5, 5).alias("f"), "error").collect()
    assert {r.f for r in skipped} == {"c.txt", "d.txt"} and all(r.error for r in skipped)
