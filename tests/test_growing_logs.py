"""Logs that grow between runs, cut anywhere, against the lines of the whole files."""

import random

import pytest

from sensorlake.sources import growing_logs
from sensorlake.sources.growing_logs import Block, GrowingLogsReader
from sensorlake.streaming.log_follow import follow_logs, followed_lines


def test_blocks_of_any_size_give_each_line_once(tmp_path, monkeypatch):
    rng = random.Random(5)
    for _ in range(200):
        monkeypatch.setattr(growing_logs, "CHUNK_BYTES", rng.randint(1, 9))
        data = bytes(rng.choice(b"\nab\r") for _ in range(rng.randint(0, 60)))
        (tmp_path / "log").write_bytes(data)
        reader = GrowingLogsReader(str(tmp_path), rng.randint(1, 20))
        cut = rng.randint(0, len(data))
        blocks = reader.partitions({}, {"log": cut}) + reader.partitions({"log": cut}, reader.latestOffset())
        got = [line for block in blocks for rows in reader.read(block) for line in rows["line"].to_pylist()]
        assert got == data.decode().split("\n")[:-1]


def test_a_shorter_log_is_an_error():
    assert GrowingLogsReader("/logs", 4).partitions({"a": 3}, {"a": 8}) == [Block("a", 3, 7), Block("a", 7, 8)]
    with pytest.raises(ValueError, match="shorter"):
        GrowingLogsReader("/logs", 4).partitions({"a": 3}, {"a": 2})


def test_lines_are_taken_when_complete(spark, tmp_path):
    texts = {"a.txt": "one\n\ntwo ä\r\nthree\nfour\nfive\n", "old/b.txt": "x\nx\n" * 9, "c.txt": "unfinished"}
    (tmp_path / "logs" / "old").mkdir(parents=True)
    ends, want = {name: 0 for name in texts}, {}
    for run, share in enumerate((0.36, 0.36, 0.7, 1), 1):
        for name, text in texts.items():
            data = text.encode()
            with open(tmp_path / "logs" / name, "ab") as log:
                log.write(data[ends[name]:int(len(data) * share)])
            ends[name] = int(len(data) * share)
            for number, line in enumerate(data[:ends[name]].split(b"\n")[:-1], 1):
                want.setdefault((name, number), (run, line.decode()))
        follow_logs(spark, str(tmp_path / "logs"), str(tmp_path / "table"), str(tmp_path / "ck"), run, block_bytes=7)
        got = followed_lines(spark, str(tmp_path / "table")).collect()
        assert len(got) == len(want) and {(r.log_file, r.line_no): (r.run_no, r.line) for r in got} == want
