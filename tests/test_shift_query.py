"""The shift query: argument checks, folder pruning, damaged lines, file archives."""

import datetime as dt
import os

import pytest

from sensorlake.plans import shift_query as sq
from sensorlake.sources.tables import SCHEMAS


def archive(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["archive_lines"])


LINE = b'{"timestamp": "2025-03-15T19:00:01Z", "sensor_id": "tmp-1", "location": "x", "temperature_celsius": 20.5}'


@pytest.mark.parametrize("args", [(None, "2025-03-15", "noche"), ("temperature", "2025-03-15", "evening"),
                                  ("barometer", "2025-03-15", "noche"), ("temperature", "../x", "noche"),
                                  ("temperature", "2025-02-30", "noche")])
def test_bad_arguments_raise(args):
    with pytest.raises(ValueError):
        sq.validate(*args)


def test_aliases():
    assert sq.validate("gas", "2025-03-15", "mañana") == ("pressure", dt.date(2025, 3, 15), range(0, 12))


def test_rows_and_damage(spark):
    rows = [
        ("sensordata/temperature/2025-03-15--19/temp-a-0-0.txt", 1, bytearray(LINE)),
        ("sensordata/temperature/2025-03-15--19/temp-a-0-0.txt", 2, bytearray(LINE)),  # duplicates kept
        ("sensordata/temperature/2025-03-15--20/temp-a-0-0.txt", 1, bytearray(b"  \r")),  # blank: no row
        ("sensordata/temperature/2025-03-15--20/temp-a-0-0.txt", 2, bytearray(b"{}")),  # all-null row
        ("sensordata/temperature/2025-03-15--21/temp-a-0-0.txt", 1, bytearray(LINE.replace(b"x", b"\xffx"))),
        ("sensordata/temperature/2025-03-15--21/.temp-a-0-1.txt.inprogress.ab", 1, bytearray(LINE)),  # hidden
        ("sensordata/temperature/2025-03-15--17/temp-a-0-0.txt", 1, bytearray(LINE)),  # other shift
        ("sensordata/humidity/2025-03-15--19/humid-a-0-0.txt", 1, bytearray(LINE)),  # other topic
        ("sensordata/temperature/2025-03-15--22/temp-a-0-0.txt", 1,
         bytearray(b'{"timestamp": "2025-03-15T22:00:00Z", "temperature_celsius": "18"}')),  # quoted number
    ]
    got = sq.shift_query_lines(archive(spark, rows), "temperature", "2025-03-15", "noche").collect()
    assert len(got) == 5
    assert sum(1 for r in got if r.sensor_id == "tmp-1" and r.temperature_celsius == 20.5) == 3
    assert sum(1 for r in got if all(v is None for v in r)) == 1
    quoted = [r for r in got if r.timestamp == dt.datetime(2025, 3, 15, 22)]
    assert quoted[0].temperature_celsius is None


def test_no_match_gives_typed_empty_result(spark):
    df = sq.shift_query_lines(archive(spark, []), "temperature", "2025-03-15", "noche")
    assert df.count() == 0
    assert df.columns == ["timestamp", "sensor_id", "location", "device_type", "temperature_celsius"]


def test_plan_prunes_and_stays_in_the_jvm(spark, data_root):
    df = sq.shift_query(spark, os.path.join(data_root, "sf0.001"))
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "StringStartsWith(file_path,sensordata/temperature/2025-03-15--18/)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_file_archive_with_missing_hours(spark, tmp_path):
    root = tmp_path / "sensordata"
    for hour, body in [(18, LINE + b"\n\n"), (23, LINE + b"\n" + LINE + b"\n")]:
        d = root / "temperature" / f"2025-03-15--{hour}"
        d.mkdir(parents=True)
        (d / "temp-a-0-0.txt").write_bytes(body)
        (d / ".temp-a-0-1.txt.inprogress.1").write_bytes(LINE + b"\n")
    got = sq.shift_query_files(spark, str(root), "temperature", "2025-03-15", "noche")
    assert got.count() == 3
    none = sq.shift_query_files(spark, str(root), "temperature", "2025-03-15", "tarde")
    assert none.count() == 0 and none.columns == got.columns


def test_export_omits_nulls(spark):
    import json
    rows = [("sensordata/temperature/2025-03-15--19/t.txt", 1, bytearray(LINE)),
            ("sensordata/temperature/2025-03-15--19/t.txt", 2, bytearray(b"not json"))]
    out = sq.export_json(sq.shift_query_lines(archive(spark, rows), "temperature", "2025-03-15", "noche"))
    objs = sorted((json.loads(r.json) for r in out.collect()), key=len)
    assert objs[0] == {}
    assert objs[1] == {"timestamp": "2025-03-15T19:00:01", "sensor_id": "tmp-1", "location": "x",
                       "temperature_celsius": 20.5}
