"""Repeated audit lines against a search through all earlier ones."""

import datetime as dt
import random

from sensorlake.operators.reports import audit_duplicate_lines


def test_a_line_out_of_order_hides_no_earlier_copy(spark):
    """Made-up logs around midnight in which times jump back and forth."""
    rng, start = random.Random(3), dt.datetime(2025, 3, 9, 23, 30)
    rows = []
    for number in range(1, 400):
        at = start + dt.timedelta(seconds=number * 10 + rng.choice([0, 0, 0, -1800, 900, -900]))
        rows.append((f"log{number % 2}", number, at, rng.choice("abcdefgh")))
    lines = [(log, number, f"{at.isoformat()} | light | {text}") for log, number, at, text in rows]
    want = set()
    for log, number, at, text in rows:
        earlier = [n for other, n, then, same in rows if other == log and same == text and n < number
                   and dt.timedelta(0) <= at - then <= dt.timedelta(seconds=900)]
        if earlier:
            want.add((log, number, max(earlier), "light"))
    got = audit_duplicate_lines(spark.createDataFrame(lines, "log_file string, line_no long, value string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
