"""Steps that must not gather or sort whole tables, as their plans show."""

import contextlib
import io

import pytest

from sensorlake.operators import reports
from sensorlake.operators.readings import dedup_messages
from sensorlake.sources.tables import SCHEMAS


def plan_of(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.fixture
def messages(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["sensor_messages"]).write.parquet(str(tmp_path / "messages"))
    return spark.read.schema(SCHEMAS["sensor_messages"]).parquet(str(tmp_path / "messages"))


def test_a_sample_gathers_no_messages_by_topic(spark, messages):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for tables whose size is not known to be small
    try:
        assert "SortMergeJoin" not in plan_of(reports.stratified_message_sample(messages))
    finally:
        spark.conf.set(limit, before)


def test_messages_are_not_sorted_before_the_shuffle(messages):
    assert "Aggregate" not in plan_of(dedup_messages(messages)).split("Exchange")[-1]
