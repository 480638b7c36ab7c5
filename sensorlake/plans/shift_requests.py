"""Many shift queries in one run: a table of requests joined to the hourly archive.

The archive's folders name topic, date and hour, so the join prunes it while the query
runs: only the hours that some request asks for are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.catalog import READING_TOPICS, SHIFT_ALIASES, SHIFT_HOURS, TOPIC_ALIASES
from sensorlake.functions.time import shift_of_hour
from sensorlake.operators.archive import typed_lines


def _spelled(name: str, aliases: dict[str, str]) -> Column:
    """``name`` as the catalogue spells it, as for a single shift query."""
    plain = F.lower(F.trim(name))
    for alias, of in aliases.items():
        plain = F.when(plain == alias, of).otherwise(plain)
    return plain


def judged_requests(requests: DataFrame) -> DataFrame:
    """Each different request (topic, dt, shift) once, with the reason why it is rejected, or null."""
    named = requests.select(_spelled("topic", TOPIC_ALIASES).alias("topic"), "dt", _spelled("shift", SHIFT_ALIASES).alias("shift"))
    missing = F.col("topic").isNull() | F.col("dt").isNull() | F.col("shift").isNull()
    reason = (F.when(missing, "sensor, date and shift are all required")
              .when(~F.col("shift").isin(*SHIFT_HOURS), F.concat(F.lit("unknown shift "), "shift"))
              .when(~F.col("topic").isin(*READING_TOPICS), F.concat(F.lit("unknown sensor "), "topic")))
    return named.distinct().withColumn("reason", reason)


def answer_requests(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """The typed readings that each good request asks for, with its topic, dt and shift.

    ``archive`` has lines (line, topic, dt, hr) partitioned by the last three.  Repeated lines
    and lines without readings are kept, as in a single shift query; a request without
    archived lines and a rejected one give no row.
    """
    good = judged_requests(requests).where(
        F.col("reason").isNull() & F.col("topic").isin(*READING_TOPICS) & F.col("shift").isin(*SHIFT_HOURS))
    hours = F.array(*[F.struct(F.lit(hour).alias("hr"), shift_of_hour(F.lit(hour)).alias("of")) for hour in range(24)])
    wanted = good.select("topic", "dt", "shift", F.explode(F.filter(hours, lambda h: h["of"] == F.col("shift"))).alias("hour"))
    wanted = wanted.select("topic", "dt", "shift", "hour.hr")
    return typed_lines(archive.join(wanted, ["topic", "dt", "hr"]), ("topic", "dt", "shift"))
