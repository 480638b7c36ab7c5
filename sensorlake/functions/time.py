"""Clock handling: device wall clock, UTC instants, hours and shifts.

Timestamps stay TIMESTAMP_NTZ (wall-clock values with no zone), so no result
depends on the Spark session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.catalog import DEVICE_UTC_OFFSET_HOURS, SHIFT_HOURS

_PAYLOAD_TS_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\\z"
_ISO_LOCAL_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_ts(text: str | Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ssZ' as wall-clock time; anything else is null.

    The 'Z' is kept as the devices write it but not honoured: 19:05:03Z stays
    19:05:03, because the devices stamp local time.
    """
    t = _col(text)
    return F.when(t.rlike(_PAYLOAD_TS_RE), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def wall_clock(value: _dt.datetime) -> Column:
    """A Python wall-clock time as a TIMESTAMP_NTZ literal, whatever the session's and the process's zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def iso_local_ts(text: str | Column) -> Column:
    """Parse ISO 'yyyy-MM-ddTHH:mm:ss[.f]' as wall-clock time; anything else is null."""
    t = _col(text)
    return F.when(t.rlike(_ISO_LOCAL_RE), t.try_cast("timestamp_ntz"))


def device_local(ts_utc: str | Column) -> Column:
    """UTC instant to the devices' fixed UTC-5 wall clock."""
    return _col(ts_utc) - F.expr(f"INTERVAL {DEVICE_UTC_OFFSET_HOURS} HOURS")


def trunc_hour(ts: str | Column) -> Column:
    """Wall-clock timestamp truncated to the hour.

    Built from the value's fields: ``date_trunc`` on TIMESTAMP_NTZ goes through
    the session time zone and moves times that fall in its DST gap.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def trunc_second(ts: str | Column) -> Column:
    """Wall-clock timestamp truncated to the second (zone-free, see ``trunc_hour``)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def ntz_text(ts: str | Column, fraction_digits: int = 0) -> Column:
    """ISO text 'yyyy-MM-ddTHH:mm:ss[.f...]' of a wall-clock timestamp, truncated.

    Formats from the value's own string form; ``date_format`` on TIMESTAMP_NTZ
    consults the session time zone and shifts times in its DST gap.
    """
    s = _col(ts).cast("timestamp_ntz").cast("string")
    base = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8))
    if not fraction_digits:
        return base
    frac = F.rpad(F.substring(F.concat(F.substring(s, 21, 9), F.lit("000000000")), 1, fraction_digits),
                  fraction_digits, "0")
    return F.concat(base, F.lit("."), frac)


def device_stamp(ts_utc: str | Column) -> Column:
    """UTC instant rendered as the device's wall-clock text with a literal Z, to the second."""
    return F.concat(ntz_text(device_local(ts_utc)), F.lit("Z"))


def audit_time_text(ts: str | Column) -> Column:
    """Arrival time as ISO text with exactly six fraction digits."""
    return ntz_text(ts, 6)


def shift_of_hour(hour: str | Column) -> Column:
    """Shift name of an hour of day 0-23; null for null."""
    h = _col(hour)
    expr = None
    for name, (lo, hi) in SHIFT_HOURS.items():
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def shift_rank(hour: str | Column) -> Column:
    """Ordinal of the shift of an hour (0, 1, 2) for ordering shifts in a day."""
    h = _col(hour)
    expr = None
    for i, (lo, hi) in enumerate(SHIFT_HOURS.values()):
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Arithmetic on TIMESTAMP_NTZ below uses interval subtraction and addition,
# which work on the wall-clock fields; timestamp_diff and date_trunc go
# through the session time zone and are off by an hour around its DST gap.


def exact_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier as decimal seconds with six fraction digits, zone-free."""
    return (_col(later) - _col(earlier)).cast("interval second").cast("decimal(24,6)")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds as double, microseconds kept."""
    return exact_seconds_between(later, earlier).cast("double")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp."""
    return (exact_seconds_between(ts, F.expr(_EPOCH_NTZ)) * F.lit(1_000_000)).cast("long")


def from_epoch_micros(micros: str | Column) -> Column:
    """Wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    m = _col(micros)
    days = F.floor(m / F.lit(86_400_000_000)).cast("int")
    rest = (m - days.cast("long") * F.lit(86_400_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def epoch_seconds_ntz(seconds: str | Column) -> Column:
    """Epoch seconds (fractional) to a UTC wall-clock timestamp, truncated to the microsecond.

    Null for seconds outside the years 1 to 9999.
    """
    s = _col(seconds)
    in_range = F.when((s >= -62_135_596_800) & (s < 253_402_300_800), s)
    return from_epoch_micros(F.floor(in_range.cast("decimal(21,9)") * F.lit(1_000_000)).cast("long"))



def wall_clock_instant(ts: str | Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant with the same reading in UTC.

    Streaming watermarks and windows need TIMESTAMP; going through epoch
    microseconds keeps the result independent of the session time zone, and
    hour windows stay aligned to wall-clock hours.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``."""
    return from_epoch_micros(F.unix_micros(_col(ts)))
