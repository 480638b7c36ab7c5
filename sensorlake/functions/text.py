"""Repair of damaged text: invalid UTF-8 bytes and replacement characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_utf8(raw: str | Column) -> Column:
    """Decode bytes (or string) as UTF-8, dropping invalid bytes and every U+FFFD.

    ``make_valid_utf8`` turns each invalid sequence into U+FFFD; removing all
    U+FFFD afterwards drops the bad bytes and genuine replacement characters.
    """
    return F.regexp_replace(F.make_valid_utf8(_col(raw).cast("string")), "�", "")


def is_blank(text: str | Column) -> Column:
    """True for empty or white-space-only text."""
    return _col(text).rlike("^\\s*$")
