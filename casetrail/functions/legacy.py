"""Parsing the legacy text history.

The legacy file was written by a spreadsheet tool that sometimes spelled
nullable integers as floats (``500004181.0``); one trailing ``.0`` is
therefore accepted. Timestamps are ``yyyy-MM-dd HH:mm:ss`` or a bare date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+(\.0)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def legacy_key_text(c: str | Column) -> Column:
    """Integer text with one trailing ``.0`` removed, for comparing keys as
    text; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def parse_legacy_integer(c: str | Column, to: str = "bigint") -> Column:
    """Decimal text, optionally ending in ``.0``, as an integer; other text
    (and NULL) gives NULL."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), legacy_key_text(col).try_cast(to))


def parse_legacy_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as TIMESTAMP_NTZ;
    other text, impossible dates and NULL give NULL."""
    col = _col(c)
    return F.when(col.rlike(TIMESTAMP_TEXT), col.try_cast("timestamp_ntz"))
