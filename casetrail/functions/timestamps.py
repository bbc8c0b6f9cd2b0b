"""Timestamp handling: months, the spreadsheet date floor and text format."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheets cannot show dates before 1900-01-01; that instant itself is kept.
SPREADSHEET_FLOOR = dt.datetime(1900, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; constant folding keeps it a plain literal, so
    comparisons against it are pushed down to the Parquet scan."""
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("date").cast("timestamp_ntz")


def month_of(c: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def blank_before(c: str | Column, floor: dt.datetime = SPREADSHEET_FLOOR) -> Column:
    """NULL for values before ``floor``; other values, fractions included, kept."""
    col = _col(c)
    return F.when(col >= ntz_literal(floor), col)


def format_to_second(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text in the stored wall-clock time, the
    fraction of a second dropped (not rounded)."""
    return F.substring(_col(c).cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def to_utc_wall_clock(c: str | Column) -> Column:
    """A zoned TIMESTAMP as its UTC wall-clock TIMESTAMP_NTZ, whatever the
    session time zone."""
    seconds = (F.unix_micros(_col(c)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return ntz_literal(dt.date(1970, 1, 1)) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
