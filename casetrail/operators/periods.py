"""Calendar months of an extract range.

The range start is floored to the first of its month and the end is
exclusive, so the first window may begin before ``start`` and the last one is
clipped at ``end``. No window is empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.params import month_floor


def month_window_bounds(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """The ``[lo, hi)`` month windows of a range, in order (driver-side list
    of at most a few hundred dates, used to drive month-by-month jobs)."""
    if end <= start:
        raise ValueError(f"the range end {end} is not after its start {start}")
    out = []
    lo = month_floor(start)
    while lo < end:
        nxt = (lo.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((lo, min(nxt, end)))
        lo = nxt
    return out


def month_windows(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """The month windows as a table ``(window_start date, window_end date)``."""
    if end <= start:
        raise ValueError(f"the range end {end} is not after its start {start}")
    bounds = spark.range(1).select(
        F.lit(month_floor(start)).alias("lo"),
        F.date_sub(F.lit(end), 1).alias("last_day"),
        F.lit(end).alias("end"),
    )
    months = bounds.select(
        F.explode(F.sequence(F.col("lo"), F.trunc("last_day", "month"), F.expr("INTERVAL 1 MONTH"))).alias(
            "window_start"
        ),
        "end",
    )
    return months.select(
        "window_start",
        F.least(F.add_months("window_start", 1), F.col("end")).alias("window_end"),
    )
