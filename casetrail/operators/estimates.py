"""Cheap estimates over large inputs: distinct cases, completion quantiles
and the busiest assignees.

Each runs as grouped aggregations whose per-group state is bounded (bucket
counts for quantiles, pre-aggregated counts elsewhere) and
merged after the shuffle, so neither a hot group nor a long tail of values is
ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of

# Completion hours are counted in buckets that are this much wider each time;
# a bucket's middle is then within 0.25% of every value in it.
BUCKET_RATIO = 1.005


def distinct_cases(steps: DataFrame, cases: DataFrame) -> DataFrame:
    """Per workgroup and month of steps whose case is known: the exact step
    count and the number of distinct cases.

    The count is exact and still cheap: a first aggregation reduces the steps
    to distinct ``(case, month)`` pairs map-side (a hot case becomes one row
    per month), only those pairs meet the case table, and a second
    aggregation counts them per workgroup and month. A HyperLogLog
    sketch cannot promise a 5% bound on small groups, where one register
    collision already costs more.
    """
    per_case = steps.groupBy("case_id", month_of("created_at").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    known = per_case.join(cases.select("case_id", "workgroup"), "case_id", "inner")
    return known.groupBy("workgroup", "month").agg(
        F.sum("n").cast("bigint").alias("exact_steps"),
        F.count(F.lit(1)).cast("double").alias("cases_estimate"),
    )


def completion_hours(extract: DataFrame) -> DataFrame:
    """Rows with a completion at or after entry, and the hours it took."""
    done = extract.where(
        F.col("created_at").isNotNull() & F.col("completed_at").isNotNull()
        & (F.col("completed_at") >= F.col("created_at"))
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("completed_at")) / F.lit(3_600_000_000.0)
    return done.select("workgroup", hours.alias("hours"))


def completion_quantiles(extract: DataFrame) -> DataFrame:
    """Per workgroup: rows, and the median and 90th percentile of completion hours.

    Rows are counted in logarithmic buckets of hours, with zero apart, and the
    quantiles are read from the running counts. The relative error is below 1%
    for groups of any size, and a group is a few thousand buckets at most.
    """
    bucket = F.when(F.col("hours") > 0, F.floor(F.log("hours") / F.lit(math.log(BUCKET_RATIO))))
    counts = completion_hours(extract).groupBy("workgroup", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("workgroup").orderBy(F.col("bucket").asc_nulls_first())
    reached = counts.select("workgroup", "bucket", F.sum("n").over(order).alias("upto"),
                            F.sum("n").over(Window.partitionBy("workgroup")).alias("rows"))
    middle = F.coalesce(F.exp((F.col("bucket") + 0.5) * math.log(BUCKET_RATIO)), F.lit(0.0))

    def quantile(q: float):
        return F.min(F.when(F.col("upto") >= q * F.col("rows") - 1e-9, middle))

    return reached.groupBy("workgroup").agg(F.max("rows").alias("rows"), quantile(0.5).alias("p50_hours"), quantile(0.9).alias("p90_hours"))


def top_assignees(extract: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest assigned persons per workgroup, by extract rows.

    Counts are combined map-side before the shuffle; the number of
    (workgroup, person) pairs is bounded by the staff, not by the data, so the
    counts are exact at the cost of a sketch. The ranking window then runs on
    those few pairs only.
    """
    counts = (extract.where(F.col("assignee_id").isNotNull())
              .groupBy("workgroup", "assignee_id").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("workgroup").orderBy(F.col("n").desc(), F.col("assignee_id")))
    return counts.select("workgroup", "assignee_id", F.col("n").cast("double").alias("rows_estimate"),
                         rank.alias("_rank")).where(F.col("_rank") <= k).drop("_rank")
