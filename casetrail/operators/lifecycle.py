"""How long work takes: whole workflows, and the share of steps still open by age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.codes import is_sub_step
from casetrail.functions.timestamps import month_of, ntz_literal
from casetrail.params import DEFAULT_SUB_CODES

#: Step ids whose handovers within one workflow are followed in one group.
IDS_TOGETHER = 1 << 20
DAY = 86_400_000_000


def workflow_lifecycle(steps: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per case and workflow over all its steps.

    Handovers are counted inside ranges of step ids first and then across the
    ranges, so a workflow with a large part of all steps is spread over tasks.
    """
    key = ["case_id", "workflow_id"]
    own = steps.where("workflow_id IS NOT NULL").select(
        *key, "step_id", "assignee_id", "created_at", "completed_at", is_sub_step("event_code", DEFAULT_SUB_CODES).alias("sub"),
        F.floor(F.col("step_id") / IDS_TOGETHER).alias("span"))
    before = F.lag("assignee_id", 1).over(Window.partitionBy(*key, "span").orderBy("step_id"))
    inside = own.where("assignee_id IS NOT NULL").withColumn("before", before).groupBy(*key, "span").agg(
        F.count_if(F.col("before") != F.col("assignee_id")).alias("inside"), F.min_by("assignee_id", "step_id").alias("first"),
        F.max_by("assignee_id", "step_id").alias("last"))
    previous = F.lag("last", 1).over(Window.partitionBy(*key).orderBy("span"))
    handovers = inside.withColumn("previous", previous).groupBy(*key).agg(
        (F.sum("inside") + F.count_if(F.col("previous") != F.col("first"))).alias("handovers"))
    # The sets are small: months, and people of the office.
    whole = own.groupBy(*key).agg(
        F.count("*").alias("steps"), F.count_if("sub").alias("sub_steps"), F.size(F.collect_set(month_of("created_at"))).cast("bigint").alias("months"),
        F.size(F.collect_set("assignee_id")).cast("bigint").alias("people"), F.min("created_at").alias("opened_at"),
        F.count_if(F.col("completed_at").isNull()).alias("open_steps"), F.max("completed_at").alias("closed_at"))
    closed = F.when(F.col("open_steps") == 0, F.col("closed_at"))
    return (whole.join(handovers, key, "left").join(cases.select("case_id", "workgroup"), "case_id", "left")
            .withColumn("closed_at", closed)
            .select(*key, "workgroup", "steps", "sub_steps", "months", "people", F.coalesce("handovers", F.lit(0)).alias("handovers"), "opened_at",
                    "open_steps", "closed_at", (F.expr("timestampdiff(MICROSECOND, opened_at, closed_at)") / DAY).alias("lead_days")))


def completion_curve(steps: DataFrame, as_of: dt.date) -> DataFrame:
    """The share of each event code's steps that is still open after a number of days.

    A product-limit estimate: steps that are open at ``as_of`` count as at risk up
    to their age. One row for each code and day on which steps were completed.
    """
    end = ntz_literal(as_of)
    done = F.coalesce(F.col("completed_at") < end, F.lit(False))
    until = steps.where(F.col("event_code").isNotNull() & (F.col("created_at") < end)).select(
        "event_code", "created_at", F.when(done, F.col("completed_at")).otherwise(end).alias("until"), done.alias("done"))
    age = F.greatest(F.expr(f"timestampdiff(MICROSECOND, created_at, until) div {DAY}"), F.lit(0)).cast("int")
    # One row for each code and age from here on.
    days = until.groupBy("event_code", age.alias("day")).agg(F.count("*").alias("n"), F.count_if("done").alias("completed"))
    by_day = Window.partitionBy("event_code").orderBy("day")
    later = Window.partitionBy("event_code").orderBy(F.desc("day"))
    rows = days.withColumn("at_risk", F.sum("n").over(later)).where("completed > 0")
    return rows.select("event_code", "day", "at_risk", "completed", F.product(1 - F.col("completed") / F.col("at_risk")).over(by_day).alias("open_share"))
