"""How work flows: the backlog at each month end, and which event follows which."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of

#: Consecutive step ids among which a workflow's steps are put in order by one task.
STEP_BLOCK = 1_000_000
_HOUR_MICROS = 3_600_000_000


def backlog_trend(steps: DataFrame, cases: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Per workgroup and month: steps opened and closed, and those open and
    overdue at the month's end.

    A step opens at ``created_at`` and closes at ``completed_at``, but never
    before it opened. Steps without ``created_at`` or a known case don't count.
    Every workgroup of ``cases`` has a row for each month. The steps are counted
    per case and months first, so a busy case meets the case table as few rows.
    """
    opened, closed = month_of("created_at"), month_of(F.when(F.col("completed_at").isNotNull(), F.greatest("completed_at", "created_at")))
    late = F.when(F.col("due_at").isNotNull(), F.greatest(month_of("due_at"), opened))
    per_case = (steps.where("created_at IS NOT NULL")
                .groupBy("case_id", opened.alias("opened"), closed.alias("closed"), late.alias("late")).agg(F.count(F.lit(1)).alias("n")))
    was_late = F.col("late").isNotNull() & (F.col("closed").isNull() | (F.col("closed") > F.col("late")))

    def event(month: str, opens: int, closes: int, overdue: int, when=F.lit(True)):
        n = [(F.col("n") * sign).alias(name) for name, sign in (("opened", opens), ("closed", closes), ("overdue", overdue))]
        return F.when(when & F.col(month).isNotNull(), F.struct(F.col(month).alias("month"), *n))

    events = F.array_compact(F.array(event("opened", 1, 0, 0), event("closed", 0, 1, 0),
                                     event("late", 0, 0, 1, was_late), event("closed", 0, 0, -1, was_late)))
    moves = per_case.join(cases.select("case_id", "workgroup"), "case_id").select("workgroup", F.explode(events).alias("e")).select("workgroup", "e.*")
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    grid = cases.select("workgroup").distinct().select(
        "workgroup", F.explode(months).alias("month"), *[F.lit(0).cast("bigint").alias(c) for c in ("opened", "closed", "overdue")])
    # What happened before the first month only counts towards what is open.
    month = F.greatest("month", F.add_months(F.lit(first_month), -1))
    monthly = (moves.where(F.col("month") <= F.lit(last_month)).unionByName(grid)
               .groupBy("workgroup", month.alias("month")).agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "overdue")]))
    so_far = Window.partitionBy("workgroup").orderBy("month")
    return monthly.select("workgroup", "month", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_end"),
                          F.sum("overdue").over(so_far).alias("overdue_end")).where(F.col("month") >= F.lit(first_month))


def _following_steps(steps: DataFrame, block: int) -> DataFrame:
    """Each step of a workflow with the one after it: codes and the wait between them.

    Workflows are read in blocks of ``block`` step ids, so that a very long one
    is spread over tasks; the last step of a block meets the first of the next.
    """
    workflow = ["case_id", "workflow_id"]
    step = F.struct(F.col("event_code").alias("code"), F.col("created_at").alias("at"))
    blocks = (steps.where("workflow_id IS NOT NULL AND event_code IS NOT NULL")
              .select(*workflow, "step_id", step.alias("step"), F.floor(F.col("step_id") / F.lit(block)).alias("block")))
    inside = blocks.select(*workflow, "step", F.lead("step").over(Window.partitionBy(*workflow, "block").orderBy("step_id")).alias("next"))
    edges = blocks.groupBy(*workflow, "block").agg(F.min_by("step", "step_id").alias("first"), F.max_by("step", "step_id").alias("last"))
    across = edges.select(*workflow, F.col("last").alias("step"), F.lead("first").over(Window.partitionBy(*workflow).orderBy("block")).alias("next"))
    return inside.unionByName(across).where("next IS NOT NULL").select(
        *workflow, F.col("step.code").alias("from_code"), F.col("next.code").alias("to_code"),
        F.timestamp_diff("MICROSECOND", F.col("step.at"), F.col("next.at")).alias("wait"))


def event_transitions(steps: DataFrame, block: int = STEP_BLOCK) -> DataFrame:
    """Per pair of event codes that follow each other in a workflow: how often,
    in how many workflows, and the median wait in hours.

    Steps follow each other by ``step_id``. The median is exact: the waits are
    counted by the hour to find the hour that holds it, and only that hour's
    waits are ranked, so no pair's waits are gathered whole.
    """
    follows = _following_steps(steps, block)
    pair = ["from_code", "to_code"]
    totals = (follows.groupBy("case_id", "workflow_id", *pair).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("workflows")))

    waits = follows.where("wait IS NOT NULL").groupBy(*pair, "wait").agg(F.count(F.lit(1)).alias("n"))
    waits = waits.withColumn("hour", F.col("wait") - F.pmod("wait", F.lit(_HOUR_MICROS)))
    hours = waits.groupBy(*pair, "hour").agg(F.sum("n").alias("n"))
    by_pair = Window.partitionBy(*pair)
    reached = hours.select(*pair, "hour", "n", F.sum("n").over(by_pair.orderBy("hour")).alias("upto"), F.sum("n").over(by_pair).alias("all"))
    middle = reached.where("2 * upto >= all AND 2 * (upto - n) < all").select(*pair, "hour", (F.col("upto") - F.col("n")).alias("before"), "all")
    ranked = waits.join(middle, [*pair, "hour"]).withColumn("upto", F.col("before") + F.sum("n").over(by_pair.orderBy("wait")))
    medians = ranked.where("2 * upto >= all").groupBy(*pair).agg((F.min("wait") / F.lit(float(_HOUR_MICROS))).alias("median_wait_hours"))
    return totals.join(medians, pair, "left")
