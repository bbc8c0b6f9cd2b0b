"""Reports over the extract rows: activity, deadlines, workload and mixes.

All are grouped aggregations with partial aggregation before the shuffle; the
group keys (workgroup, month, person, label) have bounded cardinality, so the
shuffled data is small whatever the size of the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.codes import is_sub_step
from casetrail.functions.timestamps import month_of
from casetrail.params import DEFAULT_SUB_CODES


def _with_month(extract: DataFrame) -> DataFrame:
    return extract.withColumn("month", month_of("created_at"))


def workgroup_month_counts(extract: DataFrame) -> DataFrame:
    """Rows, workflow and standalone rows, sub-steps and distinct cases per
    workgroup and month."""
    return _with_month(extract).groupBy("workgroup", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("workflow_id").isNotNull()).alias("workflow_rows"),
        F.count_if(F.col("workflow_id").isNull()).alias("standalone_rows"),
        F.coalesce(F.sum("sub_count"), F.lit(0)).cast("bigint").alias("sub_steps"),
        F.count_distinct("case_id").alias("cases"),
    )


def deadline_compliance(extract: DataFrame) -> DataFrame:
    """Per workgroup and month: rows with a deadline, how many of those were
    completed, and how many by the deadline."""
    has_due = F.col("due_at").isNotNull()
    done = has_due & F.col("completed_at").isNotNull()
    on_time = done & (F.col("completed_at") <= F.col("due_at"))
    agg = _with_month(extract).groupBy("workgroup", "month").agg(
        F.count_if(has_due).alias("with_deadline"),
        F.count_if(done).alias("completed"),
        F.count_if(on_time).alias("on_time"),
    )
    return agg.select(
        "workgroup", "month", "with_deadline", "completed", "on_time",
        (F.col("completed") - F.col("on_time")).alias("late"),
        F.when(F.col("completed") > 0, F.col("on_time") / F.col("completed")).cast("double").alias("on_time_share"),
    )


def assignee_workload(extract: DataFrame) -> DataFrame:
    """Rows, sub-steps, open rows and workgroups per assigned person and month."""
    return (
        _with_month(extract).where(F.col("assignee_id").isNotNull())
        .groupBy("assignee_id", "month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("sub_count"), F.lit(0)).cast("bigint").alias("sub_steps"),
            F.count_if(F.col("completed_at").isNull()).alias("open_rows"),
            F.count_distinct("workgroup").alias("workgroups"),
        )
    )


def status_mix_by_month(extract: DataFrame) -> DataFrame:
    """Rows per month and exact status label, and their share of the month."""
    counts = _with_month(extract).groupBy("month", "status").agg(F.count(F.lit(1)).alias("rows"))
    month_total = F.sum("rows").over(Window.partitionBy("month"))
    return counts.select("month", "status", "rows", (F.col("rows") / month_total).cast("double").alias("share"))


def justification_frequency(extract: DataFrame) -> DataFrame:
    """How often each justification label occurs, over how many cases and
    workgroups, and in which months."""
    return (
        _with_month(extract).where(F.col("justification").isNotNull())
        .groupBy("justification")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("case_id").alias("cases"),
            F.count_distinct("workgroup").alias("workgroups"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )


def principal_event_mix(extract: DataFrame) -> DataFrame:
    """Rows per workgroup, month and opening event code; how many have sub-steps."""
    return _with_month(extract).groupBy("workgroup", "month", "event_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sub_count") > 0).alias("with_substeps"),
    )


def multi_month_workflows(extract: DataFrame) -> DataFrame:
    """Workflows the extract splits over two or more months."""
    return (
        _with_month(extract).where(F.col("workflow_id").isNotNull())
        .groupBy("case_id", "workflow_id")
        .agg(
            F.count_distinct("month").alias("months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("months") >= 2)
    )


def case_activity(steps: DataFrame, cases: DataFrame, sub_codes=DEFAULT_SUB_CODES) -> DataFrame:
    """Per case of any step: step and workflow counts, sub-steps and time
    span, with the case's workgroup when the case is known."""
    per_case = steps.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_distinct("workflow_id").alias("workflows"),
        F.count_if(F.coalesce(is_sub_step("event_code", sub_codes), F.lit(False))).alias("sub_steps"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    known = cases.select("case_id", "workgroup", F.lit(True).alias("known"))
    return per_case.join(known, "case_id", "left").select(
        "case_id", "steps", "workflows", "sub_steps", "first_created_at", "last_created_at", "workgroup",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def stale_open_workflows(history: DataFrame, as_of, idle_days: int = 90) -> DataFrame:
    """Workflows whose most recent history row is still open and whose last
    activity (the later of the row's entry and its latest sub-step entry) is more than
    ``idle_days`` days before ``as_of``: the follow-up list."""
    rows = history.where(F.col("workflow_id").isNotNull())
    cols = ["step_id", "workgroup", "status", "created_at", "completed_at", "sub_max_created_at"]
    latest = rows.groupBy("case_id", "workflow_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("created_at").isNotNull(), "created_at", "step_id")).alias("r"))
    last_activity = F.greatest(F.col("r.sub_max_created_at"), F.col("r.created_at"))
    as_of_day = F.lit(as_of.isoformat()).cast("date")
    cutoff = F.date_sub(as_of_day, idle_days).cast("timestamp_ntz")
    idle = F.datediff(as_of_day, F.to_date(last_activity))
    return latest.where(F.col("r.completed_at").isNull() & (last_activity < cutoff)).select(
        "case_id", "workflow_id", F.col("r.step_id").alias("step_id"), F.col("r.workgroup").alias("workgroup"),
        F.col("r.status").alias("status"), last_activity.alias("last_activity_at"), idle.alias("idle_days"))


def assignee_handovers(history: DataFrame) -> DataFrame:
    """Workflow months whose assigned person differs from the workflow's
    previous month in the history. Where rows of an earlier first principal step
    remain, the month's row with the lowest step id counts. The window runs per
    workflow over one row per month."""
    rows = history.where(F.col("workflow_id").isNotNull() & F.col("assignee_id").isNotNull()).select(
        "case_id", "workflow_id", month_of("created_at").alias("month"), "step_id", "assignee_id")
    rows = rows.groupBy("case_id", "workflow_id", "month").agg(
        F.min("step_id").alias("step_id"), F.min_by("assignee_id", "step_id").alias("assignee_id"))
    w = Window.partitionBy("case_id", "workflow_id").orderBy(F.col("month").asc_nulls_first(), "step_id")
    prev = F.lag("assignee_id").over(w)
    return rows.select("*", prev.alias("previous_assignee_id")).where(
        F.col("previous_assignee_id").isNotNull() & (F.col("previous_assignee_id") != F.col("assignee_id"))
    ).select("case_id", "workflow_id", "month", "step_id", "previous_assignee_id", "assignee_id")


def history_growth(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per published history snapshot: rows, distinct keys, months covered and
    the run's counts (rows read, kept and removed, keys replaced)."""
    per_snapshot = snapshots.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("step_id", "workflow_id")).alias("keys"),
        F.count_distinct(month_of("created_at")).alias("months"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    runs = manifest.select(
        "snapshot_id", "label",
        F.col("stats")["rows_read"].alias("rows_read"),
        F.col("stats")["rows_removed"].alias("rows_removed"),
        F.col("stats")["replaced"].alias("replaced"),
        F.col("stats")["fresh_rows"].alias("fresh_rows"),
    )
    return per_snapshot.join(runs, "snapshot_id", "left").select(
        "snapshot_id", "label", "rows", "keys", "months", "first_created_at", "last_created_at",
        "fresh_rows", "rows_read", "rows_removed", "replaced",
    )
