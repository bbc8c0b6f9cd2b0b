"""Entry points for the extract and its parts, over a folder of tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.operators import workflows
from casetrail.operators.periods import month_windows as month_windows_table
from casetrail.plans.standard import STANDARD_EXTRACT, STANDARD_REFRESH
from casetrail.sources.tables import Tables


def monthly_extract(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT, with_note: bool = True) -> DataFrame:
    """One row per month, case and workflow with a principal step, plus one row
    per standalone principal step, over the scheduled range."""
    t = Tables(spark, tables_dir)
    return workflows.extract(t.steps, t.cases, t.statuses, t.reasons, params, with_note)


def scoped_steps(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The steps the scheduled extract works on, with workgroup and month."""
    t = Tables(spark, tables_dir)
    return workflows.scoped_steps(t.steps, t.cases, params)


def step_classes(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Every step's class and route, and whether it can feed an extract row."""
    t = Tables(spark, tables_dir)
    return workflows.step_classes(t.steps, params.sub_codes, params.code_match)


def workflow_group_stats(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """P, L and M ids, sub-step counts and bounds per month, case and workflow."""
    t = Tables(spark, tables_dir)
    return workflows.workflow_group_stats(t.steps, t.cases, params)


def workflow_summary(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The workflow half of the extract."""
    t = Tables(spark, tables_dir)
    return workflows.summarize_workflows(t.steps, t.cases, t.statuses, t.reasons, params)


def standalone_steps(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The standalone half of the extract."""
    t = Tables(spark, tables_dir)
    return workflows.standalone_steps(workflows.scoped_steps(t.steps, t.cases, params), t.statuses, params)


def extract_case_insensitive_codes(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The extract with codes matched as a case-insensitive, trailing-space
    ignoring database collation would match them."""
    return monthly_extract(spark, tables_dir, replace(params, code_match="lenient"))


def orphan_substep_months(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Month, case and workflow groups whose sub-steps the extract loses."""
    t = Tables(spark, tables_dir)
    return workflows.orphan_substep_months(t.steps, t.cases, params)


def dropped_steps_report(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """In-scope steps that feed no extract row, and why."""
    t = Tables(spark, tables_dir)
    return workflows.dropped_steps(t.steps, t.cases, params)


def month_windows(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """The month windows of the scheduled refresh range, with the steps in each.

    The window table itself is tiny; joining the steps' months to it makes the
    report grow with the data and shows how the range splits the work.
    """
    t = Tables(spark, tables_dir)
    p = params.extract_params().validate()
    windows = month_windows_table(spark, p.start, p.end)
    counts = (
        workflows.scoped_steps(t.steps, t.cases, p)
        .groupBy(F.col("month").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    return windows.join(counts, "window_start", "left").select(
        "window_start", "window_end", F.coalesce("steps", F.lit(0)).alias("steps")
    )
