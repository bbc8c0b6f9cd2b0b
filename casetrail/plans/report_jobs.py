"""Entry points for reports, data-quality checks, estimates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrail.operators import estimates, flow, lifecycle, models, quality, reports
from casetrail.plans.extract_jobs import monthly_extract
from casetrail.plans.standard import STANDARD_EXTRACT, STANDARD_REFRESH, TREND_MONTHS
from casetrail.session import fresh_dir
from casetrail.sources.tables import Tables


# -- reports on the extract ------------------------------------------------

def workgroup_month_counts(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Monthly activity per workgroup."""
    return reports.workgroup_month_counts(monthly_extract(spark, tables_dir, params, with_note=False))


def deadline_compliance(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Share of rows completed by their deadline per workgroup and month."""
    return reports.deadline_compliance(monthly_extract(spark, tables_dir, params, with_note=False))


def assignee_workload(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Workload per assigned person and month."""
    return reports.assignee_workload(monthly_extract(spark, tables_dir, params, with_note=False))


def status_mix_by_month(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Distribution of rows over status labels per month."""
    return reports.status_mix_by_month(monthly_extract(spark, tables_dir, params, with_note=False))


def justification_frequency(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """How often each justification label occurs."""
    return reports.justification_frequency(monthly_extract(spark, tables_dir, params, with_note=False))


def principal_event_mix(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Opening event codes per workgroup and month."""
    return reports.principal_event_mix(monthly_extract(spark, tables_dir, params, with_note=False))


def multi_month_workflows(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Workflows the extract splits over several months."""
    return reports.multi_month_workflows(monthly_extract(spark, tables_dir, params, with_note=False))


def case_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case: step volume and time span, known or not."""
    t = Tables(spark, tables_dir)
    return reports.case_activity(t.steps, t.cases)


def backlog_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and overdue steps per workgroup at each month end."""
    t = Tables(spark, tables_dir)
    return flow.backlog_trend(t.steps, t.cases, *TREND_MONTHS)


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which event follows which within workflows, and after how long."""
    return flow.event_transitions(Tables(spark, tables_dir).steps)


# -- data quality ---------------------------------------------------------

def validate_steps(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Counts per step check; failing steps are written to a quarantine table.

    One pass over the steps: the counts are observed on the quarantine write.
    """
    t = Tables(spark, tables_dir)
    flags = quality.step_check_flags(t.steps, t.cases, t.statuses, t.reasons)
    target = quarantine_dir or fresh_dir(spark, "quarantine")
    counts = quality.write_quarantine(flags, target)
    return spark.createDataFrame([(c, int(counts[c])) for c in quality.STEP_CHECKS], "check string, bad_rows bigint")


def unknown_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that steps use but the lookups lack."""
    t = Tables(spark, tables_dir)
    return quality.unknown_lookups(t.steps, t.cases, t.statuses, t.reasons)


def validate_legacy_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the legacy text history and the downloaded files."""
    t = Tables(spark, tables_dir)
    return quality.legacy_problems(t.history, "history", []).unionByName(
        quality.legacy_problems(t.extract_files, "extract_files", ["file_id"]))


def download_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary of each downloaded extract file."""
    return quality.download_file_audit(Tables(spark, tables_dir).extract_files)


# -- estimates ------------------------------------------------------------

def approx_distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active cases per workgroup and month, estimated."""
    t = Tables(spark, tables_dir)
    return estimates.distinct_cases(t.steps, t.cases)


def approx_completion_quantiles(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Median and 90th-percentile completion hours per workgroup, estimated."""
    return estimates.completion_quantiles(monthly_extract(spark, tables_dir, params, with_note=False))


def approx_top_assignees(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The ten busiest assigned persons per workgroup."""
    return estimates.top_assignees(monthly_extract(spark, tables_dir, params, with_note=False))


def workflow_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workflow over its whole life: how long it took, and through how many hands it went."""
    t = Tables(spark, tables_dir)
    return lifecycle.workflow_lifecycle(t.steps, t.cases)


def completion_curve(spark: SparkSession, tables_dir: str, as_of=STANDARD_REFRESH.as_of) -> DataFrame:
    """The share of each kind of step that is still open after a number of days."""
    return lifecycle.completion_curve(Tables(spark, tables_dir).steps, as_of)


# -- models ---------------------------------------------------------------

def deadline_miss_model(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT,
                        model_dir: str | None = None) -> DataFrame:
    """Train the late-completion classifier, save the fitted pipeline, and
    return the held-out rows with their scores."""
    return models.deadline_miss_model(monthly_extract(spark, tables_dir, params, with_note=False), model_dir).scored()


def substep_volume_forecast(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Next month's sub-step volume per workgroup, with a back-test."""
    return models.substep_forecast(monthly_extract(spark, tables_dir, params, with_note=False), start=params.floor, end=params.end)
