"""Reports, data-quality checks and cleaning against reference SQL."""

from __future__ import annotations

import pytest

from casetrail.plans import cleaning_jobs, extract_jobs, history_jobs, report_jobs
from tests.conftest import  rows_of

ORACLE_QUERIES = [
    ("orphan_substep_months", extract_jobs.orphan_substep_months),
    ("dropped_steps_report", extract_jobs.dropped_steps_report),
    ("clean_timestamps", cleaning_jobs.clean_timestamps),
    ("null_tokens", cleaning_jobs.null_tokens),
    ("case_activity_summary", report_jobs.case_activity_summary),
    ("validate_steps", report_jobs.validate_steps),
    ("unknown_lookups", report_jobs.unknown_lookups),
    ("download_file_audit", report_jobs.download_file_audit),
    ("frozen_history_rows", history_jobs.frozen_history_rows),
    ("approx_distinct_cases", report_jobs.approx_distinct_cases),
    ("clean_text", cleaning_jobs.clean_text),
    ("validate_legacy_files", report_jobs.validate_legacy_files),
]


def test_quarantine_lists_every_failing_step(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from casetrail.operators import quality
    from casetrail.sources.tables import Tables

    t = Tables(spark, sf001)
    flags = quality.step_check_flags(t.steps, t.cases, t.statuses, t.reasons)
    counts = quality.write_quarantine(flags, str(tmp_path / "q"))
    q = spark.read.parquet(str(tmp_path / "q"))
    assert q.select("step_id").distinct().count() == q.count()
    exploded = q.select(F.explode("failed_checks").alias("check")).groupBy("check").count()
    per_check = {r.check: r["count"] for r in exploded.collect()}
    assert {c: per_check.get(c, 0) for c in quality.STEP_CHECKS} == counts
    assert rows_of(quality.step_check_counts(flags)) == rows_of(spark.createDataFrame(
        list(counts.items()), "check string, bad_rows bigint"))
