"""Plan checks: no Python evaluation and no cross or nested-loop joins."""

from __future__ import annotations

import pytest

from casetrail.plans import cleaning_jobs, extract_jobs, history_jobs, report_jobs

LAZY_QUERIES = [
    extract_jobs.monthly_extract, extract_jobs.scoped_steps, extract_jobs.step_classes,
    extract_jobs.workflow_group_stats, extract_jobs.orphan_substep_months, extract_jobs.dropped_steps_report,
    extract_jobs.month_windows, cleaning_jobs.clean_text, cleaning_jobs.clean_timestamps,
    cleaning_jobs.stringify_nested, cleaning_jobs.null_tokens, cleaning_jobs.sanitized_extract,
    history_jobs.legacy_csv_import, history_jobs.dedup_keep_first, history_jobs.duplicate_history_keys,
    history_jobs.frozen_history_rows, history_jobs.upsert_history, history_jobs.merge_history,
    history_jobs.history_diff, history_jobs.refresh_reconciliation, history_jobs.superseded_history_rows,
    history_jobs.merge_audit, report_jobs.workgroup_month_counts, report_jobs.deadline_compliance,
    report_jobs.assignee_workload, report_jobs.status_mix_by_month, report_jobs.justification_frequency,
    report_jobs.principal_event_mix, report_jobs.multi_month_workflows, report_jobs.case_activity_summary,
    report_jobs.unknown_lookups, report_jobs.validate_legacy_files, report_jobs.download_file_audit,
    report_jobs.approx_distinct_cases, report_jobs.approx_completion_quantiles, report_jobs.approx_top_assignees,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", LAZY_QUERIES, ids=[j.__name__ for j in LAZY_QUERIES])
def test_plan_stays_in_the_jvm_without_cross_joins(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{job.__name__} plans {node}"


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = extract_jobs.step_classes(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<step_id:bigint,workflow_id:bigint,event_code:string>" in plan
    plan = report_jobs.case_activity_summary(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "note" not in plan
