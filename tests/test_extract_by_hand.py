"""The extract and its reports against a plain Python version of the rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from casetrail.operators import workflows
from casetrail.plans import extract_jobs, report_jobs
from casetrail.plans.standard import STANDARD_EXTRACT
from casetrail.schema import EXTRACT_COLUMNS
from casetrail.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of

PERSONS = ("assignee_id", "requester_id", "requested_id", "completed_by")
DATES = ("created_at", "clock_start_at", "due_at")


def rows_by_hand(tables: Tables, params=STANDARD_EXTRACT) -> list[dict]:
    """The extract of a range, one group of steps at a time."""
    teams = {c.case_id: c.workgroup for c in tables.cases.collect() if c.workgroup in params.workgroups}
    status = {s.status_id: s.description for s in tables.statuses.collect()}
    reason = {r.reason_id: r.description for r in tables.reasons.collect()}
    low, high = (dt.datetime.combine(d, dt.time()) for d in (params.floor, params.end))
    groups = defaultdict(list)
    for step in sorted((s.asDict() for s in tables.steps.collect()), key=lambda s: s["step_id"]):
        if step["created_at"] and low <= step["created_at"] < high and step["case_id"] in teams and step["event_code"] is not None:
            alone = step["step_id"] if step["workflow_id"] is None else None
            groups[step["created_at"].year, step["created_at"].month, step["case_id"], step["workflow_id"], alone].append(step)
    made = []
    for (_, _, case, workflow, _), steps in groups.items():
        subs = [s for s in steps if s["event_code"] in params.sub_codes]
        heads = [s for s in steps if s["event_code"] not in params.sub_codes]
        if not heads:
            continue
        head, last = heads[0], subs[-1] if subs else None
        why = next((s["reason_id"] for s in reversed(subs) if s["reason_id"] is not None), None)
        row = {c: head.get(c) for c in EXTRACT_COLUMNS}
        row |= {"workgroup": teams[case], "item_id": head["step_id"] if workflow is None else workflow, "sub_count": len(subs)}
        for column in DATES:
            known = [s[column] for s in subs if s[column] is not None]
            row[f"sub_min_{column}"], row[f"sub_max_{column}"] = min(known, default=None), max(known, default=None)
        for column in PERSONS:
            row[column] = last[column] if last and last[column] is not None else head[column]
        label = status.get(last["status_id"]) if last else None
        row |= {"status": status.get(head["status_id"]) if label is None else label, "justification": reason.get(why)}
        made.append(row)
    return made


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(spark, request):
    folder = request.getfixturevalue(request.param)
    return folder, rows_by_hand(Tables(spark, folder))


def _same(spark_rows, rows, columns):
    key = lambda row: tuple((v is None, "" if v is None else str(v)) for v in row)
    assert_same_rows(spark_rows, sorted((tuple(r[c] for c in columns) for r in rows), key=key))


def test_extract(spark, case):
    folder, rows = case
    _same(rows_of(extract_jobs.monthly_extract(spark, folder)), rows, EXTRACT_COLUMNS)


def test_workflow_half(spark, case):
    folder, rows = case
    _same(rows_of(extract_jobs.workflow_summary(spark, folder)), [r for r in rows if r["workflow_id"] is not None], EXTRACT_COLUMNS)


def test_standalone_half(spark, case):
    folder, rows = case
    _same(rows_of(extract_jobs.standalone_steps(spark, folder)), [r for r in rows if r["workflow_id"] is None], EXTRACT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_stats(spark, request, folder):
    tables, params = Tables(spark, request.getfixturevalue(folder)), STANDARD_EXTRACT
    teams = {c.case_id for c in tables.cases.collect() if c.workgroup in params.workgroups}
    low, high = (dt.datetime.combine(d, dt.time()) for d in (params.floor, params.end))
    groups = defaultdict(list)
    for s in tables.steps.drop("note").collect():
        if s.created_at and low <= s.created_at < high and s.case_id in teams and s.workflow_id is not None:
            groups[s.created_at.date().replace(day=1), s.case_id, s.workflow_id].append(s)
    want = []
    for key, steps in groups.items():
        subs = [s for s in steps if s.event_code in params.sub_codes]
        heads = [s.step_id for s in steps if s.event_code is not None and s not in subs]
        row = [*key, min(heads, default=None), max((s.step_id for s in subs), default=None),
               max((s.step_id for s in subs if s.reason_id is not None), default=None), len(subs)]
        for pick in (min, max):
            row += [pick((s[c] for s in subs if s[c] is not None), default=None) for c in DATES]
        want.append(tuple(row))
    got = extract_jobs.workflow_group_stats(spark, tables.tables_dir)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_monthly_counts(spark, case):
    folder, rows = case
    got = report_jobs.workgroup_month_counts(spark, folder).collect()
    want = Counter((r["workgroup"], r["created_at"].date().replace(day=1)) for r in rows)
    assert {(r.workgroup, r.month): r.rows for r in got} == dict(want)


def test_reports_do_not_read_the_notes(spark, case):
    folder, _ = case
    for job in (report_jobs.workgroup_month_counts, report_jobs.deadline_compliance, report_jobs.status_mix_by_month):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "note" not in plan


@pytest.mark.parametrize("job", [extract_jobs.monthly_extract, extract_jobs.workflow_summary, extract_jobs.workflow_group_stats,
                                 extract_jobs.orphan_substep_months])
def test_hot_case_is_spread_over_tasks(spark, sf001, job):
    """Steps are filtered and grouped before they meet the cases, so only groups are dealt by case."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    steps_side = plan[plan.rindex("hashpartitioning(month"):]
    assert "hashpartitioning(case_id" not in steps_side.split("parquet")[0] and "BroadcastHashJoin [_word" in steps_side


def test_case_filter_drops_other_teams_and_keeps_all_steps_in_scope(spark, sf001):
    t = Tables(spark, sf001)
    likely = workflows.likely_in_scope(t.steps, t.cases, STANDARD_EXTRACT).select("step_id")
    scoped = workflows.scoped_steps(t.steps, t.cases, STANDARD_EXTRACT).select("step_id")
    assert scoped.exceptAll(likely).count() == 0 and likely.count() < 1.05 * scoped.count()
