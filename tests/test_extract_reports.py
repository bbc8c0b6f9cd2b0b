"""Reports on the extract and the refreshed history against plain loops over their rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from casetrail.operators import reports
from casetrail.plans import history_jobs
from casetrail.plans.extract_jobs import monthly_extract
from tests.conftest import rows_of


def _month(row):
    return row["created_at"].date().replace(day=1)


def _groups(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def _compliance(rows):
    for key, own in _groups(rows, lambda r: (r["workgroup"], _month(r))):
        due = [r for r in own if r["due_at"] is not None]
        done = [r for r in due if r["completed_at"] is not None]
        on_time = sum(r["completed_at"] <= r["due_at"] for r in done)
        yield *key, len(due), len(done), on_time, len(done) - on_time, on_time / len(done) if done else None


def _workload(rows):
    for key, own in _groups([r for r in rows if r["assignee_id"] is not None], lambda r: (r["assignee_id"], _month(r))):
        yield *key, len(own), sum(r["sub_count"] for r in own), sum(r["completed_at"] is None for r in own), len({r["workgroup"] for r in own})


def _status_mix(rows):
    for month, own in _groups(rows, _month):
        for status, some in _groups(own, lambda r: r["status"]):
            yield month, status, len(some), len(some) / len(own)


def _justifications(rows):
    for label, own in _groups([r for r in rows if r["justification"] is not None], lambda r: r["justification"]):
        yield label, len(own), len({r["case_id"] for r in own}), len({r["workgroup"] for r in own}), min(map(_month, own)), max(map(_month, own))


def _event_mix(rows):
    for key, own in _groups(rows, lambda r: (r["workgroup"], _month(r), r["event_code"])):
        yield *key, len(own), sum(r["sub_count"] > 0 for r in own)


def _split_workflows(rows):
    for key, own in _groups([r for r in rows if r["workflow_id"] is not None], lambda r: (r["case_id"], r["workflow_id"])):
        months = set(map(_month, own))
        if len(months) > 1:
            yield *key, len(months), min(months), max(months), len(own)


def _counts(rows):
    for key, own in _groups(rows, lambda r: (r["workgroup"], _month(r))):
        alone = sum(r["workflow_id"] is None for r in own)
        yield *key, len(own), len(own) - alone, alone, sum(r["sub_count"] for r in own), len({r["case_id"] for r in own})


REPORTS = [(reports.deadline_compliance, _compliance), (reports.assignee_workload, _workload), (reports.status_mix_by_month, _status_mix),
           (reports.justification_frequency, _justifications), (reports.principal_event_mix, _event_mix),
           (reports.multi_month_workflows, _split_workflows), (reports.workgroup_month_counts, _counts)]


def _sorted(rows):
    return sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows],
                  key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def extract(spark, request):
    rows = monthly_extract(spark, request.getfixturevalue(request.param), with_note=False).cache()
    return rows, [r.asDict() for r in rows.collect()]


@pytest.mark.parametrize("report,plain", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
def test_report_equals_a_plain_loop(extract, report, plain):
    df, rows = extract
    assert rows and rows_of(report(df)) == _sorted(plain(rows))


def test_open_backlog_equals_a_plain_loop(spark, sf001):
    rows = [r.asDict() for r in history_jobs.refresh_history(spark, sf001).collect()]
    want = []
    for key, own in _groups([r for r in rows if r["completed_at"] is None], lambda r: (r["workgroup"], r["status"])):
        overdue = sum(r["due_at"] is not None and r["due_at"] < dt.datetime(2026, 1, 20) for r in own)
        want.append((*key, len(own), min((r["created_at"] for r in own if r["created_at"] is not None), default=None), overdue))
    assert want and rows_of(history_jobs.open_backlog(spark, sf001)) == _sorted(want)
