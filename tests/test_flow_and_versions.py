"""Row versions, changes by age, backlog and transitions against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from casetrail.operators import flow, row_versions
from casetrail.operators.history import type_legacy
from casetrail.plans import history_jobs, report_jobs
from casetrail.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA
from casetrail.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _by_key(files):
    """Each key's rows in file order, the lowest line of each file."""
    keys = defaultdict(dict)
    for r in sorted((r.asDict() for r in files.collect()), key=lambda r: (r["file_id"], r["line_no"])):
        keys[r["step_id"], r["workflow_id"]].setdefault(r["file_id"], r)
    return {k: list(rows.values()) for k, rows in keys.items()}


def _content(row):
    return tuple(row[c] for c in EXTRACT_COLUMNS)


def test_row_versions_and_changes_by_age(spark, folder):
    want, ages = [], defaultdict(lambda: [0, 0])
    for rows in _by_key(type_legacy(Tables(spark, folder).extract_files)).values():
        versions = []
        for i, r in enumerate(rows):
            if i and _content(r) == _content(rows[i - 1]):
                versions[-1][1] = r["file_id"]
            else:
                versions.append([r["file_id"], r["file_id"], r["downloaded_at"], r])
            if i:
                days = (rows[i - 1]["downloaded_at"] - rows[i - 1]["created_at"]) / dt.timedelta(days=1)
                ages[int(days // 30 * 30)][0] += 1
                ages[int(days // 30 * 30)][1] += _content(r) != _content(rows[i - 1])
        ends = [v[2] for v in versions[1:]] + [None]
        want += [(n + 1, *v[:3], end, *_content(v[3])) for n, (v, end) in enumerate(zip(versions, ends))]
    got = history_jobs.extract_row_versions(spark, folder)
    assert_same_rows(rows_of(got), sorted(want, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r)))
    assert {r.age_from: [r.compared, r.changed] for r in history_jobs.changes_by_age(spark, folder).collect()} == dict(ages)


def test_latest_versions_are_the_upserted_rows(spark, sf0001):
    latest = history_jobs.extract_row_versions(spark, sf0001).where("valid_to IS NULL").select(*EXTRACT_COLUMNS)
    upserted = history_jobs.upsert_history(spark, sf0001).select(*EXTRACT_COLUMNS)
    assert latest.count() > 0
    assert latest.exceptAll(upserted).count() == 0


def test_return_to_earlier_content_is_a_new_version(spark):
    columns = ", ".join(f"cast(null as {f.dataType.simpleString()}) as {f.name}" if f.name not in ("step_id", "status") else f.name
                        for f in EXTRACT_SCHEMA.fields)
    files = spark.sql(f"""SELECT line_no, file_id, timestamp_ntz'2025-01-01' + make_dt_interval(file_id) AS downloaded_at, {columns}
        FROM VALUES (1L, 1L, 7L, 'a'), (2L, 1L, 7L, 'b'), (3L, 2L, 7L, 'b'), (4L, 4L, 7L, 'a'), (5L, 5L, 7L, 'a') t(line_no, file_id, step_id, status)""")
    got = row_versions.row_versions(files).orderBy("version").select("version", "first_file", "last_file", "status").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, "a"), (2, 2, 2, "b"), (3, 4, 5, "a")]


def test_backlog_trend(spark, folder):
    t = Tables(spark, folder)
    groups = {r.case_id: r.workgroup for r in t.cases.collect()}
    steps = [r for r in t.steps.select("case_id", "created_at", "completed_at", "due_at").collect() if r.created_at and r.case_id in groups]
    want = {}
    for m in range(1, 13):
        lo, hi = dt.datetime(2025, m, 1), dt.datetime(2025 + m // 12, m % 12 + 1, 1)
        for g in set(groups.values()):
            want[g, lo.date()] = [0, 0, 0, 0]
        for r in steps:
            end = r.completed_at and max(r.completed_at, r.created_at)
            row = want[groups[r.case_id], lo.date()]
            row[0] += lo <= r.created_at < hi
            row[1] += end is not None and lo <= end < hi
            is_open = r.created_at < hi and (end is None or end >= hi)
            row[2] += is_open
            row[3] += is_open and r.due_at is not None and r.due_at < hi
    got = {(r.workgroup, r.month): [r.opened, r.closed, r.open_end, r.overdue_end] for r in report_jobs.backlog_trend(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("block", [flow.STEP_BLOCK, 50])
def test_event_transitions(spark, folder, block):
    flows = defaultdict(list)
    for r in Tables(spark, folder).steps.select("case_id", "workflow_id", "step_id", "event_code", "created_at").collect():
        if r.workflow_id is not None and r.event_code is not None:
            flows[r.case_id, r.workflow_id].append(r)
    pairs = defaultdict(list)
    for key, rows in flows.items():
        rows.sort(key=lambda r: r.step_id)
        for a, b in zip(rows, rows[1:]):
            wait = None if a.created_at is None or b.created_at is None else (b.created_at - a.created_at) / dt.timedelta(hours=1)
            pairs[a.event_code, b.event_code].append((key, wait))
    want = {}
    for pair, found in pairs.items():
        waits = sorted(w for _, w in found if w is not None)
        want[pair] = (len(found), len({k for k, _ in found}), round(waits[(len(waits) - 1) // 2], 6) if waits else None)
    got = {(r.from_code, r.to_code): (r.transitions, r.workflows, None if r.median_wait_hours is None else round(r.median_wait_hours, 6))
           for r in flow.event_transitions(Tables(spark, folder).steps, block).collect()}
    assert got == want and want
