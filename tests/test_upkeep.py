"""Stale rows, analysts' marks, parts of the history and reports on whole lifetimes, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casetrail.plans import cleaning_jobs, extract_jobs, history_jobs, report_jobs
from casetrail.plans import refresh as jobs
from casetrail.plans.incremental import changed_groups, refresh_changed, step_marks
from casetrail.plans.standard import STANDARD_EXTRACT, STANDARD_REFRESH
from casetrail.schema import EXTRACT_COLUMNS
from casetrail.sources.snapshots import SnapshotStore
from casetrail.sources.tables import Tables
from tests.conftest import rows_of


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(jobs.step_part, "__defaults__", (200,))


def _key(row):
    return row["step_id"], row["workflow_id"]


def test_purged_rows(spark, folder, tmp_path):
    tables, store = Tables(spark, folder), SnapshotStore(spark, str(tmp_path))
    got = history_jobs.purge_stale_history(spark, folder, store=store).collect()
    fresh = extract_jobs.monthly_extract(spark, folder).collect()
    keys, steps = {_key(r) for r in fresh}, {r.step_id for r in tables.steps.select("step_id").collect()}
    months = {(r.created_at.date().replace(day=1), r.case_id, r.workflow_id) for r in fresh if r.workflow_id is not None}
    low, high = (dt.datetime.combine(d, dt.time()) for d in (STANDARD_EXTRACT.floor, STANDARD_EXTRACT.end))
    want = []
    for r in history_jobs.migrate_legacy_history(spark, folder).collect():
        if r.workgroup in STANDARD_EXTRACT.workgroups and low <= r.created_at < high and _key(r) not in keys:
            cause = "deleted" if r.step_id not in steps else "superseded" if (r.created_at.date().replace(day=1), r.case_id, r.workflow_id) in months else "moved"
            want.append((r.step_id, r.workflow_id, r.case_id, r.created_at, r.event_code, r.review_mark, cause))
    assert Counter(map(tuple, got)) == Counter(want) and got
    before, after = store.snapshots()
    assert after.rows == before.rows - len(got) == store.read().count()


def test_review_marks(spark, folder, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    got = {_key(r): (r.review_mark, r.outcome, r.changed_columns) for r in history_jobs.carry_review_marks(spark, folder, store=store).collect()}

    def plain(value):
        return value.replace(microsecond=0) if isinstance(value, dt.datetime) else value or None if isinstance(value, str) else value

    fresh = {_key(r): r for r in cleaning_jobs.sanitized_extract(spark, folder).collect()}
    want = {}
    for r in history_jobs.migrate_legacy_history(spark, folder).collect():
        if r.review_mark:
            new = fresh.get(_key(r))
            changed = [c for c in EXTRACT_COLUMNS if new and plain(r[c]) != plain(new[c])]
            want[_key(r)] = r.review_mark, "kept" if not new else "review_again" if changed else "restored", changed
    assert got == want and want
    marks = {_key(r): r.review_mark for r in store.read().where("review_mark != ''").collect()}
    assert marks == {k: mark for k, (mark, outcome, _) in want.items() if outcome != "review_again"}


def test_workflow_lifecycle(spark, folder, monkeypatch):
    monkeypatch.setattr("casetrail.operators.lifecycle.IDS_TOGETHER", 50)  # so that workflows span several groups
    tables = Tables(spark, folder)
    teams = {c.case_id: c.workgroup for c in tables.cases.collect()}
    workflows = defaultdict(list)
    for s in sorted(tables.steps.drop("note").where("workflow_id IS NOT NULL").collect(), key=lambda s: s.step_id):
        workflows[s.case_id, s.workflow_id].append(s)
    want = {}
    for (case, workflow), steps in workflows.items():
        people = [s.assignee_id for s in steps if s.assignee_id is not None]
        opened = min((s.created_at for s in steps if s.created_at), default=None)
        waiting = sum(s.completed_at is None for s in steps)
        closed = None if waiting else max(s.completed_at for s in steps)
        days = (closed - opened).total_seconds() / 86400 if closed and opened else None
        want[case, workflow] = (teams.get(case), len(steps), sum(s.event_code in ("$CT", "$EP", "AEDP") for s in steps),
                                len({(s.created_at.year, s.created_at.month) for s in steps if s.created_at}), len(set(people)),
                                sum(a != b for a, b in zip(people, people[1:])), opened, waiting, closed, days and round(days, 6))
    got = {tuple(r)[:2]: (*tuple(r)[2:-1], r.lead_days and round(r.lead_days, 6)) for r in report_jobs.workflow_lifecycle(spark, folder).collect()}
    assert got == want


def test_completion_curve(spark, folder):
    end, ages = dt.datetime(2026, 1, 20), defaultdict(list)
    for s in Tables(spark, folder).steps.drop("note").collect():
        if s.event_code is not None and s.created_at and s.created_at < end:
            done = s.completed_at is not None and s.completed_at < end
            ages[s.event_code].append((max(0, ((s.completed_at if done else end) - s.created_at) // dt.timedelta(days=1)), done))
    want = {}
    for code, own in ages.items():
        share = 1.0
        for day in sorted({a for a, done in own if done}):
            risk, completed = sum(a >= day for a, _ in own), sum(done and a == day for a, done in own)
            share *= 1 - completed / risk
            want[code, day] = risk, completed, share
    got = {(r.event_code, r.day): (r.at_risk, r.completed, r.open_share) for r in report_jobs.completion_curve(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-12) for k in want)


def test_only_changed_parts_are_written(spark, sf0001, tmp_path, small_parts):
    tables, store = Tables(spark, sf0001), SnapshotStore(spark, str(tmp_path))
    first = jobs.refresh(tables, store, STANDARD_REFRESH).snapshot
    assert len(first.parts) > 5
    again = jobs.refresh(tables, store, STANDARD_REFRESH.with_as_of(dt.date(2026, 1, 21)), label="next")
    changed = {p for p in again.snapshot.parts if again.snapshot.parts[p] != first.parts.get(p)}
    assert len(changed) < len(first.parts) / 2 and again.audit["rows_kept"] == store.read().count()
    step = store.read().where("workgroup IS NOT NULL").head()
    fresh = store.read().where(F.col("step_id") == step.step_id).withColumn("note", F.lit("edited"))
    edited = jobs.publish_changes(SnapshotStore(spark, str(tmp_path)), fresh, "edit", "edit")
    assert {p for p, path in edited.snapshot.parts.items() if path != again.snapshot.parts[p]} == {step.step_id // 200}
    assert edited.audit["replaced"] == fresh.count() and edited.snapshot.rows == again.snapshot.rows
    # A reader that opens the store now sees both old and new parts as one history.
    assert SnapshotStore(spark, str(tmp_path)).read().where("note = 'edited'").count() == fresh.count()


def test_added_columns_survive_partial_writes(spark, sf0001, tmp_path, small_parts):
    tables, store = Tables(spark, sf0001), SnapshotStore(spark, str(tmp_path))
    jobs.refresh(tables, store, STANDARD_REFRESH.with_as_of(dt.date(2025, 10, 20)))
    rows = store.read().select("*", F.lit(1.5).alias("why. so"), F.col("step_id").alias("_src"))
    store.publish_parts(rows, jobs.step_part(), label="edited")
    jobs.refresh(tables, store, STANDARD_REFRESH)
    got = store.read()
    assert dict(got.dtypes)["why. so"] == "double" and got.columns[-2:] == ["why. so", "_src"]
    fresh = extract_jobs.monthly_extract(spark, sf0001).select("step_id", "workflow_id").collect()
    keys = {_key(r) for r in fresh}
    assert all((r["why. so"], r["_src"]) == ((None, None) if _key(r) in keys else (1.5, r.step_id)) for r in got.collect())


def test_refresh_of_changed_groups_equals_a_full_one(spark, sf0001, tmp_path, small_parts):
    tables, before = Tables(spark, sf0001), Tables(spark, sf0001)
    gone = F.col("step_id") % 97 == 3
    before.steps = tables.steps.where("step_id % 89 != 1").withColumn("assignee_id", F.when(gone, F.lit(-5)).otherwise(F.col("assignee_id")))
    stores = [SnapshotStore(spark, str(tmp_path / name)) for name in ("part", "full")]
    marks = SnapshotStore(spark, str(tmp_path / "marks"))
    for store in stores:
        jobs.refresh(before, store, STANDARD_REFRESH)
    marks.publish(step_marks(before, STANDARD_REFRESH))
    groups = refresh_changed(tables, stores[0], marks, STANDARD_REFRESH).collect()
    jobs.publish_changes(stores[1], jobs.fresh_rows(tables, STANDARD_REFRESH.extract_params()), "full", "full")
    assert rows_of(stores[0].read()) == rows_of(stores[1].read())
    scoped = extract_jobs.scoped_steps(spark, sf0001).collect()
    new = Counter((s.month, s.case_id) for s in scoped if s.step_id % 89 == 1)
    edited = Counter((s.month, s.case_id) for s in scoped if s.step_id % 97 == 3 and s.step_id % 89 != 1)
    total = Counter((s.month, s.case_id) for s in scoped)
    assert {(g.month, g.case_id): (g.steps, g.new_steps, g.edited_steps, g.gone_steps) for g in groups} == {
        k: (total[k], new[k], edited[k], 0) for k in new | edited}
    assert refresh_changed(tables, stores[0], marks, STANDARD_REFRESH).count() == 0


def test_a_step_that_moves_changes_both_groups(spark):
    schema = "step_id bigint, month date, case_id bigint, mark bigint"
    one, two = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    before = spark.createDataFrame([(1, one, 7, 5), (2, one, 7, 5), (3, one, 8, 5)], schema)
    now = spark.createDataFrame([(1, two, 7, 6), (2, one, 7, 5)], schema)
    assert rows_of(changed_groups(now, before)) == [(one, 7, 1, 0, 0, 1), (one, 8, 0, 0, 0, 1), (two, 7, 1, 0, 1, 0)]
