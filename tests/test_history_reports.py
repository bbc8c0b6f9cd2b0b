"""Reports on the refreshed history against brute force."""

from __future__ import annotations

import datetime as dt

from casetrail.operators import reports
from casetrail.plans import history_jobs
from casetrail.plans.standard import STANDARD_REFRESH
from casetrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA


def _latest(rows):
    best = {}
    for r in rows:
        if r["workflow_id"] is None:
            continue
        k = (r["case_id"], r["workflow_id"])
        rank = (r["created_at"] is not None, r["created_at"] or dt.datetime.min, r["step_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def test_latest_stale_and_handover(spark, sf001):
    history = history_jobs.refresh_history(spark, sf001)
    rows = [r.asDict() for r in history.collect()]
    latest = _latest(rows)
    got_latest = {(r.case_id, r.workflow_id): r.step_id
                  for r in history_jobs.latest_row_per_workflow(spark, sf001).collect()}
    assert got_latest == {k: v["step_id"] for k, v in latest.items()}

    as_of = STANDARD_REFRESH.as_of
    cutoff = dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time())
    want_stale = set()
    for k, r in latest.items():
        last = max((t for t in (r["sub_max_created_at"], r["created_at"]) if t), default=None)
        if r["completed_at"] is None and last is not None and last < cutoff:
            want_stale.add((k[0], k[1], r["step_id"], (as_of - last.date()).days))
    got_stale = {(r.case_id, r.workflow_id, r.step_id, r.idle_days)
                 for r in reports.stale_open_workflows(history, as_of).collect()}
    assert got_stale == want_stale and want_stale

    series = {}
    for r in rows:
        if r["workflow_id"] is None or r["assignee_id"] is None:
            continue
        month = None if r["created_at"] is None else r["created_at"].date().replace(day=1)
        series.setdefault((r["case_id"], r["workflow_id"]), []).append((month, r["step_id"], r["assignee_id"]))
    want_hand = set()
    for k, items in series.items():
        first = {}
        for item in sorted(items, key=lambda x: x[1]):
            first.setdefault(item[0], item)
        items = sorted(first.values(), key=lambda x: (x[0] is not None, x[0] or dt.date.min))
        for (_, _, a0), (m1, s1, a1) in zip(items, items[1:]):
            if a0 != a1:
                want_hand.add((k[0], k[1], m1, s1, a0, a1))
    got_hand = {tuple(r) for r in reports.assignee_handovers(history).collect()}
    assert got_hand == want_hand and want_hand


def test_handover_ignores_superseded_rows_of_the_month(spark):
    # Made-up history rows for the test: month 2 has a row that was superseded.
    def row(step, month, assignee):
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(step_id=step, workflow_id=7, case_id=1, item_id=7, created_at=dt.datetime(2025, month, 3),
                 assignee_id=assignee, sub_count=0)
        return tuple(r[c] for c in HISTORY_COLUMNS)

    df = spark.createDataFrame([row(1, 1, 10), row(2, 2, 10), row(3, 2, 11)], HISTORY_SCHEMA)
    assert reports.assignee_handovers(df).collect() == []


def test_recently_active_workflows_are_not_stale(spark):
    # Made-up history rows for the test: the newest activity is in either column.
    def row(workflow, created, last_sub):
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(step_id=workflow, workflow_id=workflow, case_id=1, item_id=1, created_at=created,
                 sub_max_created_at=last_sub, sub_count=1)
        return tuple(r[c] for c in HISTORY_COLUMNS)

    old, new = dt.datetime(2025, 1, 3), dt.datetime(2025, 12, 3)
    df = spark.createDataFrame([row(1, old, old), row(2, new, old), row(3, old, new), row(4, old, None)], HISTORY_SCHEMA)
    assert {r.workflow_id for r in reports.stale_open_workflows(df, dt.date(2026, 1, 20)).collect()} == {1, 4}


def test_handover_on_built_rows(spark):
    # Made-up history rows for the test: one workflow over three months.
    def row(step, month, assignee):
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(step_id=step, workflow_id=7, case_id=1, item_id=7, created_at=dt.datetime(2025, month, 3),
                 assignee_id=assignee, sub_count=0)
        return tuple(r[c] for c in HISTORY_COLUMNS)

    df = spark.createDataFrame([row(1, 1, 10), row(2, 2, 10), row(3, 3, 11), row(4, 4, None)], HISTORY_SCHEMA)
    got = [tuple(r) for r in reports.assignee_handovers(df).collect()]
    assert got == [(1, 7, dt.date(2025, 3, 1), 3, 10, 11)]


def test_history_growth_matches_each_snapshot(spark, sf001):
    from casetrail.plans import refresh as jobs
    from casetrail.sources.snapshots import SnapshotStore
    from casetrail.sources.tables import Tables
    import tempfile

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="casetrail-growth-"))
    runs = jobs.replay(Tables(spark, sf001), store, STANDARD_REFRESH,
                       (dt.date(2025, 4, 20), dt.date(2025, 7, 20)))
    got = {r.snapshot_id: r for r in reports.history_growth(store.read_all(), store.entries()).collect()}
    assert sorted(got) == [r.snapshot.snapshot_id for r in runs]
    for run in runs:
        snap = store.read(run.snapshot)
        g = got[run.snapshot.snapshot_id]
        assert g.rows == snap.count() == run.audit["rows_kept"]
        assert g.keys == snap.groupBy("step_id", "workflow_id").count().count()
        assert g.replaced == run.audit["replaced"] and g.rows_read == run.audit["rows_read"]
    assert got[runs[1].snapshot.snapshot_id].rows >= got[runs[0].snapshot.snapshot_id].rows
