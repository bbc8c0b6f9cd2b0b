"""The refresh diff and its reports against a brute-force computation."""

from __future__ import annotations

import datetime as dt

import pytest

from casetrail.operators import history as hist
from casetrail.plans import history_jobs
from casetrail.plans import refresh as jobs
from casetrail.plans.standard import STANDARD_REFRESH
from casetrail.schema import EXTRACT_COLUMNS
from casetrail.sources.tables import Tables


def _month(ts):
    return None if ts is None else dt.date(ts.year, ts.month, 1)


def _inputs(spark, folder):
    t = Tables(spark, folder)
    fresh = [r.asDict() for r in jobs.fresh_rows(t, STANDARD_REFRESH.extract_params()).collect()]
    old = [r.asDict() for r in hist.migrate(jobs.legacy_history(t)).collect()]
    return {(r["step_id"], r["workflow_id"]): r for r in fresh}, {(r["step_id"], r["workflow_id"]): r for r in old}


def _expected_diff(fresh, old):
    out = {}
    for k in set(fresh) | set(old):
        f, o = fresh.get(k), old.get(k)
        if f and not o:
            out[k] = ("new", 0, _month(f["created_at"]))
        elif o and not f:
            out[k] = ("history_only", 0, _month(o["created_at"]))
        else:
            n = sum(1 for c in EXTRACT_COLUMNS if f[c] != o[c])
            out[k] = ("unchanged" if n == 0 else "changed", n, _month(f["created_at"]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_diff(spark, request, folder):
    tables = request.getfixturevalue(folder)
    fresh, old = _inputs(spark, tables)
    want = _expected_diff(fresh, old)
    got = {(r.step_id, r.workflow_id): (r.change, r.changed_columns)
           for r in history_jobs.history_diff(spark, tables).collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    kinds = {v[0] for v in want.values()}
    assert {"new", "changed", "history_only"} <= kinds


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_reconciliation(spark, request, folder):
    tables = request.getfixturevalue(folder)
    fresh, old = _inputs(spark, tables)
    want = {}
    for change, _, month in _expected_diff(fresh, old).values():
        want.setdefault(month, {"new": 0, "changed": 0, "unchanged": 0, "history_only": 0})[change] += 1
    got = {}
    for r in history_jobs.refresh_reconciliation(spark, tables).collect():
        got[r.month] = {"new": r.new, "changed": r.changed, "unchanged": r.unchanged,
                        "history_only": r.history_only}
        assert r.fresh_rows == r.new + r.changed + r.unchanged
        assert r.history_rows == r.changed + r.unchanged + r.history_only
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_superseded_rows(spark, request, folder):
    tables = request.getfixturevalue(folder)
    fresh, old = _inputs(spark, tables)
    groups = {}
    for f in fresh.values():
        if f["workflow_id"] is not None:
            groups[(_month(f["created_at"]), f["case_id"], f["workflow_id"])] = f["step_id"]
    want = set()
    for k, o in old.items():
        if o["workflow_id"] is None or k in fresh:
            continue
        g = (_month(o["created_at"]), o["case_id"], o["workflow_id"])
        if g in groups:
            want.add((o["step_id"], o["workflow_id"], o["case_id"], g[0], groups[g]))
    got = {tuple(r) for r in history_jobs.superseded_history_rows(spark, tables).collect()}
    assert got == want and len(want) > 0
