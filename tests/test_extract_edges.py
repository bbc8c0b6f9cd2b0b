"""Extract edge cases: code spellings, month edges, NULLs and unknown rows."""

from __future__ import annotations

import datetime as dt

from casetrail.operators import workflows
from casetrail.params import ExtractParams
from casetrail.schema import CASE_SCHEMA, REASON_SCHEMA, STATUS_SCHEMA, STEP_SCHEMA
from tests.conftest import rows_of

T0 = dt.datetime(2025, 2, 1)
LAST_JAN = dt.datetime(2025, 1, 31, 23, 59, 59, 999999)


def _steps(spark, raw):
    """raw: (step_id, case_id, workflow_id, code, created_at, status_id, reason_id, assignee_id)."""
    return spark.createDataFrame(
        [(s, c, w, e, t, None, None, st, r, a, None, None, None, None, f"note {s}")
         for s, c, w, e, t, st, r, a in raw], STEP_SCHEMA)


def _dims(spark):
    cases = spark.createDataFrame([(1, 10, None, None), (2, None, None, None)], CASE_SCHEMA)
    statuses = spark.createDataFrame([(1, "open"), (2, None)], STATUS_SCHEMA)
    reasons = spark.createDataFrame([(1, "late")], REASON_SCHEMA)
    return cases, statuses, reasons


def test_code_spellings_exact_and_lenient(spark):
    raw = [
        (1, 1, 100, "FIL", T0, 1, None, 5),
        (2, 1, 100, "$ct", T0, 1, 1, 6),       # lower case
        (3, 1, 100, "AEDP ", T0, 1, None, 7),  # trailing space
        (4, 1, 100, " $EP", T0, 1, None, 8),   # leading space
        (5, 1, 100, "$EP\t", T0, 1, None, 9),  # trailing tab
    ]
    steps = _steps(spark, raw)
    cases, statuses, reasons = _dims(spark)
    exact = ExtractParams(dt.date(2025, 2, 1), dt.date(2025, 3, 1), (10,))
    got = rows_of(workflows.extract(steps, cases, statuses, reasons, exact), ["step_id", "sub_count", "assignee_id"])
    assert got == [(1, 0, 5)]
    lenient = ExtractParams(dt.date(2025, 2, 1), dt.date(2025, 3, 1), (10,), code_match="lenient")
    got = rows_of(workflows.extract(steps, cases, statuses, reasons, lenient),
                  ["step_id", "sub_count", "assignee_id", "justification", "event_code"])
    # '$ct' and 'AEDP ' become sub-steps; L is step 3, M is step 2.
    assert got == [(1, 2, 7, "late", "FIL")]


def test_month_edges_nulls_and_unknown_rows(spark):
    raw = [
        (10, 1, 200, "FIL", LAST_JAN, 1, None, 1),     # last microsecond of January
        (11, 1, 200, "$CT", T0, 2, None, 2),           # first instant of February
        (12, 1, 200, "FIL", T0, 1, None, 3),
        (13, 1, 200, "$EP", None, 1, None, 4),         # NULL entry time: out of scope
        (14, 2, 300, "FIL", T0, 1, None, 5),           # case with NULL workgroup
        (15, 3, 300, "FIL", T0, 1, None, 6),           # case absent from cases
        (16, 1, None, "FIL", T0, 7, None, 7),          # unknown status
        (17, 1, None, "FIL", dt.datetime(2025, 3, 1), 1, None, 8),  # on the exclusive end
    ]
    steps = _steps(spark, raw)
    cases, statuses, reasons = _dims(spark)
    params = ExtractParams(dt.date(2025, 1, 20), dt.date(2025, 3, 1), (10,))
    got = rows_of(workflows.extract(steps, cases, statuses, reasons, params),
                  ["step_id", "item_id", "sub_count", "sub_min_created_at", "assignee_id", "status", "created_at"])
    # L (step 11) has status 2, whose label is NULL, so the status falls back
    # to P's label; step 16's status is unknown, so its label is NULL.
    assert sorted(got, key=lambda r: r[0]) == [
        (10, 200, 0, None, 1, "open", LAST_JAN),
        (12, 200, 1, T0, 2, "open", T0),
        (16, 16, 0, None, 7, None, T0),
    ]
