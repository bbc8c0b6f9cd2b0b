"""The monthly extract and its parts, against reference SQL and hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest

from casetrail.operators import workflows
from casetrail.operators.periods import month_window_bounds, month_windows
from casetrail.params import ExtractParams
from casetrail.plans import extract_jobs
from casetrail.plans.sql import load_sql
from casetrail.schema import CASE_SCHEMA, EXTRACT_COLUMNS, REASON_SCHEMA, STATUS_SCHEMA, STEP_SCHEMA
from tests.conftest import assert_same_rows, duck_rows, rows_of

ORACLE_QUERIES = [
    ("scoped_steps", extract_jobs.scoped_steps),
    ("step_classes", extract_jobs.step_classes),
]


@pytest.mark.parametrize("name,job", ORACLE_QUERIES, ids=[n for n, _ in ORACLE_QUERIES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job):
    tables = request.getfixturevalue(folder)
    df = job(spark, tables)
    got = rows_of(df)
    want = duck_rows(load_sql(name), tables, df.columns)
    assert len(got) > 0
    assert_same_rows(got, want, name)


def test_extract_schema_is_the_26_columns(spark, sf0001):
    df = extract_jobs.monthly_extract(spark, sf0001)
    assert df.columns == EXTRACT_COLUMNS
    types = dict(df.dtypes)
    assert types["workgroup"] == "int" and types["sub_count"] == "bigint"
    assert types["created_at"] == "timestamp_ntz"


def test_keys_unique_and_lenient_codes_differ(spark, sf001):
    exact = extract_jobs.monthly_extract(spark, sf001)
    assert exact.count() == exact.select("step_id").distinct().count()
    lenient = extract_jobs.extract_case_insensitive_codes(spark, sf001)
    assert rows_of(lenient) != rows_of(exact)


def _d(s):
    return dt.datetime.fromisoformat(s) if s else None


def _hand_tables(spark):
    # step_id, case_id, workflow_id, event_code, created_at, status_id, reason_id, assignee_id
    raw = [
        (1, 1, 100, "A", "2025-01-10", 1, 2, 7),
        (2, 1, 100, "B", "2025-01-05", 2, None, 6),
        (3, 1, 100, "$CT", "2025-01-20", 2, 1, 8),
        (4, 1, 100, "$EP", "2025-01-12", 9, None, None),
        (5, 1, 100, "A", "2025-02-01", 1, None, 7),
        (6, 1, 100, "AEDP", "2025-02-02", 2, None, 9),
        (7, 1, 100, "$CT", "2025-03-01", 2, 1, 9),
        (8, 1, None, "A", "2025-01-31", 2, 1, 5),
        (9, 1, None, "$CT", "2025-01-31", 1, None, 5),
        (10, 1, 100, None, "2025-01-25", 2, 2, 4),
        (11, 2, 200, "A", "2025-01-20", 1, None, 3),
        (12, 1, None, "A", "2025-03-10", 1, None, 3),
        (13, 1, 101, "A", "2025-03-09", 1, 1, 3),
    ]
    steps = spark.createDataFrame(
        [(s, c, w, e, _d(t), None, None, st, r, a, None, None, None, None, None) for s, c, w, e, t, st, r, a in raw],
        STEP_SCHEMA,
    )
    cases = spark.createDataFrame([(1, 10, None, None), (2, 99, None, None)], CASE_SCHEMA)
    statuses = spark.createDataFrame([(1, "open"), (2, "done")], STATUS_SCHEMA)
    reasons = spark.createDataFrame([(1, "late"), (2, "moved")], REASON_SCHEMA)
    return steps, cases, statuses, reasons


def test_hand_computed_extract(spark):
    steps, cases, statuses, reasons = _hand_tables(spark)
    params = ExtractParams(dt.date(2025, 1, 15), dt.date(2025, 3, 10), (10,))
    df = workflows.extract(steps, cases, statuses, reasons, params)
    got = rows_of(df, ["step_id", "item_id", "sub_count", "sub_min_created_at", "sub_max_created_at",
                       "assignee_id", "status", "justification"])
    assert sorted(got, key=lambda r: r[0]) == [
        (1, 100, 2, _d("2025-01-12"), _d("2025-01-20"), 7, "open", "late"),
        (5, 100, 1, _d("2025-02-02"), _d("2025-02-02"), 9, "done", None),
        (8, 8, 0, None, None, 5, "done", None),
        (13, 101, 0, None, None, 3, "open", None),
    ]


def test_hand_computed_reports(spark):
    steps, cases, *_ = _hand_tables(spark)
    params = ExtractParams(dt.date(2025, 1, 15), dt.date(2025, 3, 10), (10,))
    orphans = rows_of(workflows.orphan_substep_months(steps, cases, params))
    assert orphans == [(dt.date(2025, 3, 1), 1, 100, 1, _d("2025-03-01"), _d("2025-03-01"))]
    dropped = rows_of(workflows.dropped_steps(steps, cases, params), ["step_id", "reason"])
    assert sorted(dropped) == [(2, "not_first_principal"), (7, "no_principal_in_month"), (9, "standalone_sub"),
                               (10, "null_code")]


def test_rejects_bad_parameters(spark):
    steps, cases, statuses, reasons = _hand_tables(spark)
    with pytest.raises(ValueError, match="empty"):
        workflows.extract(steps, cases, statuses, reasons, ExtractParams(dt.date(2025, 1, 1), dt.date(2025, 2, 1), ()))
    with pytest.raises(ValueError, match="not after"):
        workflows.extract(steps, cases, statuses, reasons,
                          ExtractParams(dt.date(2025, 1, 15), dt.date(2025, 1, 15), (10,)))


def test_whole_range_equals_union_of_months(spark, sf001):
    params = ExtractParams(dt.date(2025, 1, 15), dt.date(2025, 6, 10), (117, 142, 175, 207, 231, 262, 296, 334))
    from casetrail.sources.tables import Tables

    t = Tables(spark, sf001)
    whole = rows_of(workflows.extract(t.steps, t.cases, t.statuses, t.reasons, params))
    parts = []
    for lo, hi in month_window_bounds(params.start, params.end):
        p = params.with_range(max(lo, params.start) if lo == params.floor else lo, hi)
        parts += rows_of(workflows.extract(t.steps, t.cases, t.statuses, t.reasons, p))
    assert sorted(parts, key=str) == sorted(whole, key=str)


def test_month_windows(spark):
    got = rows_of(month_windows(spark, dt.date(2025, 1, 15), dt.date(2025, 3, 10)))
    assert got == [(dt.date(2025, 1, 1), dt.date(2025, 2, 1)), (dt.date(2025, 2, 1), dt.date(2025, 3, 1)),
                   (dt.date(2025, 3, 1), dt.date(2025, 3, 10))]
    got = rows_of(month_windows(spark, dt.date(2024, 12, 1), dt.date(2025, 2, 1)))
    assert got == [(dt.date(2024, 12, 1), dt.date(2025, 1, 1)), (dt.date(2025, 1, 1), dt.date(2025, 2, 1))]
    assert month_window_bounds(dt.date(2025, 1, 15), dt.date(2025, 3, 10))[0] == (dt.date(2025, 1, 1),
                                                                                 dt.date(2025, 2, 1))
    with pytest.raises(ValueError):
        month_windows(spark, dt.date(2025, 1, 15), dt.date(2025, 1, 15))


def test_time_filter_reaches_the_scan_and_no_python(spark, sf001):
    df = extract_jobs.monthly_extract(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # P, L and M come from the aggregate, standalone steps are groups of one:
    # the steps are scanned once.
    assert plan.count("steps.parquet") == 1
