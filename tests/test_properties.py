"""Properties of keep-first and the upsert on generated rows, against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.operators import history as hist
from casetrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, STEP_SCHEMA
from casetrail.sources.landing import jdbc_custom_schema, month_predicates

# Small key domain so keys repeat; NULL workflows and NULL notes included.
keys = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(100, 102)))
notes = st.one_of(st.none(), st.sampled_from(["", " ", "NA", "a", "b\r\n"]))
row = st.tuples(keys, notes)


def _frame(spark, rows, with_line=True):
    data = []
    for i, ((s, w), note) in enumerate(rows):
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(step_id=s, workflow_id=w, note=note, created_at=dt.datetime(2025, 1, 1 + i % 28))
        data.append(tuple(r[c] for c in HISTORY_COLUMNS) + ((i,) if with_line else ()))
    extra = [T.StructField("line_no", T.LongType())] if with_line else []
    schema = T.StructType(HISTORY_SCHEMA.fields + extra)
    return spark.createDataFrame(data, schema)


def _brute(fresh, old):
    out = {}
    for i, (k, note) in enumerate(old):
        out.setdefault(k, ("old", i, note))
    firsts = {}
    for i, (k, note) in enumerate(fresh):
        firsts.setdefault(k, ("fresh", i, note))
    out.update(firsts)
    return sorted(((k[0], k[1], v[2]) for k, v in out.items()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fresh=st.lists(row, max_size=8), old=st.lists(row, max_size=8), parts=st.integers(1, 3))
def test_upsert_matches_brute_force_and_is_idempotent(spark, fresh, old, parts):
    f = _frame(spark, fresh).repartition(parts)
    o = _frame(spark, old).repartition(parts)
    flagged = hist.upsert_flagged(f.select(*HISTORY_COLUMNS, "line_no"), o.select(*HISTORY_COLUMNS, "line_no"),
                                  fresh_order=[F.col("line_no")], history_order=[F.col("line_no")])
    got = sorted(((r.step_id, r.workflow_id, r.note) for r in flagged.collect()), key=str)
    assert got == _brute(fresh, old)
    audit = hist.merge_audit(flagged).collect()[0]
    assert audit.rows_read == len(fresh) + len(old) == audit.rows_kept + audit.rows_removed
    assert audit.rows_kept == len({k for k, _ in fresh} | {k for k, _ in old})
    result = flagged.select(*HISTORY_COLUMNS)
    again = hist.upsert(f.select(*HISTORY_COLUMNS, "line_no"), result, fresh_order=[F.col("line_no")])
    assert sorted(map(tuple, again.select("step_id", "workflow_id", "note").collect()), key=str) == got


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=10))
def test_keep_first_is_idempotent_and_keys_unique(spark, rows):
    df = _frame(spark, rows)
    once = hist.keep_first(df, ["step_id", "workflow_id"], ["line_no"])
    twice = hist.keep_first(once, ["step_id", "workflow_id"], ["line_no"])
    a = sorted(map(tuple, once.select("step_id", "workflow_id", "note", "line_no").collect()), key=str)
    b = sorted(map(tuple, twice.select("step_id", "workflow_id", "note", "line_no").collect()), key=str)
    assert a == b
    assert len({(r[0], r[1]) for r in a}) == len(a) == len({k for k, _ in rows})


def test_jdbc_month_slices_cover_the_range_once():
    preds = month_predicates("created_at", dt.date(2025, 1, 15), dt.date(2025, 3, 10))
    assert preds == [
        "created_at >= '2025-01-01 00:00:00' AND created_at < '2025-02-01 00:00:00'",
        "created_at >= '2025-02-01 00:00:00' AND created_at < '2025-03-01 00:00:00'",
        "created_at >= '2025-03-01 00:00:00' AND created_at < '2025-03-10 00:00:00'",
    ]
    assert jdbc_custom_schema(STEP_SCHEMA).startswith("step_id BIGINT, case_id BIGINT, workflow_id BIGINT, "
                                                      "event_code STRING, created_at TIMESTAMP_NTZ")


def test_sliced_landing_equals_one_read(spark, sf001):
    from casetrail.sources.landing import read_steps_sliced
    from casetrail.sources.tables import Tables

    steps = Tables(spark, sf001).steps
    lo, hi = dt.date(2025, 1, 1), dt.date(2025, 12, 21)
    sliced = read_steps_sliced(steps, lo, hi)
    single = steps.where((F.col("created_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
                         & (F.col("created_at") < F.lit("2025-12-21").cast("timestamp_ntz")))
    assert sliced.count() == single.count() == sliced.select("step_id").distinct().count()
    assert sliced.exceptAll(single).count() == 0
