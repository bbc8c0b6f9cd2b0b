"""Estimates against exact brute force; models on held-out rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from casetrail.operators import estimates, models
from casetrail.plans import extract_jobs, report_jobs
from casetrail.schema import EXTRACT_SCHEMA
from casetrail.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_cases_within_five_percent(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    t = Tables(spark, sf001)
    est = {(r.workgroup, r.month): r for r in report_jobs.approx_distinct_cases(spark, sf001).collect()}
    exact = (t.steps.join(t.cases, "case_id").groupBy("workgroup", F.trunc(F.to_date("created_at"), "month")
                                                      .alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("case_id").alias("d")).collect())
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.workgroup, r.month)]
        assert e.exact_steps == r.n
        assert abs(e.cases_estimate - r.d) <= 0.05 * r.d


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need - 1e-9:
            return v
    return values[-1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_completion_quantiles_within_one_percent(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    extract = extract_jobs.monthly_extract(spark, sf001)
    hours = estimates.completion_hours(extract).collect()
    by_group = {}
    for r in hours:
        by_group.setdefault(r.workgroup, []).append(r.hours)
    got = {r.workgroup: r for r in estimates.completion_quantiles(extract).collect()}
    assert set(got) == set(by_group)
    for g, vals in by_group.items():
        assert got[g].rows == len(vals)
        for q, est in ((0.5, got[g].p50_hours), (0.9, got[g].p90_hours)):
            want = _exact_quantile(vals, q)
            assert math.isclose(est, want, rel_tol=0.01, abs_tol=1e-9), (g, q, est, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_assignees_are_the_busiest(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    extract = extract_jobs.monthly_extract(spark, sf001)
    counts = {}
    for r in extract.where("assignee_id IS NOT NULL").groupBy("workgroup", "assignee_id").count().collect():
        counts.setdefault(r.workgroup, {})[r.assignee_id] = r["count"]
    top = {}
    for r in estimates.top_assignees(extract).collect():
        top.setdefault(r.workgroup, []).append(r)
    for g, persons in counts.items():
        n = sum(persons.values())
        tenth = sorted(persons.values(), reverse=True)[min(10, len(persons)) - 1]
        assert len(top[g]) == min(10, len(persons))
        for r in top[g]:
            assert persons[r.assignee_id] >= tenth - 0.01 * n
            assert abs(r.rows_estimate - persons[r.assignee_id]) <= 0.01 * n


def _built_extract(spark, n=3000):
    """Workflow rows made up for the test: lateness depends on the slack
    between entry and deadline, so a model can learn it."""
    rows = []
    base = dt.datetime(2025, 1, 1)
    for i in range(n):
        created = base + dt.timedelta(hours=i % 2000)
        slack = (i * 37) % 240
        due = created + dt.timedelta(hours=slack)
        took = 120 + ((i * 53) % 60) - 30
        done = created + dt.timedelta(hours=took)
        r = {f.name: None for f in EXTRACT_SCHEMA.fields}
        r.update(workgroup=117 + i % 3, created_at=created, due_at=due, event_code="FIL", item_id=i,
                 workflow_id=i, step_id=i, case_id=i % 50, status_id=1, sub_count=i % 4, completed_at=done)
        rows.append(tuple(r[f.name] for f in EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def test_deadline_model_beats_the_base_rate_on_held_out_rows(spark):
    extract = _built_extract(spark)
    model = models.deadline_miss_model(extract)
    scored = model.scored()
    stats = scored.agg(F.avg("label").alias("rate"),
                       F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
                       F.count(F.lit(1)).alias("n")).collect()[0]
    base = max(stats.rate, 1 - stats.rate)
    assert stats.n > 300
    assert stats.acc > base + 0.1
    assert model.auc() > 0.85


def test_quantiles_of_a_large_group_stay_within_one_percent(spark):
    hours = F.exp(F.col("id") / 20_000.0)  # 0 to 13 in the exponent, over more than 100,000 rows
    rows = spark.range(260_000).select(
        F.lit(1).alias("workgroup"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("created_at"), hours.alias("h"))
    rows = rows.withColumn("completed_at", F.col("created_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("h") * 3600).cast("decimal(18,6)")))
    got = estimates.completion_quantiles(rows).collect()[0]
    assert got.rows == 260_000
    assert math.isclose(got.p50_hours, math.exp(130_000 / 20_000), rel_tol=0.01)
    assert math.isclose(got.p90_hours, math.exp(234_000 / 20_000), rel_tol=0.01)


def test_deadline_scores_can_be_read_after_an_observed_write(spark, sf001):
    from pyspark.sql import Observation

    seen = Observation("before_the_model")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert all(0 <= r.p_late <= 1 for r in report_jobs.deadline_miss_model(spark, sf001).collect())


def test_forecast_counts_months_without_rows_as_zero(spark):
    rows = []
    for group, month in ((1, 1), (1, 2), (1, 3), (1, 4), (2, 1)):
        r = {f.name: None for f in EXTRACT_SCHEMA.fields}
        r.update(workgroup=group, created_at=dt.datetime(2025, month, 5), item_id=1, step_id=1, case_id=1, sub_count=8)
        rows.append(tuple(r[f.name] for f in EXTRACT_SCHEMA.fields))
    out = {r.workgroup: r for r in models.substep_forecast(
        spark.createDataFrame(rows, EXTRACT_SCHEMA), start=dt.date(2025, 1, 1), end=dt.date(2025, 5, 1)).collect()}
    assert out[1].months_used == out[2].months_used == 4
    assert math.isclose(out[1].forecast_sub_steps, 8.0) and out[2].last_actual == 0.0
    assert out[2].forecast_sub_steps == 0.0 and out[2].forecast_month == dt.date(2025, 5, 1)


def test_forecast_follows_a_linear_trend(spark):
    rows = []
    for m in range(1, 9):
        for k in range(m * 10):
            r = {f.name: None for f in EXTRACT_SCHEMA.fields}
            r.update(workgroup=117, created_at=dt.datetime(2025, m, 1 + k % 27), item_id=k, workflow_id=k,
                     step_id=m * 1000 + k, case_id=1, sub_count=1)
            rows.append(tuple(r[f.name] for f in EXTRACT_SCHEMA.fields))
    extract = spark.createDataFrame(rows, EXTRACT_SCHEMA)
    out = models.substep_forecast(extract, end=dt.date(2025, 9, 1)).collect()[0]
    assert out.forecast_month == dt.date(2025, 9, 1)
    assert math.isclose(out.forecast_sub_steps, 90.0, rel_tol=1e-9)
    assert math.isclose(out.backtest_abs_error, 0.0, abs_tol=1e-9)


def test_saved_deadline_model_scores_like_the_trained_one(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    path = str(tmp_path / "model")
    scored = report_jobs.deadline_miss_model(spark, sf001, model_dir=path)
    loaded = PipelineModel.load(path)
    held_out = models.deadline_features(extract_jobs.monthly_extract(spark, sf001)).where(F.col("held_out"))
    again = loaded.transform(held_out).select("step_id", "workflow_id", "prediction")
    a = sorted((r.step_id, r.workflow_id, r.prediction) for r in scored.collect())
    b = sorted((r.step_id, r.workflow_id, r.prediction) for r in again.collect())
    assert a == b and len(a) > 0
