"""CSV dialect, snapshots, and the laws of the refresh jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casetrail.operators import history as hist
from casetrail.params import RefreshParams
from casetrail.operators.periods import month_window_bounds
from casetrail.plans import history_jobs, io_jobs
from casetrail.plans import refresh as jobs
from casetrail.plans.standard import STANDARD_REFRESH
from casetrail.schema import HISTORY_SCHEMA
from casetrail.sources import csv_files
from casetrail.sources.snapshots import SnapshotStore
from casetrail.sources.tables import Tables
from tests.conftest import rows_of


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="casetrail-test-")


def test_csv_round_trip_of_awkward_text(spark):
    values = ['a,b', 'say "hi"', "line1\nline2", "back\\slash", "  edge  ", "ação 🙂", "", None, "NA", '"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    path = os.path.join(_tmp(), "x.csv")
    assert csv_files.write_csv_file(df, path) == len(values)
    with open(path, encoding="utf-8") as fh:
        raw = fh.read()
    assert raw.startswith("i,s\n") and "\r" not in raw
    back = {r.i: r.s for r in csv_files.read_csv(spark, path, df.schema).collect()}
    want = {i: (None if v == "" else v) for i, v in enumerate(values)}
    assert back == want
    with pytest.raises(FileExistsError):
        csv_files.write_csv_file(df, path)


def test_zero_rows_give_a_header_only_file(spark):
    df = spark.createDataFrame([], "a string, b string")
    path = os.path.join(_tmp(), "empty.csv")
    assert csv_files.write_csv_file(df, path) == 0
    with open(path, encoding="utf-8") as fh:
        assert fh.read().strip() in ("a,b", "")


def test_history_csv_round_trip(spark, sf001):
    typed = hist.migrate(jobs.legacy_history(Tables(spark, sf001)))
    back = io_jobs.csv_round_trip(spark, sf001)
    empty_to_null = typed.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                                   if f.dataType.simpleString() == "string" else F.col(f.name)
                                   for f in typed.schema.fields])
    assert back.schema == HISTORY_SCHEMA or [f.dataType for f in back.schema] == [f.dataType for f in HISTORY_SCHEMA]
    assert rows_of(back) == rows_of(empty_to_null)


def test_extract_download_file(spark, sf0001):
    path = os.path.join(_tmp(), "extract.csv")
    rows = io_jobs.export_extract_csv(spark, sf0001, path=path)
    back = csv_files.read_csv_text(spark, path, rows.columns)
    want = rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in rows.columns])
    assert rows_of(back) == rows_of(want)
    assert [f.dataType.simpleString() for f in rows.schema] == ["string"] * 26


def test_snapshots_are_whole_or_absent(spark):
    store = SnapshotStore(spark, _tmp())
    assert store.latest() is None
    one = spark.createDataFrame([(1,), (2,)], "x int")
    s1 = store.publish(one, run_key="a")
    staged = store.stage(spark.createDataFrame([(3,)], "x int"))
    assert store.latest().snapshot_id == s1.snapshot_id
    assert sorted(r.x for r in store.read().collect()) == [1, 2]
    s2 = store.commit(staged, run_key="b")
    assert s2.snapshot_id == 2 and [r.x for r in store.read().collect()] == [3]
    assert store.find("a").path == s1.path
    assert sorted(r.x for r in store.read(s1).collect()) == [1, 2]
    # A write that fails publishes nothing and keeps the current snapshot.
    bad = spark.createDataFrame([("x",)], "s string").select(F.col("s").cast("int").alias("x")).select(
        F.assert_true(F.lit(False)).alias("x"))
    with pytest.raises(Exception):
        store.publish(bad)
    assert store.latest().snapshot_id == 2


def test_refresh_laws(spark, sf001):
    t = Tables(spark, sf001)
    store = SnapshotStore(spark, _tmp())
    first = jobs.refresh(t, store, STANDARD_REFRESH)
    a = first.audit
    assert a["rows_read"] == a["rows_kept"] + a["rows_removed"]
    assert a["rows_read"] == a["fresh_rows"] + a["history_rows"]
    rows = store.read(first.snapshot)
    assert rows.groupBy("step_id", "workflow_id").count().where("count > 1").count() == 0
    # A retry after success publishes nothing new.
    again = jobs.refresh(t, store, STANDARD_REFRESH)
    assert again.reused and again.snapshot.snapshot_id == first.snapshot.snapshot_id
    # Upserting the same fresh rows into the result changes nothing.
    fresh = jobs.fresh_rows(t, STANDARD_REFRESH.extract_params())
    redo = hist.upsert(fresh, rows)
    assert rows_of(redo) == rows_of(rows)
    # The audit query agrees with the run.
    audit = history_jobs.merge_audit(spark, sf001).collect()[0].asDict()
    assert audit == a


def test_first_load_and_empty_extract(spark, sf001):
    t = Tables(spark, sf001)
    store = SnapshotStore(spark, _tmp())
    result = jobs.first_load(t, store, STANDARD_REFRESH)
    assert result.audit["rows_removed"] == 0 and result.audit["history_rows"] == 0
    fresh = jobs.fresh_rows(t, STANDARD_REFRESH.extract_params())
    assert rows_of(store.read(), fresh.columns) == rows_of(fresh)
    # A range with no steps leaves the history as it was.
    empty_params = RefreshParams(dt.date(2030, 1, 1), dt.date(2030, 6, 1), 0, STANDARD_REFRESH.workgroups)
    run = jobs.refresh(t, store, empty_params)
    assert run.audit["fresh_rows"] == 0
    assert rows_of(store.read(run.snapshot)) == rows_of(store.read(result.snapshot))


def test_backfill_and_replay(spark, sf001):
    t = Tables(spark, sf001)
    whole = rows_of(history_jobs.refresh_history(spark, sf001))
    store = SnapshotStore(spark, _tmp())
    # A backfill that stopped after two windows resumes there; a later one reads them again.
    for lo, hi in month_window_bounds(STANDARD_REFRESH.start, STANDARD_REFRESH.end)[:2]:
        window = (max(lo, STANDARD_REFRESH.start), hi)
        assert not jobs.refresh(t, store, STANDARD_REFRESH, window=window).reused
    later = STANDARD_REFRESH.with_as_of(STANDARD_REFRESH.as_of + dt.timedelta(days=1))
    assert not jobs.refresh(t, store, later, window=window).reused
    done = jobs.backfill(t, store, STANDARD_REFRESH)
    assert [r.reused for r in done[:3]] == [True, True, False]
    assert rows_of(store.read()) == whole
    # The last replayed run's fresh rows are all in the replayed history.
    replayed = set(rows_of(history_jobs.replay_scheduled_runs(spark, sf001)))
    fresh = rows_of(jobs.fresh_rows(t, STANDARD_REFRESH.extract_params()))
    assert set(fresh) <= replayed


def test_rejects_bad_refresh_parameters(spark, sf0001):
    t = Tables(spark, sf0001)
    store = SnapshotStore(spark, _tmp())
    with pytest.raises(ValueError):
        jobs.refresh(t, store, RefreshParams(dt.date(2025, 1, 15), dt.date(2025, 2, 1), 30, (117,)))
    with pytest.raises(ValueError):
        jobs.refresh(t, store, RefreshParams(dt.date(2025, 1, 15), dt.date(2026, 1, 1), 30, ()))
    assert store.latest() is None


def test_legacy_header_csv_round_trip(spark, sf001):
    from casetrail.sources.legacy_files import LEGACY_HEADER, read_legacy_csv, write_legacy_csv

    # Shuffled on purpose: the writer must restore line order itself.
    text = spark.read.parquet(f"{sf001}/history.parquet").repartition(4)
    for sep in (",", ";"):
        path = os.path.join(_tmp(), "history.csv")
        assert write_legacy_csv(text, path, sep=sep) == text.count()
        with open(path, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n").split(sep)[:2] == [LEGACY_HEADER[0][0], LEGACY_HEADER[1][0]]
        back = read_legacy_csv(spark, path, sep=sep)
        assert back.columns == text.columns
        got = [tuple(r)[1:] for r in back.orderBy("line_no").collect()]
        want = [tuple(None if v == "" else v for v in tuple(r)[1:]) for r in text.orderBy("line_no").collect()]
        assert got == want


def test_refresh_can_blank_legacy_null_spellings(spark, sf001):
    from dataclasses import replace

    t = Tables(spark, sf001)
    kept = jobs.legacy_history(t).where(F.col("note").isin("NA", "NULL", "nan")).count()
    assert kept > 0
    assert jobs.legacy_history(t, blank_null_tokens=True).where(F.col("note").isin("NA", "NULL", "nan")).count() == 0
    params = replace(STANDARD_REFRESH, blank_null_tokens=True)
    assert params.run_key() != STANDARD_REFRESH.run_key()


def test_failed_csv_write_publishes_nothing(spark):
    folder = _tmp()
    path = os.path.join(folder, "bad.csv")
    bad = spark.createDataFrame([(1,)], "x int").select(F.assert_true(F.lit(False)).cast("string").alias("x"))
    with pytest.raises(Exception):
        csv_files.write_csv_file(bad, path)
    assert os.listdir(folder) == []
