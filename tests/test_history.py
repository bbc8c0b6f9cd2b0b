"""Legacy import, keep-first, upserts and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casetrail.operators import history as hist
from casetrail.plans import history_jobs
from casetrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, LEGACY_HISTORY_SCHEMA
from tests.conftest import  rows_of

ORACLE_QUERIES = [
    ("legacy_csv_import", history_jobs.legacy_csv_import),
    ("dedup_keep_first", history_jobs.dedup_keep_first),
    ("migrate_legacy_history", history_jobs.migrate_legacy_history),
    ("upsert_history", history_jobs.upsert_history),
    ("merge_history", history_jobs.merge_history),
    ("duplicate_history_keys", history_jobs.duplicate_history_keys),
]


def _history(spark, rows):
    """Typed history rows from (step_id, workflow_id, note) triples."""
    data = []
    for s, w, note in rows:
        r = {c: None for c in HISTORY_COLUMNS}
        r.update(step_id=s, workflow_id=w, note=note, item_id=w if w is not None else s)
        data.append(tuple(r[c] for c in HISTORY_COLUMNS))
    return spark.createDataFrame(data, HISTORY_SCHEMA)


def test_hand_computed_upsert(spark):
    fresh = _history(spark, [(1, 100, "new"), (1, 100, "retry"), (8, None, None), (13, 101, "added")])
    fresh = fresh.withColumn("_pos", F.monotonically_increasing_id())
    old = _history(spark, [(1, 100, "old"), (8, None, "old"), (2, 100, "stale")]).withColumn(
        "line_no", F.monotonically_increasing_id())
    # Order explicitly: fresh by position, history by line.
    flagged = hist.upsert_flagged(fresh.select(*HISTORY_COLUMNS, "_pos"), old.select(*HISTORY_COLUMNS, "line_no"),
                                  fresh_order=[F.col("_pos")], history_order=[F.col("line_no")])
    got = sorted(rows_of(flagged, ["step_id", "workflow_id", "note"]), key=str)
    assert got == sorted([(1, 100, "new"), (8, None, None), (13, 101, "added"), (2, 100, "stale")], key=str)
    audit = hist.merge_audit(flagged).collect()[0].asDict()
    assert audit == {"fresh_rows": 4, "history_rows": 3, "rows_read": 7, "rows_kept": 4, "rows_removed": 3,
                     "replaced": 2}


def test_upsert_laws(spark, sf001):
    up = history_jobs.upsert_history(spark, sf001)
    n = up.count()
    assert n == up.select("step_id", "workflow_id").distinct().count() or n == up.groupBy(
        "step_id", "workflow_id").count().count()
    # Upserting the same files again changes nothing.
    from casetrail.sources.tables import Tables

    t = Tables(spark, sf001)
    again = hist.upsert_files(hist.type_legacy(t.extract_files), up.withColumn("line_no", F.lit(0).cast("bigint")))
    assert rows_of(again) == rows_of(up)


def test_history_only_column_and_legacy_float_key(spark):
    text = spark.createDataFrame(
        [(1, "10", "2025-01-01 00:00:00", None, None, "A", "100.0", "100.0", "5", "1", None, None, "0",
          None, None, None, None, None, None, None, None, None, None, None, "NA", None, None, "OK"),
         (2, "10", "2025-01-01", None, None, "A", "100", "100", "5", "1", None, None, "0",
          None, None, None, None, None, None, None, None, None, None, None, "x", None, None, None)],
        LEGACY_HISTORY_SCHEMA)
    typed = hist.type_legacy(text)
    r = typed.orderBy("line_no").collect()
    assert r[0].workflow_id == 100 and r[0].created_at == dt.datetime(2025, 1, 1) and r[0].note == "NA"
    assert r[1].created_at == dt.datetime(2025, 1, 1)
    first = hist.migrate(typed).collect()
    assert len(first) == 1 and first[0].review_mark == "OK"
    deduped = hist.keep_first_text(text).collect()
    assert len(deduped) == 1 and deduped[0].line_no == 1
    fresh = typed.where("line_no = 2").select(*HISTORY_COLUMNS[:-1])
    merged = hist.upsert(fresh, typed.select(*HISTORY_COLUMNS)).collect()
    assert len(merged) == 1 and merged[0].note == "x" and merged[0].review_mark is None


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    old = _history(spark, [(1, 100, "old"), (1, 100, "dup")])
    assert hist.upsert(empty, old).count() == 1
    assert hist.upsert(old, empty).count() == 1
    assert hist.upsert(empty, empty).count() == 0


def test_merge_download_counts_and_missing_history(spark, sf001, tmp_path):
    from casetrail.plans import refresh as jobs
    from casetrail.sources.snapshots import SnapshotStore
    from casetrail.sources.tables import Tables

    store = SnapshotStore(spark, str(tmp_path / "text_history"))
    run = jobs.merge_download(Tables(spark, sf001), store)
    a = run.audit
    latest = spark.read.parquet(f"{sf001}/extract_files.parquet").agg(F.max("file_id")).collect()[0][0]
    fresh_n = spark.read.parquet(f"{sf001}/extract_files.parquet").where(F.col("file_id") == latest).count()
    assert a["fresh_rows"] == fresh_n
    assert a["history_rows"] == spark.read.parquet(f"{sf001}/history.parquet").count()
    assert a["rows_removed"] == a["rows_read"] - a["rows_kept"] and a["rows_kept"] == store.read().count()
    assert rows_of(store.read()) == rows_of(history_jobs.merge_history(spark, sf001))
    # Without a history the merge keeps the first row of each key of the file.
    only_files = tmp_path / "only_files"
    only_files.mkdir()
    spark.read.parquet(f"{sf001}/extract_files.parquet").write.parquet(str(only_files / "extract_files.parquet"))
    first = jobs.merge_download(Tables(spark, str(only_files)), SnapshotStore(spark, str(tmp_path / "first")))
    assert first.audit["history_rows"] == 0 and first.audit["rows_kept"] <= fresh_n
