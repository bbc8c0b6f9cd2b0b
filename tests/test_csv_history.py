"""The CSV history that spreadsheet users keep: merged and replaced whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.plans.cleaning_jobs import export_text
from casetrail.plans.csv_history import refresh_csv_file
from casetrail.schema import EXTRACT_COLUMNS, HISTORY_COLUMNS
from casetrail.sources.csv_files import read_csv_text, read_header, write_csv_file
from casetrail.sources.legacy_files import LEGACY_HEADER
from tests.conftest import rows_of


def _text_rows(spark, columns, *rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def _history_file(spark, folder, *rows, extra=()):
    path = os.path.join(folder, "history.csv")
    columns = [*HISTORY_COLUMNS, *extra]
    numbered = [{**r, "line_no": str(i)} for i, r in enumerate(rows)]
    write_csv_file(_text_rows(spark, [*columns, "line_no"], *numbered), path, order_by=["line_no"], columns=columns)
    return path


def test_merge_replaces_rows_and_keeps_old_spelling(spark):
    folder = tempfile.mkdtemp(prefix="casetrail-test-")
    path = _history_file(
        spark, folder,
        {"step_id": "1.0", "workflow_id": "7", "note": "old", "review_mark": "seen", "colour": "red"},
        {"step_id": "2.0", "workflow_id": "", "note": 'NA, "x"\nline ', "colour": "blue"},
        {"step_id": "2", "note": "later line of the same key"},
        extra=["colour"],
    )
    with open(path, encoding="utf-8") as fh:
        before = fh.read()
    fresh = _text_rows(spark, EXTRACT_COLUMNS, {"step_id": "1", "workflow_id": "7", "note": "new"},
                       {"step_id": "3", "note": "first"})
    run = refresh_csv_file(spark, fresh, path)
    assert (run.downloaded, run.read, run.kept, run.removed) == (2, 5, 3, 2)
    names = [*HISTORY_COLUMNS, "colour"]
    shown = ["step_id", "workflow_id", "note", "review_mark", "colour"]
    want = [("1", "7", "new", None, None), ("2.0", None, 'NA, "x"\nline ', None, "blue"),
            ("3", None, "first", None, None)]
    assert rows_of(read_csv_text(spark, path, names), shown) == want
    # The old content is kept, and a second run changes nothing.
    kept = [n for n in os.listdir(folder) if n.endswith(".old") and not n.startswith(".")]
    assert len(kept) == 1
    with open(os.path.join(folder, kept[0]), encoding="utf-8") as fh:
        assert fh.read() == before
    refresh_csv_file(spark, fresh, path)
    assert rows_of(read_csv_text(spark, path, names), shown) == want


def test_a_file_keeps_its_headers_separator_encoding_and_added_columns(spark, tmp_path):
    path = str(tmp_path / "historico.csv")
    header = [old for old, _ in LEGACY_HEADER] + ["review_mark", "status", "a.b; \"c\""]
    old = {"id_tramitacao": "1.0", "texto": "velho; não", "status": "mine", header[-1]: "x"}, {"id_tramitacao": "2", "texto": " é\n", "status": "NA"}
    rows = spark.createDataFrame([tuple(r.get(c) for c in header) for r in old], T.StructType([T.StructField(c, T.StringType()) for c in header]))
    write_csv_file(rows, path, sep=";", encoding="ISO-8859-1")
    fresh = _text_rows(spark, EXTRACT_COLUMNS, {"step_id": "1", "note": "novo", "status": "aberto"})
    for _ in range(2):
        run = refresh_csv_file(spark, fresh, path, sep=";", encoding="ISO-8859-1")
        assert (run.downloaded, run.kept) == (1, 2) and read_header(spark, path, ";", "ISO-8859-1") == header
        got = read_csv_text(spark, path, [f"c{i}" for i in range(len(header))], ";", "ISO-8859-1").collect()
        places = [header.index(c) for c in ("id_tramitacao", "texto", "situacao", "status", header[-1])]
        assert {tuple(r[i] for i in places) for r in got} == {("1", "novo", "aberto", None, None), ("2", " é\n", None, "NA", None)}
    new = str(tmp_path / "new.csv")
    refresh_csv_file(spark, fresh, new, sep=";", original_headers=True)
    assert read_header(spark, new, ";") == [*header[:26], "review_mark"]


def test_failed_run_leaves_the_file(spark):
    folder = tempfile.mkdtemp(prefix="casetrail-test-")
    path = _history_file(spark, folder, {"step_id": "1", "note": "old"})
    with open(path, encoding="utf-8") as fh:
        before = fh.read()
    good = _text_rows(spark, EXTRACT_COLUMNS, {"step_id": "1", "note": "new"})
    with pytest.raises(Exception):
        refresh_csv_file(spark, good.withColumn("note", F.raise_error(F.lit("stop")).cast("string")), path)
    broken = good.withColumn("review_mark", F.raise_error(F.lit("stop")).cast("string"))
    with pytest.raises(Exception):
        write_csv_file(broken, path, replace=True)
    with open(path, encoding="utf-8") as fh:
        assert fh.read() == before
    assert [n for n in os.listdir(folder) if not n.startswith(".")] == ["history.csv"]


def test_missing_file_is_a_first_load(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="casetrail-test-"), "history.csv")
    fresh = export_text(spark, sf0001)
    run = refresh_csv_file(spark, fresh, path)
    assert run.removed == 0 and run.kept == run.downloaded == fresh.count() > 0
    blank_as_null = fresh.select(*[F.nullif(c, F.lit("")).alias(c) for c in fresh.columns])
    assert rows_of(read_csv_text(spark, path, HISTORY_COLUMNS), EXTRACT_COLUMNS) == rows_of(blank_as_null)


def test_nothing_to_merge_writes_nothing(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="casetrail-test-"), "history.csv")
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in EXTRACT_COLUMNS))
    run = refresh_csv_file(spark, empty, path)
    assert (run.downloaded, run.kept) == (0, 0) and not os.path.exists(path)
