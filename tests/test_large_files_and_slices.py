"""Parallel reading of one CSV file, even landing slices and the live board."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from casetrail.operators.history import type_legacy
from casetrail.plans.refresh import step_part
from casetrail.sources import landing
from casetrail.sources.csv_files import read_csv_lines, read_csv_text, write_csv_file
from casetrail.sources.large_csv import read_large_csv, split_record
from casetrail.sources.tables import Tables


def test_split_record():
    assert split_record('a,"b, ""c""\n",,') == ["a", 'b, "c"\n', None, None]
    assert split_record('"x,";"";\\ ', ";") == ["x,", None, "\\ "]
    with pytest.raises(ValueError, match="malformed"):
        split_record('"a"b,c')


@pytest.mark.parametrize("size", ["150", "1g"])
def test_large_csv(spark, tmp_path, size):
    draw = random.Random(4)
    pieces = ["a", "é", ",", '"', "\n", "\r", "\r\n", " ", "NA", "\\", ";", "long text " * 9]
    rows = [["".join(draw.choices(pieces, k=draw.randrange(6))) or None for _ in range(3)] for _ in range(120)]
    rows[60][1] = "one\nvalue\nover several ranges\n" * 30

    def written(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"' if set(value) & set(',"\n') else value

    text = "".join(",".join(map(written, row)) + "\n" for row in [["no", "two\nlines", "x.y"], *rows])
    (tmp_path / "history.csv").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = read_large_csv(spark, str(tmp_path / "history.csv"))
        got = [tuple(r) for r in table.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert table.columns == ["record_no", "first_line", "no", "two\nlines", "x.y"]
    line, want = 3, []
    for n, row in enumerate(rows, 1):
        want.append((n, line, *row))
        line += 1 + sum((v or "").count("\n") for v in row)
    assert sorted(got) == want


@pytest.mark.parametrize("odd", [False, True])
def test_large_file_is_written_and_read_by_several_tasks(spark, tmp_path, odd):
    draw = random.Random(6)
    pieces = ["a", "é", ",", '"', "\n", "\r", " ", "NA", "\\", "long text " * 9]
    rows = [(n, *["".join(draw.choices(pieces, k=draw.randrange(1, 6))) for _ in range(2)]) for n in range(400)]
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "n int, a string, b string").repartition(5)
    path = str(tmp_path / "history.csv")
    assert write_csv_file(table, path, order_by=["n"], columns=["a", "b"]) == len(rows)
    if odd:  # a mark inside a plain value, as in a file edited by hand
        text, path = (tmp_path / "history.csv").read_bytes(), str(tmp_path / "edited.csv")
        (tmp_path / "edited.csv").write_bytes(text + b'5" pipe,x\n')
    want = [r[1:] for r in rows] + [('5" pipe', "x")] * odd
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = read_csv_lines(spark, path)
        assert (table.rdd.getNumPartitions() > 1) != odd
        assert [(r.a, r.b) for r in sorted(table.collect(), key=lambda r: r.line_no)] == want
        assert sorted(map(tuple, read_csv_text(spark, path, ["x.y", "b"]).collect())) == sorted(want)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_a_file_within_one_input_split_is_shared_by_tasks(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text("a,b\n" + "".join(f'{n},"{"x" * 9000}\n{n}"\n' for n in range(2000)))
    table = read_csv_lines(spark, str(path))
    assert path.stat().st_size < 128 << 20 and table.rdd.getNumPartitions() > 1
    assert [(r.a, r.b[9001:]) for r in table.orderBy("line_no").collect()] == [(str(n), str(n)) for n in range(2000)]


def test_large_file_with_semicolons_and_latin_letters(spark, tmp_path):
    rows = [(f"não; {n}", "linha\n" * (n % 3) + "é") for n in range(300)]
    path = str(tmp_path / "historico.csv")
    write_csv_file(spark.createDataFrame(rows, "texto string, `a.b` string"), path, sep=";", encoding="ISO-8859-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        table = read_csv_text(spark, path, ["texto", "a.b"], ";", "ISO-8859-1")
        assert table.rdd.getNumPartitions() > 1 and sorted(map(tuple, table.collect())) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_even_slices(spark, sf001, tmp_path):
    steps, start, end = Tables(spark, sf001).steps, dt.date(2025, 1, 1), dt.date(2025, 12, 21)
    slices = landing.land_evenly(steps, str(tmp_path / "steps"), start, end).orderBy("month", "first_step_id").collect()
    inside = steps.where("created_at >= '2025-01-01' AND created_at < '2025-12-21'")
    landed = spark.read.schema(steps.schema).parquet(str(tmp_path / "steps")).drop("slice")
    assert landed.exceptAll(inside).count() == inside.exceptAll(landed).count() == 0
    total = sum(s.steps for s in slices)
    assert total == inside.count() and 40 <= len(slices) <= 80 and max(s.steps for s in slices) <= 2 * total / len(slices)
    assert all(a.month < b.month or a.last_step_id < b.first_step_id for a, b in zip(slices, slices[1:]))
    few = steps.where("created_at >= '2025-03-01' AND created_at < '2025-12-21'").limit(30).cache()
    assert [s.steps for s in landing.land_evenly(few, str(tmp_path / "few"), start, end).collect()] == [1] * 30
    assert landing.land_evenly(steps.limit(0), str(tmp_path / "none"), start, end).count() == 0


def _board(files):
    """The board from all file rows at once."""
    latest = {}
    for r in sorted(type_legacy(files).drop("note").collect(), key=lambda r: (-r.file_id, r.line_no)):
        latest.setdefault((r.step_id, r.workflow_id), r)
    groups = defaultdict(list)
    for r in latest.values():
        groups[r.workgroup, r.created_at.date().replace(day=1)].append(r)
    return {key: (len(rows), sum(r.completed_at is None for r in rows), sum(r.sub_count for r in rows),
                  min((r.due_at for r in rows if r.completed_at is None and r.due_at), default=None),
                  max((r.sub_max_created_at for r in rows if r.sub_max_created_at), default=None)) for key, rows in groups.items()}
