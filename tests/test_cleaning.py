"""Export cleaning rules, with hand-computed values and laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.text import clean_text
from casetrail.operators.cleaning import blank_null_tokens, nested_as_text, sanitize
from casetrail.plans import cleaning_jobs, extract_jobs
from casetrail.schema import STEP_SCHEMA
from tests.conftest import rows_of


def test_text_rules(spark):
    cases = [
        ("a\x00b\x1fc", "abc"),
        ("a\r\nb\rc", "a\nb\nc"),
        ("a\r\x01\nb", "a\nb"),
        ("a\tb\x7f", "a\tb\x7f"),
        ("  edge  ", "  edge  "),
        ("ação é 🙂", "ação é 🙂"),
        ("", ""),
        (None, None),
        ("\x0b\x0c\x0e", ""),
    ]
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(cases)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text("s").alias("c")).collect()}
    assert [got[i] for i in range(len(cases))] == [b for _, b in cases]


def test_clean_text_is_idempotent_and_keeps_clean_notes(spark, sf001):
    once = cleaning_jobs.clean_text(spark, sf001)
    twice = once.select("step_id", clean_text("note_clean").alias("note_clean"))
    assert rows_of(once) == rows_of(twice)
    steps = spark.read.parquet(f"{sf001}/steps.parquet")
    clean = steps.where(~F.col("note").rlike("[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\r]"))
    joined = clean.join(once, "step_id").where(F.col("note") != F.col("note_clean"))
    assert joined.count() == 0


def test_timestamp_rules(spark):
    rows = [
        (1, dt.datetime(1899, 12, 31, 23, 59, 59)),
        (2, dt.datetime(1900, 1, 1)),
        (3, dt.datetime(2025, 1, 1, 1, 2, 3, 999000)),
        (4, dt.datetime(2025, 1, 31, 23, 59, 59, 999999)),
        (5, None),
        (6, dt.datetime(1823, 5, 1)),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("i", T.IntegerType()),
                                                   T.StructField("t", T.TimestampNTZType())]))
    text = {int(r.i): r.t for r in sanitize(df, as_text=True).collect()}
    assert text == {1: None, 2: "1900-01-01 00:00:00", 3: "2025-01-01 01:02:03", 4: "2025-01-31 23:59:59",
                    5: None, 6: None}
    typed = {r.i: r.t for r in sanitize(df).collect()}
    assert typed[3] == dt.datetime(2025, 1, 1, 1, 2, 3, 999000) and typed[1] is None


def test_zoned_timestamp_becomes_utc_wall_clock(spark):
    df = spark.sql("SELECT TIMESTAMP '2025-01-01 00:00:00-03:00' AS t")
    got = sanitize(df, as_text=True).collect()[0].t
    assert got == "2025-01-01 03:00:00"


def test_nested_and_binary(spark):
    df = spark.createDataFrame([([1, 2], bytearray(b"\x01\xff"), {"a": None})],
                               "a array<int>, b binary, m map<string,int>")
    r = sanitize(df).collect()[0]
    assert r.a == "[1,2]" and r.b == "01FF"


def test_stringify_nested_format(spark):
    row = (1, 2, None, "$CT", None, None, None, 5, None, 10007, None, 10021, 10007, None, None)
    steps = spark.createDataFrame([row, (2, 2, None, None, *[None] * 11)], STEP_SCHEMA)
    got = {r.step_id: r for r in nested_as_text(steps).collect()}
    assert got[1].persons_text == "[10007,null,10021,10007]"
    assert got[1].refs_text == '{"status_id":5}'
    assert got[1].code_hex == "244354"
    assert got[2].refs_text == "{}" and got[2].code_hex is None


def test_null_tokens_are_opt_in(spark):
    df = spark.createDataFrame([("NA",), (" NA",), ("na",), ("",), ("NULL",), ("x",), (None,)], "s string")
    got = [r.s for r in blank_null_tokens(df).collect()]
    assert got == [None, " NA", "na", None, None, "x", None]


def test_sanitized_extract_keeps_rows_and_types(spark, sf001):
    raw = extract_jobs.monthly_extract(spark, sf001)
    clean = cleaning_jobs.sanitized_extract(spark, sf001)
    assert clean.schema == raw.schema
    assert clean.count() == raw.count()
    floor = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    ts_cols = [f.name for f in clean.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    assert clean.where(F.greatest(*[F.col(c) < floor for c in ts_cols])).count() == 0


def test_clean_text_properties_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(["a", " ", "\t", "\n", "\r", "\x00", "\x01", "\x0b", "\x1f", "\x7f", "é", "́",
                                "🙂", '"', ",", "\\"])

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(st.text(alphabet, max_size=12), min_size=1, max_size=6))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
        once = df.select("i", clean_text("s").alias("s"))
        twice = once.select("i", clean_text("s").alias("s"))
        a = sorted(map(tuple, once.collect()))
        assert a == sorted(map(tuple, twice.collect()))
        for i, s in a:
            assert "\r" not in s and not any(ord(ch) < 32 and ch not in "\t\n" for ch in s)
            original = texts[i]
            kept = "".join(ch for ch in original if not (ord(ch) < 32 and ch not in "\t\n\r"))
            assert s == kept.replace("\r\n", "\n").replace("\r", "\n")

    check()


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    base = rows_of(extract_jobs.monthly_extract(spark, sf001))
    stamps = rows_of(cleaning_jobs.clean_timestamps(spark, sf001))
    zoned = spark.sql("SELECT TIMESTAMP '2025-01-01 00:00:00-03:00' AS t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert rows_of(extract_jobs.monthly_extract(spark, sf001)) == base
        assert rows_of(cleaning_jobs.clean_timestamps(spark, sf001)) == stamps
        assert sanitize(zoned, as_text=True).collect()[0].t == "2025-01-01 03:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_changes_of_the_session_zone_move_no_timestamp(spark):
    from casetrail.functions.timestamps import format_to_second, to_utc_wall_clock

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        wall = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00.5' AS t")
        assert wall.select(format_to_second("t").alias("x")).head().x == "2025-03-09 02:30:00"
        zoned = spark.sql("SELECT TIMESTAMP '2025-11-02 06:30:00+00:00' AS t")
        assert zoned.select(to_utc_wall_clock("t").cast("string").alias("x")).head().x == "2025-11-02 06:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
