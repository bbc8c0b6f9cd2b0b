"""Data-quality checks on the steps and on the legacy text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from casetrail.functions.codes import is_sub_step, near_sub_code
from casetrail.functions.legacy import legacy_key_text, parse_legacy_integer, parse_legacy_timestamp
from casetrail.functions.text import NULL_TOKENS
from casetrail.functions.timestamps import SPREADSHEET_FLOOR, month_of, ntz_literal
from casetrail.params import DEFAULT_SUB_CODES
from casetrail.schema import INTEGER_COLUMNS, TIMESTAMP_COLUMNS

STEP_CHECKS = ("created_at_null", "event_code_null", "unknown_case", "unknown_status", "unknown_reason",
               "before_1900", "sub_without_workflow", "near_sub_code")


def _marker(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(F.col(key).alias(f"_{name}_key"), F.lit(True).alias(name)).distinct()


def step_check_flags(steps: DataFrame, cases: DataFrame, statuses: DataFrame, reasons: DataFrame,
                     sub_codes=DEFAULT_SUB_CODES) -> DataFrame:
    """Every step with one boolean column per check (True = fails)."""
    floor = ntz_literal(SPREADSHEET_FLOOR)
    joined = (
        steps.join(_marker(cases, "case_id", "_case_ok"), F.col("case_id") == F.col("__case_ok_key"), "left")
        .join(_marker(statuses, "status_id", "_status_ok"), F.col("status_id") == F.col("__status_ok_key"), "left")
        .join(_marker(reasons, "reason_id", "_reason_ok"), F.col("reason_id") == F.col("__reason_ok_key"), "left")
    )
    checks = {
        "created_at_null": F.col("created_at").isNull(),
        "event_code_null": F.col("event_code").isNull(),
        "unknown_case": F.col("_case_ok").isNull(),
        "unknown_status": F.col("status_id").isNotNull() & F.col("_status_ok").isNull(),
        "unknown_reason": F.col("reason_id").isNotNull() & F.col("_reason_ok").isNull(),
        "before_1900": (F.col("due_at") < floor) | (F.col("clock_start_at") < floor) | (F.col("completed_at") < floor),
        "sub_without_workflow": is_sub_step("event_code", sub_codes) & F.col("workflow_id").isNull(),
        "near_sub_code": near_sub_code("event_code", sub_codes),
    }
    return joined.select(*steps.columns, *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()])


def step_check_counts(flags: DataFrame) -> DataFrame:
    """One row per check, all checks present, with the number of failing steps."""
    counts = flags.agg(*[F.count_if(n).alias(n) for n in STEP_CHECKS])
    return counts.unpivot([], list(STEP_CHECKS), "check", "bad_rows").select("check", "bad_rows")


def write_quarantine(flags: DataFrame, path: str) -> dict[str, int]:
    """Write the failing steps to ``path`` and return the failing-step count
    of every check, gathered during the same pass."""
    obs = Observation("step_checks")
    observed = flags.observe(obs, *[F.count_if(n).alias(n) for n in STEP_CHECKS])
    quarantine(observed).write.mode("errorifexists").parquet(path)
    return {n: int(obs.get[n] or 0) for n in STEP_CHECKS}


def quarantine(flags: DataFrame) -> DataFrame:
    """Failing steps with the list of checks each fails."""
    failed = F.filter(F.array(*[F.when(F.col(n), F.lit(n)) for n in STEP_CHECKS]), lambda x: x.isNotNull())
    base = [c for c in flags.columns if c not in STEP_CHECKS]
    return flags.select(*base, failed.alias("failed_checks")).where(F.size("failed_checks") > 0)


def unknown_lookups(steps: DataFrame, cases: DataFrame, statuses: DataFrame, reasons: DataFrame) -> DataFrame:
    """Ids that steps use but the case, status or reason tables lack."""
    def missing(kind: str, col: str, lookup: DataFrame) -> DataFrame:
        # Reduce the steps to one row per referenced id first (map-side), so
        # the anti-join sees ids, not steps, and a hot id costs nothing.
        per_id = steps.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("id")).agg(
            F.count(F.lit(1)).alias("steps"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
        absent = per_id.join(lookup.select(F.col(col).alias("id")), "id", "left_anti")
        return absent.select(F.lit(kind).alias("kind"), "id", "steps", "first_created_at", "last_created_at")

    return missing("case", "case_id", cases).unionByName(missing("status", "status_id", statuses)).unionByName(
        missing("reason", "reason_id", reasons))


LEGACY_TOKEN_COLUMNS = ("event_code", "note", "status", "justification", "review_mark")


def legacy_problems(text: DataFrame, source: str, partition: list[str]) -> DataFrame:
    """Problem counts of one legacy text source, one row per (column, problem)
    with at least one row."""
    checks: dict[tuple[str, str], Column] = {}
    for c in INTEGER_COLUMNS:
        if c not in text.columns:
            continue
        typed = parse_legacy_integer(c, "int" if c == "workgroup" else "bigint")
        checks[(c, "bad_integer")] = F.col(c).isNotNull() & typed.isNull()
        checks[(c, "float_id")] = typed.isNotNull() & F.col(c).endswith(".0")
    for c in TIMESTAMP_COLUMNS:
        if c in text.columns:
            checks[(c, "bad_timestamp")] = F.col(c).isNotNull() & parse_legacy_timestamp(c).isNull()
    tokens = [t for t in NULL_TOKENS if t != ""]
    for c in LEGACY_TOKEN_COLUMNS:
        if c in text.columns:
            checks[(c, "null_token")] = F.col(c).isin(tokens)
    names = {k: f"p{i}" for i, k in enumerate(checks)}
    counts = text.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(names[k]) for k, v in checks.items()])
    labels = F.create_map(*[x for k, n in names.items() for x in (F.lit(n), F.lit(f"{k[0]}|{k[1]}"))])
    long = counts.unpivot([], list(names.values()), "p", "rows").select(
        F.element_at(labels, F.col("p")).alias("what"), "rows")
    keyed = text.select(*partition, legacy_key_text("step_id").alias("_k1"),
                        legacy_key_text("workflow_id").alias("_k2"))
    repeats = keyed.groupBy(*partition, "_k1", "_k2").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("rows")
    ).select(F.lit("step_id|repeated_key").alias("what"), "rows")
    return long.unionByName(repeats).where(F.col("rows") > 0).select(
        F.lit(source).alias("source"),
        F.split_part(F.col("what"), F.lit("|"), F.lit(1)).alias("column"),
        F.split_part(F.col("what"), F.lit("|"), F.lit(2)).alias("problem"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def download_file_audit(files: DataFrame) -> DataFrame:
    """Per downloaded file: time, rows, distinct keys, repeats, months covered
    and keys that no earlier file had."""
    keyed = files.select("file_id", "downloaded_at", legacy_key_text("step_id").alias("_k1"),
                         legacy_key_text("workflow_id").alias("_k2"),
                         month_of(parse_legacy_timestamp("created_at")).alias("month"))
    per_key = keyed.groupBy("file_id", "_k1", "_k2").agg(F.count(F.lit(1)).alias("n"),
                                                         F.max("downloaded_at").alias("downloaded_at"),
                                                         F.min("month").alias("lo"), F.max("month").alias("hi"))
    per_file = per_key.groupBy("file_id").agg(
        F.max("downloaded_at").alias("downloaded_at"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min("lo").alias("first_month"),
        F.max("hi").alias("last_month"),
    )
    first_seen = per_key.groupBy("_k1", "_k2").agg(F.min("file_id").alias("file_id")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("new_keys"))
    return per_file.join(first_seen, "file_id", "left").select(
        "file_id", "downloaded_at", "rows", "keys", (F.col("rows") - F.col("keys")).alias("repeats"),
        "first_month", "last_month", F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
    )
