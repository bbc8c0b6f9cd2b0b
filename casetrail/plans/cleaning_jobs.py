"""Entry points for export cleaning over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrail.functions.text import clean_text as clean_text_expr
from casetrail.functions.timestamps import blank_before, format_to_second
from casetrail.operators import cleaning
from casetrail.plans.extract_jobs import monthly_extract
from casetrail.plans.standard import STANDARD_EXTRACT
from casetrail.sources.tables import Tables


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every step's note cleaned for export."""
    steps = Tables(spark, tables_dir).steps
    return steps.select("step_id", clean_text_expr("note").alias("note_clean"))


def clean_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every step's timestamps as export text: blank before 1900, to the second."""
    steps = Tables(spark, tables_dir).steps
    cols = ["created_at", "due_at", "clock_start_at", "completed_at"]
    return steps.select("step_id", *[format_to_second(blank_before(c)).alias(c) for c in cols])


def stringify_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List, record and binary values built from each step, as text."""
    return cleaning.nested_as_text(Tables(spark, tables_dir).steps)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy text history with missing-value spellings read as NULL."""
    return cleaning.blank_null_tokens(Tables(spark, tables_dir).history)


def sanitized_extract(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The scheduled extract with export cleaning applied, types kept."""
    return cleaning.sanitize(monthly_extract(spark, tables_dir, params))


def export_text(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """The scheduled extract cleaned and rendered as text, as a download holds it."""
    return cleaning.sanitize(monthly_extract(spark, tables_dir, params), as_text=True)


__all__ = ["clean_text", "clean_timestamps", "stringify_nested", "null_tokens", "sanitized_extract",
           "export_text"]
