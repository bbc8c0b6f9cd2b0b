"""Looking after the history between refreshes: stale rows and analysts' marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.timestamps import month_of, ntz_literal
from casetrail.params import ExtractParams
from casetrail.schema import EXTRACT_SCHEMA


def _same_key(left: str, right: str):
    return (F.col(f"{left}.step_id") == F.col(f"{right}.step_id")) & F.col(f"{left}.workflow_id").eqNullSafe(F.col(f"{right}.workflow_id"))


def stale_rows(history: DataFrame, fresh: DataFrame, steps: DataFrame, params: ExtractParams) -> DataFrame:
    """Rows of ``history`` that an extract with ``params`` no longer yields, with their ``cause``.

    'deleted': the step is gone; 'superseded': the workflow's month has another
    first step now; 'moved': anything else, such as another date, case, workflow
    or event code. Rows that no extract with ``params`` could yield aren't stale.
    """
    reach = (F.col("workgroup").isin(list(params.workgroups)) & (F.col("created_at") >= ntz_literal(params.floor))
             & (F.col("created_at") < ntz_literal(params.end)))
    old = history.where(reach).alias("h").join(fresh.select("step_id", "workflow_id").alias("f"), _same_key("h", "f"), "left_anti")
    there = steps.select(F.col("step_id").alias("_there"))
    months = fresh.where("workflow_id IS NOT NULL").select(
        month_of("created_at").alias("_month"), F.col("case_id").alias("_case"), F.col("workflow_id").alias("_workflow")).distinct()
    found = old.join(there, F.col("step_id") == F.col("_there"), "left").join(
        months, (month_of("created_at") == F.col("_month")) & (F.col("case_id") == F.col("_case")) & (F.col("workflow_id") == F.col("_workflow")), "left")
    cause = F.when(F.col("_there").isNull(), "deleted").when(F.col("_workflow").isNotNull(), "superseded").otherwise("moved")
    return found.withColumn("cause", cause).drop("_there", "_month", "_case", "_workflow")


def without_rows(history: DataFrame, gone: DataFrame) -> DataFrame:
    """``history`` without the rows whose key is in ``gone``."""
    return history.alias("h").join(gone.select("step_id", "workflow_id").alias("g"), _same_key("h", "g"), "left_anti")


def review_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh did to the rows that analysts had marked.

    ``before`` and ``after`` are the history before and after it. A replaced row has
    lost its mark: it is 'restored' if its content is the same, and due for
    'review_again' if it isn't, with the ``changed_columns``. A row that wasn't
    replaced is 'kept'. Timestamps are compared to the second, and a NULL text
    equals an empty one.
    """
    def value(side: str, field: T.StructField):
        column = F.col(f"{side}.{field.name}")
        if isinstance(field.dataType, T.TimestampNTZType):
            return F.date_trunc("second", column)
        return F.coalesce(column, F.lit("")) if isinstance(field.dataType, T.StringType) else column

    marked = before.where("review_mark != ''").alias("b").join(after.alias("a"), _same_key("b", "a"), "left")
    differs = F.filter(F.array(*[F.when(~value("b", f).eqNullSafe(value("a", f)), f.name) for f in EXTRACT_SCHEMA]), lambda c: c.isNotNull())
    kept = F.col("a.step_id").isNull() | F.col("a.review_mark").isNotNull()
    changed = F.when(kept, F.array().cast("array<string>")).otherwise(differs)
    outcome = F.when(kept, "kept").when(F.size(changed) == 0, "restored").otherwise("review_again")
    return marked.select("b.step_id", "b.workflow_id", "b.review_mark", outcome.alias("outcome"), changed.alias("changed_columns"))


def with_restored_marks(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``history`` with the marks of 'restored' rows put back."""
    marks = outcomes.where("outcome = 'restored'").select("step_id", "workflow_id", F.col("review_mark").alias("_mark")).alias("m")
    joined = history.alias("h").join(marks, _same_key("h", "m"), "left")
    return joined.select(*[F.coalesce("h.review_mark", "_mark").alias(c) if c == "review_mark" else F.col(f"h.`{c}`") for c in history.columns])
