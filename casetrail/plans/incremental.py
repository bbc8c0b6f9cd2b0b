"""A refresh that extracts only what changed since the previous one.

Each run leaves a mark, a hash of all columns, for every step in scope. The next
run compares marks: a month of a case is extracted anew if one of its steps is
new, edited or gone. All other groups would give the rows that the history has
already, so the result is that of a full refresh with the same parameters. A
changed case, status or reason table isn't noticed; that calls for a full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of
from casetrail.operators.workflows import scoped_steps
from casetrail.params import RefreshParams
from casetrail.plans.refresh import fresh_rows, publish_changes
from casetrail.schema import STEP_COLUMNS
from casetrail.session import fresh_dir
from casetrail.sources.snapshots import SnapshotStore
from casetrail.sources.tables import Tables


def step_marks(tables: Tables, params: RefreshParams) -> DataFrame:
    """``step_id``, its group (``month``, ``case_id``) and its ``mark``, for the steps in scope."""
    steps = scoped_steps(tables.steps, tables.cases, params.extract_params())
    return steps.select("step_id", "month", "case_id", F.xxhash64(*STEP_COLUMNS, *[F.col(c).isNull() for c in STEP_COLUMNS]).alias("mark"))


def changed_groups(now: DataFrame, before: DataFrame) -> DataFrame:
    """Months of cases whose steps differ between two tables of marks.

    ``steps`` counts a group's steps now, ``new_steps`` those that were nowhere
    before, ``edited_steps`` those that were there with another mark, and
    ``gone_steps`` those that the group had before and hasn't now. Steps are
    compared by id, so a busy case is spread over all tasks.
    """
    version = F.struct("month", "case_id", "mark")
    sides = now.select("step_id", version.alias("n"), F.lit(None).cast("struct<month: date, case_id: bigint, mark: bigint>").alias("b")).unionByName(
        before.select("step_id", F.lit(None).cast("struct<month: date, case_id: bigint, mark: bigint>").alias("n"), version.alias("b")))
    steps = sides.groupBy("step_id").agg(F.max("n").alias("n"), F.max("b").alias("b"))
    is_now, was = F.col("n").isNotNull(), F.col("b").isNotNull()
    moved = was & ~(F.struct("n.month", "n.case_id").eqNullSafe(F.struct("b.month", "b.case_id")))
    places = F.array(
        F.when(is_now, F.struct("n.month", "n.case_id", F.lit(1).alias("here"), (~was).cast("int").alias("new"),
                                (was & (F.col("n.mark") != F.col("b.mark"))).cast("int").alias("edited"), F.lit(0).alias("gone"))),
        F.when(moved, F.struct("b.month", "b.case_id", F.lit(0).alias("here"), F.lit(0).alias("new"), F.lit(0).alias("edited"), F.lit(1).alias("gone"))))
    groups = steps.select(F.explode(places).alias("p")).where("p IS NOT NULL").groupBy("p.month", "p.case_id").agg(
        *[F.sum(f"p.{c}").alias(name) for c, name in (("here", "steps"), ("new", "new_steps"), ("edited", "edited_steps"), ("gone", "gone_steps"))])
    return groups.where("new_steps + edited_steps + gone_steps > 0")


def refresh_changed(tables: Tables, store: SnapshotStore, marks: SnapshotStore, params: RefreshParams) -> DataFrame:
    """Refresh the history in ``store`` from the groups that changed since ``marks`` were published.

    Returns the groups, see :func:`changed_groups`. The new marks are published
    last: a run that stops before that is simply repeated. Without changes nothing
    is published.
    """
    spark, path = tables.spark, fresh_dir(tables.spark, "changed_groups")
    now = step_marks(tables, params)
    changed_groups(now, marks.read()).write.parquet(path)
    groups = spark.read.parquet(path)
    if groups.isEmpty():
        return groups
    month = month_of("created_at")
    keys = groups.select(F.col("month").alias("_month"), F.col("case_id").alias("_case_id"))
    steps = tables.steps.join(keys, (month == F.col("_month")) & (F.col("case_id") == F.col("_case_id")), "left_semi")
    publish_changes(store, fresh_rows(tables, params.extract_params(), steps), f"{params.run_key()};changed={path}", "refresh_changed")
    marks.publish(now, label="step_marks")
    return groups
