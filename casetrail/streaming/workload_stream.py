"""A live board of open work, kept current while download files arrive.

A row that arrives again replaces its earlier version in every figure: the one from
the latest file counts, its first line breaking ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of
from casetrail.operators.history import type_legacy
from casetrail.plans.refresh import step_part
from casetrail.schema import HISTORY_KEY
from casetrail.sources.snapshots import SnapshotStore
from casetrail.streaming.latest_rows import LatestRows


def versions(files: DataFrame) -> DataFrame:
    """What the board needs of each downloaded row."""
    return type_legacy(files).select(*HISTORY_KEY, "file_id", "line_no", "workgroup", month_of("created_at").alias("month"), "sub_count",
                                     F.col("completed_at").isNull().alias("open"), "due_at", "sub_max_created_at")


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("_part", "workgroup", "month").agg(
        F.count("*").alias("rows"), F.count_if("open").alias("open_rows"), F.sum("sub_count").alias("sub_steps"),
        F.min(F.when(F.col("open"), F.col("due_at"))).alias("next_due_at"), F.max("sub_max_created_at").alias("last_sub_at"))


def run_workload_stream(files: DataFrame, store: SnapshotStore, checkpoint: str) -> DataFrame:
    """Process the file rows available now; return the board, one row per workgroup and month."""
    latest = LatestRows(store, HISTORY_KEY, [-F.col("file_id"), "line_no"], step_part(), _totals)
    query = (versions(files).writeStream.foreachBatch(latest.apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sums = latest.read_totals()
    if sums is None:
        empty = versions(store.spark.createDataFrame([], files.schema))
        sums = _totals(empty.withColumn("_part", F.lit(0))).drop("_part")
    return sums.groupBy("workgroup", "month").agg(
        *[F.sum(c).alias(c) for c in ("rows", "open_rows", "sub_steps")], F.min("next_due_at").alias("next_due_at"), F.max("last_sub_at").alias("last_sub_at"))
