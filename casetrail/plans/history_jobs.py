"""Entry points for the history: import, upserts, refreshes and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of, ntz_literal
from casetrail.operators import history as hist
from casetrail.operators import reports, row_versions, upkeep
from casetrail.plans import refresh as jobs
from casetrail.plans.standard import QUARTERLY_AS_OF, STANDARD_REFRESH
from casetrail.schema import HISTORY_COLUMNS, HISTORY_KEY
from casetrail.session import fresh_dir
from casetrail.sources.snapshots import SnapshotStore
from casetrail.sources.tables import Tables


def _store(spark: SparkSession, purpose: str) -> SnapshotStore:
    return SnapshotStore(spark, fresh_dir(spark, purpose))


def _migrated(tables: Tables) -> DataFrame:
    return hist.migrate(jobs.legacy_history(tables))


def _fresh(tables: Tables, params=STANDARD_REFRESH) -> DataFrame:
    return jobs.fresh_rows(tables, params.extract_params())


# -- import ---------------------------------------------------------------

def legacy_csv_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy text history with integers and timestamps parsed, every row kept."""
    return jobs.legacy_history(Tables(spark, tables_dir))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy text history with the earliest line of each key kept."""
    return hist.keep_first_text(Tables(spark, tables_dir).history)


def migrate_legacy_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed history snapshot (first line per key) and read it back."""
    store = _store(spark, "migrate_legacy_history")
    result = jobs.migrate_legacy(Tables(spark, tables_dir), store)
    return store.read(result.snapshot)


def duplicate_history_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on two or more legacy lines, with how many distinct versions."""
    typed = jobs.legacy_history(Tables(spark, tables_dir))
    grouped = typed.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(HISTORY_KEY)]).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*HISTORY_COLUMNS)).alias("versions"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_k0").alias("step_id"), F.col("_k1").alias("workflow_id"), "copies", "versions",
        "first_line", "last_line",
    )


def frozen_history_rows(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """History rows that no refresh can update: workgroup no longer exported,
    or month before the floored start."""
    t = Tables(spark, tables_dir)
    rows = _migrated(t)
    out_of_list = ~F.col("workgroup").isin(list(params.workgroups))
    early = F.col("created_at") < ntz_literal(params.extract_params().floor)
    flagged = rows.select("step_id", "workflow_id", "case_id", "workgroup", "created_at",
                          F.coalesce(out_of_list, F.lit(False)).alias("_wg"),
                          F.coalesce(early, F.lit(False)).alias("_early"))
    cases = t.cases.select("case_id", F.col("workgroup").alias("current_workgroup"))
    cause = (F.when(F.col("_wg") & F.col("_early"), F.lit("both"))
             .when(F.col("_wg"), F.lit("workgroup")).otherwise(F.lit("before_start")))
    return (flagged.where(F.col("_wg") | F.col("_early")).join(cases, "case_id", "left")
            .select("step_id", "workflow_id", "case_id", "workgroup", "created_at", cause.alias("cause"),
                    "current_workgroup"))


# -- upserts and merges ---------------------------------------------------

def upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every downloaded extract file upserted into the typed history."""
    t = Tables(spark, tables_dir)
    return hist.upsert_files(hist.type_legacy(t.extract_files), jobs.legacy_history(t))


def extract_row_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each downloaded extract row, so that an earlier report can be reproduced."""
    return row_versions.row_versions(hist.type_legacy(Tables(spark, tables_dir).extract_files))


def changes_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often downloaded rows still change, by age: the ground for choosing the hold-back."""
    return row_versions.changes_by_age(hist.type_legacy(Tables(spark, tables_dir).extract_files))


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest download into the legacy text history, publish the
    result with its row counts, and read it back, as text."""
    store = _store(spark, "merge_history")
    return store.read(jobs.merge_download(Tables(spark, tables_dir), store).snapshot)


def history_diff(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Each key of the scheduled refresh: new, changed, unchanged or history only."""
    t = Tables(spark, tables_dir)
    return hist.diff(_fresh(t, params), jobs.legacy_history(t), history_order=[F.col("line_no")]).drop("month")


def refresh_reconciliation(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """The scheduled refresh reconciled month by month."""
    t = Tables(spark, tables_dir)
    d = hist.diff(_fresh(t, params), jobs.legacy_history(t), history_order=[F.col("line_no")])
    counts = d.groupBy("month").agg(
        *[F.count_if(F.col("change") == k).alias(k) for k in ("new", "changed", "unchanged", "history_only")]
    )
    return counts.select(
        "month", "new", "changed", "unchanged", "history_only",
        (F.col("new") + F.col("changed") + F.col("unchanged")).alias("fresh_rows"),
        (F.col("changed") + F.col("unchanged") + F.col("history_only")).alias("history_rows"),
    )


def superseded_history_rows(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """History rows left beside a new row because their workflow month now has
    a different first principal step."""
    t = Tables(spark, tables_dir)
    old = _migrated(t).where(F.col("workflow_id").isNotNull()).select(
        "step_id", "workflow_id", "case_id", month_of("created_at").alias("month"))
    fresh = _fresh(t, params).where(F.col("workflow_id").isNotNull())
    fresh_keys = fresh.select("step_id", "workflow_id")
    fresh_groups = fresh.select(month_of("created_at").alias("month"), "case_id", "workflow_id",
                                F.col("step_id").alias("new_step_id"))
    return (old.join(fresh_keys, ["step_id", "workflow_id"], "left_anti")
            .join(fresh_groups, ["month", "case_id", "workflow_id"], "inner")
            .select("step_id", "workflow_id", "case_id", "month", "new_step_id"))


# -- refresh jobs ---------------------------------------------------------

def refresh_history(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Run the scheduled refresh into a new store and read the published snapshot."""
    store = _store(spark, "refresh_history")
    result = jobs.refresh(Tables(spark, tables_dir), store, params)
    return store.read(result.snapshot)


def first_load(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Build the first history from the cleaned extract alone."""
    store = _store(spark, "first_load")
    result = jobs.first_load(Tables(spark, tables_dir), store, params)
    return store.read(result.snapshot)


def merge_audit(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Rows read, kept, removed and replaced by the scheduled refresh."""
    t = Tables(spark, tables_dir)
    return hist.merge_audit(jobs.merge_plan(_fresh(t, params), jobs.legacy_history(t), spark))


def resume_after_stop(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH,
                      store: SnapshotStore | None = None) -> DataFrame:
    """The refresh as it is rerun after a stop: what a stopped run left unpublished
    is ignored, and a run that was published isn't repeated."""
    store = store or _store(spark, "resume_after_stop")
    return store.read(jobs.refresh(Tables(spark, tables_dir), store, params).snapshot)


def replay_scheduled_runs(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH,
                          as_of_dates=QUARTERLY_AS_OF) -> DataFrame:
    """The quarterly refreshes replayed in order; the last one's history."""
    store = _store(spark, "replay_scheduled_runs")
    jobs.replay(Tables(spark, tables_dir), store, params, as_of_dates)
    return store.read()


def backfill_month_by_month(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """The refresh range backfilled one committed month at a time."""
    store = _store(spark, "backfill_month_by_month")
    jobs.backfill(Tables(spark, tables_dir), store, params)
    return store.read()


def snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed history as a snapshot; what a reader then gets."""
    store = _store(spark, "snapshot_publish")
    store.publish(_migrated(Tables(spark, tables_dir)), label="publish")
    return store.read()


def purge_stale_history(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH, store: SnapshotStore | None = None) -> DataFrame:
    """Remove rows that the source no longer yields from the refreshed history.

    The rows go to a quarantine table, whole and with their cause; what is left is
    published, and only parts that lost a row are written.
    """
    tables, store = Tables(spark, tables_dir), store or _store(spark, "purge_stale_history")
    jobs.refresh(tables, store, params)
    extract = params.extract_params()
    quarantine = fresh_dir(spark, "purged_history")
    upkeep.stale_rows(store.read(), _fresh(tables, params), tables.steps, extract).write.parquet(quarantine)
    purged = spark.read.parquet(quarantine)
    _replace_rows(store, purged, lambda rows: upkeep.without_rows(rows, purged), "purge")
    return purged.select("step_id", "workflow_id", "case_id", "created_at", "event_code", "review_mark", "cause")


def carry_review_marks(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH, store: SnapshotStore | None = None) -> DataFrame:
    """Refresh the history, put marks back on rows whose content is the same, and
    return what became of every marked row."""
    tables, store = Tables(spark, tables_dir), store or _store(spark, "carry_review_marks")
    jobs.refresh(tables, store, params)
    path = fresh_dir(spark, "review_outcomes")
    upkeep.review_outcomes(_migrated(tables), store.read()).write.parquet(path)
    outcomes = spark.read.parquet(path)
    _replace_rows(store, outcomes.where("outcome = 'restored'"), lambda rows: upkeep.with_restored_marks(rows, outcomes), "marks")
    return outcomes


def _replace_rows(store: SnapshotStore, touched: DataFrame, change, label: str) -> None:
    """Publish the history with ``change`` applied to the parts that have keys in ``touched``."""
    parts = [r[0] for r in touched.select(jobs.step_part()).distinct().collect()]
    store.publish_parts(change(store.read_parts(store.latest(), parts)), jobs.step_part(), parts, label=label)


# -- reports on the refreshed history --------------------------------------

def _refreshed(spark: SparkSession, tables_dir: str, params) -> DataFrame:
    """The history as the refresh would publish it, without writing it."""
    t = Tables(spark, tables_dir)
    return jobs.merge_plan(_fresh(t, params), jobs.legacy_history(t), spark).select(*HISTORY_COLUMNS)


def latest_row_per_workflow(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Each workflow's most recent history row after the refresh."""
    rows = _refreshed(spark, tables_dir, params).where(F.col("workflow_id").isNotNull())
    cols = ["step_id", "created_at", "event_code", "status", "justification", "assignee_id", "completed_at"]
    latest = rows.groupBy("case_id", "workflow_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("created_at").isNotNull(), "created_at", "step_id")).alias("r"))
    return latest.select("case_id", "workflow_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def open_backlog(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Open history rows per workgroup and status, oldest age and overdue count."""
    rows = _refreshed(spark, tables_dir, params).where(F.col("completed_at").isNull())
    as_of = ntz_literal(params.as_of)
    return rows.groupBy("workgroup", "status").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.min("created_at").alias("oldest_created_at"),
        F.count_if(F.col("due_at") < as_of).alias("overdue"),
    )


def stale_open_workflows(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH,
                         idle_days: int = 90) -> DataFrame:
    """Open workflows idle for more than ``idle_days`` before the as-of date."""
    return reports.stale_open_workflows(_refreshed(spark, tables_dir, params), params.as_of, idle_days)


def assignee_handover(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH) -> DataFrame:
    """Workflow months whose assigned person changed from the previous month."""
    return reports.assignee_handovers(_refreshed(spark, tables_dir, params))


def history_growth(spark: SparkSession, tables_dir: str, params=STANDARD_REFRESH,
                   as_of_dates=QUARTERLY_AS_OF) -> DataFrame:
    """How the history grew over the quarterly refreshes: one row per
    published snapshot."""
    store = _store(spark, "history_growth")
    jobs.replay(Tables(spark, tables_dir), store, params, as_of_dates)
    return reports.history_growth(store.read_all(), store.entries())
