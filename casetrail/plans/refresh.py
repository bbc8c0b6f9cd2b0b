"""The scheduled history refresh and the jobs built from it.

A refresh extracts ``[start, as_of - hold_back)``, cleans the rows for export
(types kept), upserts them into the current history so that fresh rows win,
and publishes the result as a new snapshot. Row counts (read, kept, removed,
replaced) are gathered while the snapshot is written, with an observation,
so they cost no extra pass over the data.

Runs are identified by a key built from their parameters. A run whose key
is already published is not repeated, which makes a retry after success
harmless; a run that stopped before publishing left only an unlisted folder,
so rerunning it simply starts over.

The history is kept in parts by step id. Once there is a snapshot, a refresh first
compares keys and row hashes, and then merges and writes only the parts in which
a row is new or differs. Columns that analysts added to a snapshot are kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casetrail.operators import history as hist
from casetrail.operators.cleaning import blank_null_tokens as blank_null_tokens_in
from casetrail.operators.cleaning import sanitize
from casetrail.operators.periods import month_window_bounds
from casetrail.operators.workflows import extract
from casetrail.params import ExtractParams, RefreshParams
from casetrail.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, LEGACY_HISTORY_SCHEMA
from casetrail.session import fresh_dir
from casetrail.sources.snapshots import Snapshot, SnapshotStore
from casetrail.sources.tables import Tables


#: Step ids in one part of the history; a store keeps the width it was begun with.
STEPS_PER_PART = 5_000_000


@dataclass(frozen=True)
class RunResult:
    snapshot: Snapshot
    audit: dict
    reused: bool


def legacy_text(tables: Tables) -> DataFrame:
    """The legacy text history as stored; empty when there is none yet."""
    try:
        return tables.history
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return tables.spark.createDataFrame([], LEGACY_HISTORY_SCHEMA)


def legacy_history(tables: Tables, blank_null_tokens: bool = False) -> DataFrame:
    """The legacy text history typed, every row kept; empty when absent.
    With ``blank_null_tokens`` missing-value spellings become NULL first."""
    text = legacy_text(tables)
    if blank_null_tokens:
        text = blank_null_tokens_in(text)
    return hist.type_legacy(text)


def fresh_rows(tables: Tables, params: ExtractParams, steps: DataFrame | None = None) -> DataFrame:
    """The cleaned extract, of all steps or of ``steps`` alone, as the history stores it."""
    rows = sanitize(extract(tables.steps if steps is None else steps, tables.cases, tables.statuses, tables.reasons, params))
    return rows.withColumn("review_mark", F.lit(None).cast("string"))


def step_part(width: int = STEPS_PER_PART) -> Column:
    """The part of the history that a row belongs to."""
    return F.coalesce(F.floor(F.col("step_id") / width), F.lit(-1)).cast("bigint")


def merge_plan(fresh: DataFrame, old: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The flagged upsert of ``fresh`` into ``old`` (typed history rows; a
    ``line_no`` column, when present, orders repeated keys)."""
    if old is None:
        old = spark.createDataFrame([], HISTORY_SCHEMA)
    order = [F.col("line_no")] if "line_no" in old.columns else []
    return hist.upsert_flagged(fresh.select(*HISTORY_COLUMNS), old, history_order=order)


def _audit(fresh: int, history: int, kept: int, replaced: int) -> dict:
    return {"fresh_rows": fresh, "history_rows": history, "rows_read": fresh + history, "rows_kept": kept,
            "rows_removed": fresh + history - kept, "replaced": replaced}


def _observed_audit(obs: Observation) -> dict:
    m = {k: int(v or 0) for k, v in obs.get.items()}
    return _audit(m["fresh_rows"], m["history_rows"], m["rows_kept"], m["replaced"])


def _publish_merge(store: SnapshotStore, flagged: DataFrame, run_key: str, label: str) -> RunResult:
    """Write the whole merged history."""
    obs = Observation(f"merge_{label}")
    rows = flagged.observe(obs, *hist.audit_metrics()).drop("_fresh_rows", "_history_rows")
    snap = store.publish_parts(rows, step_part(), run_key=run_key, label=label, stats=lambda: _observed_audit(obs))
    return RunResult(snap, dict(snap.stats), reused=False)


def publish_changes(store: SnapshotStore, fresh: DataFrame, run_key: str, label: str) -> RunResult:
    """Upsert ``fresh`` into the current snapshot and write only the parts that it changes."""
    current, spark = store.latest(), store.spark
    path = fresh_dir(spark, "extracts")
    fresh.write.parquet(path)  # the comparison and the merge read the extract, and it is made once
    fresh = spark.read.schema(fresh.schema).parquet(path)
    parts = hist.compare_by_part(fresh, store.read(current), step_part()).collect()
    changed = [r.part for r in parts if r.changed]
    merged = hist.upsert(fresh.where(step_part().isin(changed)), store.read_parts(current, changed))
    audit = _audit(*[sum(r[c] for r in parts) for c in ("fresh_rows", "history_rows", "keys", "replaced")])
    snap = store.publish_parts(merged, step_part(), changed, run_key=run_key, label=label, stats=audit)
    return RunResult(snap, audit, reused=False)


def refresh(tables: Tables, store: SnapshotStore, params: RefreshParams, label: str = "refresh",
            window: tuple[dt.date, dt.date] | None = None) -> RunResult:
    """One refresh run; see the module docstring.

    The base is the store's current snapshot, or the typed legacy history
    before the first publish, or nothing (a first load). With ``window`` only
    that part of the range is extracted (a backfill step).
    """
    params.validate()
    extract_params = params.extract_params()
    run_key = f"{params.run_key()};tables={tables.tables_dir}"
    if window is not None:
        # A restart of this backfill finds the window; a later one reads it again, as steps may have come late.
        extract_params = extract_params.with_range(*window)
        run_key += f";window={window[0].isoformat()}/{window[1].isoformat()}"
    done = store.find(run_key)
    if done is not None:
        return RunResult(done, dict(done.stats), reused=True)
    fresh, current = fresh_rows(tables, extract_params), store.latest()
    if current is not None and current.parts is not None:
        return publish_changes(store, fresh, run_key, label)
    if current is not None:
        return _merge_into(store, fresh, store.read(current), [], None, run_key, label)
    return _merge_into(store, fresh, legacy_history(tables, params.blank_null_tokens), ["line_no"], [], run_key, label)


def _merge_into(store: SnapshotStore, fresh: DataFrame, old: DataFrame, order: list[str], added: list[str] | None, run_key: str, label: str) -> RunResult:
    flagged = hist.upsert_flagged(fresh, old, history_order=[F.col(c) for c in order])
    extra = [c for c in old.columns if c not in HISTORY_COLUMNS] if added is None else added
    return _publish_merge(store, flagged.select(*HISTORY_COLUMNS, *[hist.quoted(c) for c in extra], "_fresh_rows", "_history_rows"), run_key, label)


def refresh_from(tables: Tables, store: SnapshotStore, params: RefreshParams, old: DataFrame, order: list[str], added: list[str]) -> RunResult:
    """A first refresh into an empty store that starts from the typed history ``old``.

    Rows of one key are told apart by ``order``; of the columns that aren't the
    history's, those in ``added`` are kept.
    """
    params.validate()
    return _merge_into(store, fresh_rows(tables, params.extract_params()), old, order, added, f"{params.run_key()};from", "refresh")


def first_load(tables: Tables, store: SnapshotStore, params: RefreshParams) -> RunResult:
    """Build the history from the cleaned extract alone, with no earlier history."""
    params.validate()
    run_key = f"{params.run_key()};tables={tables.tables_dir};first_load"
    done = store.find(run_key)
    if done is not None:
        return RunResult(done, dict(done.stats), reused=True)
    flagged = merge_plan(fresh_rows(tables, params.extract_params()), None, tables.spark)
    return _publish_merge(store, flagged, run_key, "first_load")


def migrate_legacy(tables: Tables, store: SnapshotStore) -> RunResult:
    """Import the legacy text history once, as a typed snapshot keeping the
    first line of each key."""
    run_key = f"migrate;tables={tables.tables_dir}"
    done = store.find(run_key)
    if done is not None:
        return RunResult(done, dict(done.stats), reused=True)
    empty = tables.spark.createDataFrame([], HISTORY_SCHEMA)
    flagged = hist.upsert_flagged(empty, legacy_history(tables).select(*HISTORY_COLUMNS, "line_no"),
                                  history_order=[F.col("line_no")]).drop("line_no")
    return _publish_merge(store, flagged, run_key, "migrate")


def merge_download(tables: Tables, store: SnapshotStore) -> RunResult:
    """Merge the latest downloaded file into the legacy text history and
    publish the merged text history as a new snapshot, with its counts.

    All values stay text. A missing history counts as empty (a first merge).
    The previous snapshot stays current until the new one is complete.
    """
    flagged = hist.merge_text(tables.extract_files, legacy_text(tables))
    obs = Observation("merge_download")
    observed = flagged.observe(obs, *hist.audit_metrics())
    path = store.stage(observed.drop("_fresh_rows", "_history_rows"))
    audit = _observed_audit(obs)
    snap = store.commit(path, run_key=f"merge_download;tables={tables.tables_dir}", label="merge_download",
                        stats=audit, rows=audit["rows_kept"])
    return RunResult(snap, audit, reused=False)


def replay(tables: Tables, store: SnapshotStore, params: RefreshParams, as_of_dates) -> list[RunResult]:
    """Scheduled refreshes in order, each reading what the previous published;
    runs already published are skipped, so a stopped replay resumes."""
    return [refresh(tables, store, params.with_as_of(d), label=f"as_of={d.isoformat()}") for d in as_of_dates]


def backfill(tables: Tables, store: SnapshotStore, params: RefreshParams) -> list[RunResult]:
    """The refresh range one month window at a time, each window published
    (committed) before the next; committed windows are skipped on restart."""
    params.validate()
    out = []
    for lo, hi in month_window_bounds(params.start, params.end):
        start = params.start if lo <= params.start else lo
        out.append(refresh(tables, store, params, label=f"window={lo.isoformat()}", window=(start, hi)))
    return out


__all__ = ["RunResult", "backfill", "first_load", "fresh_rows", "legacy_history", "legacy_text",
           "merge_download", "merge_plan", "migrate_legacy", "publish_changes", "refresh", "refresh_from", "replay", "step_part"]
