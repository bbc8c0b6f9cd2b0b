"""The history: typing the legacy text, keeping the first row per key, upserts.

A history row is keyed on ``(step_id, workflow_id)``; standalone rows have a
NULL workflow and NULL matches NULL. Fresh rows replace history rows whole,
NULLs included; nothing is ever deleted, so when a workflow month's first
principal step changes, the old row stays beside the new one.

"First row per key" is computed with a grouped ``min_by`` over a struct of the
row, ordered by a priority struct. Grouping treats NULL keys as equal, the
partial aggregation runs before the shuffle (so a key repeated a million
times is condensed map-side), and the ordering is total, so the survivor is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.legacy import legacy_key_text, parse_legacy_integer, parse_legacy_timestamp
from casetrail.functions.timestamps import month_of
from casetrail.schema import EXTRACT_COLUMNS, HISTORY_COLUMNS, HISTORY_KEY, HISTORY_SCHEMA

_TYPES = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}


def type_legacy(text: DataFrame) -> DataFrame:
    """Parse the legacy text columns into their declared types.

    Integers accept one trailing ``.0``; timestamps accept
    ``yyyy-MM-dd HH:mm:ss`` or a bare date. Text columns are unchanged,
    missing-value spellings included. Columns that are not history columns
    (``line_no``, ``file_id``, ...) pass through in front. Every row is kept.
    """
    out = []
    for f in text.schema.fields:
        name = f.name
        if name not in _TYPES or not isinstance(f.dataType, T.StringType):
            out.append(F.col(name))
            continue
        target = _TYPES[name]
        if isinstance(target, (T.LongType, T.IntegerType)):
            out.append(parse_legacy_integer(name, target.simpleString()).alias(name))
        elif isinstance(target, T.TimestampNTZType):
            out.append(parse_legacy_timestamp(name).alias(name))
        else:
            out.append(F.col(name))
    return text.select(*out)


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column | str],
               count_as: str | None = None) -> DataFrame:
    """One row per ``key`` (NULL equal to NULL): the one lowest in ``order``.

    ``order`` must make rows of one key distinct (e.g. a line number). With
    ``count_as``, the number of rows that shared the key is added.
    """
    cols = df.columns
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    aggs = [F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)]).agg(*aggs)
    extra = [count_as] if count_as else []
    return grouped.select(*[F.col(f"_row.{c}").alias(c) for c in cols], *extra)


def keep_first_text(text: DataFrame, order: Sequence[str] = ("line_no",)) -> DataFrame:
    """Legacy text rows deduplicated on their key compared as text, after one
    trailing ``.0`` is removed from each part; all columns unchanged."""
    keyed = text.withColumns({"_k_step": legacy_key_text("step_id"), "_k_wf": legacy_key_text("workflow_id")})
    return keep_first(keyed, ["_k_step", "_k_wf"], list(order)).drop("_k_step", "_k_wf")


def migrate(typed_history: DataFrame) -> DataFrame:
    """The typed history snapshot: first line of each key, history columns only."""
    return keep_first(typed_history, list(HISTORY_KEY), ["line_no"]).select(*HISTORY_COLUMNS)


def quoted(name: str) -> str:
    """A column name as an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def _aligned(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The ``columns`` of ``df``; those that only ``other`` has are NULL, with its type."""
    own, types = set(df.columns), {f.name: f.dataType for f in other.schema}
    return [F.col(quoted(c)) if c in own else F.lit(None).cast(types.get(c, T.StringType())).alias(c) for c in columns]


def upsert_flagged(fresh: DataFrame, history: DataFrame, key: Sequence[str] = HISTORY_KEY,
                   fresh_order: Sequence[Column] = (), history_order: Sequence[Column] = ()) -> DataFrame:
    """Upsert ``fresh`` into ``history``: one row per key of either input.

    A fresh key takes the fresh row lowest in ``fresh_order`` (all its values,
    NULLs included); other keys keep the history row lowest in
    ``history_order``. Columns are the fresh ones, then history-only ones; a
    replaced row has NULL in the history-only columns. Adds ``_fresh_rows``
    and ``_history_rows``: how many rows of each input had the key.

    The orders must tell apart rows of one key within each input (a line
    number, a file and line) for the survivor to be deterministic; the
    extract never repeats a key and published snapshots hold each key once.
    """
    columns = list(fresh.columns) + [c for c in history.columns if c not in set(fresh.columns)]
    width = max(len(fresh_order), len(history_order), 1)

    def ranks(order):
        padded = list(order) + [F.lit(0)] * (width - len(order))
        return [o.cast("bigint").alias(f"_o{i}") for i, o in enumerate(padded)]

    def side(df, other, src, order):
        return df.select(F.struct(*_aligned(df, other, columns)).alias("_row"), F.lit(src).alias("_src"), *ranks(order))

    stacked = side(fresh, history, 0, fresh_order).unionByName(side(history, fresh, 1, history_order))
    ordering = F.struct("_src", *[f"_o{i}" for i in range(width)])
    grouped = stacked.groupBy(*[F.col(f"_row.{k}").alias(f"_key{i}") for i, k in enumerate(key)]).agg(
        F.min_by("_row", ordering).alias("_row"),
        F.count_if(F.col("_src") == 0).alias("_fresh_rows"),
        F.count_if(F.col("_src") == 1).alias("_history_rows"),
    )
    return grouped.select("_row.*", "_fresh_rows", "_history_rows")


def upsert(fresh: DataFrame, history: DataFrame, key: Sequence[str] = HISTORY_KEY,
           fresh_order: Sequence[Column] = (), history_order: Sequence[Column] = ()) -> DataFrame:
    """:func:`upsert_flagged` without the bookkeeping columns."""
    return upsert_flagged(fresh, history, key, fresh_order, history_order).drop("_fresh_rows", "_history_rows")


def _mark(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> Column:
    """A hash of a row that tells NULL from other values and columns from each other."""
    aligned = _aligned(df, other, columns)
    return F.xxhash64(*aligned, *[c.isNull() for c in aligned])


def compare_by_part(fresh: DataFrame, history: DataFrame, part: Column, key: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """What an upsert of ``fresh`` would do to each part of ``history``.

    One row per part: ``changed`` keys (new ones and those whose row differs,
    columns of either side included), ``fresh_rows``, ``history_rows``, ``keys``
    after the upsert, and ``replaced`` keys. Only keys and a hash of each row are
    shuffled. Both inputs hold each key once; ``part`` is made of key columns.
    """
    columns = list(fresh.columns) + [c for c in history.columns if c not in set(fresh.columns)]
    sides = fresh.select(*key, _mark(fresh, history, columns).alias("_mark"), F.lit(0).alias("_src")).unionByName(
        history.select(*key, _mark(history, fresh, columns).alias("_mark"), F.lit(1).alias("_src")))
    keys = sides.groupBy(*key).agg(F.max(F.when(F.col("_src") == 0, F.col("_mark"))).alias("_new"),
                                   F.max(F.when(F.col("_src") == 1, F.col("_mark"))).alias("_old"))
    new, old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    return keys.groupBy(part.alias("part")).agg(
        F.count_if(new & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed"), F.count_if(new).alias("fresh_rows"),
        F.count_if(old).alias("history_rows"), F.count(F.lit(1)).alias("keys"), F.count_if(new & old).alias("replaced"))


def merge_audit(flagged: DataFrame) -> DataFrame:
    """Rows read, kept and removed by an upsert, and keys replaced (one row)."""
    return flagged.agg(
        F.sum("_fresh_rows").cast("bigint").alias("fresh_rows"),
        F.sum("_history_rows").cast("bigint").alias("history_rows"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if((F.col("_fresh_rows") > 0) & (F.col("_history_rows") > 0)).alias("replaced"),
    ).select(
        F.coalesce("fresh_rows", F.lit(0)).alias("fresh_rows"),
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        (F.coalesce("fresh_rows", F.lit(0)) + F.coalesce("history_rows", F.lit(0))).alias("rows_read"),
        "rows_kept",
        (F.coalesce("fresh_rows", F.lit(0)) + F.coalesce("history_rows", F.lit(0)) - F.col("rows_kept"))
        .alias("rows_removed"),
        "replaced",
    )


def audit_metrics() -> list[Column]:
    """The aggregates of :func:`merge_audit`, for ``DataFrame.observe``."""
    return [
        F.sum("_fresh_rows").alias("fresh_rows"),
        F.sum("_history_rows").alias("history_rows"),
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if((F.col("_fresh_rows") > 0) & (F.col("_history_rows") > 0)).alias("replaced"),
    ]


def upsert_files(typed_files: DataFrame, typed_history: DataFrame) -> DataFrame:
    """Every downloaded file upserted into the history: the highest ``file_id``
    wins, its lowest ``line_no`` breaking ties; other keys keep their lowest
    history line. The result depends only on the set of rows, not on the
    order or batches in which files arrive."""
    return with_source_order(typed_files, typed_history).transform(
        lambda df: keep_first(df, list(HISTORY_KEY), ["_src", "_o0", "_o1"])
    ).select(*HISTORY_COLUMNS)


def with_source_order(typed_files: DataFrame, typed_history: DataFrame) -> DataFrame:
    """Files and history stacked with their priority: files before history,
    higher ``file_id`` first, then lower ``line_no``."""
    fresh = typed_files.select(
        *EXTRACT_COLUMNS, F.lit(None).cast("string").alias("review_mark"), F.lit(0).alias("_src"),
        (-F.col("file_id")).alias("_o0"), F.col("line_no").alias("_o1"),
    )
    old = typed_history.select(
        *HISTORY_COLUMNS, F.lit(1).alias("_src"), F.lit(0).cast("bigint").alias("_o0"),
        F.col("line_no").alias("_o1"),
    )
    return fresh.unionByName(old)


def latest_file(files: DataFrame) -> DataFrame:
    """Rows of the download with the highest ``file_id``. The global maximum is
    one row, so broadcasting it is always safe."""
    newest = files.agg(F.max("file_id").alias("file_id"))
    return files.join(F.broadcast(newest), "file_id", "inner")


def merge_text(files: DataFrame, history_text: DataFrame) -> DataFrame:
    """The latest download merged into the legacy text history, all text; see
    :func:`merge_text_rows`."""
    return merge_text_rows(latest_file(files), history_text).select(*HISTORY_COLUMNS, "_fresh_rows", "_history_rows")


def merge_text_rows(fresh: DataFrame, history_text: DataFrame) -> DataFrame:
    """The text rows ``fresh`` merged into the text history.

    Fresh rows (in line order) are stacked over the history (in line order);
    the first row of each key survives, keys compared as text with one
    trailing ``.0`` removed. Columns that only the history has are kept, NULL
    in fresh rows. Adds ``_place``, which sorts the rows as they were stacked,
    and ``_fresh_rows`` and ``_history_rows`` per key for the run's counts.
    """
    text_cols = HISTORY_COLUMNS + [c for c in history_text.columns if c not in {*HISTORY_COLUMNS, "line_no"}]

    def part(df, src):
        cols = [F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c) for c in text_cols]
        return df.select(F.struct(*cols).alias("_values"), F.struct(F.lit(src).alias("src"), "line_no").alias("_at"),
                         legacy_key_text("step_id").alias("_k_step"),
                         legacy_key_text("workflow_id").alias("_k_wf"))

    stacked = part(fresh, 0).unionByName(part(history_text, 1))
    grouped = stacked.groupBy("_k_step", "_k_wf").agg(
        F.min_by("_values", "_at").alias("_row"),
        F.min("_at").alias("_place"),
        F.count_if(F.col("_at.src") == 0).alias("_fresh_rows"),
        F.count_if(F.col("_at.src") == 1).alias("_history_rows"),
    )
    return grouped.select("_row.*", "_place", "_fresh_rows", "_history_rows")


def diff(fresh: DataFrame, history: DataFrame, key: Sequence[str] = HISTORY_KEY,
         compare: Sequence[str] = EXTRACT_COLUMNS, history_order: Sequence[Column] = ()) -> DataFrame:
    """Classify every key of a refresh: 'new', 'history_only', 'unchanged' or
    'changed', with the number of compared columns that differ (NULL equal
    to NULL), and the month of the row that would be published.

    ``history`` may repeat keys; the row lowest in ``history_order`` stands
    for its key, as keep-first would pick it. Both inputs are stacked and
    grouped once by key, so the history is shuffled a single time and no
    null-safe join is needed.
    """
    width = max(len(history_order), 1)
    order = list(history_order) + [F.lit(0)] * (width - len(history_order))

    def side(df, src, ranks):
        return df.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
                         F.struct(*[F.col(c) for c in compare]).alias("_v"), F.lit(src).alias("_src"),
                         *[r.cast("bigint").alias(f"_o{i}") for i, r in enumerate(ranks)])

    stacked = side(fresh, 0, [F.lit(0)] * width).unionByName(side(history, 1, order))
    rank = F.struct(*[F.col(f"_o{i}") for i in range(width)])
    grouped = stacked.groupBy(*[f"_key{i}" for i in range(len(key))]).agg(
        F.min_by("_v", F.when(F.col("_src") == 0, rank)).alias("f"),
        F.min_by("_v", F.when(F.col("_src") == 1, rank)).alias("o"),
        F.count_if(F.col("_src") == 0).alias("_n_f"),
        F.count_if(F.col("_src") == 1).alias("_n_o"),
    )
    in_f = F.col("_n_f") > 0
    in_o = F.col("_n_o") > 0
    differing = sum(F.when(~F.col(f"f.{c}").eqNullSafe(F.col(f"o.{c}")), 1).otherwise(0) for c in compare)
    change = (
        F.when(in_f & ~in_o, F.lit("new"))
        .when(~in_f & in_o, F.lit("history_only"))
        .when(differing == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return grouped.select(
        *[F.col(f"_key{i}").alias(k) for i, k in enumerate(key)],
        change.alias("change"),
        F.when(in_f & in_o, differing).otherwise(0).cast("int").alias("changed_columns"),
        month_of(F.when(in_f, F.col("f.created_at")).otherwise(F.col("o.created_at"))).alias("month"),
    )
