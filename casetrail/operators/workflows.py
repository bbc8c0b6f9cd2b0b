"""The monthly extract: one row per month, case and workflow, plus standalone steps.

Within one ``(month, case, workflow)`` group of in-scope steps:

* **P** is the principal step with the lowest ``step_id``;
* **L** is the sub-step with the highest ``step_id``;
* **M** is the highest-``step_id`` sub-step that has a reason.

"First" and "last" are by id, not by time. A group without a principal step
yields no row, so its sub-steps are lost; the month is part of the group key,
so a workflow active in k months yields k rows.

Plan shape. Steps are filtered on ``created_at`` at the Parquet scan. One
aggregation then computes the counts, the date bounds and P, L and M together:
``min_by`` and ``max_by`` over structs replace three self-joins back to the fact
table, and their partial phase runs before the shuffle, so a hot workflow is
condensed on the map side. Only the groups meet the case table: a hot case is
spread over tasks by its workflows and months, and the join sees one row per
group. Before that, a filter of fixed size drops most steps of other teams' cases,
so their notes are never shuffled. Labels come from the two small lookups afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions.codes import is_principal, is_sub_step, step_class
from casetrail.functions.timestamps import month_of, ntz_literal
from casetrail.params import ExtractParams
from casetrail.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA, STEP_COLUMNS

GROUP_KEY = ["month", "case_id", "workflow_id"]
#: Parts over which the sub-steps of one group are spread to find out whether it has a principal step.
DROPPED_SPREAD = 16
#: 64-bit words of the filter of allowed cases: 4 million bits, whatever the number of cases.
FILTER_WORDS = 1 << 16
PERSON_COLUMNS = ["assignee_id", "requester_id", "requested_id", "completed_by"]
SUB_BOUND_COLUMNS = ["created_at", "clock_start_at", "due_at"]
P_COLUMNS = [
    "step_id",
    "created_at",
    "due_at",
    "clock_start_at",
    "event_code",
    "status_id",
    "reason_id",
    *PERSON_COLUMNS,
    "completed_at",
    "note",
]


def allowed_cases(cases: DataFrame, workgroups) -> DataFrame:
    """``(case_id, workgroup)`` of the cases whose workgroup is allowed."""
    return cases.where(F.col("workgroup").isin(list(workgroups))).select("case_id", "workgroup")


def scoped_steps(steps: DataFrame, cases: DataFrame, params: ExtractParams) -> DataFrame:
    """The steps one extract run works on.

    A step is in scope when its ``created_at`` lies in ``[floor(start), end)``
    and its case is in ``cases`` with an allowed workgroup. Adds the case's
    ``workgroup`` and the ``month`` (first day of ``created_at``'s month).
    """
    joined = steps_in_range(steps, params).join(allowed_cases(cases, params.workgroups), "case_id", "inner")
    return joined.select(*STEP_COLUMNS, "workgroup", "month")


def steps_in_range(steps: DataFrame, params: ExtractParams) -> DataFrame:
    """The steps of ``[floor(start), end)``, with their ``month``."""
    params.validate()
    return steps.where(
        (F.col("created_at") >= ntz_literal(params.floor)) & (F.col("created_at") < ntz_literal(params.end))
    ).select(*STEP_COLUMNS, month_of("created_at").alias("month"))


def likely_in_scope(steps: DataFrame, cases: DataFrame, params: ExtractParams) -> DataFrame:
    """The steps of ``[floor(start), end)`` without most of those whose case isn't allowed.

    A Bloom filter with one hash holds the allowed cases. It has a fixed size, so
    it can always be broadcast, and no step is dealt by its case; the more cases
    there are, the more other steps pass. A join with the cases has to follow.
    """
    word, bit = f"pmod(xxhash64(case_id), {FILTER_WORDS})", "shiftleft(1L, cast(shiftrightunsigned(xxhash64(case_id), 58) as int))"
    words = allowed_cases(cases, params.workgroups).groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or({bit})").alias("_bits"))
    found = steps_in_range(steps, params).withColumn("_word", F.expr(word)).join(F.broadcast(words), "_word")
    return found.where(F.expr(f"_bits & {bit} != 0")).drop("_word", "_bits")


def step_classes(steps: DataFrame, sub_codes=None, match: str = "exact") -> DataFrame:
    """Every step's class ('principal', 'sub', 'none'), route ('workflow' or
    'standalone'), and whether its class and route let it feed an extract row."""
    codes = sub_codes or ExtractParams.__dataclass_fields__["sub_codes"].default
    cls = step_class("event_code", codes, match)
    route = F.when(F.col("workflow_id").isNotNull(), F.lit("workflow")).otherwise(F.lit("standalone"))
    return (
        steps.select("step_id", "event_code", "workflow_id")
        .select("step_id", cls.alias("step_class"), route.alias("route"))
        .select(
            "step_id",
            "step_class",
            "route",
            ((F.col("step_class") == "principal") | ((F.col("step_class") == "sub") & (F.col("route") == "workflow")))
            .alias("used"),
        )
    )


def _stat_aggregates(sub: Column, principal: Column) -> list[Column]:
    sid = F.col("step_id")
    aggs = [
        F.min(F.when(principal, sid)).alias("first_principal_id"),
        F.max(F.when(sub, sid)).alias("last_sub_id"),
        F.max(F.when(sub & F.col("reason_id").isNotNull(), sid)).alias("last_reason_sub_id"),
        F.count_if(F.coalesce(sub, F.lit(False))).alias("sub_count"),
    ]
    aggs += [F.min(F.when(sub, F.col(c))).alias(f"sub_min_{c}") for c in SUB_BOUND_COLUMNS]
    aggs += [F.max(F.when(sub, F.col(c))).alias(f"sub_max_{c}") for c in SUB_BOUND_COLUMNS]
    return aggs


def workflow_group_stats(steps: DataFrame, cases: DataFrame, params: ExtractParams) -> DataFrame:
    """Per ``(month, case, workflow)`` of the workflow steps in scope, groups without a
    principal step included: P's, L's and M's ids, the sub-step count and the
    sub-step date bounds (each column on its own). The steps are grouped, with a
    hash aggregate, before the groups meet the cases."""
    sub = is_sub_step("event_code", params.sub_codes, params.code_match)
    principal = is_principal("event_code", params.sub_codes, params.code_match)
    return (
        likely_in_scope(steps, cases, params).where(F.col("workflow_id").isNotNull())
        .groupBy(*GROUP_KEY)
        .agg(*_stat_aggregates(sub, principal))
        .join(allowed_cases(cases, params.workgroups), "case_id")
        .select(
            *GROUP_KEY,
            "first_principal_id",
            "last_sub_id",
            "last_reason_sub_id",
            "sub_count",
            "sub_min_created_at",
            "sub_min_clock_start_at",
            "sub_min_due_at",
            "sub_max_created_at",
            "sub_max_clock_start_at",
            "sub_max_due_at",
        )
    )


def _labels(lookup: DataFrame, key: str, key_as: str, label_as: str) -> DataFrame:
    return lookup.select(F.col(key).alias(key_as), F.col("description").alias(label_as))


def group_aggregates(params: ExtractParams, with_note: bool = True) -> list[Column]:
    """The aggregates of one extract group: P, L and M as structs (``min_by``
    and ``max_by`` by step id), the sub-step count and the sub-step bounds.
    They are all decomposable, so they also serve a streaming aggregation.
    Without ``with_note`` the free text, by far the widest column, isn't read."""
    sub = is_sub_step("event_code", params.sub_codes, params.code_match)
    principal = is_principal("event_code", params.sub_codes, params.code_match)
    sid = F.col("step_id")
    p_struct = F.struct(*[F.col(c) for c in P_COLUMNS if with_note or c != "note"])
    l_struct = F.struct(F.col("status_id"), *[F.col(c) for c in PERSON_COLUMNS])
    return [
        F.min_by(p_struct, F.when(principal, sid)).alias("p"),
        F.max_by(l_struct, F.when(sub, sid)).alias("l"),
        F.max_by(F.col("reason_id"), F.when(sub & F.col("reason_id").isNotNull(), sid)).alias("m_reason_id"),
        F.count_if(F.coalesce(sub, F.lit(False))).alias("sub_count"),
        *[F.min(F.when(sub, F.col(c))).alias(f"sub_min_{c}") for c in SUB_BOUND_COLUMNS],
        *[F.max(F.when(sub, F.col(c))).alias(f"sub_max_{c}") for c in SUB_BOUND_COLUMNS],
    ]


def project_groups(grouped: DataFrame, statuses: DataFrame, reasons: DataFrame) -> DataFrame:
    """Extract rows from aggregated groups that have a principal step.

    ``grouped`` holds ``workgroup``, ``case_id``, ``workflow_id`` and the
    columns of :func:`group_aggregates`. Person ids fall back from L to P
    column by column; the status label falls back from L's label to P's; the
    justification is M's reason label and never falls back.
    """
    kept = grouped.where(F.col("p").isNotNull())
    labelled = (
        kept.join(_labels(statuses, "status_id", "_p_status_id", "_p_status"),
                  F.col("p.status_id") == F.col("_p_status_id"), "left")
        .join(_labels(statuses, "status_id", "_l_status_id", "_l_status"),
              F.col("l.status_id") == F.col("_l_status_id"), "left")
        .join(_labels(reasons, "reason_id", "_m_reason_id", "justification"),
              F.col("m_reason_id") == F.col("_m_reason_id"), "left")
    )
    out = {
        "workgroup": F.col("workgroup"),
        "created_at": F.col("p.created_at"),
        "due_at": F.col("p.due_at"),
        "clock_start_at": F.col("p.clock_start_at"),
        "event_code": F.col("p.event_code"),
        "item_id": F.coalesce(F.col("workflow_id"), F.col("p.step_id")),
        "workflow_id": F.col("workflow_id"),
        "step_id": F.col("p.step_id"),
        "case_id": F.col("case_id"),
        "status_id": F.col("p.status_id"),
        "reason_id": F.col("p.reason_id"),
        "sub_count": F.col("sub_count"),
    }
    for c in SUB_BOUND_COLUMNS:
        out[f"sub_min_{c}"] = F.col(f"sub_min_{c}")
    for c in SUB_BOUND_COLUMNS:
        out[f"sub_max_{c}"] = F.col(f"sub_max_{c}")
    for c in PERSON_COLUMNS:
        out[c] = F.coalesce(F.col(f"l.{c}"), F.col(f"p.{c}"))
    out["completed_at"] = F.col("p.completed_at")
    if "note" in kept.schema["p"].dataType.names:
        out["note"] = F.col("p.note")
    out["status"] = F.coalesce(F.col("_l_status"), F.col("_p_status"))
    out["justification"] = F.col("justification")
    return _typed(labelled.select(*[expr.alias(name) for name, expr in out.items()]))


def summarize_workflows(steps: DataFrame, cases: DataFrame, statuses: DataFrame, reasons: DataFrame,
                        params: ExtractParams) -> DataFrame:
    """The workflow half of the extract, in the 26 extract columns."""
    return extract(steps.where(F.col("workflow_id").isNotNull()), cases, statuses, reasons, params)


def standalone_steps(scoped: DataFrame, statuses: DataFrame, params: ExtractParams) -> DataFrame:
    """The standalone half: each scoped principal step without a workflow, with
    its own values, ``item_id = step_id`` and no sub-step statistics. Needs no
    shuffle beyond the status lookup."""
    principal = is_principal("event_code", params.sub_codes, params.code_match)
    rows = scoped.where(F.col("workflow_id").isNull() & principal)
    labelled = rows.join(_labels(statuses, "status_id", "_status_id", "status"),
                         F.col("status_id") == F.col("_status_id"), "left")
    types = {f.name: f.dataType for f in EXTRACT_SCHEMA.fields}
    out = []
    for name in EXTRACT_COLUMNS:
        if name == "item_id":
            expr = F.col("step_id")
        elif name == "sub_count":
            expr = F.lit(0)
        elif name.startswith("sub_") or name == "justification":
            expr = F.lit(None)
        else:
            expr = F.col(name)
        out.append(expr.cast(types[name]).alias(name))
    return labelled.select(*out)


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields if f.name in df.columns])


# Extract groups: (month, case, workflow) for workflow steps, and one group
# per step for standalone steps (their ``standalone_step_id`` is the step id).
EXTRACT_GROUP_KEY = ["month", "case_id", "workflow_id", "standalone_step_id", "workgroup"]


def extract_groups(scoped: DataFrame, params: ExtractParams, with_note: bool = True) -> DataFrame:
    """Aggregated extract groups of scoped steps, workflow and standalone alike
    (a batch or a streaming DataFrame). A standalone step is a group of one:
    it is its own P when principal, has no L or M, and a standalone sub-step
    or NULL code has no P, so it yields no row. ``workgroup`` is part of the key
    where the steps have it."""
    keyed = scoped.withColumn("standalone_step_id", F.when(F.col("workflow_id").isNull(), F.col("step_id")))
    key = [c for c in EXTRACT_GROUP_KEY if c in keyed.columns]
    return keyed.groupBy(*key).agg(*group_aggregates(params, with_note))


def extract(steps: DataFrame, cases: DataFrame, statuses: DataFrame, reasons: DataFrame,
            params: ExtractParams, with_note: bool = True) -> DataFrame:
    """The full 26-column extract for a range: workflow rows and standalone rows.
    Without ``with_note`` the column ``note`` is left out and never read.

    One plan covers every month of the range (the month is part of the
    grouping key, not a loop), and the steps are scanned once: standalone steps travel through the same aggregation as
    groups of one, which costs a shuffle of those rows instead of a second
    scan of the fact table.
    """
    groups = extract_groups(likely_in_scope(steps, cases, params), params, with_note).where(F.col("p").isNotNull())
    return project_groups(groups.join(allowed_cases(cases, params.workgroups), "case_id"), statuses, reasons)


def orphan_substep_months(steps: DataFrame, cases: DataFrame, params: ExtractParams) -> DataFrame:
    """Groups with sub-steps but no principal step: the extract loses them."""
    stats = workflow_group_stats(steps, cases, params)
    return stats.where(F.col("first_principal_id").isNull() & (F.col("sub_count") > 0)).select(
        *GROUP_KEY,
        "sub_count",
        F.col("sub_min_created_at").alias("first_sub_at"),
        F.col("sub_max_created_at").alias("last_sub_at"),
    )


def dropped_steps(steps: DataFrame, cases: DataFrame, params: ExtractParams) -> DataFrame:
    """Scoped steps that feed no extract row, with the reason.

    Nothing gathers a busy workflow in one task: principal steps are compared
    with the first ones by their own id, and sub-steps meet the groups without
    a principal step in ``DROPPED_SPREAD`` parts per group.
    """
    sub, in_workflow = is_sub_step("event_code", params.sub_codes, params.code_match), F.col("workflow_id").isNotNull()
    columns = ["step_id", "case_id", "workflow_id", "month"]
    scoped = scoped_steps(steps, cases, params)
    firsts = workflow_group_stats(steps, cases, params).select(*GROUP_KEY, "first_principal_id")

    alone = F.when(F.col("event_code").isNull(), F.lit("null_code")).when(sub & ~in_workflow, F.lit("standalone_sub"))
    unused = scoped.select(*columns, alone.alias("reason")).where(F.col("reason").isNotNull())

    used = firsts.where(F.col("first_principal_id").isNotNull()).select(F.col("first_principal_id").alias("step_id"))
    later = scoped.where(~sub & in_workflow).select(*columns).join(used, "step_id", "left_anti")

    parts = F.sequence(F.lit(0), F.lit(DROPPED_SPREAD - 1))
    lost = firsts.where(F.col("first_principal_id").isNull()).select(*GROUP_KEY, F.explode(parts).alias("_part"))
    part = F.pmod(F.hash("step_id"), F.lit(DROPPED_SPREAD)).alias("_part")
    orphans = scoped.where(sub & in_workflow).select(*columns, part).join(lost, [*GROUP_KEY, "_part"], "left_semi")

    return (unused.unionByName(later.select(*columns, F.lit("not_first_principal").alias("reason")))
            .unionByName(orphans.select(*columns, F.lit("no_principal_in_month").alias("reason"))))
