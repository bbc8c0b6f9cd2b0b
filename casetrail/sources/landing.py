"""Landing the operational source tables in the lake.

The step table is read in month slices so that each slice is one read task
against the source: for a database, one JDBC partition per month predicate
(``spark.read.jdbc(..., predicates=...)``); for files, one filtered scan per
month, all in one Spark job. Slices are half-open ``[lo, hi)`` on
``created_at``, so no step is lost or repeated at a slice edge, and steps
with a NULL ``created_at`` are not landed. Every table is read with its
declared schema and published as a new snapshot, so a rerun replaces the
landing whole and a failed slice fails the job before anything is published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of, ntz_literal
from casetrail.operators.periods import month_window_bounds
from casetrail.schema import CASE_SCHEMA, REASON_SCHEMA, STATUS_SCHEMA, STEP_SCHEMA
from casetrail.sources.snapshots import SnapshotStore


def month_predicates(column: str, start: dt.date, end: dt.date) -> list[str]:
    """One SQL predicate per month window of ``[start, end)``, for a JDBC read."""
    return [f"{column} >= '{lo.isoformat()} 00:00:00' AND {column} < '{hi.isoformat()} 00:00:00'"
            for lo, hi in month_window_bounds(start, end)]


def jdbc_custom_schema(schema) -> str:
    """A JDBC ``customSchema`` option declaring the column types."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_steps_jdbc(spark: SparkSession, url: str, table: str, start: dt.date, end: dt.date,
                    properties: dict | None = None, fetch_size: int = 100_000,
                    query_timeout_sec: int = 180) -> DataFrame:
    """The step table over JDBC, one partition per month of ``[start, end)``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    props.setdefault("queryTimeout", str(query_timeout_sec))
    props.setdefault("customSchema", jdbc_custom_schema(STEP_SCHEMA))
    df = spark.read.jdbc(url, table, predicates=month_predicates("created_at", start, end), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STEP_SCHEMA.fields])


def read_lookup_jdbc(spark: SparkSession, url: str, table: str, schema, properties: dict | None = None) -> DataFrame:
    props = dict(properties or {})
    props.setdefault("customSchema", jdbc_custom_schema(schema))
    df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_steps_sliced(steps: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A file-backed step table read as month slices (one filtered scan per
    month, each pushed down to the files), unioned into one DataFrame."""
    slices = [steps.where((F.col("created_at") >= ntz_literal(lo)) & (F.col("created_at") < ntz_literal(hi)))
              for lo, hi in month_window_bounds(start, end)]
    return reduce(DataFrame.unionByName, slices)


def even_slices(steps: DataFrame, start: dt.date, end: dt.date, slices: int = 60) -> list[dict]:
    """Spans of step ids inside months that split the steps of ``[start, end)`` evenly.

    There are ``slices`` of them or up to one more for each month, or one for each
    step if there are fewer steps. Each is ``month``, and ``low`` and ``high``, both
    included and open (None) at the ends of a month. The bounds are approximate
    quantiles, off by a ten-thousandth of a month's steps at most.
    """
    inside = steps.where((F.col("created_at") >= ntz_literal(start)) & (F.col("created_at") < ntz_literal(end)))
    months = inside.groupBy(month_of("created_at").alias("month")).agg(F.count("*").alias("n")).orderBy("month").collect()
    total = sum(r.n for r in months)
    made = []
    cuts = {r.month: min(-(-slices * r.n // total), r.n) for r in months}
    most = max(cuts.values(), default=1)
    # One list of bounds for each month: as many as its slices.
    shares = F.create_map(*[c for m, k in cuts.items() for c in (F.lit(m), F.lit(k))]) if cuts else None
    if most > 1:
        points = {k: [i / k for i in range(1, k)] for k in set(cuts.values()) if k > 1}
        columns = [F.percentile_approx(F.when(shares[month_of("created_at")] == k, F.col("step_id")), p, 10_000).alias(f"c{k}") for k, p in points.items()]
        bounds = {r.month: r for r in inside.groupBy(month_of("created_at").alias("month")).agg(*columns).collect()}
    for month, k in cuts.items():
        highs = [*(sorted(set(bounds[month][f"c{k}"])) if k > 1 else []), None]
        made += [{"month": month, "low": None if low is None else low + 1, "high": high} for low, high in zip([None, *highs], highs)]
    return made


def slice_predicate(piece: dict, start: dt.date, end: dt.date) -> str:
    """The SQL condition of one slice, for a database or for files."""
    low, high = next((a, b) for a, b in month_window_bounds(start, end) if a.replace(day=1) == piece["month"])
    conditions = [f"created_at >= '{low.isoformat()} 00:00:00'", f"created_at < '{high.isoformat()} 00:00:00'"]
    conditions += [f"step_id {sign} {piece[side]}" for side, sign in (("low", ">="), ("high", "<=")) if piece[side] is not None]
    return " AND ".join(conditions)


def land_evenly(steps: DataFrame, path: str, start: dt.date, end: dt.date, slices: int = 60) -> DataFrame:
    """Land the steps of ``[start, end)`` at ``path``, one read task and folder for each even slice.

    Returns what each slice landed. For a database, pass the same conditions as the
    ``predicates`` of a JDBC read.
    """
    spark, pieces = steps.sparkSession, even_slices(steps, start, end, slices)
    reads = [steps.where(slice_predicate(p, start, end)).withColumn("slice", F.lit(n)) for n, p in enumerate(pieces)]
    landed = reduce(DataFrame.unionByName, reads) if reads else steps.limit(0).withColumn("slice", F.lit(0))
    landed.write.partitionBy("slice").parquet(path)
    table = spark.read.schema(landed.schema).parquet(path)
    return table.groupBy("slice").agg(F.min(month_of("created_at")).alias("month"), F.min("step_id").alias("first_step_id"),
                                      F.max("step_id").alias("last_step_id"), F.count("*").alias("steps")).drop("slice")


def land(spark: SparkSession, root: str, steps: DataFrame, cases: DataFrame, statuses: DataFrame,
         reasons: DataFrame, run_key: str) -> dict[str, DataFrame]:
    """Publish the four tables together under ``root`` and return them.

    One manifest entry names the folder that holds all of them, so a stop in
    between never leaves new tables beside old ones.
    """
    tables = {"steps": (steps, STEP_SCHEMA), "cases": (cases, CASE_SCHEMA), "statuses": (statuses, STATUS_SCHEMA),
              "reasons": (reasons, REASON_SCHEMA)}
    store = SnapshotStore(spark, root)
    folder = f"{store.root}/snapshots/{uuid.uuid4().hex}"
    for name, (df, schema) in tables.items():
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        typed.write.parquet(f"{folder}/{name}")
    landed = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    rows = {name: df.count() for name, df in landed.items()}
    store.commit(folder, run_key=run_key, label="tables", stats=rows, rows=sum(rows.values()))
    return landed
