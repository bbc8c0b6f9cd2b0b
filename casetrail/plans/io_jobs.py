"""Entry points for CSV exports, the CSV round trip and source landing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.timestamps import format_to_second
from casetrail.operators import history as hist
from casetrail.operators.cleaning import sanitize
from casetrail.plans import refresh as jobs
from casetrail.plans.extract_jobs import monthly_extract
from casetrail.plans.standard import STANDARD_EXTRACT
from casetrail.schema import HISTORY_SCHEMA
from casetrail.session import fresh_dir
from casetrail.sources import csv_files, landing
from casetrail.sources.tables import Tables

log = logging.getLogger(__name__)


def _export(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as one CSV file, log their number and return them. They
    are computed once, into a staged table that feeds both."""
    spark = rows.sparkSession
    staged = fresh_dir(spark, "staged_exports")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    log.info("%d rows written to %s", csv_files.write_csv_file(rows, path), path)
    return rows


def as_text(df: DataFrame) -> DataFrame:
    """Every value as text: integers in decimal, timestamps to the second,
    text unchanged, NULL kept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(format_to_second(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def export_extract_csv(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT,
                       path: str | None = None) -> DataFrame:
    """Write the cleaned extract as the one-file download; return its rows as text."""
    rows = sanitize(monthly_extract(spark, tables_dir, params), as_text=True)
    target = path or f"{fresh_dir(spark, 'downloads')}/extract.csv"
    return _export(rows, target)


def export_history_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the typed history as the legacy one-file CSV; return its rows as text."""
    rows = as_text(hist.migrate(jobs.legacy_history(Tables(spark, tables_dir))))
    target = path or f"{fresh_dir(spark, 'exports')}/history.csv"
    return _export(rows, target)


def csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The typed history written in the export dialect and read back typed."""
    rows = as_text(hist.migrate(jobs.legacy_history(Tables(spark, tables_dir))))
    target = path or f"{fresh_dir(spark, 'round_trip')}/history.csv"
    csv_files.write_csv_file(rows, target)
    return csv_files.read_csv(spark, target, HISTORY_SCHEMA)


def land_source_tables(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Land the four source tables with declared schemas, the steps read in
    month slices; return the landed steps."""
    t = Tables(spark, tables_dir)
    start, end = params.floor, params.end
    steps = landing.read_steps_sliced(t.steps, start, end)
    landed = landing.land(spark, fresh_dir(spark, "landing"), steps, t.cases, t.statuses, t.reasons,
                          run_key=f"land;{start.isoformat()}/{end.isoformat()};tables={tables_dir}")
    return landed["steps"]


def land_steps_evenly(spark: SparkSession, tables_dir: str, params=STANDARD_EXTRACT) -> DataFrame:
    """Land the steps of the scheduled range in even slices; what each slice landed."""
    steps = Tables(spark, tables_dir).steps
    return landing.land_evenly(steps, fresh_dir(spark, "landed_steps"), params.floor, params.end)
