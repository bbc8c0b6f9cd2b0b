"""How extract rows change from one downloaded file to the next.

Each key's rows are compared in the order of the files. Everything runs on one
shuffle by key, and a key has at most one row per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.schema import EXTRACT_COLUMNS, HISTORY_KEY

AGE_STEP_DAYS = 30
_STEP_MICROS = AGE_STEP_DAYS * 86_400_000_000


def _with_previous(files: DataFrame) -> DataFrame:
    """One row per key and file (the lowest line), with the key's row in the
    file before it as ``_previous``, NULL for the first, and ``_changed``."""
    lines = Window.partitionBy(*HISTORY_KEY).orderBy("file_id", "line_no")
    first_line = ~F.lag("file_id").over(lines).eqNullSafe(F.col("file_id"))
    rows = files.select("*", first_line.alias("_first")).where("_first").drop("_first")
    content = F.struct(*EXTRACT_COLUMNS)
    earlier = F.lag(F.struct("file_id", "downloaded_at", content.alias("content"))).over(
        Window.partitionBy(*HISTORY_KEY).orderBy("file_id"))
    return rows.withColumn("_previous", earlier).withColumn("_changed", ~content.eqNullSafe(F.col("_previous.content")))


def row_versions(files: DataFrame) -> DataFrame:
    """Every version of each extract row, numbered per key from 1.

    ``files`` are the typed rows of the downloaded files. A version starts where
    any extract column differs from the key's row in the file before; a return
    to earlier content is a new version. It is valid from the download that
    first shows it until that of the next version, the latest one without end.
    """
    key = Window.partitionBy(*HISTORY_KEY)
    in_order = key.orderBy("file_id")
    starts = (_with_previous(files).withColumn("_last", F.max("file_id").over(key))
              .where(F.col("_previous").isNull() | F.col("_changed")))
    return starts.select(
        F.row_number().over(in_order).alias("version"),
        F.col("file_id").alias("first_file"),
        F.coalesce(F.lead("_previous.file_id").over(in_order), "_last").alias("last_file"),
        F.col("downloaded_at").alias("valid_from"),
        F.lead("downloaded_at").over(in_order).alias("valid_to"),
        *EXTRACT_COLUMNS,
    )


def changes_by_age(files: DataFrame) -> DataFrame:
    """How many rows differ in the next file that has their key, by the rows'
    age at download in steps of 30 days. Each step starts at ``age_from``."""
    age = F.timestamp_diff("MICROSECOND", F.col("_previous.content.created_at"), F.col("_previous.downloaded_at"))
    steps = (age - F.pmod(age, F.lit(_STEP_MICROS))) / F.lit(_STEP_MICROS)
    compared = _with_previous(files).where(F.col("_previous").isNotNull())
    counts = compared.groupBy((steps * AGE_STEP_DAYS).cast("int").alias("age_from")).agg(
        F.count(F.lit(1)).alias("compared"), F.count_if("_changed").alias("changed"))
    return counts.withColumn("changed_share", F.col("changed") / F.col("compared"))
