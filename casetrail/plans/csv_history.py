"""The refresh for spreadsheet users, whose history is one CSV file.

The fresh extract is written as a download, merged as text into the file, and
the file is replaced whole. A run that fails leaves the file as it was.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.operators import history as hist
from casetrail.schema import EXTRACT_COLUMNS, HISTORY_COLUMNS
from casetrail.session import fresh_dir
from casetrail.sources import csv_files
from casetrail.sources.fs import exists, hadoop_path
from casetrail.sources.legacy_files import LEGACY_HEADER, TO_ENGLISH, TO_LEGACY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvRefresh:
    """Row counts of one run: downloaded, read (downloaded and old), kept and removed."""

    downloaded: int
    read: int
    kept: int
    removed: int


def _names(header: list[str]) -> list[str]:
    """The history's name for each column of a file with this ``header``.

    A file has the original headers or the history's own names. All other columns
    are the users': they get names that can't clash with the history's.
    """
    original = {old for old, _ in LEGACY_HEADER} <= set(header)
    known = {**TO_ENGLISH, "review_mark": "review_mark"} if original else {c: c for c in HISTORY_COLUMNS}
    names = [known.get(c, f"_added{i}") for i, c in enumerate(header)]
    missing = set(EXTRACT_COLUMNS) - set(names)
    if missing:
        raise ValueError(f"the file lacks the columns {sorted(missing)}")
    return names


def refresh_csv_file(spark: SparkSession, export: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8",
                     original_headers: bool = False) -> CsvRefresh:
    """Merge ``export``, an extract rendered as text, into the CSV history at ``path``.

    A fresh row replaces the old rows of its key; other keys keep their first
    line as it was spelled. The file keeps its headers, the order of its columns,
    its separator and the columns that users added, which are empty in fresh rows.
    Without a file this is a first load, with the original headers if
    ``original_headers`` is set. An empty export leaves one row per key; without
    old rows either, nothing is written. The old content stays beside the file
    under a name ending in ``.old``. A file that lacks extract columns raises.
    """
    download = f"{fresh_dir(spark, 'downloads')}/extract.csv"
    try:
        downloaded = csv_files.write_csv_file(export, download)
        fresh = csv_files.read_csv_lines(spark, download)
        if exists(spark, path):
            header = csv_files.read_header(spark, path, sep, encoding)
            names = _names(header)
            old = csv_files.read_numbered(spark, path, names, sep, encoding)
        else:
            names = HISTORY_COLUMNS
            header = [TO_LEGACY.get(c, c) for c in names] if original_headers else names
            text = [T.StructField(c, T.StringType()) for c in names]
            old = spark.createDataFrame([], T.StructType([T.StructField("line_no", T.LongType(), False), *text]))
        if not downloaded and old.isEmpty():
            return CsvRefresh(0, 0, 0, 0)
        counts = Observation("csv_refresh")
        merged = hist.merge_text_rows(fresh, old).observe(counts, *hist.audit_metrics())
        kept = csv_files.write_csv_file(merged, path, sep, encoding, order_by=["_place"],
                                        columns=[F.col(n).alias(h) for n, h in zip(names, header)], replace=True)
    finally:
        # This run made the download; nobody else reads it.
        made, fs = hadoop_path(spark, download)
        if fs.exists(made):
            fs.delete(made, False)
    read = downloaded + int(counts.get["history_rows"] or 0)
    result = CsvRefresh(downloaded, read, kept, read - kept)
    log.info("%s: %s", path, result)
    return result
