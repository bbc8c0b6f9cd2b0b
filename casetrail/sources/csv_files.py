"""CSV downloads in the dialect spreadsheet users open.

One header line, comma separators, UTF-8, LF line ends, an empty field for
NULL, and fields holding a comma, quote or line break quoted with doubled
quotes. Edge spaces and backslashes are written as they are.

A download is a single file: several tasks write its parts into a staging
folder, the parts are joined in order, and the file gets its final name only
once complete. A large file is read by several tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.sources.fs import hadoop_path, join_files, replace_file
from casetrail.sources.large_csv import split_file

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv_file(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8",
                   order_by: list[str] | None = None, columns: Sequence[Column | str] | None = None, replace: bool = False) -> int:
    """``df`` as one CSV file at ``path``; returns the number of rows written.

    With ``order_by`` the rows are written in that order; ``columns`` picks the columns written, so an ordering
    column need not appear in the file. The file appears under its final name
    only when complete. An existing file raises, unless ``replace`` is set: then
    it stays until the new one is complete, and its content is kept beside it
    under a name ending in ``.old``.
    """
    spark = df.sparkSession
    final, fs = hadoop_path(spark, path)
    if fs.exists(final) and not replace:
        raise FileExistsError(path)
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    obs = Observation("csv_rows")
    rows = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    options = {**WRITE_OPTIONS, "sep": sep, "encoding": encoding}
    staging_path, _ = hadoop_path(spark, staging)
    try:
        if order_by:
            # Sorting reads its input twice, so the rows are computed before.
            rows.write.parquet(f"{staging}/unsorted")
            rows = spark.read.schema(df.schema).parquet(f"{staging}/unsorted").orderBy(*order_by)
        if columns is not None:
            rows = rows.select(*columns)
        spark.createDataFrame([], rows.schema).coalesce(1).write.options(**options).csv(f"{staging}/header")
        # Only the start of a UTF-16 file has a byte order mark.
        inner = "UTF-16BE" if encoding.upper() == "UTF-16" else encoding
        rows.write.options(**{**options, "header": "false", "encoding": inner}).csv(f"{staging}/rows")
        parts = [path for folder in ("header", "rows") for path in _part_files(spark, f"{staging}/{folder}")]
        join_files(spark, parts, f"{staging}/whole.csv")
        whole, _ = hadoop_path(spark, f"{staging}/whole.csv")
        if fs.exists(final):
            if not replace:
                raise FileExistsError(path)
            replace_file(spark, whole.toString(), path, f"{path}.{uuid.uuid4().hex[:12]}.old")
        elif not fs.rename(whole, final):
            raise RuntimeError(f"could not publish {path}")
    finally:
        # The staging folder was made by this call; nothing else lives there.
        if fs.exists(staging_path):
            fs.delete(staging_path, True)
    return int(obs.get["rows"])


def _part_files(spark: SparkSession, folder: str) -> list[str]:
    """The files that tasks wrote to ``folder``, in the order of the partitions."""
    path, fs = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return [f"{folder}/{n}" for n in sorted((n for n in names if n.startswith("part-")), key=lambda n: int(n.split("-")[1]))]


def _records(spark: SparkSession, path: str, schema: T.StructType, sep: str, encoding: str) -> DataFrame | None:
    """``record_no`` and the values of a large file, read by several tasks; None if one task must read it."""
    records = split_file(spark, path, sep, encoding)
    if records is None:
        return None
    # Positions as names, as headers may repeat.
    named = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    options = {**READ_OPTIONS, "header": "false", "sep": sep, "lineSep": "\n"}
    values = records.where("record_no > 1 AND length(text) > 0").select(
        "record_no", F.from_csv(F.decode("text", encoding), named.simpleString()[7:-1].replace(":", " "), options).alias("values"))
    return values.select("record_no", *[F.col(f"values.c{i}").alias(f.name) for i, f in enumerate(schema)])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """A CSV file or folder read with a declared schema; an empty field reads
    as NULL."""
    records = _records(spark, path, schema, sep, encoding)
    if records is not None:
        return records.select(*[F.col(f"`{f.name}`") for f in schema])
    return spark.read.schema(schema).options(**{**READ_OPTIONS, "sep": sep, "encoding": encoding}).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """A CSV read with every column as text."""
    return read_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]), sep, encoding)


def read_header(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> list[str]:
    """The column headers of a CSV file as they are spelled."""
    options = {**READ_OPTIONS, "sep": sep, "encoding": encoding, "header": "false"}
    return [value or "" for value in spark.read.options(**options).csv(path).head()]


def read_csv_lines(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """One CSV file as text under its own header, with ``line_no`` in file order.

    """
    options = {**READ_OPTIONS, "sep": sep, "encoding": encoding}
    header = spark.read.options(**options).csv(path).columns
    return read_numbered(spark, path, header, sep, encoding)


def read_numbered(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """One CSV file as text, with ``line_no`` in file order."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    records = _records(spark, path, schema, sep, encoding)
    if records is not None:
        return records.withColumnRenamed("record_no", "line_no")
    # One task reads the file, so the ids it hands out follow the lines.
    return read_csv_text(spark, path, columns, sep, encoding).select(
        F.monotonically_increasing_id().alias("line_no"), *[F.col(f"`{c}`") for c in columns])
