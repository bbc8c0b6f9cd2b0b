"""The legacy history CSV as the spreadsheet users keep it.

The file carries the operational query's column headers; casetrail uses
English names internally and maps between the two only here, on import and
export. Every value is read as text with its line number, so the typing and
keep-first steps can follow file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.schema import EXTRACT_COLUMNS
from casetrail.sources.csv_files import READ_OPTIONS, write_csv_file

# Column headers of the legacy CSV, in file order, each with its casetrail name.
LEGACY_HEADER = (
    ("GrupoTrabalho", "workgroup"),
    ("MenorLancamentoPrincipal", "created_at"),
    ("FatalPrincipal", "due_at"),
    ("ContagemPrincipal", "clock_start_at"),
    ("evento", "event_code"),
    ("ID", "item_id"),
    ("id_workflow_instancia", "workflow_id"),
    ("id_tramitacao", "step_id"),
    ("id_processo", "case_id"),
    ("id_tramitacao_situacao", "status_id"),
    ("id_tramitacao_motivo", "reason_id"),
    ("QtdAgendas", "sub_count"),
    ("MenorDataLancamentoSUB", "sub_min_created_at"),
    ("MenorContagemSUB", "sub_min_clock_start_at"),
    ("MenorFatalSUB", "sub_min_due_at"),
    ("MaiorDataLancamentoSUB", "sub_max_created_at"),
    ("MaiorContagemSUB", "sub_max_clock_start_at"),
    ("MaiorFatalSUB", "sub_max_due_at"),
    ("IdPessoaAtribuida", "assignee_id"),
    ("IdPessoaSolicitante", "requester_id"),
    ("IdPessoaSolicitada", "requested_id"),
    ("CumpridoPor", "completed_by"),
    ("cumprido_em", "completed_at"),
    ("texto", "note"),
    ("situacao", "status"),
    ("justificativa", "justification"),
)
TO_ENGLISH = dict(LEGACY_HEADER)
TO_LEGACY = {english: legacy for legacy, english in LEGACY_HEADER}
assert [e for _, e in LEGACY_HEADER] == EXTRACT_COLUMNS


def read_legacy_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """One legacy CSV file as text, columns renamed to casetrail names (extra
    columns, such as analysts' marks, kept under their own names), with
    ``line_no`` in file order.

    A file with quoted line breaks cannot be split, so it is read by one task
    and ``monotonically_increasing_id`` right after the read follows the
    file's line order. Read several files one by one, each with its own order.
    """
    header = spark.read.options(**{**READ_OPTIONS, "sep": sep, "encoding": encoding}).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.schema(schema).options(**{**READ_OPTIONS, "sep": sep, "encoding": encoding}).csv(path)
    named = raw.select(*[F.col(f"`{c}`").alias(TO_ENGLISH.get(c, c)) for c in header])
    return named.select(F.monotonically_increasing_id().alias("line_no"), *named.columns)


def write_legacy_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8") -> int:
    """Text rows as one legacy CSV file with the legacy headers, in
    ``line_no`` order when the rows have one; returns the number of rows
    written. The file appears under its name only when complete."""
    renamed = df.select(*[F.col(c).alias(TO_LEGACY.get(c, c)) for c in df.columns])
    order = ["line_no"] if "line_no" in df.columns else None
    columns = [c for c in renamed.columns if c != "line_no"]
    return write_csv_file(renamed, path, sep=sep, encoding=encoding, order_by=order, columns=columns)
