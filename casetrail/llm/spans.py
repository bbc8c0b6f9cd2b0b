"""Cutting byte spans out of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.llm.columns import with_batch_columns


def cut(text: bytes, spans: list[dict]) -> bytes:
    """``text`` without the bytes in ``spans`` (start, end), which are in order and apart."""
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, text[at:]])


def cut_spans(documents: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """``documents`` with the byte spans of the column ``spans`` removed from ``text``.

    Parts of a character that a span leaves over are dropped. Texts without
    spans, null ones included, stay as they are.
    """
    def shorten(part: pa.RecordBatch) -> list:
        pairs = zip(part.column(text).to_pylist(), part.column(spans).to_pylist())
        return [[cut(t.encode(), s).decode(errors="ignore") if s else t for t, s in pairs]]

    shortened = with_batch_columns(documents, [text, spans], T.StructType([T.StructField(text, T.StringType())]), shorten)
    return shortened.select(*documents.columns)


def without_spans(text: str, spans: str) -> Column:
    """The column ``text`` without the byte spans of the column ``spans``, which part no character.

    It needs no Python worker, unlike :func:`cut_spans`, which takes any spans.
    """
    def join_rest(data: Column) -> Column:
        begins = F.concat(F.array(F.lit(0).cast("long")), F.col(spans)["end"])
        ends = F.concat(F.col(spans)["start"], F.array(F.octet_length(data).cast("long")))
        return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")), "")

    # The array of one value has the text turned into bytes once, not for each span.
    return F.when(F.size(spans) > 0, F.transform(F.array(F.col(text).cast("binary")), join_rest)[0]).otherwise(F.col(text))


def with_kept_bytes(documents: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """``documents`` with ``kept``: the bytes of ``text`` outside ``spans``, none for a null text."""
    def keep(part: pa.RecordBatch) -> list:
        return [[cut((t or "").encode(), s or []) for t, s in zip(part.column(text).to_pylist(), part.column(spans).to_pylist())]]

    return with_batch_columns(documents, [text, spans], T.StructType([T.StructField("kept", T.BinaryType())]), keep)
