"""Export cleaning, driven by each column's type.

One ``select`` is built from the schema, so the whole cleaning stays inside
whole-stage code generation:

* strings: control characters removed, CRLF and CR turned into LF;
* zoned timestamps: converted to their UTC wall clock;
* timestamps: values before 1900-01-01 blanked (dates are left alone);
* arrays, maps and structs: JSON text; binary: upper-case hex; then the
  string rule;
* with ``as_text``: every value as text, timestamps to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrail.functions.text import clean_text, null_if_token, NULL_TOKENS
from casetrail.functions.timestamps import blank_before, format_to_second, to_utc_wall_clock


def clean_column(c: Column, dtype: T.DataType, as_text: bool = False) -> Column:
    """The cleaning rule for one column of type ``dtype``."""
    if isinstance(dtype, T.StringType):
        return clean_text(c)
    if isinstance(dtype, T.TimestampType):
        c = to_utc_wall_clock(c)
        dtype = T.TimestampNTZType()
    if isinstance(dtype, T.TimestampNTZType):
        kept = blank_before(c)
        return format_to_second(kept) if as_text else kept
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return clean_text(F.to_json(c))
    if isinstance(dtype, T.BinaryType):
        return clean_text(F.hex(c))
    return c.cast("string") if as_text else c


def sanitize(df: DataFrame, as_text: bool = False) -> DataFrame:
    """``df`` cleaned for export, column order and names kept."""
    return df.select(*[clean_column(F.col(f.name), f.dataType, as_text).alias(f.name) for f in df.schema.fields])


def nested_as_text(steps: DataFrame) -> DataFrame:
    """Per step, a list, a record and a binary value rendered as flat text:
    the four person ids as a JSON array, the status and reason ids as a JSON
    object without NULL fields, and the event code's UTF-8 bytes as hex."""
    built = steps.select(
        "step_id",
        F.array("assignee_id", "requester_id", "requested_id", "completed_by").alias("persons"),
        F.struct("status_id", "reason_id").alias("refs"),
        F.encode("event_code", "UTF-8").alias("code_bytes"),
    )
    return sanitize(built).select(
        "step_id",
        F.col("persons").alias("persons_text"),
        F.col("refs").alias("refs_text"),
        F.col("code_bytes").alias("code_hex"),
    )


def blank_null_tokens(df: DataFrame, tokens=NULL_TOKENS, columns=None) -> DataFrame:
    """String values spelled as a missing value become NULL (opt-in; the
    history keeps such text by default)."""
    names = set(columns) if columns is not None else {f.name for f in df.schema.fields
                                                       if isinstance(f.dataType, T.StringType)}
    return df.select(*[null_if_token(f.name, tokens).alias(f.name) if f.name in names else F.col(f.name)
                       for f in df.schema.fields])
