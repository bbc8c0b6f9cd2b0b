"""Text cleaning for spreadsheet export and legacy missing-value spellings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that spreadsheet files reject: U+0000-U+0008, U+000B,
# U+000C and U+000E-U+001F. Tab, LF, CR (handled below) and DEL are kept.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Spellings that the legacy spreadsheet reader turned into missing values
# (the pandas read_csv default list), compared as whole values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def clean_text(c: str | Column) -> Column:
    """Remove control characters, then turn CRLF and lone CR into LF.

    Removal comes first, so CR, U+0001, LF collapses to one LF. Nothing is
    trimmed or normalised; NULL stays NULL. Applying it twice equals once.
    """
    col = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(col, CONTROL_CHARS, "")
    return F.regexp_replace(stripped, "\\r\\n?", "\n")


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the whole value is a missing-value spelling, else the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(tokens)), col)
