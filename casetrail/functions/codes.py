"""Classifying steps by event code.

A sub-step code marks a scheduled follow-up; any other non-NULL code is a
principal step; a NULL code is neither, so it feeds no extract row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetrail.params import DEFAULT_SUB_CODES


def _code(code: str | Column) -> Column:
    return F.col(code) if isinstance(code, str) else code


def is_sub_step(code: str | Column = "event_code", sub_codes: Sequence[str] = DEFAULT_SUB_CODES,
                match: str = "exact") -> Column:
    """True for a sub-step code, False for another code, NULL for a NULL code.

    ``match="exact"`` compares the stored text, so case, spaces and tabs count.
    ``match="lenient"`` follows a case-insensitive collation that ignores
    trailing spaces (U+0020 only): ``'$ct'`` and ``'AEDP '`` match, while a
    leading space or a trailing tab do not.
    """
    c = _code(code)
    if match == "exact":
        return c.isin(list(sub_codes))
    if match == "lenient":
        folded = F.lower(F.regexp_replace(c, " +$", ""))
        return folded.isin([s.lower() for s in sub_codes])
    raise ValueError(f"unknown code match {match!r}")


def is_principal(code: str | Column = "event_code", sub_codes: Sequence[str] = DEFAULT_SUB_CODES,
                 match: str = "exact") -> Column:
    """True for a non-NULL code that is not a sub-step code; NULL for NULL."""
    return ~is_sub_step(code, sub_codes, match)


def step_class(code: str | Column = "event_code", sub_codes: Sequence[str] = DEFAULT_SUB_CODES,
               match: str = "exact") -> Column:
    """'sub', 'principal' or 'none' (NULL code)."""
    c = _code(code)
    return (
        F.when(c.isNull(), F.lit("none"))
        .when(is_sub_step(c, sub_codes, match), F.lit("sub"))
        .otherwise(F.lit("principal"))
    )


def near_sub_code(code: str | Column = "event_code", sub_codes: Sequence[str] = DEFAULT_SUB_CODES) -> Column:
    """A code that is not exactly a sub-step code but becomes one once edge
    spaces and tabs are trimmed and letter case is ignored (a typing slip)."""
    c = _code(code)
    folded = F.lower(F.regexp_replace(c, "^[ \\t]+|[ \\t]+$", ""))
    return (~c.isin(list(sub_codes))) & folded.isin([s.lower() for s in sub_codes])
