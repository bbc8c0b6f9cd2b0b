"""Column expressions shared by the operators; all are Spark SQL built-ins."""

from casetrail.functions.codes import is_principal, is_sub_step, near_sub_code, step_class
from casetrail.functions.legacy import legacy_key_text, parse_legacy_integer, parse_legacy_timestamp
from casetrail.functions.text import NULL_TOKENS, clean_text, null_if_token
from casetrail.functions.timestamps import blank_before, format_to_second, month_of, to_utc_wall_clock

__all__ = [
    "NULL_TOKENS",
    "blank_before",
    "clean_text",
    "format_to_second",
    "is_principal",
    "is_sub_step",
    "legacy_key_text",
    "month_of",
    "near_sub_code",
    "null_if_token",
    "parse_legacy_integer",
    "parse_legacy_timestamp",
    "step_class",
    "to_utc_wall_clock",
]
