"""Parameters of an extract run and their validation.

Dates are plain ``datetime.date`` values chosen by the caller; no operator
reads the clock, so a run is reproducible from its parameters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Event codes that mark a step as a sub-step (a scheduled follow-up) rather
# than a principal step.
DEFAULT_SUB_CODES = ("$CT", "$EP", "AEDP")

# How event codes are matched against the sub-step list: "exact" compares the
# text as stored; "lenient" follows a case-insensitive database collation that
# also ignores trailing spaces.
CODE_MATCHES = ("exact", "lenient")


def month_floor(day: dt.date) -> dt.date:
    """First day of ``day``'s month."""
    return day.replace(day=1)


def settled_end(as_of: dt.date, hold_back_days: int) -> dt.date:
    """Exclusive end of the range a run may extract.

    The most recent ``hold_back_days`` days are still being edited, so they
    are held back; a hold-back of zero or less extracts up to ``as_of``.
    """
    return as_of - dt.timedelta(days=max(int(hold_back_days), 0))


@dataclass(frozen=True)
class ExtractParams:
    """What one extract covers.

    ``start`` is floored to the first of its month when rows are selected; the
    end is exclusive. ``workgroups`` is the allow-list of teams whose cases are
    exported; it may not be empty.
    """

    start: dt.date
    end: dt.date
    workgroups: tuple[int, ...]
    sub_codes: tuple[str, ...] = DEFAULT_SUB_CODES
    code_match: str = "exact"

    def __post_init__(self) -> None:
        object.__setattr__(self, "workgroups", tuple(int(g) for g in self.workgroups))
        object.__setattr__(self, "sub_codes", tuple(self.sub_codes))

    @property
    def floor(self) -> dt.date:
        return month_floor(self.start)

    def validate(self) -> "ExtractParams":
        if not self.workgroups:
            raise ValueError("the workgroup allow-list is empty; name at least one workgroup")
        if not self.sub_codes:
            raise ValueError("the sub-step code list is empty")
        if self.end <= self.start:
            raise ValueError(f"the range end {self.end} is not after its start {self.start}")
        if self.code_match not in CODE_MATCHES:
            raise ValueError(f"unknown code match {self.code_match!r}; use one of {CODE_MATCHES}")
        return self

    def with_range(self, start: dt.date, end: dt.date) -> "ExtractParams":
        return replace(self, start=start, end=end)


@dataclass(frozen=True)
class RefreshParams:
    """A scheduled history refresh: extract ``[start, as_of - hold_back)``."""

    start: dt.date
    as_of: dt.date
    hold_back_days: int
    workgroups: tuple[int, ...]
    sub_codes: tuple[str, ...] = DEFAULT_SUB_CODES
    code_match: str = "exact"
    # Read legacy missing-value spellings (NA, NULL, nan, ...) in the text
    # history as NULL, as the old spreadsheet reader did; off by default.
    blank_null_tokens: bool = False

    @property
    def end(self) -> dt.date:
        return settled_end(self.as_of, self.hold_back_days)

    def extract_params(self) -> ExtractParams:
        return ExtractParams(self.start, self.end, self.workgroups, self.sub_codes, self.code_match)

    def validate(self) -> "RefreshParams":
        self.extract_params().validate()
        return self

    def run_key(self) -> str:
        """A stable text that identifies the run's parameters."""
        groups = ",".join(str(g) for g in sorted(set(self.workgroups)))
        codes = ",".join(self.sub_codes)
        return (
            f"start={self.start.isoformat()};as_of={self.as_of.isoformat()};"
            f"hold_back={int(self.hold_back_days)};groups={groups};codes={codes};match={self.code_match};"
            f"blank_tokens={self.blank_null_tokens}"
        )

    def with_as_of(self, as_of: dt.date) -> "RefreshParams":
        return replace(self, as_of=as_of)
