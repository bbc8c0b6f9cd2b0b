"""The scheduled run's configuration.

The job extracts from mid-January 2025 (floored to 2025-01-01) up to 30 days
before the as-of date, for the eight workgroups that export to the history.
"""

from __future__ import annotations

import datetime as dt

from casetrail.params import DEFAULT_SUB_CODES, ExtractParams, RefreshParams

# Workgroups whose cases are exported to the history.
EXPORTED_WORKGROUPS = (117, 142, 175, 207, 231, 262, 296, 334)

STANDARD_REFRESH = RefreshParams(
    start=dt.date(2025, 1, 15),
    as_of=dt.date(2026, 1, 20),
    hold_back_days=30,
    workgroups=EXPORTED_WORKGROUPS,
    sub_codes=DEFAULT_SUB_CODES,
)

# The extract that the scheduled refresh runs: [2025-01-15, 2025-12-21).
STANDARD_EXTRACT: ExtractParams = STANDARD_REFRESH.extract_params()

# Quarterly as-of dates of the scheduled refreshes replayed in order.
QUARTERLY_AS_OF = (dt.date(2025, 4, 20), dt.date(2025, 7, 20), dt.date(2025, 10, 20), dt.date(2026, 1, 20))

# First and last month of the backlog trend.
TREND_MONTHS = (dt.date(2025, 1, 1), dt.date(2025, 12, 1))
