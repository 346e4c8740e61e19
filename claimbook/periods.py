"""Reporting periods: shared job defaults and date arithmetic for job parameters."""

from datetime import date, datetime

# The default reporting cycle: the June 2025 close.
RUN_TIME = datetime(2025, 7, 1, 6)
NEXT_RUN_TIME = datetime(2025, 8, 1, 6)
AS_OF = RUN_TIME.date()
LAST_CLOSED_MONTH = date(2025, 5, 1)
REPORT_YEAR = 2024
REPORT_START = date(REPORT_YEAR, 1, 1)
REMITTANCES_START = date(2025, 1, 1)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month that is `offset` months from the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)
