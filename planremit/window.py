"""Date ranges covered by a weekly report run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# A Monday run covers the preceding Tuesday through Saturday.
END_DAYS_BEFORE_RUN = 2
START_DAYS_BEFORE_RUN = 6
TRAILING_DAYS = 365

# Inclusive start and end dates as yyyymmdd integers.
DateRange = tuple[int, int]


def date_to_int(day: date) -> int:
    """Convert a date to the yyyymmdd integer format used by payroll."""
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class ReportWindow:
    """A run's date bounds as yyyymmdd integers, and the whole weeks credited to salaried staff.

    The year comes from the run date, not the window. A run on 1 or 2 January therefore has an empty
    year-to-date range, and in the following days that range excludes the December part of the week.
    """

    start: int
    end: int
    year_start: int
    trailing_start: int
    whole_weeks: int

    @classmethod
    def for_run(cls, run_date: date) -> ReportWindow:
        """Build the report window for a run started on `run_date`."""
        end = run_date - timedelta(days=END_DAYS_BEFORE_RUN)
        year_start = run_date.replace(month=1, day=1)
        return cls(
            start=date_to_int(run_date - timedelta(days=START_DAYS_BEFORE_RUN)),
            end=date_to_int(end),
            year_start=date_to_int(year_start),
            trailing_start=date_to_int(end - timedelta(days=TRAILING_DAYS)),
            whole_weeks=abs(end - year_start) // timedelta(weeks=1),
        )

    @property
    def week(self) -> DateRange:
        """The five-day reporting period."""
        return self.start, self.end

    @property
    def year_to_date(self) -> DateRange:
        """The range from 1 January through the end of the reporting week."""
        return self.year_start, self.end

    @property
    def trailing_year(self) -> DateRange:
        """The range covering the week's end date and the preceding 365 days."""
        return self.trailing_start, self.end

    @property
    def file_name(self) -> str:
        """The file name of the weekly report."""
        return f"{self.end}.csv"
