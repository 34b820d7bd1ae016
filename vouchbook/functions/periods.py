"""Calendar periods and arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Ledger timestamps are in local time with no time zone. They are never converted to instants here,
so results do not depend on the session time zone or on daylight saving.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, month, trunc, year

ONE_DAY = timedelta(days=1)

# Default run date for built-in queries called from Python. Jobs and the CLI always require an
# explicit date, and nothing reads the system clock.
DEFAULT_RUN_DATE = date(2024, 3, 15)


@dataclass(frozen=True)
class Period:
    """Half-open interval ``[start, end)`` with midnight bounds; unbounded if ``end`` is None."""

    start: date
    end: date | None = None

    def holds(self, time: Column) -> Column:
        """Check whether the timestamp falls within the period; false for null."""
        from_start = time.isNotNull() & (time >= midnight(self.start))
        return (
            from_start if self.end is None else from_start & (time < midnight(self.end))
        )


def trailing_days(as_of: date, days: int) -> Period:
    """Return the period covering the ``days`` full days before the run date."""
    return Period(as_of - timedelta(days=days), as_of)


def yesterday(as_of: date) -> Period:
    """Return the period covering the day before the run date."""
    return trailing_days(as_of, 1)


def month_to_date(as_of: date) -> Period:
    """Return the month-to-date period, excluding the run date; empty on the first of the month."""
    return Period(as_of.replace(day=1), as_of)


def month_onward(as_of: date) -> Period:
    """Return the open-ended period starting on the first day of the run date's month."""
    return Period(as_of.replace(day=1))


def quarter_to_date(as_of: date) -> Period:
    """Return the quarter-to-date period, excluding the run date."""
    return Period(date(as_of.year, (as_of.month - 1) // 3 * 3 + 1, 1), as_of)


def previous_month(as_of: date) -> Period:
    """Return the calendar month before the run date's month."""
    end = as_of.replace(day=1)
    return Period((end - ONE_DAY).replace(day=1), end)


def date_range_inclusive(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last date {last} lies before the first date {first}")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def format_run_date(as_of: date) -> str:
    """Format the run date as ``yyyyMMdd``, for use in names."""
    return as_of.isoformat().replace("-", "")


def midnight(day: date) -> Column:
    """Return the start of the day as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal, for comparison with timestamp differences."""
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def day_of(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast("date")


def month_of(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(time), "month")


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would apply the session time zone."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two timestamps as an exact decimal."""
    return (end - start).cast("decimal(18,6)")
