"""Date, timestamp and reporting calendar helpers, all independent of the session time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import count, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, which is how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    _, days_in_month = monthrange(year, month_index + 1)
    return date(year, month_index + 1, min(day.day, days_in_month))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for raw or staged rows loaded before `cutoff`."""
    return F.col("loaded_at") < timestamp_ntz_literal(cutoff)


def date_literal(day: date) -> Column:
    """Return a DATE literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`. Avoids `timestampdiff`, which applies DST."""
    return (end - start).cast("interval second").cast("decimal(20,6)")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range that reports cover."""

    first_day: date
    last_day: date

    def contains(self, column: str) -> Column:
        """Return a predicate for dates within the calendar range."""
        return F.expr(
            f"{column} BETWEEN DATE '{self.first_day}' AND DATE '{self.last_day}'"
        )

    def nearest_day(self, column: str) -> Column:
        """Clamp a non-null date to the calendar range."""
        return F.expr(
            f"least(greatest({column}, DATE '{self.first_day}'), DATE '{self.last_day}')"
        )

    def period_starts(self, months: int) -> Column:
        """Return an array of start dates for the months (1) or quarters (3) the range overlaps."""
        months_into_period = (self.first_day.month - 1) % months
        first_start = add_months(self.first_day.replace(day=1), -months_into_period)
        starts = (add_months(first_start, offset) for offset in count(step=months))
        return F.array(
            *map(date_literal, takewhile(lambda start: start <= self.last_day, starts))
        )
