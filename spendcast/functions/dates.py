"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from calendar import monthrange
from datetime import date, datetime, time
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import extract, floor, lit, trunc, when

from spendcast.errors import InvalidRequestError
from spendcast.schemas import DAY, INT, LONG, TIMESTAMP_NTZ

SECONDS_PER_DAY = 86_400
# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)

Moment = TypeVar("Moment", bound=date)


def shift_months(moment: Moment, months: int) -> Moment:
    """Add calendar months, preserving the time of day and clamping the day to the end of the target month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + months, 12)
    return moment.replace(
        year=year, month=month + 1, day=min(moment.day, monthrange(year, month + 1)[1])
    )


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` to the month of ``end`` inclusive."""
    months = (end.year - start.year) * 12 + end.month - start.month
    return [shift_months(start.replace(day=1), offset) for offset in range(months + 1)]


def as_datetime(moment: date) -> datetime:
    """Convert a date to a datetime at the start of the day; return a datetime unchanged."""
    return moment if isinstance(moment, datetime) else datetime.combine(moment, time())


def validate_date_order(*dates: date) -> None:
    """Raise ``InvalidRequestError`` unless the dates are in non-decreasing order."""
    if list(dates) != sorted(dates, key=as_datetime):
        raise InvalidRequestError(
            f"these dates must not go backwards: {', '.join(map(str, dates))}"
        )


def timestamp_ntz_literal(moment: date) -> Column:
    """Return ``moment`` as a ``TIMESTAMP_NTZ`` literal that supports Parquet predicate pushdown."""
    return lit(moment.isoformat()).cast(TIMESTAMP_NTZ)


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods between two timestamps, unlike ``datediff``, which counts date boundaries."""
    return extract(lit("DAY"), end - start).cast(LONG)


def truncate_to_month(moment: Column) -> Column:
    """Return the first day of the month."""
    return trunc(moment.cast(DAY), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast(
        INT
    )


def from_serial_days(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the second; null outside the years 1 to 9999."""
    min_serial, max_serial = (
        (bound - SERIAL_EPOCH).days for bound in (date.min, date.max)
    )
    seconds = floor(days * SECONDS_PER_DAY + 0.5)
    in_range = (days >= min_serial) & (
        days * SECONDS_PER_DAY + 0.5 < (max_serial + 1) * SECONDS_PER_DAY
    )
    return when(
        in_range, timestamp_ntz_literal(SERIAL_EPOCH) + seconds.cast("interval second")
    )
