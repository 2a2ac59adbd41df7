"""Date and TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ambulytics.functions.columns import ColumnLike, as_column


def truncate_to_day(timestamp: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def date_hour_struct(timestamp: ColumnLike) -> Column:
    """Return a timestamp's date and hour as a struct that sorts chronologically."""
    return F.struct(truncate_to_day(timestamp), F.hour(timestamp))


def truncate_to_month(timestamp: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def shift_years(day: ColumnLike, years: int) -> Column:
    """Shift a date by ``years``. 29 February becomes 28 February in non-leap years."""
    return F.add_months(day, 12 * years)


def month_number(day: ColumnLike) -> Column:
    """Return the months since year 0, so that consecutive months are consecutive integers."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(month_index: ColumnLike) -> Column:
    """Convert a ``month_number`` value back to the first day of that month."""
    return F.add_months(F.lit(date(2000, 1, 1)), as_column(month_index) - 2000 * 12)


def month_boundaries_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries between two dates, e.g. 1 for 31 January to 1 February."""
    return month_number(end) - month_number(start)


def lookback_start(as_of: date, years: int) -> date:
    """Return the first day of the month ``years`` years before ``as_of``."""
    return date(as_of.year - years, as_of.month, 1)


def clamp_end(end: ColumnLike, as_of: date) -> Column:
    """Cap an interval's end date at ``as_of``. A null end date also becomes ``as_of``."""
    return F.least(end, F.lit(as_of))


def age_years(birth_date: ColumnLike, as_of: date) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    birth_month_day = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birth_month_day > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def wall_clock_seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return wall-clock seconds between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def quarter_label(year: ColumnLike, quarter: ColumnLike) -> Column:
    """Format a year and quarter as a label such as ``2024_Q1``. Null if either is null."""
    return F.concat(
        as_column(year).cast("string"), F.lit("_Q"), as_column(quarter).cast("string")
    )


def month_label(day: ColumnLike) -> Column:
    """Format a date as a month label such as ``2024_03``."""
    return F.date_format(day, "yyyy_MM")
