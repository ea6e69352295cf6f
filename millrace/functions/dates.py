"""Calendar arithmetic."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_or_today(value: date | None) -> Column:
    """Return `value` as a literal, or the session's current date if it is None."""
    return F.current_date() if value is None else F.lit(value)


def within_calendar_years(start: Column, end: Column, years: int) -> Column:
    """Return whether at most `years` year boundaries are crossed from `start` to `end`.

    31 December to 1 January counts as one calendar year. Comparing `start` directly with a date,
    rather than extracting its year, allows Parquet predicate pushdown.
    """
    return start >= F.make_date(F.year(end) - years, F.lit(1), F.lit(1))


def month_number(date_col: Column) -> Column:
    """Return the number of months since January 1970, as a consecutive month index."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return F.add_months(F.lit(date(1970, 1, 1)), month_index)
