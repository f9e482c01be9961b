"""Integer indexes for calendar months and quarters, and helpers for timezone-naive timestamps.

A *period* is the number of months or quarters since year 0. Consecutive periods differ by one, so
date spines, gaps and trailing windows need only integer arithmetic.
"""

from __future__ import annotations

from datetime import date, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_sub,
    floor,
    lit,
    sequence,
    translate,
    when,
)

from coverbook.functions import ColumnOrName, as_column


class Grain(Enum):
    """Period granularity. The value is the number of periods in a year."""

    MONTH = 12
    QUARTER = 4

    @property
    def months(self) -> int:
        return 12 // self.value

    def containing(self, day: date) -> int:
        """Return the period that contains a date."""
        return day.year * self.value + (day.month - 1) // self.months


def period_of(date_col: ColumnOrName, grain: Grain) -> Column:
    """Return the period that contains a date or timestamp."""
    period_of_year = F.month(date_col) if grain is Grain.MONTH else F.quarter(date_col)
    return F.year(date_col) * grain.value + period_of_year - 1


def period_start(period: ColumnOrName, grain: Grain) -> Column:
    """Return the first day of a period."""
    return add_months(
        lit(date(2000, 1, 1)), as_column(period) * grain.months - 2000 * 12
    )


def period_end(period: ColumnOrName, grain: Grain) -> Column:
    """Return the last day of a period."""
    return date_sub(period_start(as_column(period) + 1, grain), 1)


def period_spine(first: Column, last: Column) -> Column:
    """Return an array of periods from ``first`` to ``last`` inclusive, or null if there are none."""
    return when(first <= last, sequence(first, last))


def period_filter_sql(periods: range, period_col: str = "period") -> str:
    """Build a SQL predicate that checks whether ``period_col`` is in ``periods``."""
    return f"({period_col} BETWEEN {periods.start} AND {periods.stop - 1})"


def yearmonth(month: ColumnOrName) -> Column:
    """Format a monthly period as an integer such as 202503."""
    month = as_column(month)
    return (floor(month / 12) * 100 + month % 12 + 1).cast("int")


def yearquarter(quarter: ColumnOrName) -> Column:
    """Format a quarterly period as a string such as 2025Q1."""
    quarter = as_column(quarter)
    year = floor(quarter / 4)
    quarter_of_year = quarter % 4 + 1
    return concat(year.cast("string"), lit("Q"), quarter_of_year.cast("string"))


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the system and session time zones."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def stamp_of(moment: datetime) -> str:
    """Format a timestamp as a path-safe string such as 20250701T013000.25."""
    return f"{moment:%Y%m%dT%H%M%S.%f}".rstrip("0").rstrip(".")


def format_timestamp_column(moment: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` column the same way as :func:`stamp_of`."""
    return translate(as_column(moment).cast("string"), " -:", "T")
