"""Calendar expressions: ISO weeks, their Thursdays and year lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    # dayofweek counts Sunday 1 to Saturday 7.
    return ((F.dayofweek(_col(d)) + 5) % 7) + 1


def week_thursday(d: Column | str) -> Column:
    """The Thursday of the ISO week that holds the date."""
    d = _col(d)
    return F.date_add(d, 4 - iso_weekday(d))


def iso_week_year(d: Column | str) -> Column:
    """ISO week-year of a date: the calendar year of its week's Thursday."""
    return F.year(week_thursday(d))


def iso_weeks_in_year(year: Column | str) -> Column:
    """Number of ISO weeks of a year, 52 or 53, for any year; NULL for NULL.

    A year has 53 weeks when it ends on a Thursday or the year before ended on a Wednesday.
    """
    y = _col(year).cast("long")

    def last_weekday(y: Column) -> Column:
        return F.pmod(y + F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400), F.lit(7))

    return F.when((last_weekday(y) == 4) | (last_weekday(y - 1) == 3), 53).when(y.isNotNull(), 52)


def iso_week_number(year: Column | str, week: Column | str) -> Column:
    """Running number of an ISO week, one more than that of the week before it, also where a
    year begins."""
    y = _col(year).cast("long") - 1
    # January 4 always lies in week 1; days count from a Monday
    january_4 = y * 365 + F.floor(y / 4) - F.floor(y / 100) + F.floor(y / 400) + 3
    return F.floor(january_4 / 7) + _col(week)
