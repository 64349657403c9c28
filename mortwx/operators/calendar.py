"""The calendar dimension and the week-to-month bridges built on it.

Deaths arrive per ISO week and weather per calendar month. The ``dates`` table
pairs every day with its month, ISO week and calendar year, and a bridge maps
each (year, week) to a single month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.functions.calendar import iso_week_year, week_thursday

DEFAULT_CALENDAR = "dates"


def calendar_days(calendar_span: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day of the named calendar: ``date``.

    The span's start date and day count stay in Spark: the days are generated
    from the settings row itself, so nothing passes through the driver.
    """
    start = F.col("start_date")
    last = F.date_add(start, F.col("days") - 1)
    spans = calendar_span.where((F.col("calendar") == calendar) & (F.col("days") > 0))
    return spans.select(F.explode(F.sequence(start, last)).alias("date"))


def dates_table_rows(calendar_span: DataFrame, calendar: str = DEFAULT_CALENDAR) -> DataFrame:
    """The ``dates`` dimension: ``date, month, week, year``.

    ``week`` is the ISO-8601 week and ``year`` the calendar year of the date,
    not the ISO week-year: 2000-01-01 has week 52 of year 2000.
    """
    d = F.col("date")
    return calendar_days(calendar_span, calendar).select(
        d, F.month(d).alias("month"), F.weekofyear(d).alias("week"), F.year(d).alias("year")
    )


def week_month_bridge(dates: DataFrame) -> DataFrame:
    """One row per (year, week) of ``dates`` with the smallest month among its days.

    Year and week come from ``dates`` as they are, so week 52 of a year whose
    first days belong to the previous ISO year maps to January, and pairs such
    as (2005, 53) appear although that ISO week does not exist.
    """
    return dates.groupBy("year", "week").agg(F.min("month").alias("month"))


def week_month_bridge_thursday(dates: DataFrame) -> DataFrame:
    """One row per real ISO week touched by ``dates``: its ISO week-year, week and
    the month of its Thursday (which may lie outside the date range)."""
    d = F.col("date")
    weeks = dates.select(
        iso_week_year(d).alias("year"),
        F.weekofyear(d).alias("week"),
        F.month(week_thursday(d)).alias("month"),
    )
    return weeks.groupBy("year", "week").agg(F.min("month").alias("month"))


def bridge_differences(bridge: DataFrame, thursday_bridge: DataFrame) -> DataFrame:
    """Each bridge week beside the month of its Thursday, flagged where they differ."""
    other = thursday_bridge.select("year", "week", F.col("month").alias("thursday_month"))
    joined = bridge.join(other, ["year", "week"], "left")
    return joined.select(
        "year",
        "week",
        "month",
        "thursday_month",
        (F.col("thursday_month").isNull() | (F.col("thursday_month") != F.col("month"))).alias("differs"),
    )
