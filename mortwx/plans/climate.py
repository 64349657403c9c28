"""Analyses of the monthly weather table.

Weather has one row per region and month, so its windows partition by region
(or region and calendar month) and hold at most one row per month of the
record: bounded by the time span, whatever the number of regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.operators.joins import with_country
from mortwx.schemas import WEATHER_MEASURES


def weather_completeness(weather: DataFrame) -> DataFrame:
    """Months measured per region and year and whether all twelve are there.

    Columns: ``nuts, year, months, complete, first_month, last_month``.
    """
    valid = weather.where((F.col("month") >= 1) & (F.col("month") <= 12))
    per_year = valid.groupBy("nuts", "year").agg(
        F.countDistinct("month").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return per_year.select(
        "nuts", "year", "months", (F.col("months") == 12).alias("complete"), "first_month", "last_month"
    )


def weather_count_stability(coverage: DataFrame) -> DataFrame:
    """Whether each country's yearly measurement count is the same in every year.

    Input: the weather coverage report. Columns: ``country_name, years,
    min_count, max_count, stable``.
    """
    per_country = coverage.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("number_of_measurements").alias("min_count"),
        F.max("number_of_measurements").alias("max_count"),
    )
    return per_country.withColumn("stable", F.col("min_count") == F.col("max_count"))


def weather_anomaly(weather: DataFrame) -> DataFrame:
    """Each month's mean temperature against the region's long-run mean for that month.

    Columns: ``nuts, year, month, mean_avgT, climate, anomaly``.
    """
    measured = weather.where(F.col("mean_avgT").isNotNull())
    climate = F.avg("mean_avgT").over(Window.partitionBy("nuts", "month"))
    with_climate = measured.select("nuts", "year", "month", "mean_avgT", climate.alias("climate"))
    return with_climate.withColumn("anomaly", F.col("mean_avgT") - F.col("climate"))


def weather_monthly_by_country(weather: DataFrame, nuts: DataFrame) -> DataFrame:
    """Country averages of the five measures per month, over the country's regions.

    Columns: ``country_name, year, month``, the five measures and ``regions``.
    """
    joined = with_country(weather, nuts, "nuts", "inner")
    return joined.groupBy("country_name", "year", "month").agg(
        *[F.avg(m).alias(m) for m in WEATHER_MEASURES], F.count(F.lit(1)).alias("regions")
    )


def weather_extremes(weather: DataFrame) -> DataFrame:
    """Hottest and coldest month of each region and year; ties go to the earlier month.

    Columns: ``nuts, year, hottest_month, max_t, coldest_month, min_t``. A
    line whose month did not parse loses every tie, so its NULL month is
    reported only when it alone holds the extreme. One aggregation of
    ``max``/``min`` over (value, month rank) structs finds both extremes.
    """
    month = F.col("month")
    # rank of the month in a tie: earlier months first, an unknown month last
    tie = F.when(month.isNull(), F.lit(1)).otherwise(F.lit(0))
    hot = F.when(
        F.col("mean_maxT").isNotNull(),
        F.struct(F.col("mean_maxT").alias("t"), (-tie).alias("known"), (-month).alias("m")),
    )
    cold = F.when(
        F.col("mean_minT").isNotNull(),
        F.struct(F.col("mean_minT").alias("t"), tie.alias("known"), month.alias("m")),
    )
    per_year = weather.groupBy("nuts", "year").agg(F.max(hot).alias("hot"), F.min(cold).alias("cold"))
    return per_year.where(F.col("hot").isNotNull() & F.col("cold").isNotNull()).select(
        "nuts",
        "year",
        (-F.col("hot.m")).cast("int").alias("hottest_month"),
        F.col("hot.t").alias("max_t"),
        F.col("cold.m").cast("int").alias("coldest_month"),
        F.col("cold.t").alias("min_t"),
    )


def weather_region_year_summary(weather: DataFrame) -> DataFrame:
    """Yearly climate per region: ``nuts, year, months, mean_avgT, precipitation, snow``."""
    return weather.groupBy("nuts", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("mean_avgT").alias("mean_avgT"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("snow").alias("snow"),
    )


def impute_missing_weather(weather: DataFrame) -> DataFrame:
    """Fill each missing measure from the same region's previous and next month.

    The imputed value is the mean of the neighbouring months that have the
    measure, or the one present; values already there stay. A range frame over
    a month index picks exactly the calendar neighbours, so a gap in the record
    is never bridged. A row without a region or month has no neighbours. Adds
    ``imputed``, the number of measures filled.
    """
    placed = F.col("nuts").isNotNull() & F.col("month").isNotNull()
    index = F.col("year") * 12 + F.col("month")
    by_region = Window.partitionBy("nuts").orderBy(index)
    previous = by_region.rangeBetween(-1, -1)
    following = by_region.rangeBetween(1, 1)
    columns, filled = [], []
    for m in WEATHER_MEASURES:
        before = F.when(placed, F.max(m).over(previous))
        after = F.when(placed, F.max(m).over(following))
        neighbours = F.when(before.isNotNull() & after.isNotNull(), (before + after) / 2).otherwise(
            F.coalesce(before, after)
        )
        value = F.coalesce(F.col(m), neighbours)
        columns.append(value.alias(m))
        filled.append(F.when(F.col(m).isNull() & neighbours.isNotNull(), 1).otherwise(0))
    imputed = sum(filled[1:], filled[0])
    return weather.select("year", "month", "nuts", *columns, imputed.cast("int").alias("imputed"))


def weather_duplicate_keys(parsed_lines: DataFrame) -> DataFrame:
    """Region-months held by two or more weather lines, and whether their values differ.

    Input: parsed lines with ``file_id``. Columns: ``year, month, nuts, lines,
    files, differing``; NULL measures compare equal to each other.
    """
    keyed = parsed_lines.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("nuts").isNotNull()
    )
    values = F.struct(*[F.col(m) for m in WEATHER_MEASURES])
    per_key = keyed.groupBy("year", "month", "nuts").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_id").alias("files"),
        F.countDistinct(values).alias("variants"),
    )
    return per_key.where(F.col("lines") >= 2).select(
        "year", "month", "nuts", "lines", "files", (F.col("variants") > 1).alias("differing")
    )
