"""Analyses over the weekly deaths-beside-weather rows of every country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortwx.operators.joins import with_country
from mortwx.plans.reports import REPORT_MEASURES

DEFAULT_HOT_THRESHOLD = 20.0


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation, NULL for fewer than two pairs or a constant side.

    Built from population moments, so a constant column yields NULL instead of
    a division by zero.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    var_x, var_y = F.var_pop(xs), F.var_pop(ys)
    ok = (F.count(xs) >= 2) & (var_x > 0) & (var_y > 0)
    return F.when(ok, F.covar_pop(xs, ys) / F.sqrt(var_x * var_y))


def deaths_by_temperature_band(mart: DataFrame, width: int = 2) -> DataFrame:
    """Average weekly deaths per region by band of monthly mean temperature.

    A band is the greatest multiple of ``width`` not above the temperature.
    Columns: ``country_name, band, weeks, avg_deaths``.
    """
    rows = mart.where(F.col("totalmort").isNotNull() & F.col("mean_avgt").isNotNull())
    band = (F.floor(F.col("mean_avgt") / width) * width).cast("int")
    return rows.groupBy("country_name", band.alias("band")).agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("totalmort").alias("avg_deaths")
    )


def weather_mortality_correlation(mart: DataFrame) -> DataFrame:
    """Per country and measure, the correlation of weekly deaths with the measure.

    Columns: ``country_name, measure, pairs, corr``. The five measures are
    unpivoted into rows so one aggregation serves all of them.
    """
    names = list(REPORT_MEASURES.values())
    long = mart.select(
        "country_name",
        "totalmort",
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names])),
    )
    return long.groupBy("country_name", "measure").agg(
        F.count(F.when(F.col("totalmort").isNotNull() & F.col("value").isNotNull(), True)).alias("pairs"),
        pearson("totalmort", "value").alias("corr"),
    )


def deaths_weather_lagged_correlation(mart: DataFrame, weather: DataFrame) -> DataFrame:
    """Per country, correlation of weekly deaths with the previous month's mean temperature.

    Columns: ``country_name, pairs, corr``.
    """
    rows = mart.where(F.col("totalmort").isNotNull())
    month_index = F.col("year") * 12 + F.col("month") - 1
    rows = rows.withColumn("lag_index", month_index - 1)
    lagged = weather.select(
        "nuts",
        (F.col("year") * 12 + F.col("month") - 1).alias("lag_index"),
        F.col("mean_avgT").alias("lagged"),
    )
    joined = rows.join(lagged, ["nuts", "lag_index"], "left")
    return joined.groupBy("country_name").agg(
        F.count("lagged").alias("pairs"), pearson("totalmort", "lagged").alias("corr")
    )


def hot_month_deaths(mart: DataFrame, threshold: float = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Weekly deaths in hot months against the other months, per country and year.

    Columns: ``country_name, year, hot, weeks, avg_deaths``.
    """
    rows = mart.where(F.col("totalmort").isNotNull() & F.col("mean_maxt").isNotNull())
    hot = (F.col("mean_maxt") >= threshold).alias("hot")
    return rows.groupBy("country_name", "year", hot).agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("totalmort").alias("avg_deaths")
    )


def heat_cold_deaths(latest: DataFrame, nuts: DataFrame, weather: DataFrame, bridge: DataFrame, width: int = 2) -> DataFrame:
    """Per country, how many deaths go with cold and with heat: ``country_name, mildest_band,
    weeks, deaths, cold_deaths, heat_deaths``.

    ``latest`` holds the current count of each cell. A region's weekly deaths are taken
    relative to their mean over its year and averaged per band of ``width`` degrees of the
    month's mean temperature. The mildest band is the one of the lowest such level among those
    with at least the average number of region-weeks; of equal ones, the colder. What a band's
    level exceeds that of the mildest is put down to cold below it and to heat above.
    """
    weekly = latest.groupBy("nuts", "year", "week").agg(F.sum("number").alias("deaths")).where(F.col("deaths").isNotNull())
    weekly = weekly.join(bridge.select("year", "week", "month"), ["year", "week"])
    measured = weather.where(F.col("mean_avgT").isNotNull()).select("nuts", "year", "month", (F.floor(F.col("mean_avgT") / width) * width).cast("int").alias("band"))
    weekly = with_country(weekly.join(measured, ["nuts", "year", "month"]), nuts, how="inner")
    usual = F.avg("deaths").over(Window.partitionBy("nuts", "year"))  # at most a year's weeks
    weekly = weekly.withColumn("usual", usual).where(F.col("usual") != 0)
    bands = weekly.groupBy("country_name", "band").agg(
        F.count(F.lit(1)).alias("weeks"), F.sum("deaths").alias("deaths"), F.avg(F.col("deaths") / F.col("usual")).alias("level")
    )
    country = Window.partitionBy("country_name")
    bands = bands.withColumn("common", F.col("weeks") >= F.avg("weeks").over(country))
    bands = bands.withColumn("mildest", F.min(F.when(F.col("common"), F.struct("level", "band"))).over(country))
    excess = F.when(F.col("level") != 0, F.col("deaths") * (1 - F.col("mildest.level") / F.col("level"))).otherwise(0.0)
    side = F.col("band") - F.col("mildest.band")
    return bands.groupBy("country_name").agg(
        F.first("mildest.band").alias("mildest_band"),
        F.sum("weeks").alias("weeks"),
        F.sum("deaths").alias("deaths"),
        F.sum(F.when(side < 0, excess).otherwise(0.0)).alias("cold_deaths"),
        F.sum(F.when(side > 0, excess).otherwise(0.0)).alias("heat_deaths"),
    )
