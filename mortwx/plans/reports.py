"""The three published reports: weather coverage, mortality coverage and the
weekly deaths-beside-weather report for one country.

Facts are aggregated per region before they meet the region dimension, so the
join sees one row per region (and year or week) rather than one per fact; the
dimension joins are left joins where unknown regions must survive as a NULL
country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.operators.joins import prove_small, with_country

DEFAULT_COUNTRY = "Nederland"
DEFAULT_YEARS = (2015, 2019)

# Beyond every year that the integer column can hold.
NO_YEAR = 1 << 40

REPORT_MEASURES = {
    "mean_maxT": "mean_maxt",
    "mean_minT": "mean_mint",
    "mean_avgT": "mean_avgt",
    "precipitation": "precipitation",
    "snow": "snow",
}


def weather_coverage(weather: DataFrame, nuts: DataFrame) -> DataFrame:
    """Monthly measurements per country and year; unknown regions under a NULL country.

    Columns: ``country_name, year, number_of_measurements``.
    """
    per_region = weather.groupBy("nuts", "year").agg(F.count(F.lit(1)).alias("n"))
    joined = with_country(per_region, nuts, "nuts", "left")
    return joined.groupBy("country_name", "year").agg(
        F.sum("n").cast("long").alias("number_of_measurements")
    )


def mortality_coverage(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """First year, last year and row count per country; unknown regions under NULL.

    Columns: ``country_name, earliest_year, last_year, number_of_measurements``.
    Every row counts, NULL years and repeated rows included.
    """
    # a column without NULLs is aggregated several times as fast, so a missing year counts as one beyond all years
    year = F.col("year").cast("long")
    per_region = mortality.groupBy("nuts").agg(
        F.min(F.coalesce(year, F.lit(NO_YEAR))).alias("lo"),
        F.max(F.coalesce(year, F.lit(-NO_YEAR))).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    )
    per_region = per_region.select("nuts", F.nullif("lo", F.lit(NO_YEAR)).alias("lo"), F.nullif("hi", F.lit(-NO_YEAR)).alias("hi"), "n")
    joined = with_country(per_region, nuts, "nuts", "left")
    return joined.groupBy("country_name").agg(
        F.min("lo").cast("int").alias("earliest_year"),
        F.max("hi").cast("int").alias("last_year"),
        F.sum("n").cast("long").alias("number_of_measurements"),
    )


def country_region_codes(
    nuts: DataFrame, country: str | None = DEFAULT_COUNTRY, country_code: str | None = None
) -> DataFrame:
    """Leaf codes of one country, as ``nuts``.

    The country is named byte for byte (``country``), or by the two-letter code
    of its regions (``country_code``), whose name then selects every region
    carrying that exact name.
    """
    if country_code is not None:
        has_code = F.max((F.substring("nuts_code", 1, 2) == country_code).cast("int"))
        flagged = nuts.select("nuts_code", has_code.over(Window.partitionBy("country_name")).alias("named"))
        regions = flagged.where(F.col("named") == 1)
    else:
        regions = nuts.where(F.col("country_name") == country)
    return regions.select(F.col("nuts_code").alias("nuts")).distinct()


def weekly_totals(mortality: DataFrame, *extra: str) -> DataFrame:
    """Deaths per ``year, week, nuts`` (plus ``extra`` keys): sum of ``number``, NULL
    when every number is NULL."""
    return mortality.groupBy("year", "week", "nuts", *extra).agg(F.sum("number").alias("totalmort"))


def deaths_beside_weather(weekly: DataFrame, weather: DataFrame, bridge: DataFrame) -> DataFrame:
    """Weekly totals with the month of their week and that month's weather.

    Weeks missing from the bridge, and region-months without weather, drop.
    """
    with_month = weekly.join(bridge.select("year", "week", "month"), ["year", "week"])
    measures = weather.select(
        "year", "month", "nuts", *[F.col(src).alias(dst) for src, dst in REPORT_MEASURES.items()]
    )
    return with_month.join(measures, ["year", "month", "nuts"])


def deaths_weather_report(
    mortality: DataFrame,
    nuts: DataFrame,
    weather: DataFrame,
    bridge: DataFrame,
    country: str | None = DEFAULT_COUNTRY,
    years: tuple[int, int] = DEFAULT_YEARS,
    country_code: str | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """One country's weekly deaths per leaf region beside the month's weather.

    Columns: ``year, month, week, nuts, totalmort, mean_maxt, mean_mint,
    mean_avgt, precipitation, snow``. Years run from ``years[0]`` inclusive to
    ``years[1]`` exclusive. Deaths are summed per (year, week, region) before
    the bridge adds the month: the bridge holds one month per week, so this
    equals summing per (year, month, week, region) after it, on far fewer rows.
    ``codes`` may pass the country's region codes already computed (and marked
    for broadcast) by the caller.
    """
    lo, hi = years
    if codes is None:
        codes = prove_small(country_region_codes(nuts, country, country_code))
    in_range = (F.col("year") >= lo) & (F.col("year") < hi)
    facts = mortality.where(in_range).join(codes, "nuts", "left_semi")
    local_weather = weather.where(in_range).join(codes, "nuts", "left_semi")
    rows = deaths_beside_weather(weekly_totals(facts), local_weather, bridge)
    return rows.select(
        "year", "month", "week", "nuts", "totalmort", *REPORT_MEASURES.values()
    )


def deaths_weather_mart(
    mortality: DataFrame, nuts: DataFrame, weather: DataFrame, bridge: DataFrame
) -> DataFrame:
    """The weekly deaths-beside-weather rows for every country and year.

    Columns: ``country_name, year, month, week, nuts, totalmort`` and the five
    lower-case measures. Only regions of the dimension take part.
    """
    weekly = with_country(weekly_totals(mortality), nuts, "nuts", "inner")
    rows = deaths_beside_weather(weekly, weather, bridge)
    return rows.select(
        "country_name", "year", "month", "week", "nuts", "totalmort", *REPORT_MEASURES.values()
    )
