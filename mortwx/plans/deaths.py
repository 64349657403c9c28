"""Analyses of the weekly death counts.

Each analysis first aggregates the fact rows to the coarsest grain it needs
(region and week, or region and year). Partial aggregation runs before the
shuffle, so a region holding a large share of all rows costs one partial row
per task, not a hot partition. Windows run only over these aggregates, whose
partitions are bounded by the number of weeks or years, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.functions.calendar import iso_week_number, iso_weeks_in_year
from mortwx.functions.parsing import code_prefix
from mortwx.operators.joins import with_country

def known_period():
    """Rows whose period parsed into both a year and a week."""
    return F.col("year").isNotNull() & F.col("week").isNotNull()


def weekly_deaths_by_region(mortality: DataFrame) -> DataFrame:
    """Deaths per leaf region and week: ``nuts, year, week, deaths, rows``.

    ``deaths`` is NULL when every number is NULL; repeated rows all count.
    """
    return mortality.where(known_period()).groupBy("nuts", "year", "week").agg(
        F.sum("number").alias("deaths"), F.count(F.lit(1)).alias("rows")
    )


def weekly_deaths_current(latest: DataFrame) -> DataFrame:
    """Deaths per leaf region and week from the current count of each cell.

    ``latest`` holds one row per region, sex, age band and week with the count
    of its latest delivery, so a week delivered again with revised counts is
    counted once. Columns: ``nuts, year, week, deaths, cells``; ``deaths`` is
    NULL when every current count is NULL.
    """
    return latest.groupBy("nuts", "year", "week").agg(
        F.sum("number").alias("deaths"), F.count(F.lit(1)).alias("cells")
    )


def weekly_deaths_by_country(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Deaths per country and week, unknown regions under a NULL country:
    ``country_name, year, week, deaths, regions``."""
    per_region = mortality.where(known_period()).groupBy("nuts", "year", "week").agg(
        F.sum("number").alias("deaths")
    )
    joined = with_country(per_region, nuts, "nuts", "left")
    return joined.groupBy("country_name", "year", "week").agg(
        F.sum("deaths").alias("deaths"), F.count(F.lit(1)).alias("regions")
    )


def monthly_deaths_by_region(mortality: DataFrame, bridge: DataFrame) -> DataFrame:
    """Deaths per leaf region and bridged month: ``nuts, year, month, deaths, weeks``.

    Weeks missing from the bridge drop. One bridge month per week means each
    weekly total lands in exactly one month.
    """
    per_week = mortality.where(known_period()).groupBy("nuts", "year", "week").agg(
        F.sum("number").alias("deaths")
    )
    monthly = per_week.join(bridge.select("year", "week", "month"), ["year", "week"])
    return monthly.groupBy("nuts", "year", "month").agg(
        F.sum("deaths").alias("deaths"), F.count(F.lit(1)).alias("weeks")
    )


def deaths_cube_sex_age(mortality: DataFrame) -> DataFrame:
    """Deaths per year for every sex and age band and their all-values totals.

    Columns: ``year, sex, age, deaths, rows``; a NULL sex or age stands for all
    values. Rows are first summed per (year, sex, age); the cube then expands
    only those sums.
    """
    cells = mortality.groupBy("year", "sex", "age").agg(
        F.sum("number").alias("deaths"), F.count(F.lit(1)).alias("rows")
    )
    null = F.lit(None).cast("string")
    combos = F.array(
        F.struct(F.col("sex").alias("s"), F.col("age").alias("a")),
        F.struct(F.col("sex").alias("s"), null.alias("a")),
        F.struct(null.alias("s"), F.col("age").alias("a")),
        F.struct(null.alias("s"), null.alias("a")),
    )
    expanded = cells.select("year", "deaths", "rows", F.inline(combos))
    return expanded.groupBy("year", F.col("s").alias("sex"), F.col("a").alias("age")).agg(
        F.sum("deaths").alias("deaths"), F.sum("rows").cast("long").alias("rows")
    )


# Levels of the region hierarchy: (level, prefix length); level 0 is the total.
HIERARCHY_LEVELS = ((5, 5), (4, 4), (3, 3), (2, 2), (0, 0))


def deaths_rollup_hierarchy(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Deaths per year rolled up the region hierarchy: ``year, level, code, deaths, rows``.

    Level 5 is the leaf, 4, 3 and 2 its prefixes and 0 the grand total (code
    ``''``). Only regions of the dimension take part.
    """
    per_region = mortality.groupBy("year", "nuts").agg(
        F.sum("number").alias("deaths"), F.count(F.lit(1)).alias("rows")
    )
    codes = nuts.select(F.col("nuts_code").alias("nuts"))
    per_region = per_region.join(codes, "nuts", "left_semi")
    levels = F.array(
        *[
            F.struct(F.lit(level).alias("level"), (code_prefix("nuts", n) if n else F.lit("")).alias("code"))
            for level, n in HIERARCHY_LEVELS
        ]
    )
    expanded = per_region.select("year", "deaths", "rows", F.inline(levels))
    return expanded.groupBy("year", "level", "code").agg(
        F.sum("deaths").alias("deaths"), F.sum("rows").cast("long").alias("rows")
    )


def excess_over_prior_years(weekly: DataFrame, key: str, baseline_years: int = 5) -> DataFrame:
    """Excess of each week's deaths over the mean of the same ``key`` and week in
    the ``baseline_years`` years before.

    ``weekly`` holds ``<key>, year, week, deaths`` with non-NULL deaths. A range
    frame over ``year`` picks exactly those years whatever is missing; each
    window partition holds one key's week across the years, so it stays small
    however the rows are spread over keys. Columns: ``<key>, year, week,
    deaths, baseline, excess, prior_years``.
    """
    prior = Window.partitionBy(key, "week").orderBy("year").rangeBetween(-baseline_years, -1)
    with_base = weekly.select(
        key,
        "year",
        "week",
        "deaths",
        F.avg("deaths").over(prior).alias("baseline"),
        F.count("deaths").over(prior).cast("int").alias("prior_years"),
    )
    return with_base.select(
        key, "year", "week", "deaths", "baseline",
        (F.col("deaths") - F.col("baseline")).alias("excess"), "prior_years",
    )


def excess_mortality(mortality: DataFrame, baseline_years: int = 5) -> DataFrame:
    """Weekly excess deaths per region against the mean of the same week in the
    ``baseline_years`` prior years: ``nuts, year, week, deaths, baseline,
    excess, prior_years``."""
    weekly = weekly_deaths_by_region(mortality).where(F.col("deaths").isNotNull())
    return excess_over_prior_years(weekly, "nuts", baseline_years)


def excess_mortality_by_country(mortality: DataFrame, nuts: DataFrame, baseline_years: int = 5) -> DataFrame:
    """Weekly excess deaths per country against the mean of the same week in the
    ``baseline_years`` prior years, regions unknown to the dimension under a
    NULL country: ``country_name, year, week, deaths, baseline, excess,
    prior_years, excess_share`` (excess relative to the baseline, NULL when
    the baseline is NULL or 0)."""
    weekly = weekly_deaths_by_country(mortality, nuts).where(F.col("deaths").isNotNull())
    excess = excess_over_prior_years(weekly.select("country_name", "year", "week", "deaths"), "country_name", baseline_years)
    share = F.when(F.col("baseline") != 0, F.col("excess") / F.col("baseline"))
    return excess.withColumn("excess_share", share)


def excess_mortality_waves(latest: DataFrame, nuts: DataFrame, least_weeks: int = 4, baseline_years: int = 5) -> DataFrame:
    """Unbroken runs of at least ``least_weeks`` ISO weeks in which a country's deaths exceed
    the mean of the same week in the ``baseline_years`` years before.

    ``latest`` holds the current count of each cell. Week 53 is held against week 52 of the
    earlier years. Weeks that their year lacks, weeks without any count and regions that the
    dimension lacks are left out. Columns: ``country_name, first_year, first_week, last_year,
    last_week, weeks, deaths, excess, peak_deaths``.
    """
    year, week = F.col("year"), F.col("week")
    per_region = latest.where((week >= 1) & (week <= iso_weeks_in_year(year))).groupBy("nuts", "year", "week").agg(F.sum("number").alias("deaths"))
    weekly = with_country(per_region, nuts, "nuts", "inner").groupBy("country_name", "year", "week").agg(F.sum("deaths").alias("deaths"))
    weekly = weekly.where(F.col("deaths").isNotNull())

    # what each week is compared with; a week 52 also stands in for the years' weeks 53
    as_weeks = F.when(week == 52, F.array(F.lit(52), F.lit(53))).otherwise(F.array(week))
    compared = weekly.select("*", F.explode(as_weeks).alias("as_week"), F.when(week <= 52, F.col("deaths")).alias("usual"))
    prior = Window.partitionBy("country_name", "as_week").orderBy("year").rangeBetween(-baseline_years, -1)
    weekly = compared.withColumn("baseline", F.avg("usual").over(prior))
    above = weekly.where((week == F.col("as_week")) & (F.col("deaths") > F.col("baseline")))

    # neighbouring weeks have neighbouring numbers, so a run keeps its distance to its row numbers
    in_time = Window.partitionBy("country_name").orderBy("year", "week")
    runs = above.withColumn("run", iso_week_number(year, week) - F.row_number().over(in_time))
    first, last = F.min(F.struct("year", "week")), F.max(F.struct("year", "week"))
    waves = runs.groupBy("country_name", "run").agg(
        first["year"].alias("first_year"),
        first["week"].alias("first_week"),
        last["year"].alias("last_year"),
        last["week"].alias("last_week"),
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum("deaths").alias("deaths"),
        F.sum(F.col("deaths") - F.col("baseline")).alias("excess"),
        F.max("deaths").alias("peak_deaths"),
    )
    return waves.where(F.col("weeks") >= least_weeks).drop("run")


def rolling_deaths_4week(mortality: DataFrame, weeks: int = 4) -> DataFrame:
    """Moving total over a region's last ``weeks`` weekly rows present in the data.

    Columns: ``nuts, year, week, deaths, deaths_4w, weeks_used``.
    """
    weekly = weekly_deaths_by_region(mortality)
    frame = Window.partitionBy("nuts").orderBy("year", "week").rowsBetween(-(weeks - 1), 0)
    return weekly.select(
        "nuts",
        "year",
        "week",
        "deaths",
        F.sum("deaths").over(frame).alias("deaths_4w"),
        F.count(F.lit(1)).over(frame).cast("int").alias("weeks_used"),
    )


def yearly_country_deaths(mortality: DataFrame, nuts: DataFrame, how: str = "left") -> DataFrame:
    """Deaths per country and year (rows with a year); ``how='left'`` keeps unknown
    regions under a NULL country."""
    per_region = mortality.where(F.col("year").isNotNull()).groupBy("nuts", "year").agg(
        F.sum("number").alias("deaths")
    )
    joined = with_country(per_region, nuts, "nuts", how)
    return joined.groupBy("country_name", "year").agg(F.sum("deaths").alias("deaths"))


def year_over_year_deaths(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Annual deaths per country and the change against the previous calendar year.

    Columns: ``country_name, year, deaths, previous, change``. ``previous`` is
    taken from the row exactly one year earlier (a range frame of width one),
    so a missing year gives NULL rather than an older year.
    """
    yearly = yearly_country_deaths(mortality, nuts)
    last_year = Window.partitionBy("country_name").orderBy("year").rangeBetween(-1, -1)
    with_prev = yearly.select(
        "country_name", "year", "deaths", F.max("deaths").over(last_year).alias("previous")
    )
    change = F.when(F.col("previous") != 0, F.col("deaths") / F.col("previous") - 1)
    return with_prev.select("country_name", "year", "deaths", "previous", change.alias("change"))


def top_regions_by_deaths(mortality: DataFrame, nuts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leaf regions with most deaths per country and year.

    Columns: ``country_name, year, rank, nuts, deaths``. NULL numbers count as
    0; ties go to the smaller code.
    """
    per_region = mortality.where(F.col("year").isNotNull()).groupBy("nuts", "year").agg(
        F.sum(F.coalesce(F.col("number"), F.lit(0))).alias("deaths")
    )
    joined = with_country(per_region, nuts, "nuts", "inner")
    order = Window.partitionBy("country_name", "year").orderBy(F.col("deaths").desc(), F.col("nuts").asc())
    ranked = joined.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("country_name", "year", "rank", "nuts", "deaths")


def seasonal_week_profile(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Average weekly country deaths per week number across years.

    Columns: ``country_name, week, avg_deaths, years``. Country-weeks whose
    numbers are all NULL are left out.
    """
    per_region = mortality.where(known_period()).groupBy("nuts", "year", "week").agg(
        F.sum("number").alias("deaths")
    )
    joined = with_country(per_region, nuts, "nuts", "inner")
    country_weeks = joined.groupBy("country_name", "year", "week").agg(F.sum("deaths").alias("deaths"))
    return (
        country_weeks.where(F.col("deaths").isNotNull())
        .groupBy("country_name", "week")
        .agg(F.avg("deaths").alias("avg_deaths"), F.count(F.lit(1)).alias("years"))
    )


def age_share_of_deaths(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Share of each age band in a country's deaths per year.

    Columns: ``country_name, year, age, deaths, share``; ``share`` is NULL when
    the country-year total is 0.
    """
    known = mortality.where(F.col("year").isNotNull() & F.col("number").isNotNull())
    per_region = known.groupBy("nuts", "year", "age").agg(F.sum("number").alias("deaths"))
    joined = with_country(per_region, nuts, "nuts", "inner")
    per_age = joined.groupBy("country_name", "year", "age").agg(F.sum("deaths").alias("deaths"))
    total = F.sum("deaths").over(Window.partitionBy("country_name", "year"))
    return per_age.select(
        "country_name", "year", "age", "deaths",
        F.when(total != 0, F.col("deaths") / total).alias("share"),
    )


def deaths_sex_ratio(mortality: DataFrame, nuts: DataFrame) -> DataFrame:
    """Male to female deaths per country, year and age band.

    Columns: ``country_name, year, age, male, female, ratio``; ``ratio`` is NULL
    when no female deaths are counted.
    """
    known = mortality.where(F.col("year").isNotNull() & F.col("number").isNotNull())
    per_region = known.groupBy("nuts", "year", "age").agg(
        F.sum(F.when(F.col("sex") == "M", F.col("number"))).alias("male"),
        F.sum(F.when(F.col("sex") == "F", F.col("number"))).alias("female"),
    )
    joined = with_country(per_region, nuts, "nuts", "inner")
    per_age = joined.groupBy("country_name", "year", "age").agg(
        F.coalesce(F.sum("male"), F.lit(0)).cast("long").alias("male"),
        F.coalesce(F.sum("female"), F.lit(0)).cast("long").alias("female"),
    )
    return per_age.select(
        "country_name", "year", "age", "male", "female",
        F.when(F.col("female") != 0, F.col("male") / F.col("female")).alias("ratio"),
    )


def mortality_missing_weeks(mortality: DataFrame) -> DataFrame:
    """Per region and year, how many ISO weeks have no count.

    Columns: ``nuts, year, expected, present, missing``; weeks outside 1 to the
    year's ISO week count are ignored.
    """
    known = mortality.where(known_period() & F.col("number").isNotNull())
    weeks = known.select("nuts", "year", "week").distinct()
    expected = iso_weeks_in_year(F.col("year"))
    per_year = weeks.groupBy("nuts", "year").agg(
        F.count(F.when((F.col("week") >= 1) & (F.col("week") <= expected), True)).alias("present")
    )
    return per_year.select(
        "nuts", "year", expected.cast("int").alias("expected"), "present",
        (expected - F.col("present")).cast("long").alias("missing"),
    )


def mortality_revisions(mortality_with_files: DataFrame) -> DataFrame:
    """Death counts delivered by two or more files, with how far the values differ.

    Input: mortality rows with ``file_id``. Columns: ``nuts, sex, age, year,
    week, files, values, min_number, max_number``.
    """
    key = ["nuts", "sex", "age", "year", "week"]
    per_key = mortality_with_files.where(known_period()).groupBy(*key).agg(
        F.size(F.collect_set("file_id")).cast("long").alias("files"),  # a cell's deliveries are few
        F.size(F.collect_set("number")).cast("long").alias("values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )
    return per_key.where(F.col("files") >= 2)


def invalid_period_counts(mortality_with_files: DataFrame) -> DataFrame:
    """Per mortality file, rows whose period names no real ISO week.

    Columns: ``file_id, rows, null_period, bad_week``.
    """
    year, week = F.col("year"), F.col("week")
    bad = year.isNotNull() & week.isNotNull() & ((week < 1) | (week > iso_weeks_in_year(year)))
    return mortality_with_files.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(year.isNull() | week.isNull(), True)).alias("null_period"),
        F.count(F.when(bad, True)).alias("bad_week"),
    )


def provisional_share(observations_with_status: DataFrame, nuts: DataFrame) -> DataFrame:
    """Per country and year, how many loaded observations are flagged at the source.

    Columns: ``country_name, year, rows, provisional, estimated, flagged``.
    """
    status = F.col("obs_status")
    per_region = observations_with_status.groupBy("nuts", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(status == "p", True)).alias("provisional"),
        F.count(F.when(status == "e", True)).alias("estimated"),
        F.count(status).alias("flagged"),
    )
    joined = with_country(per_region, nuts, "nuts", "left")
    return joined.groupBy("country_name", "year").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows", "provisional", "estimated", "flagged")]
    )
