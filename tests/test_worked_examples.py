"""Analyses of deaths and weather on made-up rows, gaps and ties included, with answers worked out by hand."""

import pytest

from mortwx.plans import climate, deaths

MEASURES = "mean_maxT double, mean_minT double, mean_avgT double, precipitation double, snow double"


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def nuts(spark):
    return spark.createDataFrame([("QA111", "A"), ("QA112", "A"), ("QA113", "A")], "nuts_code string, country_name string")


@pytest.fixture(scope="module")
def mortality(spark):
    cells = [
        ("QA111", "M", "Y10-19", 2018, 1, 3),
        ("QA111", "M", "Y10-19", 2019, 50, 10),
        ("QA111", "F", "Y10-19", 2019, 50, 5),
        ("QA111", "M", "Y10-19", 2020, 1, None),
        ("QA111", "M", "Y10-19", 2020, 3, 30),
        ("QA112", "M", "Y10-19", 2020, 1, 30),
        ("QA113", "F", "Y10-19", 2020, 1, 2),
        ("ZZ999", "M", "Y10-19", 2020, 1, 7),  # not in the dimension
        ("QA111", "F", "Y10-19", 2022, 1, 4),
    ]
    return spark.createDataFrame(cells, "nuts string, sex string, age string, year int, week int, number int")


@pytest.fixture(scope="module")
def weather(spark):
    months = [
        (2020, 1, "QA111", 5.0, -3.0, 1.0, 10.0, 2.0),
        (2020, 2, "QA111", None, None, None, None, None),
        (2020, 3, "QA111", 9.0, -3.0, 5.0, 30.0, 0.0),
        (2021, 1, "QA111", 9.0, 1.0, 3.0, None, None),
        (2020, 1, "QA112", 7.0, None, None, 1.0, None),
    ]
    return spark.createDataFrame(months, f"year int, month int, nuts string, {MEASURES}")


def test_equal_tolls_rank_by_code(mortality, nuts):
    assert rows(deaths.top_regions_by_deaths(mortality, nuts, k=2), "year", "rank", "nuts", "deaths") == [
        (2018, 1, "QA111", 3), (2019, 1, "QA111", 15), (2020, 1, "QA111", 30), (2020, 2, "QA112", 30), (2022, 1, "QA111", 4)
    ]


def test_change_needs_the_year_before(mortality, nuts):
    assert rows(deaths.year_over_year_deaths(mortality, nuts)) == [
        ("A", 2018, 3, None, None), ("A", 2019, 15, 3, 4.0), ("A", 2020, 62, 15, 62 / 15 - 1), ("A", 2022, 4, None, None), (None, 2020, 7, None, None)
    ]


def test_moving_total_counts_rows_not_weeks(mortality):
    total = deaths.rolling_deaths_4week(mortality.where("nuts = 'QA111'"))
    assert rows(total, "year", "week", "deaths", "deaths_4w", "weeks_used") == [
        (2018, 1, 3, 3, 1), (2019, 50, 15, 18, 2), (2020, 1, None, 18, 3), (2020, 3, 30, 48, 4), (2022, 1, 4, 49, 4)
    ]


def test_ratio_is_open_without_female_deaths(mortality, nuts):
    assert rows(deaths.deaths_sex_ratio(mortality, nuts), "year", "male", "female", "ratio") == [
        (2018, 3, 0, None), (2019, 10, 5, 2.0), (2020, 60, 2, 30.0), (2022, 0, 4, 0.0)
    ]


def test_profile_averages_over_years_with_counts(mortality, nuts):
    assert rows(deaths.seasonal_week_profile(mortality, nuts), "week", "avg_deaths", "years") == [(1, 13.0, 3), (3, 30.0, 1), (50, 15.0, 1)]


def test_anomaly_against_the_same_calendar_month(weather):
    assert rows(climate.weather_anomaly(weather), "year", "month", "climate", "anomaly") == [(2020, 1, 2.0, -1.0), (2020, 3, 5.0, 0.0), (2021, 1, 2.0, 1.0)]


def test_extremes_take_the_earlier_of_equal_months(weather):
    # the other region has no lowest temperature at all
    assert rows(climate.weather_extremes(weather)) == [("QA111", 2020, 3, 9.0, 1, -3.0), ("QA111", 2021, 1, 9.0, 1, 1.0)]


def test_only_neighbouring_months_fill_gaps(weather):
    filled = climate.impute_missing_weather(weather)
    assert rows(filled.where("imputed > 0")) == [(2020, 2, "QA111", 7.0, -3.0, 3.0, 20.0, 1.0, 5)]
    assert rows(filled.where("imputed = 0")) == rows(weather.where("month != 2").selectExpr("*", "0"))


def test_yearly_summary_and_completeness(spark, weather):
    assert rows(climate.weather_region_year_summary(weather)) == [
        ("QA111", 2020, 3, 3.0, 40.0, 2.0), ("QA111", 2021, 1, 3.0, None, None), ("QA112", 2020, 1, None, 1.0, None)
    ]
    months = spark.createDataFrame([("QA111", 2020, m) for m in [*range(1, 13), 12, 13, None]] + [("QA112", 2020, 4)], "nuts string, year int, month int")
    assert rows(climate.weather_completeness(months)) == [("QA111", 2020, 12, True, 1, 12), ("QA112", 2020, 1, False, 4, 4)]


def test_country_means_skip_missing_measures(weather, nuts):
    january = climate.weather_monthly_by_country(weather, nuts).where("year = 2020 and month = 1")
    assert rows(january) == [("A", 2020, 1, 6.0, -3.0, 1.0, 5.5, 2.0, 2)]


def test_weeks_without_a_count_are_missing(mortality):
    # 2020 has 53 weeks, and its first one has a row but no number
    missing = deaths.mortality_missing_weeks(mortality.where("nuts = 'QA111'"))
    assert rows(missing, "year", "expected", "present", "missing") == [(2018, 52, 1, 51), (2019, 52, 1, 51), (2020, 53, 1, 52), (2022, 52, 1, 51)]


def test_months_take_whole_weeks(spark, mortality):
    bridge = spark.createDataFrame([(2019, 50, 12), (2020, 1, 1), (2020, 3, 1)], "year int, week int, month int")
    assert rows(deaths.monthly_deaths_by_region(mortality.where("nuts like 'QA%'"), bridge)) == [
        ("QA111", 2019, 12, 15, 1), ("QA111", 2020, 1, 30, 2), ("QA112", 2020, 1, 30, 1), ("QA113", 2020, 1, 2, 1)
    ]


def test_totals_over_sexes_ages_and_regions(mortality, nuts):
    year = mortality.where("year = 2020")
    assert rows(deaths.deaths_cube_sex_age(year), "sex", "age", "deaths", "rows") == [
        ("F", "Y10-19", 2, 1), ("F", None, 2, 1), ("M", "Y10-19", 67, 4), ("M", None, 67, 4), (None, "Y10-19", 69, 5), (None, None, 69, 5)
    ]
    assert rows(deaths.deaths_rollup_hierarchy(year, nuts), "level", "code", "deaths", "rows") == [
        (0, "", 62, 4), (2, "QA", 62, 4), (3, "QA1", 62, 4), (4, "QA11", 62, 4), (5, "QA111", 30, 2), (5, "QA112", 30, 1), (5, "QA113", 2, 1)
    ]


def test_periods_that_name_no_week(spark):
    periods = [(1, 2020, 53), (1, 2019, 53), (1, 2020, 0), (1, None, 5), (2, 2020, None)]
    assert rows(deaths.invalid_period_counts(spark.createDataFrame(periods, "file_id int, year int, week int"))) == [(1, 4, 1, 2), (2, 1, 1, 0)]


def test_only_counts_of_several_files_are_revisions(spark):
    cells = [(1, 1, 10), (2, 1, 12), (1, 2, 10), (1, 2, 11), (1, 3, None), (2, 3, 5)]
    delivered = spark.createDataFrame([("QA111", "M", "Y10-19", 2020, w, f, n) for f, w, n in cells], "nuts string, sex string, age string, year int, week int, file_id int, number int")
    assert rows(deaths.mortality_revisions(delivered), "week", "files", "values", "min_number", "max_number") == [(1, 2, 2, 10, 12), (3, 2, 1, 5, 5)]


def test_repeated_weather_lines(spark):
    lines = [
        (1, 2020, 1, "QA111", 5.0, None, 1.0, None, None), (2, 2020, 1, "QA111", 5.0, None, 1.0, None, None),
        (1, 2020, 2, "QA111", 5.0, None, 1.0, None, None), (1, 2020, 2, "QA111", 5.0, None, 1.0, None, 3.0),
        (1, 2020, 3, "QA111", 5.0, None, 1.0, None, None),
        (1, 2020, None, "QA111", 5.0, None, 1.0, None, None), (2, 2020, None, "QA111", 5.0, None, 1.0, None, None),
    ]
    repeated = climate.weather_duplicate_keys(spark.createDataFrame(lines, f"file_id int, year int, month int, nuts string, {MEASURES}"))
    assert rows(repeated) == [(2020, 1, "QA111", 2, 2, False), (2020, 2, "QA111", 2, 1, True)]


def test_steady_countries_have_equal_counts(spark):
    coverage = spark.createDataFrame([("A", 2019, 12), ("A", 2020, 12), ("B", 2019, 12), ("B", 2020, 11), (None, 2020, 3)], "country_name string, year int, number_of_measurements long")
    assert rows(climate.weather_count_stability(coverage)) == [("A", 2, 12, 12, True), ("B", 2, 11, 12, False), (None, 1, 3, 3, True)]
