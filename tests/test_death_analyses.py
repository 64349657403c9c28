"""Analyses of deaths on a few made-up rows with the answers worked out by hand."""

import pytest

from mortwx.plans import deaths, facts, marts, quality

NUTS = "nuts_code string, country_name string"
CELLS = "nuts string, sex string, age string, year int, week int, number int"


def weeks(year, first, counts, nuts="QA111"):
    return [(nuts, "M", "Y10-19", year, first + k, n) for k, n in enumerate(counts)]


@pytest.fixture()
def nuts(spark):
    return spark.createDataFrame([("QA111", "A"), ("QB111", "B")], NUTS)


def test_waves_run_across_year_ends(spark, nuts):
    usual = [row for year in range(2012, 2015) for row in weeks(year, 1, [10] * 52)]
    rows = usual + [
        # 2015 has 53 weeks: week 53 is held against week 52 and followed by week 1
        *weeks(2015, 50, [10, 12, 13, 14]), *weeks(2016, 1, [20, 10]),
        # 2016 has 52 weeks; its row of week 53 does not count
        *weeks(2016, 50, [30, 31, 32, 99]), *weeks(2017, 1, [33, None]),
        # three weeks are too short
        *weeks(2017, 10, [50, 50, 50]),
        # an unknown region
        *weeks(2017, 20, [50] * 6, "ZZ999"),
    ]
    got = [tuple(r) for r in deaths.excess_mortality_waves(spark.createDataFrame(rows, CELLS), nuts).collect()]
    # means before: weeks 51 and 52 of 2016 have (10, 10, 10, 12 or 13), week 1 of 2017 has (10, 10, 10, 20)
    assert sorted(got) == [
        ("A", 2015, 51, 2016, 1, 4, 59, 2.0 + 3 + 4 + 10, 20),
        ("A", 2016, 50, 2017, 1, 4, 126, 20 + (31 - 10.5) + (32 - 10.75) + (33 - 12.5), 33),
    ]


def test_rules_from_earlier_rows_pass_fail_or_stay_open(spark):
    schema = "code string, note string, size int, empty double, is_new boolean"
    rows = [("a", "x", 1, None, False), ("b", None, 5, None, False), ("a", "x ", 5, None, True), ("B", None, 6, None, True), (None, None, 2, None, True)]
    got = {(r["column_name"], r["rule"]): (r["expected"], r["actual"], r["passed"]) for r in quality.generated_checks(spark.createDataFrame(rows, schema), "t").collect()}
    assert got == {
        ("code", "nulls"): (0.0, 1 / 3, False),
        ("code", "unseen"): (0.0, 1.0, False),
        ("note", "nulls"): (0.5, 2 / 3, False),
        ("note", "unseen"): (0.0, 1.0, False),
        ("size", "nulls"): (0.0, 0.0, True),
        ("size", "minimum"): (1.0, 2.0, True),
        ("size", "maximum"): (5.0, 6.0, False),
        ("empty", "nulls"): (1.0, 1.0, True),
        ("empty", "minimum"): (None, None, None),
        ("empty", "maximum"): (None, None, None),
    }
    history = spark.createDataFrame(rows[:2], schema)
    open_rules = {(r["rule"], r["actual"], r["passed"]) for r in quality.generated_checks(history, "t").collect()}
    assert open_rules == {(rule, None, None) for rule in ("nulls", "unseen", "minimum", "maximum")}


def test_deaths_take_the_weather_of_the_nearest_measured_surroundings(spark):
    weather = spark.createDataFrame(
        [(2015, 1, "QA111", 1.0), (2015, 1, "QA112", 3.0), (2015, 1, "QA121", 8.0), (2015, 2, "QB999", None)],
        "year int, month int, nuts string, mean_maxT double",
    ).selectExpr("*", "mean_maxT AS mean_minT", "mean_maxT AS mean_avgT", "mean_maxT AS precipitation", "mean_maxT AS snow")
    codes = [("QA111", 1), ("QA113", 1), ("QA131", 1), ("QA211", 1), ("QC111", 1), ("QB111", 2), ("QA111", 2)]
    monthly = spark.createDataFrame([(code, 2015, month, 7) for code, month in codes], "nuts string, year int, month int, deaths long")
    got = {(r["nuts"], r["month"]): (r["area"], r["sources"], r["mean_maxT"], r["snow"]) for r in facts.weather_for_all_deaths(monthly, weather).collect()}
    assert got == {
        ("QA111", 1): ("own", 1, 1.0, 1.0),
        ("QA113", 1): ("province", 2, 2.0, 2.0),
        ("QA131", 1): ("region", 3, 4.0, 4.0),
        ("QA211", 1): ("country", 3, 4.0, 4.0),
        ("QC111", 1): (None, 0, None, None),
        ("QB111", 2): ("country", 1, None, None),
        ("QA111", 2): (None, 0, None, None),
    }


def test_deaths_of_cold_and_heat_are_those_above_the_mildest_band(spark, nuts):
    cells = spark.createDataFrame([*weeks(2015, 1, [30, 10, 20]), *weeks(2015, 9, [None]), *weeks(2015, 1, [5], "QB111")], CELLS)
    bridge = spark.createDataFrame([(2015, 1, 1), (2015, 2, 5), (2015, 3, 8), (2015, 9, 8)], "year int, week int, month int")
    weather = spark.createDataFrame([(2015, 1, "QA111", -0.5), (2015, 5, "QA111", 15.75), (2015, 8, "QA111", 30.0), (2015, 1, "QB111", None)], "year int, month int, nuts string, mean_avgT double")
    got = [tuple(r) for r in marts.heat_cold_deaths(cells, nuts, weather, bridge).collect()]
    assert got == [("A", 14, 3, 60, pytest.approx(20.0), pytest.approx(10.0))]
