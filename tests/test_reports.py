import pytest

from fixtures import raw_inputs
from mortwx.operators import calendar as cal
from mortwx.plans import loads, reports


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


@pytest.fixture()
def tables(spark):
    raw = raw_inputs(spark)
    dates = loads.dates_table(raw)
    return loads.mortality_table(raw), loads.weather_table(raw), loads.nuts_table(raw), cal.week_month_bridge(dates)


def test_weather_coverage(tables):
    mortality, weather, nuts, _ = tables
    assert rows(reports.weather_coverage(weather, nuts)) == [
        ("Belgique/België", 2015, 1),
        ("Nederland", 2014, 1),
        ("Nederland", 2015, 3),
        ("Nederland", 2016, 1),
        ("Nederland", 2017, 2),
        ("Nederland", 2019, 1),
        (None, 2015, 1),
    ]


def test_mortality_coverage(tables):
    mortality, weather, nuts, _ = tables
    assert rows(reports.mortality_coverage(mortality, nuts)) == [
        ("Belgique/België", 2015, 2015, 1),
        ("Nederland", 2014, 2019, 8),
        (None, 2016, 2016, 1),
    ]


def test_mortality_coverage_counts_rows_without_a_year(spark):
    mortality = spark.createDataFrame([("AA111", None), ("BB111", 2016), ("BB111", None), ("BB112", -5), ("BB112", 2**31 - 1)], "nuts string, year int")
    nuts = spark.createDataFrame([("AA111", "A"), ("BB111", "B"), ("BB112", "C")], "nuts_code string, country_name string")
    assert rows(reports.mortality_coverage(mortality, nuts)) == [("A", None, None, 1), ("B", 2016, 2016, 2), ("C", -5, 2**31 - 1, 2)]


def test_deaths_beside_weather(tables):
    mortality, weather, nuts, bridge = tables
    got = rows(reports.deaths_weather_report(mortality, nuts, weather, bridge, "Nederland", (2015, 2019)))
    assert got == [
        (2015, 3, 14, "NL111", 5, 9.5, 1.5, 5.5, 2.25, 0.0),
        (2015, 12, 53, "NL111", 4, 10.5, 6.5, 8.5, 1.75, None),
        (2016, 3, 10, "NL111", None, 8.5, 0.5, 4.5, 1.5, 0.0),
        (2017, 1, 52, "NL111", 8, 4.0, -1.5, 1.25, 2.0, 0.5),
    ]


def test_country_by_code_selects_same_rows(tables):
    mortality, weather, nuts, bridge = tables
    by_name = reports.deaths_weather_report(mortality, nuts, weather, bridge, "Nederland", (2015, 2019))
    by_code = reports.deaths_weather_report(mortality, nuts, weather, bridge, None, (2015, 2019), "NL")
    assert rows(by_name) == rows(by_code)


def test_week_month_bridge_size(tables):
    assert tables[3].count() == 1577
