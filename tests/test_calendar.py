import datetime as dt

from pyspark.sql import functions as F

from mortwx.functions.calendar import iso_weeks_in_year
from mortwx.operators import calendar as cal


def calendar_span(spark, start=dt.date(2000, 1, 1), days=11000):
    return spark.createDataFrame([("dates", start, days), ("other", start, 3)], "calendar string, start_date date, days int")


def test_dates_agree_with_python_iso_calendar(spark):
    rows = cal.dates_table_rows(calendar_span(spark)).collect()
    assert len(rows) == 11000
    for r in rows[::37]:
        assert (r["month"], r["week"], r["year"]) == (r["date"].month, r["date"].isocalendar()[1], r["date"].year)


def test_bridge_has_one_row_per_year_week_with_smallest_month(spark):
    dates = cal.dates_table_rows(calendar_span(spark))
    bridge = {(r["year"], r["week"]): r["month"] for r in cal.week_month_bridge(dates).collect()}
    assert len(bridge) == 1577
    assert bridge[(2017, 52)] == 1
    assert (2005, 53) in bridge
    expected = {}
    day = dt.date(2000, 1, 1)
    for _ in range(11000):
        key = (day.year, day.isocalendar()[1])
        expected[key] = min(expected.get(key, 13), day.month)
        day += dt.timedelta(days=1)
    assert bridge == expected


def test_thursday_bridge_agrees_with_python(spark):
    dates = cal.dates_table_rows(calendar_span(spark))
    got = {(r["year"], r["week"]): r["month"] for r in cal.week_month_bridge_thursday(dates).collect()}
    expected = {}
    day = dt.date(2000, 1, 1)
    for _ in range(11000):
        y, w, d = day.isocalendar()
        thursday = day + dt.timedelta(days=4 - d)
        expected[(y, w)] = thursday.month
        day += dt.timedelta(days=1)
    assert got == expected
    assert (2005, 53) not in got and (2004, 53) in got


def test_weeks_in_year(spark):
    years = list(range(1995, 2031))
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r[0] for r in df.select(iso_weeks_in_year("y")).collect()]
    assert got == [dt.date(y, 12, 28).isocalendar()[1] for y in years]


def test_empty_span_gives_no_days(spark):
    span = spark.createDataFrame([("dates", dt.date(2000, 1, 1), 0)], "calendar string, start_date date, days int")
    assert cal.calendar_days(span).count() == 0
    assert cal.calendar_days(calendar_span(spark), "other").agg(F.count("*")).first()[0] == 3
