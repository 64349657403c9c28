"""Learned models: held-out accuracy on made-up series and exact calendar round trips."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from mortwx.plans import models


def test_week_index_round_trips_every_real_iso_week(spark):
    days = spark.range(0, 366 * 30).select(F.date_add(F.lit(dt.date(1999, 1, 1)), F.col("id").cast("int")).alias("d"))
    weeks = days.select(F.year(F.date_add("d", 4 - ((F.dayofweek("d") + 5) % 7 + 1))).alias("y"), F.weekofyear("d").alias("w")).distinct()
    idx = weeks.withColumn("i", models.week_index("y", "w"))
    year, week = models.week_of_index(F.col("i"))
    back = idx.select("y", "w", "i", year.alias("y2"), week.alias("w2"))
    assert back.where((F.col("y") != F.col("y2")) | (F.col("w") != F.col("w2"))).count() == 0
    # consecutive weeks get consecutive indexes
    expected = {}
    for n in range(30 * 53):
        d = dt.date(1999, 1, 4) + dt.timedelta(weeks=n)
        expected[tuple(d.isocalendar())[:2]] = n
    rows = {(r["y"], r["w"]): r["i"] for r in idx.collect()}
    first = rows[(1999, 1)]
    assert all(rows[k] - first == v for k, v in expected.items() if k in rows)


def _mart_rows(seed=3):
    """Made-up weekly deaths that fall with temperature, in regions of very different size."""
    rng = random.Random(seed)
    rows = []
    for nuts, size in (("QA111", 2000.0), ("QA112", 300.0), ("QB211", 40.0)):
        for year in range(2000, 2019):
            for week in range(1, 53):
                month = min(12, 1 + (week - 1) * 12 // 52)
                temp = 10.0 - 12.0 * math.cos(2 * math.pi * (month - 1) / 12) + rng.gauss(0, 2)
                deaths = size * (1.3 - 0.02 * temp) * (1 + rng.gauss(0, 0.05))
                measures = (temp + 5, temp - 5, temp, rng.random() * 3, None if week % 7 else 1.0)
                rows.append(("Q", year, month, week, nuts, int(deaths), *measures))
    return rows


MART_SCHEMA = (
    "country_name string, year int, month int, week int, nuts string, totalmort bigint, "
    "mean_maxt double, mean_mint double, mean_avgt double, precipitation double, snow double"
)


def test_prediction_beats_the_per_region_mean_on_held_out_years(spark):
    mart = spark.createDataFrame(_mart_rows(), MART_SCHEMA)
    got = models.predict_deaths_from_weather(mart)
    assert got.columns == ["year", "week", "nuts", "actual", "predicted"]
    assert got.count() == 3 * 5 * 52
    assert got.select("year", "week", "nuts").distinct().count() == got.count()
    train = mart.where("year <= 2013").groupBy("nuts").agg(F.avg("totalmort").alias("mean"))
    scored = got.join(train, "nuts")
    errors = scored.agg(
        F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("mean"))).alias("mean"),
    ).first()
    assert errors["model"] < 0.8 * errors["mean"]


def _series_rows(seed=5):
    """Made-up seasonal weekly deaths for three regions, 2010 to 2020."""
    rng = random.Random(seed)
    rows = []
    for nuts, size in (("QA111", 1000.0), ("QA112", 200.0), ("QB211", 50.0)):
        for year in range(2010, 2021):
            for week in range(1, 53):
                level = size * (1 + 0.3 * math.cos(2 * math.pi * (week - 1) / 52))
                rows.append((nuts, year, week, float(int(level * (1 + rng.gauss(0, 0.03)))), None))
    return rows


def test_forecast_covers_the_next_weeks_of_every_region(spark):
    series = spark.createDataFrame(_series_rows(), "nuts string, year int, week int, deaths double, temperature double")
    series = series.withColumn("idx", models.week_index("year", "week"))
    got = models.forecast_weekly_deaths(series, horizon=4)
    rows = sorted((r["nuts"], r["horizon"], r["year"], r["week"], r["origin_year"], r["origin_week"]) for r in got.collect())
    # 2020 has 53 ISO weeks, so the week after 2020-W52 is 2020-W53
    expected = [("QA111", 1, 2020, 53)] + [("QA111", k, 2021, k - 1) for k in range(2, 5)]
    assert [r[:4] for r in rows if r[0] == "QA111"] == expected
    assert {r[4:] for r in rows} == {(2020, 52)}
    assert len(rows) == 12


def test_forecast_beats_the_last_value_on_held_out_weeks(spark):
    series = spark.createDataFrame(_series_rows(), "nuts string, year int, week int, deaths double, temperature double")
    series = series.withColumn("idx", models.week_index("year", "week"))
    errors = models.forecast_backtest(series, horizon=4).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive"),
    ).first()
    assert errors["n"] == 12
    assert errors["model"] < errors["naive"]


def test_climate_clusters_separate_warm_from_cold_regions(spark):
    rows = []
    for i in range(6):
        for year in (2001, 2002):
            for month in range(1, 13):
                base = 15.0 if i < 3 else -5.0
                season = 8 * math.sin(2 * math.pi * month / 12)
                # one cold region misses a month; its profile fills it from its other months
                if i == 5 and month == 7:
                    continue
                rows.append((year, month, f"R{i}", base + season + 0.1 * i, 1.0 + (i >= 3)))
    weather = spark.createDataFrame(rows, "year int, month int, nuts string, mean_avgT double, precipitation double")
    got = {r["nuts"]: r for r in models.climate_region_clusters(weather, k=2).collect()}
    warm = {got[f"R{i}"]["cluster"] for i in range(3)}
    cold = {got[f"R{i}"]["cluster"] for i in range(3, 6)}
    assert len(warm) == 1 and len(cold) == 1 and warm != cold
    assert got["R5"]["months_measured"] == 11
    assert all(r["distance"] >= 0 for r in got.values())
