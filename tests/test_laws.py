"""Laws that tie the jobs together, checked on the sample and on the table copy
with NULLs, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from mortwx import jobs
from mortwx.plans import deaths, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, jobs.Landing(spark, folder)


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_coverage_counts_add_up_to_the_facts(landing):
    _, land = landing
    assert _total(reports.weather_coverage(land.weather, land.nuts), "number_of_measurements") == land.weather.count()
    assert _total(reports.mortality_coverage(land.mortality, land.nuts), "number_of_measurements") == land.mortality.count()


def test_reconciled_counts_add_up_to_the_tables(spark, landing):
    folder, land = landing
    rec = jobs.reconcile_load_counts(spark, folder)
    stored = {r["folder"]: r["s"] for r in rec.groupBy("folder").agg(F.sum("rows_stored").alias("s")).collect()}
    assert stored.get("mortality", 0) == land.mortality.count()
    assert stored.get("weather", 0) == land.weather.count()
    assert rec.where((F.col("folder") == "weather") & (F.col("rows_stored") > F.col("rows_read"))).count() == 0


def test_age_shares_of_a_country_year_sum_to_one(landing):
    _, land = landing
    shares = deaths.age_share_of_deaths(land.mortality, land.nuts).where(F.col("share").isNotNull())
    sums = shares.groupBy("country_name", "year").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_current_weekly_deaths_never_exceed_the_summed_deliveries_in_cells(spark, landing):
    folder, land = landing
    current = jobs.weekly_deaths_current(spark, folder)
    summed = deaths.weekly_deaths_by_region(land.mortality)
    joined = current.join(summed.select("nuts", "year", "week", F.col("rows")), ["nuts", "year", "week"], "left")
    # every current cell comes from at least one delivered row of its week
    assert joined.where(F.col("rows").isNull() | (F.col("cells") > F.col("rows"))).count() == 0
