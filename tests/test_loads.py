import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import raw_inputs
from plans import plan_text
from mortwx.functions.calendar import iso_weeks_in_year
from mortwx.functions.parsing import period_year
from mortwx.operators.keys import KeyViolation, key_report
from mortwx.operators.mortality import mortality_rows
from mortwx.plans import loads, quality
from mortwx.sinks.tables import Warehouse


def rows(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, v) for v in t))


@pytest.fixture()
def raw(spark):
    return raw_inputs(spark)


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_mortality_keeps_leaf_rows_of_selected_files(raw):
    got = rows(loads.mortality_table(raw))
    assert got == rows_expected_mortality()


def rows_expected_mortality():
    expected = [
        (2014, 52, "NL111", "M", "Y70-79", 9),
        (2015, 14, "NL111", "M", "Y70-79", 3),
        (2015, 53, "NL111", "M", "Y70-79", 4),
        (2017, 52, "NL111", "M", "Y70-79", 8),
        (2019, 1, "NL111", "M", "Y70-79", 9),
        (2015, 14, "NL111", "F", "Y_GE90", 2),
        (2016, 10, "NL111", "F", "Y_GE90", None),
        (2015, 14, "NL112", "F", "Y_LT10", 1),
        (2015, 14, "BE100", "M", "Y10-19", 7),
        (2016, None, "XX999", "F", "Y20-29", 6),
    ]
    return sorted(expected, key=lambda t: tuple((v is None, v) for v in t))


def test_weather_parses_by_name_and_drops_bad_years(raw):
    got = rows(loads.weather_table(raw), "year", "month", "nuts", "snow")
    assert len(got) == 10
    assert (2015, 12, "NL111", None) in got
    assert (2015, 3, "ZZ999", 0.0) in got
    assert all(r[0] is not None for r in got)


def test_regions_match_ancestors_in_the_same_file(raw):
    got = rows(loads.nuts_table(raw))
    assert got == [
        ("BE100", "Belgique/België", "Capital", "Capital A", "Centre"),
        ("NL111", "Nederland", "North", "North A", "Town, East"),
        ("NL112", "Nederland", "North", "North A", "Town West"),
    ]


def test_dates_and_bridge_defaults(raw):
    dates = loads.dates_table(raw)
    assert dates.count() == 11000
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    assert (first, last) == (dt.date(2000, 1, 1), dt.date(2030, 2, 11))
    assert dates.where(F.col("date") == dt.date(2000, 1, 1)).select("week", "year").first() == (52, 2000)
    assert dates.where(F.col("date") == dt.date(2019, 12, 30)).select("week", "year").first() == (1, 2019)


def test_load_all_replaces_tables_and_reports_checks(raw, warehouse):
    checks = {r["check_name"]: r for r in loads.load_all(raw, warehouse).collect()}
    assert checks["weather_rows"]["actual"] == 10 and not checks["weather_rows"]["passed"]
    assert checks["age_bands"]["actual"] == 5 and not checks["age_bands"]["passed"]
    assert warehouse.read("mortality").count() == 10
    assert warehouse.read("nuts").count() == 3
    # running again gives the same tables, not appended ones
    loads.load_all(raw, warehouse)
    assert warehouse.read("mortality").count() == 10
    assert warehouse.read("weather").count() == 10


def test_load_all_refuses_a_missing_folder_before_writing(spark, raw, warehouse):
    raw.landed_files = raw.landed_files.where(F.col("folder") != "nuts")
    with pytest.raises(loads.MissingInput):
        loads.load_all(raw, warehouse)
    assert not warehouse.exists("mortality")


def test_repeated_weather_key_fails_before_any_write(spark, raw, warehouse):
    # select the stale copy too, so a region-month arrives twice
    raw.landed_files = raw.landed_files.withColumn(
        "file_name", F.when(F.col("file_id") == 6, F.lit("nl_again.csv")).otherwise(F.col("file_name"))
    )
    with pytest.raises(KeyViolation):
        loads.load_weather(raw, warehouse)
    with pytest.raises(KeyViolation):
        loads.load_all(raw, warehouse)
    assert not warehouse.exists("weather")
    assert not warehouse.exists("mortality")


def test_key_report_counts_nulls_repeats_and_lengths(spark):
    df = spark.createDataFrame([("A",), ("A",), (None,), ("TOOLONG",), ("B",)], "k string")
    report = key_report(df, ["k"], "t", {"k": 5})
    assert (report.rows, report.repeated_keys, report.null_keys, report.too_long) == (5, 1, 1, 1)


def test_mortality_table_is_partitioned_by_year(raw, warehouse):
    loads.load_mortality(raw, warehouse)
    plan = plan_text(warehouse.read("mortality").where("year = 2015"))
    assert "PartitionFilters: [isnotnull(year" in plan
    assert warehouse.read("mortality").where("year = 2015").count() == 5


def test_reload_years_replaces_only_the_range(spark, raw, warehouse):
    loads.load_mortality(raw, warehouse)
    # the stored table has a stale row for 2016 and one outside the range
    stale = spark.createDataFrame(
        [(2016, 1, "OLD01", "M", "Y10-19", 5), (2030, 1, "OLD02", "M", "Y10-19", 5)],
        "year int, week int, nuts string, sex string, age string, number int",
    )
    warehouse.append("mortality", stale)
    raw.death_series = raw.death_series.where(~F.col("geo").isin("XX999"))  # 2016 now only has NL111
    after = rows(loads.reload_years(raw, warehouse, (2015, 2017)))
    assert (2016, 1, "OLD01", "M", "Y10-19", 5) not in after
    assert (2030, 1, "OLD02", "M", "Y10-19", 5) in after
    assert (2016, 10, "NL111", "F", "Y_GE90", None) in after
    assert len(after) == 9 + 1


def test_reload_years_empties_a_year_the_input_no_longer_has(spark, raw, warehouse):
    loads.load_mortality(raw, warehouse)
    raw.death_series = raw.death_series.where(~F.col("geo").isin("XX999", "NL111"))
    after = rows(loads.reload_years(raw, warehouse, (2016, 2017)))
    assert all(r[0] != 2016 for r in after)


def test_newer_periods_append_only_later_weeks(spark, raw, warehouse):
    # a second delivery landing later: one newer week and one late re-delivery
    extra_file = spark.createDataFrame(
        [(7, "mortality", "c.xml", 1, dt.datetime(2021, 6, 1), None)], raw.landed_files.schema
    )
    extra_series = spark.createDataFrame(
        [(7, "NL111", "M", "Y70-79", "W", [
            {"time_period": "2019-02", "obs_value": "5", "obs_status": None},
            {"time_period": "2018-30", "obs_value": "5", "obs_status": None},
        ])],
        raw.death_series.schema,
    )
    raw.landed_files = raw.landed_files.unionByName(extra_file)
    raw.death_series = raw.death_series.unionByName(extra_series)
    appended = rows(loads.load_mortality_newer_periods(raw, warehouse, dt.datetime(2021, 3, 1)))
    assert appended == [(2019, 2, "NL111", "M", "Y70-79", 5)]
    assert warehouse.read("mortality").count() == 11


def test_upsert_keeps_latest_delivery_and_merges_again(spark, raw, warehouse):
    revised_file = spark.createDataFrame(
        [(8, "mortality", "d.xml", 1, dt.datetime(2021, 9, 1), None)], raw.landed_files.schema
    )
    revised = spark.createDataFrame(
        [(8, "NL111", "M", "Y70-79", "W", [{"time_period": "2015-14", "obs_value": "30", "obs_status": None}])],
        raw.death_series.schema,
    )
    raw.landed_files = raw.landed_files.unionByName(revised_file)
    raw.death_series = raw.death_series.unionByName(revised)
    first = rows(loads.upsert_mortality_latest(raw, warehouse))
    assert (2015, 14, "NL111", "M", "Y70-79", 30) in first
    assert (2015, 14, "NL111", "M", "Y70-79", 3) not in first
    assert all(r[1] is not None for r in first)
    # merging the same deliveries into the stored table changes nothing
    assert rows(loads.upsert_mortality_latest(raw, warehouse)) == first


def test_upsert_weather_prefers_later_files(spark, raw, warehouse):
    raw.landed_files = raw.landed_files.withColumn(
        "file_name", F.when(F.col("file_id") == 6, F.lit("nl_late.csv")).otherwise(F.col("file_name"))
    )
    got = {(r["year"], r["month"], r["nuts"]): r["mean_maxT"] for r in loads.upsert_weather_latest(raw, warehouse).collect()}
    assert got[(2015, 3, "NL111")] == 99.0
    assert len(got) == 10


def test_a_merge_rewrites_only_the_years_of_new_files(spark, raw, warehouse):
    everything = raw.landed_files
    last = everything.where("folder = 'mortality'").orderBy(F.desc("landed_at")).first()["file_id"]
    raw.landed_files = everything.where(F.col("file_id") != last)
    loads.upsert_mortality_latest(raw, warehouse)
    files = lambda: set(spark.read.parquet(warehouse.path("mortality_current")).inputFiles())
    before = files()
    raw.landed_files = everything
    got = rows(loads.upsert_mortality_latest(raw, warehouse))
    years = {r["year"] for r in mortality_rows(raw.death_series, everything.where(F.col("file_id") == last)).select("year").distinct().collect()}
    assert {f for f in before if not any(f"year={y}/" in f for y in years)} <= files()
    assert got == rows(loads.upsert_mortality_latest(raw, type(warehouse)(spark, f"{warehouse.root}-anew")))


def test_reconciliation_shows_rows_that_a_table_lost(spark, raw, warehouse):
    quality.load_by_file(raw, warehouse)
    sound = {r["file_id"]: r for r in quality.reconcile_counts(raw, warehouse).collect()}
    lost = next(f for f, r in sound.items() if r["folder"] == "mortality" and r["rows_stored"])
    stored = f"{warehouse.path('mortality_by_file')}/part=stored"
    kept = spark.read.parquet(stored).where(F.col("file_id") != lost).toPandas()
    spark.createDataFrame(kept, spark.read.parquet(stored).schema).write.mode("overwrite").parquet(stored)
    after = {r["file_id"]: r for r in quality.reconcile_counts(raw, warehouse).collect()}
    assert after[lost]["rows_stored"] == 0 and after[lost]["rows_read"] == sound[lost]["rows_read"] > 0
    assert all(after[f] == r for f, r in sound.items() if f != lost)


def test_loading_by_file_sorts_nothing_and_restores_the_setting(spark, raw, warehouse, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(quality, "_write_by_file", lambda *_: seen.append(spark.conf.get(setting)))
    quality.load_by_file(raw, warehouse)
    assert seen == ["2"] and spark.conf.get(setting) == before


def test_weeks_of_any_year(spark):
    years = spark.range(1, 4000).select(F.col("id").cast("int").alias("y"))
    told = F.weekofyear(F.make_date("y", F.lit(12), F.lit(28)))
    assert years.where(iso_weeks_in_year("y") != told).isEmpty()
    assert spark.range(1).select(iso_weeks_in_year(F.lit(12015)), iso_weeks_in_year(F.lit(None).cast("int")), period_year(F.lit("Y2015-07"))).first()[:] == (53, None, 2015)
