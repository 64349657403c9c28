"""Loads that run again and again: only new files, all or nothing, and files taken back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from fixtures import raw_inputs
from mortwx.operators.calendar import week_month_bridge
from mortwx.operators.keys import KeyViolation
from mortwx.plans import facts, loads, recurring, revisions
from mortwx.sinks.tables import Warehouse
from plans import plan_text

LATER = dt.datetime(2021, 1, 6)


@pytest.fixture()
def raw(spark):
    return raw_inputs(spark)


def add_file(raw, relation, folder, file_id, landed_at, rows):
    """Let a made-up file land: its entry in the inventory and its rows."""
    spark = raw.landed_files.sparkSession
    entry = [(file_id, folder, "late.xml" if folder == "mortality" else "late.csv", 1, landed_at, None)]
    raw.landed_files = raw.landed_files.unionByName(spark.createDataFrame(entry, raw.landed_files.schema))
    table = getattr(raw, relation)
    setattr(raw, relation, table.unionByName(spark.createDataFrame([(file_id, *r) for r in rows], table.schema)))


def obs(*counts):
    return [{"time_period": period, "obs_value": value, "obs_status": None} for period, value in counts]


def same(left, right):
    return compare.diff(compare.spark_rows(left), compare.spark_rows(right)) == ""


def test_runs_import_only_new_files_and_end_where_a_full_load_does(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert recurring.import_new_files(raw, warehouse, before=LATER) == 1
    assert recurring.import_new_files(raw, warehouse) == 2
    assert recurring.import_new_files(raw, warehouse) is None
    for name, table in (("mortality", loads.mortality_table), ("weather", loads.weather_table), ("nuts", loads.nuts_table)):
        assert same(recurring.imported_rows(warehouse, name), table(raw))
    listed = {tuple(r) for r in recurring.imported_files(warehouse).collect()}
    assert listed == {(1, "mortality", 10, 1), (2, "weather", 8, 1), (4, "nuts", 3, 1), (3, "weather", 2, 2)}


def test_a_broken_key_leaves_every_table_as_it_was(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    recurring.import_new_files(raw, warehouse)
    before = {name: recurring.imported_rows(warehouse, name).count() for name in recurring.TABLES}
    sound = raw.landed_files
    add_file(raw, "death_series", "mortality", 20, LATER, [("NL111", "M", "Y70-79", "W", obs(("2020-01", "1")))])
    good = raw.landed_files
    # repeats a region-month stored by the first run
    add_file(raw, "weather_rows", "weather", 21, LATER, [(2, "NL111", "2015", "3", "1", "1", "1", "1", "1", None)])
    with pytest.raises(KeyViolation):
        recurring.import_new_files(raw, warehouse)
    assert {name: recurring.imported_rows(warehouse, name).count() for name in recurring.TABLES} == before
    report = recurring.import_in_turn(raw, warehouse, [None])
    assert {r["file_id"]: r["run"] for r in report.collect()}[20] is None
    raw.landed_files = good  # without the faulty file, the next run goes on
    assert recurring.import_new_files(raw, warehouse) == 2
    assert recurring.imported_rows(warehouse, "mortality").count() == before["mortality"] + 1
    assert sound.count() + 1 == good.count()


def test_counts_as_known_at_each_month_end(spark, raw):
    cell = ("NL111", "M", "Y70-79", "W")
    other = ("NL111", "F", "Y70-79", "W")
    raw.death_series = raw.death_series.where("false")
    add_file(raw, "death_series", "mortality", 10, dt.datetime(2021, 2, 3), [(*cell, obs(("2020-01", "5"), ("2020-02", None)))])
    add_file(raw, "death_series", "mortality", 11, dt.datetime(2021, 2, 27), [(*cell, obs(("2020-01", "7")))])
    add_file(raw, "death_series", "mortality", 12, dt.datetime(2021, 4, 30), [(*cell, obs(("2020-01", None), ("2020-02", None))), (*other, obs(("2019-01", "2")))])
    add_file(raw, "death_series", "mortality", 13, dt.datetime(2021, 5, 1), [(*other, obs(("2020-02", "3"))), ("ZZ999", "F", "Y70-79", "W", obs(("2020-02", "9")))])
    got = {(str(r["as_of"]), r["country_name"], r["year"], r["deaths"], r["cells"]) for r in revisions.deaths_as_known(raw, loads.nuts_table(raw)).collect()}
    assert got == {
        ("2021-03-01", "Nederland", 2020, 7, 2),
        ("2021-05-01", "Nederland", 2020, None, 2),
        ("2021-05-01", "Nederland", 2019, 2, 1),
        ("2021-06-01", "Nederland", 2020, 3, 3),
        ("2021-06-01", "Nederland", 2019, 2, 1),
        ("2021-06-01", None, 2020, 9, 1),
    }


def test_withdrawn_files_give_back_the_counts_they_replaced(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    cell = ("NL111", "M", "Y70-79", "W")
    add_file(raw, "death_series", "mortality", 10, dt.datetime(2021, 2, 1), [(*cell, obs(("2015-14", "8"), ("2019-01", "9"), ("1999-01", "4")))])
    full = compare.spark_rows(loads.upsert_mortality_latest(raw, warehouse))
    faulty = spark.createDataFrame([(10,)], "file_id long")
    changed = {tuple(r) for r in revisions.withdraw_files(raw, warehouse, faulty).collect()}
    # 2019-01 had the same count before; 1999-01 was in no other file
    assert changed == {("NL111", "M", "Y70-79", 2015, 14, 8, 3, False), ("NL111", "M", "Y70-79", 1999, 1, 4, None, True)}
    stored = spark.read.parquet(warehouse.path("mortality_current"))
    without = loads.mortality_latest_rows(raw, raw.files("mortality").where("file_id != 10"))
    assert same(stored.select(*without.columns), without)
    assert revisions.withdraw_files(raw, warehouse, faulty).isEmpty()
    assert compare.diff(compare.spark_rows(loads.upsert_mortality_latest(raw, warehouse)), full) == ""


def test_refreshed_facts_equal_those_built_anew(spark, raw, tmp_path):
    nuts, bridge = loads.nuts_table(raw), week_month_bridge(loads.dates_table(raw))
    refreshed, anew = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    facts.store_facts(raw, refreshed, nuts, bridge)
    add_file(raw, "death_series", "mortality", 10, LATER, [("NL111", "M", "Y70-79", "W", obs(("2015-14", "1"), ("2015-15", None), ("2018-10", "2")))])
    add_file(raw, "weather_rows", "weather", 11, LATER, [(2, "NL112", "2015", "3", "1", None, "1", "1", "1", None), (3, "QQ111", "2015", "3", *[None] * 6)])
    changed = {tuple(r) for r in facts.refresh_facts(raw, refreshed, nuts, bridge).collect()}
    assert changed == {
        ("NL111", 2015, 3, "changed", 5, 6, False),
        ("NL111", 2015, 4, "changed", None, None, False),  # had weather only, and now a week without a count
        ("NL111", 2018, 3, "added", None, 2, False),
        ("NL112", 2015, 3, "changed", 1, 1, True),
        ("QQ111", 2015, 3, "added", None, None, True),
    }
    assert same(facts.read_facts(refreshed), facts.store_facts(raw, anew, nuts, bridge))
    assert facts.refresh_facts(raw, refreshed, nuts, bridge).isEmpty()
    assert same(facts.read_facts(refreshed), facts.read_facts(anew))
    add_file(raw, "weather_rows", "weather", 12, LATER, [(2, "NL112", "2015", "3", "1", "1", "1", "1", "1", None)])
    with pytest.raises(KeyViolation):
        facts.refresh_facts(raw, refreshed, nuts, bridge)
    assert same(facts.read_facts(refreshed), facts.read_facts(anew))
    # building anew forgets the years that no file holds any more
    raw.landed_files = raw.landed_files.where(F.col("file_id") != 12)
    left = facts.store_facts(raw, refreshed, nuts, bridge, before=dt.datetime(2021, 1, 5, 12))
    assert {r["year"] for r in left.select("year").distinct().collect()} == {2014, 2015, 2016, 2017, 2019}


def test_latest_counts_are_found_without_sorting(spark, raw):
    """Made-up deliveries: the last file wins, with its greatest count, and a NULL count is the least."""
    def delivery(file_id, week, number):
        return file_id, "QA111", "M", "Y10-19", "W", [{"time_period": f"2015-{week:02}", "obs_value": number, "obs_status": None}]

    files = [(21, "mortality", "a.xml", 1, dt.datetime(2021, 3, 1), None), (20, "mortality", "b.xml", 1, dt.datetime(2021, 3, 2), None)]
    raw.landed_files = spark.createDataFrame(files, raw.landed_files.schema)
    rows = [delivery(21, 1, "9"), delivery(20, 1, "-3"), delivery(20, 1, "-2147483648"), delivery(20, 1, None), delivery(21, 2, "5"), delivery(20, 2, None), delivery(21, 3, "2147483647")]
    raw.death_series = spark.createDataFrame(rows, raw.death_series.schema)
    latest = loads.mortality_latest_rows(raw, raw.files("mortality"))
    assert {(r["week"], r["file_id"], r["number"]) for r in latest.collect()} == {(1, 20, -3), (2, 20, None), (3, 21, 2147483647)}
    assert "SortAggregate" not in plan_text(latest)
