"""Physical plans: built-in expressions only, pushed filters, broadcast dimensions."""

import inspect
import os

import pytest

from mortwx import jobs
from mortwx.plans.deaths import known_period
from plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


# every job of (spark, inputs_dir); the weather prediction is left out only for
# its fitting time, its plans are Spark ML's like the forecast's
JOB_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "inputs_dir"]
    and name != "predict_deaths_from_weather"
)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_prunes_and_broadcasts(spark, folder):
    plan = plan_text(jobs.report_deaths_weather(spark, folder), "formatted")
    # only the used series columns are read, with the leaf tests pushed to the scan
    assert "ReadSchema: struct<file_id:bigint,geo:string,sex:string,age:string,obs:array" in plan
    assert "PushedFilters: [IsNotNull(geo), In(sex, [F,M]), In(age," in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_aggregation_is_partial_before_the_shuffle(spark, folder):
    plan = plan_text(jobs.weekly_deaths_by_region(spark, folder))
    assert "partial_sum" in plan and "partial_count" in plan


def test_a_condition_on_the_period_does_not_parse_it_again(spark, folder):
    rows = jobs.Landing(spark, folder).mortality
    assert plan_text(rows.where(known_period())).count("instr(") == plan_text(rows).count("instr(")


@pytest.mark.parametrize("name, by", [("mortality_revisions", "geo"), ("cube_total_consistency", "country")])
def test_series_are_shuffled_once_for_all_groupings_by_cell(spark, folder, name, by):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert plan.count("Exchange hashpartitioning(") == plan.count(f"Exchange hashpartitioning({by}#") == 1


@pytest.mark.parametrize("name", ["weekly_deaths_current", "deaths_as_known"])
def test_current_counts_are_found_where_their_series_are(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert "Exchange hashpartitioning(geo#" in plan and "SortAggregate" not in plan
    assert not any("hashpartitioning(nuts#" in line and "age#" in line for line in plan.splitlines())
