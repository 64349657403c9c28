"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import os

import pytest

import compare
from mortwx import jobs
from mortwx.operators.keys import KeyViolation
from mortwx.plans.sql import available, statement

NAMES = available()

# Jobs that store a keyed table refuse input that breaks the key; these
# statements count the breaking rows the reference statements derive.
KEY_BREAKS = {
    "weather": """SELECT count(*) FROM (SELECT year, month, nuts, count(*) AS n FROM weather GROUP BY year, month, nuts)
                  WHERE n > 1 OR month IS NULL OR nuts IS NULL""",
    "nuts": """SELECT count(*) FROM (SELECT nuts_code, count(*) AS n FROM nuts GROUP BY nuts_code)
               WHERE n > 1 OR nuts_code IS NULL OR length(nuts_code) > 5""",
}
KEYED_TABLES = {"load_weather": ["weather"], "load_regions": ["nuts"], "load_all": ["weather", "nuts"], "load_new_files": ["weather", "nuts"], "region_month_facts": ["weather", "nuts"], "refresh_region_month_facts": ["weather", "nuts"]}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landing(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, compare.duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, landing, name):
    folder, con = landing
    broken = [t for t in KEYED_TABLES.get(name, []) if con.execute(statement(KEY_BREAKS[t])).fetchone()[0] > 0]
    if broken and name == "load_new_files":  # leaves the files for a later run
        assert {r["run"] for r in jobs.load_new_files(spark, folder).collect()} == {None}
        return
    if broken:
        with pytest.raises(KeyViolation):
            getattr(jobs, name)(spark, folder)
        return
    df = getattr(jobs, name)(spark, folder)
    got = compare.spark_rows(df)
    expected = compare.reference_rows(con, name, df.columns)
    assert compare.diff(got, expected) == ""
