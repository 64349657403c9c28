"""Approximate jobs against exact brute-force answers over the sample tables."""

import os
from collections import Counter, defaultdict

import pytest

from mortwx import jobs


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return folder, jobs.Landing(spark, folder)


def country_of(land):
    return {r["nuts_code"]: r["country_name"] for r in land.nuts.collect()}


def test_distinct_series_within_error(spark, landing):
    folder, land = landing
    countries = country_of(land)
    exact = defaultdict(set)
    for r in land.mortality.select("nuts", "sex", "age").distinct().collect():
        exact[countries.get(r["nuts"])].add((r["nuts"], r["sex"], r["age"]))
    got = {r["country_name"]: r["series"] for r in jobs.approx_distinct_series(spark, folder).collect()}
    assert set(got) == set(exact)
    for country, series in exact.items():
        true = len(series)
        if true < 100:
            assert got[country] == true
        else:
            assert abs(got[country] - true) <= 0.05 * true


def test_temperature_quantiles_rank_within_one_percent(spark, landing):
    folder, land = landing
    countries = country_of(land)
    values = defaultdict(list)
    for r in land.weather.where("mean_avgT IS NOT NULL").select("nuts", "mean_avgT").collect():
        if r["nuts"] in countries:
            values[countries[r["nuts"]]].append(r["mean_avgT"])
    got = {r["country_name"]: r for r in jobs.approx_temperature_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for country, vs in values.items():
        assert got[country]["rows"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            value = got[country][col]
            at_or_below = sum(1 for v in vs if v <= value) / len(vs)
            below = sum(1 for v in vs if v < value) / len(vs)
            assert value in vs
            # some copy of the value has a rank within 0.01 of q
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_top_regions_are_the_heaviest(spark, landing):
    folder, land = landing
    counts = Counter(r["nuts"] for r in land.mortality.select("nuts").collect())
    total = sum(counts.values())
    got = {r["nuts"]: r["rows"] for r in jobs.approx_top_regions(spark, folder).collect()}
    assert len(got) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    for nuts, estimate in got.items():
        assert abs(estimate - counts[nuts]) <= 0.001 * total
    for nuts, true in counts.items():
        if true > tenth + 0.002 * total:
            assert nuts in got
