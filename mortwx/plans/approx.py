"""Approximate aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.operators.joins import with_country

# HLL sketch size: 2^14 buckets give a relative standard error of about 0.8%.
# Small sets are kept as exact coupon lists inside the sketch.
HLL_LG_K = 14

# Rank accuracy of percentile_approx: an error of at most 1/10,000 in rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_series(mortality: DataFrame, nuts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated number of distinct (region, sex, age) series per country.

    One HLL sketch per region is built map-side, the per-region sketches meet
    the region dimension, and a union of sketches per country gives the
    estimate. Unknown regions form a NULL country. Columns: ``country_name, series``.
    """
    key = F.concat_ws("\u0001", "nuts", "sex", "age")
    per_region = mortality.groupBy("nuts").agg(F.hll_sketch_agg(key, lg_k).alias("sketch"))
    joined = with_country(per_region, nuts, "nuts", "left")
    per_country = joined.groupBy("country_name").agg(F.hll_union_agg("sketch").alias("sketch"))
    return per_country.select("country_name", F.hll_sketch_estimate("sketch").cast("long").alias("series"))


def approx_temperature_quantiles(
    weather: DataFrame, nuts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of monthly mean temperature per country.

    Columns: ``country_name, rows, p50, p90``; ``rows`` is exact.
    """
    measured = with_country(weather.where(F.col("mean_avgT").isNotNull()), nuts, "nuts", "inner")
    per_country = measured.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("mean_avgT", [0.5, 0.9], accuracy).alias("q"),
    )
    return per_country.select("country_name", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_regions(mortality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` region codes with the most mortality rows: ``nuts, rows``.

    Counting per region is exact and cheap here: partial aggregation keeps one
    counter per region and task, and the number of regions is bounded by the
    dimension, so the shuffle carries only those counters and the top-k runs
    on them without a global sort.
    """
    counts = mortality.groupBy("nuts").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("nuts").asc()).limit(k)
