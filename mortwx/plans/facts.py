"""The central fact table: deaths and weather of every region and month side by side.

The stored table keeps each region-month's week numbers beside its deaths. With them, rows of
later files can be added to a stored row without reading the earlier files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from mortwx.functions.parsing import code_prefix
from mortwx.inputs import RawInputs
from mortwx.operators.joins import prove_small
from mortwx.operators.keys import require_key
from mortwx.operators.mortality import mortality_rows
from mortwx.operators.selection import selected
from mortwx.operators.weather import weather_rows_loaded
from mortwx.plans.deaths import known_period
from mortwx.plans.loads import require_nuts_key, require_weather_key
from mortwx.schemas import WEATHER_MEASURES
from mortwx.sinks.tables import Warehouse, ensure_checkpoint_dir

KEY = ("nuts", "year", "month")
NAMES = ("country_name", "region_name", "province_name", "area_name")
FACT_COLUMNS = (*KEY, *NAMES, "has_deaths", "deaths", "weeks", "has_weather", *WEATHER_MEASURES)
TABLE = "region_month_facts"

STORED = StructType(
    [
        *[StructField(c, StringType()) for c in ("nuts", *NAMES)],
        StructField("month", IntegerType()),
        StructField("has_deaths", BooleanType()),
        StructField("deaths", LongType()),
        StructField("week_numbers", ArrayType(IntegerType())),
        StructField("has_weather", BooleanType()),
        *[StructField(m, DoubleType()) for m in WEATHER_MEASURES],
        StructField("run", IntegerType()),
        StructField("year", IntegerType()),
    ]
)
VERSIONS = StructType([StructField("file_id", LongType()), *[StructField(c, IntegerType()) for c in ("year", "base", "run")]])


def fact_parts(mortality: DataFrame, weather: DataFrame, bridge: DataFrame) -> DataFrame:
    """Region-months of death rows and of weather rows, not yet brought together."""
    per_week = mortality.where(known_period()).groupBy("nuts", "year", "week").agg(F.sum("number").alias("deaths"))
    monthly = per_week.join(bridge.select("year", "week", "month"), ["year", "week"]).groupBy(*KEY).agg(
        F.sum("deaths").alias("deaths"), F.collect_set("week").alias("week_numbers")  # a month has few weeks
    )
    deaths = monthly.withColumn("has_deaths", F.lit(True))
    return deaths.unionByName(weather.withColumn("has_weather", F.lit(True)), allowMissingColumns=True)


def joined_parts(parts: DataFrame) -> DataFrame:
    """One row per region-month from all its parts, of which one has weather at most.

    Grouping the parts does the work of a full outer join in a single shuffle.
    """
    return parts.groupBy(*KEY).agg(
        F.coalesce(F.bool_or("has_deaths"), F.lit(False)).alias("has_deaths"),
        F.sum("deaths").alias("deaths"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("week_numbers")))).alias("week_numbers"),
        F.coalesce(F.bool_or("has_weather"), F.lit(False)).alias("has_weather"),
        *[F.max(m).alias(m) for m in WEATHER_MEASURES],
    )


def with_names(facts: DataFrame, nuts: DataFrame) -> DataFrame:
    """Add the region's names; NULL for regions that the dimension lacks."""
    return facts.join(nuts.select(F.col("nuts_code").alias("nuts"), *NAMES), "nuts", "left")


def _versions(warehouse: Warehouse) -> DataFrame:
    """Rows of the completed runs since the table was last built anew: a ``file_id`` that the run
    brought in, or a ``year`` that it wrote."""
    try:
        versions = warehouse.spark.read.schema(VERSIONS).parquet(warehouse.path(f"{TABLE}_runs"))
    except AnalysisException:
        return warehouse.spark.createDataFrame([], VERSIONS)
    latest = versions.agg(F.max(F.struct("run", "base"))).first()[0]
    return versions.where(F.col("base") == (latest["base"] if latest else None))


def _stored(warehouse: Warehouse, years: list[int] | None = None) -> DataFrame:
    """The stored rows, of ``years`` only when given: each year as its latest run wrote it."""
    latest = _versions(warehouse).where("year IS NOT NULL").groupBy("year").agg(F.max("run").alias("run")).collect()
    current = F.lit(False)
    for run in {r["run"] for r in latest}:
        held = [r["year"] for r in latest if r["run"] == run and (years is None or r["year"] in years)]
        current = current | ((F.col("run") == run) & F.col("year").isin(held))
    return warehouse.spark.read.schema(STORED).parquet(warehouse.path(TABLE)).where(current).drop("run")


def read_facts(warehouse: Warehouse) -> DataFrame:
    """The stored fact table; ``weeks`` is NULL where ``has_deaths`` is false."""
    weeks = F.when(F.col("has_deaths"), F.size("week_numbers").cast("long"))
    return _stored(warehouse).withColumn("weeks", weeks).select(*FACT_COLUMNS)


def _store(warehouse: Warehouse, facts: DataFrame, files: DataFrame, anew: bool) -> None:
    """Write whole years as the next run. They count once the list of the run's years and files
    is there, which is one file, so a run that stops half-way changes nothing."""
    run, base = _versions(warehouse).agg(F.coalesce(F.max("run"), F.lit(0)), F.max("base")).first()
    run += 1
    path = f"{warehouse.path(TABLE)}/run={run}"
    facts = facts.hint("rebalance", "year").sortWithinPartitions("year", "month", "nuts")
    facts.write.mode("overwrite").partitionBy("year").parquet(path)
    years = warehouse.spark.read.schema(STORED).parquet(path).select("year").distinct()
    listed = files.select("file_id").unionByName(years, allowMissingColumns=True).withColumn("base", F.lit(run if anew else base))
    listed.coalesce(1).write.mode("overwrite").parquet(f"{warehouse.path(f'{TABLE}_runs')}/run={run}")


def _parts_of_files(raw: RawInputs, files: DataFrame, bridge: DataFrame) -> DataFrame:
    def ids(folder: str) -> DataFrame:
        return prove_small(files.where(F.col("folder") == folder).select("file_id"))

    weather = weather_rows_loaded(raw.weather_rows, ids("weather"))
    require_weather_key(weather)
    return fact_parts(mortality_rows(raw.death_series, ids("mortality")), weather, bridge)


def fact_files(raw: RawInputs, before: dt.datetime | None = None) -> DataFrame:
    """The mortality and weather files that the loads read: ``file_id, folder``."""
    files = raw.landed_files.where(selected() & F.col("folder").isin("mortality", "weather"))
    return (files if before is None else files.where(F.col("landed_at") < F.lit(before))).select("file_id", "folder")


def store_facts(raw: RawInputs, warehouse: Warehouse, nuts: DataFrame, bridge: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Build the fact table anew (``before``: from the files landed before that time), after the
    checks of the weather's and the regions' keys; returns it."""
    require_nuts_key(nuts)
    files = fact_files(raw, before)
    _store(warehouse, with_names(joined_parts(_parts_of_files(raw, files, bridge)), nuts), files, anew=True)
    return read_facts(warehouse)


def refresh_facts(raw: RawInputs, warehouse: Warehouse, nuts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Bring the files that the stored fact table lacks into it; returns the rows that this added
    or changed: ``nuts, year, month, change, deaths_before, deaths_after, weather_added``.

    Only the new files are read. What they hold is added to the stored rows of their
    region-months, and only the years that they touch are written again. Weather for a
    region-month that has some breaks the key rule, and nothing changes.
    """
    ensure_checkpoint_dir(warehouse.spark, f"{warehouse.root}/_checkpoints")
    files = fact_files(raw).join(_versions(warehouse).select("file_id"), "file_id", "left_anti").checkpoint(eager=True)
    new = _parts_of_files(raw, files, bridge).checkpoint(eager=True)
    years = [r["year"] for r in new.select("year").distinct().collect()]
    key = list(KEY)
    marked = _stored(warehouse, years).join(new.select(*key).distinct().withColumn("touched", F.lit(True)), key, "left")
    old, rest = marked.where("touched").drop("touched", *NAMES), marked.where("touched IS NULL").drop("touched")
    parts = old.unionByName(new, allowMissingColumns=True)
    require_key(parts.where("has_weather").select(*key), key, TABLE)

    before = old.select(*key, *[F.col(c).alias(f"old_{c}") for c in old.columns if c not in key])
    compared = with_names(joined_parts(parts), nuts).join(before, key, "left").checkpoint(eager=True)
    if not files.isEmpty():
        _store(warehouse, rest.unionByName(compared.select(*rest.columns)), files, anew=False)

    added, same = F.col("old_has_deaths").isNull(), F.lit(True)
    for c in before.columns[len(key) :]:
        same = same & F.col(c).eqNullSafe(F.col(c.removeprefix("old_")))
    return compared.where(added | ~same).select(
        *key,
        F.when(added, "added").otherwise("changed").alias("change"),
        F.col("old_deaths").alias("deaths_before"),
        F.col("deaths").alias("deaths_after"),
        (F.col("has_weather") & ~F.coalesce("old_has_weather", F.lit(False))).alias("weather_added"),
    )


# Whose weather stands in for a region's own, nearest first: (area, characters of the code).
SURROUNDINGS = (("own", None), ("province", 4), ("region", 3), ("country", 2))


def weather_for_all_deaths(monthly_deaths: DataFrame, weather: DataFrame) -> DataFrame:
    """Every region-month with deaths, with the mean weather of its nearest measured
    surroundings: ``nuts, year, month, deaths, area, sources`` and the five measures.

    ``area`` is the first of ``own``, ``province``, ``region`` and ``country`` with weather rows
    in that month, found by the code's first characters. It is NULL, and ``sources`` 0, when
    none has.
    """

    def areas(code: str):
        places = [(F.lit(k), F.lit(area), code_prefix(code, n) if n else F.col(code)) for k, (area, n) in enumerate(SURROUNDINGS)]
        return F.array(*[F.struct(k.alias("place"), area.alias("area"), prefix.alias("code")) for k, area, prefix in places])

    means = weather.select("year", "month", *WEATHER_MEASURES, F.inline(areas("nuts"))).groupBy("place", "code", "year", "month").agg(
        F.count(F.lit(1)).alias("sources"), *[F.avg(m).alias(m) for m in WEATHER_MEASURES]
    )
    wanted = monthly_deaths.select(*KEY, "deaths", F.inline(areas("nuts")))
    found = wanted.join(means, ["place", "code", "year", "month"], "left")
    nearest = F.min(F.when(F.col("sources") > 0, F.struct("place", "area", "sources", *WEATHER_MEASURES)))
    found = found.groupBy(*KEY).agg(F.first("deaths").alias("deaths"), nearest.alias("best"))
    return found.select(
        *KEY, "deaths", "best.area", F.coalesce("best.sources", F.lit(0)).alias("sources"), *[f"best.{m}" for m in WEATHER_MEASURES]
    )
