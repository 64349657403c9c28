"""Loads: from the raw inputs to the four stored tables, in full or in part.

Every key rule is checked before anything is written, so a broken input leaves
the stored tables as they were. Replacing a table overwrites its folder, which
makes a load idempotent: running it again, also after a stop part-way, gives
the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from mortwx.inputs import RawInputs
from mortwx.operators.calendar import dates_table_rows
from mortwx.operators.keys import require_key
from mortwx.operators.mortality import MORTALITY_COLUMNS, mortality_rows
from mortwx.operators.regions import regions_table_rows
from mortwx.operators.selection import selected_files
from mortwx.operators.weather import WEATHER_COLUMNS, weather_rows_loaded
from mortwx.operators.joins import join_small, prove_small
from mortwx.schemas import KEYS
from mortwx.sinks.tables import Warehouse, ensure_checkpoint_dir

log = logging.getLogger("mortwx")

FOLDERS = ("mortality", "weather", "nuts")

# Minimums the checks after a load compare with.
MIN_WEATHER_ROWS = 100
MIN_AGE_BANDS = 10

CHECK_SCHEMA = StructType(
    [
        StructField("check_name", StringType(), False),
        StructField("actual", LongType(), False),
        StructField("minimum", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)


class MissingInput(RuntimeError):
    """Raised when a landing folder holds no file at all."""


# --- table contents ---------------------------------------------------------


def mortality_table(raw: RawInputs) -> DataFrame:
    return mortality_rows(raw.death_series, raw.files("mortality"))


def weather_table(raw: RawInputs) -> DataFrame:
    return weather_rows_loaded(raw.weather_rows, raw.files("weather"))


def nuts_table(raw: RawInputs) -> DataFrame:
    return regions_table_rows(raw.region_sheet, raw.files("nuts"))


def dates_table(raw: RawInputs) -> DataFrame:
    return dates_table_rows(raw.calendar_span)


def require_weather_key(weather: DataFrame) -> None:
    require_key(weather, KEYS["weather"], "weather")


def require_nuts_key(nuts: DataFrame) -> None:
    require_key(nuts, KEYS["nuts"], "nuts", max_lengths={"nuts_code": 5})


def require_dates_key(dates: DataFrame) -> None:
    require_key(dates, KEYS["dates"], "dates")


# --- single-table loads -----------------------------------------------------


def load_mortality(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Flatten the selected XML series to leaf rows and replace table ``mortality``."""
    warehouse.replace("mortality", mortality_table(raw))
    return warehouse.read("mortality")


def load_weather(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Parse the selected weather lines, check the key, replace table ``weather``."""
    rows = weather_table(raw)
    require_weather_key(rows)
    warehouse.replace("weather", rows)
    return warehouse.read("weather")


def load_regions(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Flatten the selected region sheets, check the key, replace table ``nuts``."""
    rows = nuts_table(raw)
    require_nuts_key(rows)
    warehouse.replace("nuts", rows)
    return warehouse.read("nuts")


def load_dates(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Generate the calendar, check the key, replace table ``dates``."""
    rows = dates_table(raw)
    require_dates_key(rows)
    warehouse.replace("dates", rows)
    return warehouse.read("dates")


# --- checks -----------------------------------------------------------------


def minimum_checks(
    weather: DataFrame,
    mortality: DataFrame,
    min_weather_rows: int = MIN_WEATHER_ROWS,
    min_age_bands: int = MIN_AGE_BANDS,
) -> DataFrame:
    """The two data-quality rules after a load, each evaluated on its own.

    ``weather_rows`` counts weather rows; ``age_bands`` counts the distinct age
    values of mortality, a NULL age counting as one value.
    """
    weather_rows = weather.agg(
        F.lit("weather_rows").alias("check_name"),
        F.count(F.lit(1)).alias("actual"),
        F.lit(min_weather_rows).cast("long").alias("minimum"),
    )
    age_bands = (
        mortality.select("age")
        .distinct()
        .agg(
            F.lit("age_bands").alias("check_name"),
            F.count(F.lit(1)).alias("actual"),
            F.lit(min_age_bands).cast("long").alias("minimum"),
        )
    )
    both = weather_rows.unionByName(age_bands)
    return both.select("check_name", "actual", "minimum", (F.col("actual") >= F.col("minimum")).alias("passed"))


def warn_on_failures(checks: DataFrame) -> DataFrame:
    """Evaluate the checks, log a warning for each failure and return them as rows."""
    rows = checks.collect()
    for row in rows:
        if not row["passed"]:
            log.warning("check %s failed: %s below minimum %s", row["check_name"], row["actual"], row["minimum"])
    return checks.sparkSession.createDataFrame([tuple(r) for r in rows], CHECK_SCHEMA)


# --- full load --------------------------------------------------------------


def require_input_folders(landed_files: DataFrame, folders=FOLDERS) -> None:
    """Fail unless every landing folder holds at least one file."""
    counts = landed_files.agg(
        *[F.count(F.when(F.col("folder") == name, True)).alias(name) for name in folders]
    ).first()
    empty = [name for name in folders if counts[name] == 0]
    if empty:
        raise MissingInput(f"no landed file in folder(s): {', '.join(empty)}")


def load_all(
    raw: RawInputs,
    warehouse: Warehouse,
    min_weather_rows: int = MIN_WEATHER_ROWS,
    min_age_bands: int = MIN_AGE_BANDS,
) -> DataFrame:
    """Validate inputs, check every key, replace the four tables, then run the checks.

    Nothing is dropped or written before the folders and all keys pass. A
    failed minimum is logged and reported in the returned rows, never raised.
    """
    require_input_folders(raw.landed_files)
    mortality, weather, nuts, dates = mortality_table(raw), weather_table(raw), nuts_table(raw), dates_table(raw)
    require_weather_key(weather)
    require_nuts_key(nuts)
    require_dates_key(dates)
    warehouse.replace("mortality", mortality)
    warehouse.replace("weather", weather)
    warehouse.replace("nuts", nuts)
    warehouse.replace("dates", dates)
    checks = minimum_checks(warehouse.read("weather"), warehouse.read("mortality"), min_weather_rows, min_age_bands)
    return warn_on_failures(checks)


# --- partial loads ----------------------------------------------------------


def files_landed(raw: RawInputs, folder: str, before: dt.datetime | None = None, since: dt.datetime | None = None) -> DataFrame:
    """``file_id`` of the selected files of ``folder`` landed in a time window,
    marked for broadcast when a count proves them few."""
    files = selected_files(raw.landed_files, folder)
    if before is not None:
        files = files.where(F.col("landed_at") < F.lit(before))
    if since is not None:
        files = files.where(F.col("landed_at") >= F.lit(since))
    return prove_small(files.select("file_id"))


def latest_week(mortality: DataFrame) -> tuple[int, int] | None:
    """Greatest (year, week) among rows with both set, or None."""
    row = mortality.where(F.col("year").isNotNull() & F.col("week").isNotNull()).agg(
        F.max(F.struct("year", "week")).alias("m")
    ).first()
    return None if row["m"] is None else (row["m"]["year"], row["m"]["week"])


def after_week(latest: tuple[int, int] | None):
    known = F.col("year").isNotNull() & F.col("week").isNotNull()
    if latest is None:
        return known
    year, week = latest
    return known & ((F.col("year") > year) | ((F.col("year") == year) & (F.col("week") > week)))


def append_newer_periods(raw: RawInputs, warehouse: Warehouse, since: dt.datetime) -> DataFrame:
    """Append mortality rows of files landed at or after ``since`` whose week lies
    after the latest week already stored; returns the appended rows.

    Late re-deliveries of older weeks are left out. The latest stored week is a
    single value computed before the append.
    """
    newcomers = files_landed(raw, "mortality", since=since)
    rows = mortality_rows(raw.death_series, newcomers)
    latest = latest_week(warehouse.read("mortality")) if warehouse.exists("mortality") else None
    appended = rows.where(after_week(latest))
    warehouse.append("mortality", appended)
    return appended


def load_mortality_newer_periods(raw: RawInputs, warehouse: Warehouse, cutoff: dt.datetime) -> DataFrame:
    """Store the mortality of files landed before ``cutoff``, then append newer weeks
    from files landed since; returns the appended rows as stored."""
    earlier = files_landed(raw, "mortality", before=cutoff)
    warehouse.replace("mortality", mortality_rows(raw.death_series, earlier))
    return append_newer_periods(raw, warehouse, cutoff).select(*MORTALITY_COLUMNS)


def reload_years(raw: RawInputs, warehouse: Warehouse, years: tuple[int, int]) -> DataFrame:
    """Replace the rows of years ``[lo, hi)`` in table ``mortality`` with the rows the
    whole input gives for them; other years, NULL included, stay untouched.

    Year partitions with new rows are overwritten in place; partitions in range
    that the input no longer fills are emptied.
    """
    lo, hi = years
    in_range = (F.col("year") >= lo) & (F.col("year") < hi)
    fresh = mortality_rows(raw.death_series, raw.files("mortality")).where(in_range)
    stored_years = {r["year"] for r in warehouse.read("mortality").where(in_range).select("year").distinct().collect()}
    fresh_years = {r["year"] for r in fresh.select("year").distinct().collect()}
    warehouse.replace_partitions("mortality", fresh)
    for year in sorted(stored_years - fresh_years):
        warehouse.empty_partition("mortality", "year", year)
    return warehouse.read("mortality")


def latest_values(rows: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key with the values of the greatest ``order`` (then greatest values).

    A single aggregation of ``max(struct(order..., values...))``: partial
    aggregation keeps one candidate per key and partition before the shuffle,
    so a key delivered many times costs no more than one delivered once.
    """
    best = rows.groupBy(*key).agg(F.max(F.struct(*order, *values)).alias("best"))
    return best.select(*key, *[F.col("best")[c].alias(c) for c in order + values])


def merge_latest(current: DataFrame | None, updates: DataFrame, key: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Merge ``updates`` into ``current``: keys only in one side are kept, keys in
    both take the values with the greatest ``order``."""
    cols = key + order + values
    rows = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return latest_values(rows, key, order, values)


MORTALITY_KEY = ["nuts", "sex", "age", "year", "week"]
# Bits of a death count moved up to be positive.
COUNT_BITS = 33
COUNT_OFFSET = (1 << 31) + 1
WEATHER_KEY = ["year", "month", "nuts"]
WEATHER_MEASURES = [c for c in WEATHER_COLUMNS if c not in WEATHER_KEY]


def file_places(landed_files: DataFrame) -> DataFrame:
    """``file_id, landed_at, place``: the place of each file in landing order, from 1."""
    # one row per file, few enough to be numbered by one task
    order = Window.orderBy("landed_at", "file_id")
    return landed_files.select("file_id", "landed_at", F.row_number().over(order).alias("place"))


def ranked_count(place: str, number: str) -> Column:
    """A death count and the place of its file as one whole number, the place in its high bits.

    Spark keeps the greatest of those in a hash table, while it would sort all rows to find the
    greatest struct.
    """
    count = F.coalesce(F.col(number).cast("long") + COUNT_OFFSET, F.lit(0))  # a NULL count is the least
    return F.shiftleft(F.col(place).cast("long"), COUNT_BITS) + count


def count_of(ranked: str) -> Column:
    """The death count in a :func:`ranked_count`."""
    count = F.col(ranked) % (1 << COUNT_BITS)
    return F.when(count > 0, count - COUNT_OFFSET).cast("int")


def mortality_latest_rows(raw: RawInputs, files: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Current death count per region, sex, age band and week in ``files``, with the landing
    time and file of the delivery it comes from; only of ``regions`` (``nuts``) when given.
    """
    places = file_places(raw.landed_files)
    placed = prove_small(places.join(files, "file_id", "left_semi"))
    rows = mortality_rows(raw.death_series, placed, regions=regions, by_cell=True, keep=["place"]).where(
        F.col("year").isNotNull() & F.col("week").isNotNull()
    )
    best = rows.groupBy(*MORTALITY_KEY).agg(F.max(ranked_count("place", "number")).alias("best"))
    best = best.withColumn("place", F.shiftright("best", COUNT_BITS).cast("int"))
    return join_small(best, places, "place").select(*MORTALITY_KEY, "landed_at", "file_id", count_of("best").alias("number"))


def weather_latest_rows(raw: RawInputs, files: DataFrame) -> DataFrame:
    """One weather row per region-month from the latest delivery in ``files`` (latest landing
    time, then greatest file id, then greatest line)."""
    lines = weather_rows_loaded(raw.weather_rows, files, "file_id", "line_no")
    lines = lines.where(F.col("month").isNotNull() & F.col("nuts").isNotNull())
    lines = join_small(lines, raw.landed_files.select("file_id", "landed_at"), "file_id")
    return latest_values(lines, WEATHER_KEY, ["landed_at", "file_id", "line_no"], WEATHER_MEASURES)


def upsert_table(
    warehouse: Warehouse, name: str, files: DataFrame, latest_rows: Callable[[DataFrame], DataFrame], key: list[str], order: list[str], values: list[str]
) -> DataFrame:
    """Merge the rows of those ``files`` that table ``name`` has not merged yet.

    Only the years that the new files touch are rewritten. The merged result is checkpointed
    first, which cuts its lineage back to the files that it replaces. Files are noted as
    merged after the write; a run that stops in between merges them again to the same rows.
    """
    spark, path, noted = warehouse.spark, warehouse.path(name), warehouse.path(f"{name}_files")
    if warehouse.exists(f"{name}_files"):
        files = files.join(spark.read.parquet(noted), "file_id", "left_anti")
    ensure_checkpoint_dir(spark, f"{warehouse.root}/_checkpoints")
    files = prove_small(files.select("file_id").checkpoint(eager=True))
    current = spark.read.parquet(path) if warehouse.exists(name) else None
    if current is None or not files.isEmpty():
        updates = latest_rows(files)
        merged = updates  # they have one row per key already
        if current is not None:
            updates = updates.checkpoint(eager=True)
            current = current.where(F.col("year").isin([r["year"] for r in updates.select("year").distinct().collect()]))
            merged = merge_latest(current, updates, key, order, values).checkpoint(eager=True)
        merged.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
        files.write.mode("append").parquet(noted)
    return spark.read.parquet(path)


def upsert_mortality_latest(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Merge the deliveries into table ``mortality_current``; one row per key."""
    stored = upsert_table(
        warehouse, "mortality_current", raw.files("mortality"), lambda files: mortality_latest_rows(raw, files), MORTALITY_KEY, ["landed_at", "file_id"], ["number"]
    )
    return stored.select(*MORTALITY_COLUMNS)


def upsert_weather_latest(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Merge the weather deliveries into table ``weather``, later files winning."""
    stored = upsert_table(
        warehouse, "weather", raw.files("weather"), lambda files: weather_latest_rows(raw, files), WEATHER_KEY, ["landed_at", "file_id", "line_no"], WEATHER_MEASURES
    )
    return stored.select(*WEATHER_COLUMNS)
