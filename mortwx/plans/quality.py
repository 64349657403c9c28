"""Audits of what the loads keep, drop and store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.functions.parsing import code_prefix
from mortwx.inputs import RawInputs
from mortwx.operators.joins import join_small
from mortwx.operators.mortality import (
    is_leaf_age,
    is_leaf_region,
    is_leaf_sex,
    mortality_rows,
    observations,
    parse_observations,
    quarantine_reason,
    series_of_files,
    together,
)
from mortwx.operators.selection import selected_files
from mortwx.operators.weather import lines_of_files, parse_weather, unparsable_measure, weather_rows_loaded
from mortwx.sinks.tables import Warehouse


def quarantined_series(raw: RawInputs) -> DataFrame:
    """Series of the selected mortality files that the load expands into no rows,
    each with the first rule it fails.

    Columns: ``file_id, geo, sex, age, reason, observations``.
    """
    series = series_of_files(raw.death_series, raw.files("mortality"))
    flagged = series.select(
        "file_id", "geo", "sex", "age",
        quarantine_reason().alias("reason"),
        F.when(F.col("obs").isNotNull(), F.size("obs")).otherwise(0).cast("long").alias("observations"),
    )
    return flagged.where(F.col("reason").isNotNull())


def flagged_weather_lines(raw: RawInputs, nuts: DataFrame) -> DataFrame:
    """Problem lines of the selected weather files, one row per line and reason.

    ``year``: the year does not parse, so the line is dropped. ``measure``: a
    kept line with a measure that is present but unparsable. ``region``: a kept
    line whose region is not in the dimension.
    """
    lines = lines_of_files(raw.weather_rows, raw.files("weather"))
    raw_measures = ["mean_max_t", "mean_min_t", "mean_avg", "mean_pre", "mean_snow"]
    parsed = parse_weather(lines, "file_id", "line_no", *[F.col(c).alias(c) for c in raw_measures])
    known = nuts.select(F.col("nuts_code").alias("nuts"), F.lit(True).alias("known")).distinct()
    parsed = join_small(parsed, known, "nuts", "left")
    kept = F.col("year").isNotNull()
    reasons = F.array(
        F.when(~kept, F.lit("year")),
        F.when(kept & unparsable_measure(), F.lit("measure")),
        F.when(kept & F.col("known").isNull(), F.lit("region")),
    )
    flagged = parsed.select("file_id", "line_no", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return flagged


def load_by_file(raw: RawInputs, warehouse: Warehouse) -> None:
    """Load mortality and weather with their ``file_id``, and note every row read on the way.

    One pass per input writes both: part ``read`` has an entry for each series or line, kept
    or not, and part ``stored`` has the rows that the load derives. A task keeps a file open for
    each of the two, as Spark would otherwise sort all rows by their part before the write.
    """
    conf, writers = warehouse.spark.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, 2)
    try:
        _write_by_file(raw, warehouse)
    finally:
        conf.set(writers, before)


def _write_by_file(raw: RawInputs, warehouse: Warehouse) -> None:
    series = series_of_files(raw.death_series, raw.files("mortality"))
    none = F.array().cast(series.schema["obs"].dataType)
    leaf = is_leaf_region("geo") & is_leaf_sex("sex") & is_leaf_age("age")
    entries = F.concat(F.array(F.lit(None).cast(series.schema["obs"].dataType.elementType)), F.when(leaf, F.coalesce("obs", none)).otherwise(none))
    unpacked = series.select("file_id", "geo", "sex", "age", F.posexplode(entries).alias("place", "o"))
    part = F.when(F.col("place") == 0, "read").otherwise("stored").alias("part")
    mortality = parse_observations(unpacked.select("file_id", "geo", "sex", "age", "o.*", part), "file_id", "part")
    mortality.write.mode("overwrite").partitionBy("part").parquet(warehouse.path("mortality_by_file"))

    lines = parse_weather(lines_of_files(raw.weather_rows, raw.files("weather")), "file_id", "line_no")
    parts = F.array_compact(F.array(F.lit("read"), F.when(F.col("year").isNotNull(), "stored")))
    lines.withColumn("part", F.explode(parts)).write.mode("overwrite").partitionBy("part").parquet(warehouse.path("weather_by_file"))


def reconcile_counts(raw: RawInputs, warehouse: Warehouse) -> DataFrame:
    """Rows read against rows found in the tables that :func:`load_by_file` wrote, per selected file.

    Columns: ``file_id, folder, rows_read, rows_stored``. Selected files with no rows report
    zeros, and rows that the stored tables have lost are missing from ``rows_stored``.
    """
    joined = None
    for folder in ("mortality", "weather"):
        rows = warehouse.spark.read.parquet(warehouse.path(f"{folder}_by_file"))
        counted = rows.groupBy("file_id").agg(*[F.count(F.when(F.col("part") == part, True)).alias(f"rows_{part}") for part in ("read", "stored")])
        files = selected_files(raw.landed_files, folder).select("file_id", F.lit(folder).alias("folder")).join(counted, "file_id", "left")
        joined = files if joined is None else joined.unionByName(files)
    return joined.select("file_id", "folder", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_read", "rows_stored")])


def unknown_region_codes(mortality: DataFrame, weather: DataFrame, nuts: DataFrame) -> DataFrame:
    """Region codes of the stored facts missing from the dimension, with row counts.

    Columns: ``source, nuts, rows``. Codes compare exactly: case and spaces matter.
    """
    codes = nuts.select(F.col("nuts_code").alias("nuts"))
    parts = []
    for source, facts in (("mortality", mortality), ("weather", weather)):
        per_code = facts.groupBy("nuts").agg(F.count(F.lit(1)).alias("rows"))
        unknown = per_code.join(codes, "nuts", "left_anti")
        parts.append(unknown.select(F.lit(source).alias("source"), "nuts", "rows"))
    return parts[0].unionByName(parts[1])


def cube_total_consistency(raw: RawInputs) -> DataFrame:
    """The source cube's regional totals against the leaf counts loaded beneath them.

    Aggregate cells are observations of series with a 2- to 4-character region,
    a leaf sex and age band, and a parsed year, week and value; leaf counts are
    the loaded rows (5-character regions) of the same sex, age and week.

    One scan and one expansion of the series serve both sides. Values are
    summed per own region, sex, age and week; an aggregate region's sum then
    goes to its own cell and a leaf's to the cells of its 2-, 3- and
    4-character ancestors, where one more aggregation adds up each side. A
    region and its ancestors share the first two characters, so one shuffle of
    the series by these, sex and age serves both aggregations. Columns: ``geo,
    sex, age, year, week, reported, leaves, difference``.
    """
    series = series_of_files(raw.death_series, raw.files("mortality"))
    series = series.where(is_leaf_sex("sex") & is_leaf_age("age") & F.length("geo").between(2, 5))
    series = series.select(code_prefix("geo", 2).alias("country"), "geo", "sex", "age", "obs")
    series = together(series, raw.death_series, "country", "sex", "age")
    cells = parse_observations(observations(series, "country", "geo", "sex", "age"), "country")
    cells = cells.where(F.col("year").isNotNull() & F.col("week").isNotNull() & F.col("number").isNotNull())
    # sum per own region first, so the routing below expands one row per
    # region, sex, age and week rather than one per observation
    own = cells.groupBy("country", "nuts", "sex", "age", "year", "week").agg(F.sum("number").alias("value"))
    leaf = is_leaf_region("nuts")
    targets = F.when(leaf, F.array(*[code_prefix("nuts", n) for n in (2, 3, 4)])).otherwise(F.array("nuts"))
    routed = own.select(
        "country", F.explode(targets).alias("cell"), "sex", "age", "year", "week",
        F.when(~leaf, F.col("value")).alias("reported_part"),
        F.when(leaf, F.col("value")).alias("leaf_part"),
    )
    per_cell = routed.groupBy("country", "cell", "sex", "age", "year", "week").agg(
        F.sum("reported_part").alias("reported"), F.sum("leaf_part").alias("leaves")
    )
    leaves_sum = F.coalesce(F.col("leaves"), F.lit(0)).cast("long")
    return per_cell.where(F.col("reported").isNotNull()).select(
        F.col("cell").alias("geo"), "sex", "age", "year", "week", "reported", leaves_sum.alias("leaves"),
        (F.col("reported") - leaves_sum).alias("difference"),
    )


# How far the share of NULLs in new rows may exceed that of the history.
NULL_TOLERANCE = 0.01


def generated_checks(rows: DataFrame, table: str, is_new: str = "is_new") -> DataFrame:
    """Rules drawn from the rows loaded earlier, applied to those where ``is_new`` is true:
    ``table_name, column_name, rule, expected, actual, passed``.

    Every column gets ``nulls`` (share of NULLs, with a small tolerance), numeric ones
    ``minimum`` and ``maximum``, and text ones ``unseen`` (distinct new values that the history
    lacks). ``passed`` is NULL where either side has nothing to compare.

    One pass over the rows gives a profile per combination of text values. All rules follow from
    that much smaller relation.
    """
    columns = [c for c in rows.columns if c != is_new]
    texts = [c for c in columns if rows.schema[c].dataType.simpleString() == "string"]
    numbers = [c for c in columns if c not in texts]
    # column -> (NULLs, least, greatest), as doubles
    per_number = [
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.min(c).cast("double").alias("least"), F.max(c).cast("double").alias("greatest")).alias(c)
        for c in numbers
    ]
    profile = rows.groupBy(is_new, *texts).agg(F.count(F.lit(1)).alias("_rows"), *per_number)

    def part(column: str, kind: str, value, nulls, least, greatest):
        fields = {"column_name": F.lit(column), "kind": F.lit(kind), "value": value, "nulls": nulls, "least": least, "greatest": greatest}
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    parts = [part(c, "number", no_text, F.col(c)["nulls"], F.col(c)["least"], F.col(c)["greatest"]) for c in numbers]
    parts += [part(c, "text", F.col(c), F.when(F.col(c).isNull(), F.col("_rows")).otherwise(0), no_number, no_number) for c in texts]
    values = profile.select(is_new, "_rows", F.inline(F.array(*parts)))

    def side(value: str, new: bool):
        return F.when(F.col(is_new) == new, F.col(value))

    def sides(make, of: str):
        return [make(side(of, new)).alias(f"{name}_{of}") for new, name in ((False, "old"), (True, "new"))]

    sums = [*sides(F.sum, "_rows"), *sides(F.sum, "nulls"), *sides(F.min, "least"), *sides(F.max, "greatest")]
    per_value = values.groupBy("column_name", "kind", "value").agg(*sums)
    unseen = F.col("value").isNotNull() & F.col("new__rows").isNotNull() & F.col("old__rows").isNull()
    again = {"_rows": F.sum, "nulls": F.sum, "least": F.min, "greatest": F.max}
    totals = per_value.groupBy("column_name", "kind").agg(
        F.count_if(unseen).alias("unseen"), *[make(f"{s}_{name}").alias(f"{s}_{name}") for name, make in again.items() for s in ("old", "new")]
    )

    def rule(name: str, expected, actual, passed):
        return F.struct(F.lit(name).alias("rule"), expected.cast("double").alias("expected"), actual.cast("double").alias("actual"), passed.alias("passed"))

    old, new = ({name: F.col(f"{s}_{name}") for name in again} for s in ("old", "new"))
    share_old, share_new = old["nulls"] / old["_rows"], new["nulls"] / new["_rows"]
    count = F.when(new["_rows"].isNotNull(), F.col("unseen"))
    nulls = rule("nulls", share_old, share_new, share_new <= share_old + NULL_TOLERANCE)
    rules = F.when(F.col("kind") == "text", F.array(nulls, rule("unseen", F.lit(0), count, count == 0))).otherwise(
        F.array(
            nulls,
            rule("minimum", old["least"], new["least"], new["least"] >= old["least"]),
            rule("maximum", old["greatest"], new["greatest"], new["greatest"] <= old["greatest"]),
        )
    )
    return totals.select(F.lit(table).alias("table_name"), "column_name", F.inline(rules))


def checks_of_deliveries(raw: RawInputs, cutoff: dt.datetime) -> DataFrame:
    """:func:`generated_checks` of the mortality and weather rows of the files landed at or after
    ``cutoff``, by those landed before."""
    landed = raw.landed_files.select("file_id", (F.col("landed_at") >= F.lit(cutoff)).alias("is_new"))
    mortality = join_small(mortality_rows(raw.death_series, raw.files("mortality"), keep_file=True), landed, "file_id")
    weather = join_small(weather_rows_loaded(raw.weather_rows, raw.files("weather"), "file_id"), landed, "file_id")
    return generated_checks(mortality.drop("file_id"), "mortality").unionByName(generated_checks(weather.drop("file_id"), "weather"))
