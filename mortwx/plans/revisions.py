"""Death counts over the time of their delivery: what was known when, and taking files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mortwx.inputs import RawInputs
from mortwx.operators.joins import prove_small, with_country
from mortwx.operators.mortality import mortality_rows
from mortwx.operators.selection import selected_files
from mortwx.plans.deaths import known_period
from mortwx.plans.loads import MORTALITY_KEY, count_of, file_places, mortality_latest_rows, ranked_count
from mortwx.sinks.tables import Warehouse, ensure_checkpoint_dir


def deaths_as_known(raw: RawInputs, nuts: DataFrame) -> DataFrame:
    """Deaths per country and year as they were known at each month end: ``as_of,
    country_name, year, deaths, cells``.

    ``as_of`` is the first day after each month in which a mortality file landed. A cell
    (region, sex, age band and week) counts with the latest value delivered before that day.
    Regions that the dimension lacks share a NULL country; ``deaths`` is NULL when all values
    are.

    A delivered value holds from one month end to the next delivery of its cell. So each value
    adds to the month end that first knows it what it changes, and running sums over the few
    month ends give every state without computing any of them anew.
    """
    files = selected_files(raw.landed_files, "mortality")
    files = files.select("file_id", "landed_at", F.add_months(F.trunc("landed_at", "month"), 1).alias("as_of"))
    placed = prove_small(file_places(raw.landed_files).join(files.select("file_id", "as_of"), "file_id"))
    rows = mortality_rows(raw.death_series, placed, by_cell=True, keep=["place", "as_of"]).where(known_period())
    latest = rows.groupBy(*MORTALITY_KEY, "as_of").agg(F.max(ranked_count("place", "number")).alias("best"))
    latest = latest.withColumn("number", count_of("best"))

    cell = Window.partitionBy(*MORTALITY_KEY).orderBy("as_of")
    before, first = F.lag("number").over(cell), F.row_number().over(cell) == 1
    changes = latest.select(
        "nuts",
        "year",
        "as_of",
        (F.coalesce("number", F.lit(0)).cast("long") - F.coalesce(before, F.lit(0))).alias("deaths"),
        (F.col("number").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("known"),
        first.cast("int").alias("cells"),
    )
    sums = [F.sum(c).alias(c) for c in ("deaths", "known", "cells")]
    changes = with_country(changes.groupBy("nuts", "year", "as_of").agg(*sums), nuts).groupBy("country_name", "year", "as_of").agg(*sums)

    group = Window.partitionBy("country_name", "year").orderBy("as_of")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "country_name", "year", F.col("as_of").alias("since"), F.lead("as_of").over(group).alias("until"), *[F.sum(c).over(so_far).alias(c) for c in ("deaths", "known", "cells")]
    )
    # one row with all month ends: a few per year of deliveries
    month_ends = files.agg(F.sort_array(F.collect_set("as_of")).alias("month_ends"))
    states = states.join(F.broadcast(month_ends))
    holds = F.filter("month_ends", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    return states.select(
        F.explode(holds).alias("as_of"), "country_name", "year", F.when(F.col("known") > 0, F.col("deaths")).alias("deaths"), "cells"
    )


def withdraw_files(raw: RawInputs, warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Take ``files`` (``file_id``) back out of table ``mortality_current``; returns the cells
    that changed: ``nuts, sex, age, year, week, old_number, new_number, removed``.

    A cell whose current count came from such a file takes that of its latest remaining one, or
    leaves the table. Only these cells are looked up in the input, and only their years are
    rewritten. The files count as not merged afterwards, so the next upsert over an inventory
    that holds them brings them back.
    """
    spark, path, noted = warehouse.spark, warehouse.path("mortality_current"), warehouse.path("mortality_current_files")
    ensure_checkpoint_dir(spark, f"{warehouse.root}/_checkpoints")
    files = prove_small(files.select("file_id").distinct())
    merged = spark.read.parquet(noted)
    remaining = merged.join(files, "file_id", "left_anti").distinct().checkpoint(eager=True)
    current = spark.read.parquet(path)
    lost = current.join(files, "file_id", "left_semi").checkpoint(eager=True)
    years = [r["year"] for r in lost.select("year").distinct().collect()]

    regions = prove_small(lost.select("nuts").distinct())
    found = mortality_latest_rows(raw, prove_small(remaining), regions=regions).where(F.col("year").isin(years))
    found = found.join(lost.select(*MORTALITY_KEY), MORTALITY_KEY, "left_semi").checkpoint(eager=True)
    if years:
        kept = current.where(F.col("year").isin(years)).join(files, "file_id", "left_anti").unionByName(found).checkpoint(eager=True)
        kept.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path)
        for year in set(years) - {r["year"] for r in kept.select("year").distinct().collect()}:
            warehouse.empty_partition("mortality_current", "year", year, current.schema)
    remaining.write.mode("overwrite").parquet(noted)

    after = found.select(*MORTALITY_KEY, F.col("number").alias("new_number"), F.lit(False).alias("removed"))
    changed = lost.select(*MORTALITY_KEY, F.col("number").alias("old_number")).join(after, MORTALITY_KEY, "left")
    changed = changed.withColumn("removed", F.coalesce("removed", F.lit(True)))
    return changed.where(F.col("removed") | ~F.col("old_number").eqNullSafe(F.col("new_number"))).select(*MORTALITY_KEY, "old_number", "new_number", "removed")
