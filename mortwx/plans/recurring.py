"""Recurring loads: import the files that landed since the last run, all or nothing.

Each run writes what it imports into ``run=<n>`` folders of the tables ``mortality``,
``weather`` and ``nuts``. The run counts only once its list of files is written to the table
``imported_files``. Readers take the runs on that list, so a run that fails or stops half-way
changes nothing, and the next one overwrites what it left.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from mortwx.inputs import RawInputs
from mortwx.operators.joins import prove_small
from mortwx.operators.keys import KeyViolation, require_key
from mortwx.operators.mortality import mortality_rows
from mortwx.operators.regions import regions_table_rows
from mortwx.operators.selection import selected
from mortwx.operators.weather import weather_rows_loaded
from mortwx.plans.loads import minimum_checks, warn_on_failures
from mortwx.schemas import KEYS, SCHEMAS
from mortwx.sinks.tables import LAYOUTS, Warehouse

log = logging.getLogger("mortwx")

TABLES = ("nuts", "weather", "mortality")

IMPORTED = StructType(
    [
        StructField("file_id", LongType()),
        StructField("folder", StringType()),
        StructField("rows_stored", LongType()),
        StructField("run", IntegerType()),
    ]
)


def imported_files(warehouse: Warehouse) -> DataFrame:
    """The files imported so far: ``file_id, folder, rows_stored, run``."""
    try:
        return warehouse.spark.read.schema(IMPORTED).parquet(warehouse.path("imported_files"))
    except AnalysisException:
        return warehouse.spark.createDataFrame([], IMPORTED)


def imported_rows(warehouse: Warehouse, name: str, *keep: str) -> DataFrame:
    """Table ``name`` as all completed runs left it; ``keep`` may add ``file_id`` and ``run``."""
    runs = [r["run"] for r in imported_files(warehouse).select("run").distinct().collect()]
    schema = StructType([*SCHEMAS[name].fields, StructField("file_id", LongType()), StructField("run", IntegerType())])
    columns = [*SCHEMAS[name].fieldNames(), *keep]
    if not runs:
        return warehouse.spark.createDataFrame([], schema).select(*columns)
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(name)).where(F.col("run").isin(runs)).select(*columns)


def _write_run(warehouse: Warehouse, name: str, rows: DataFrame, run: int) -> DataFrame:
    partition_by, sort_by = LAYOUTS[name]
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)  # few, full files per partition
    path = f"{warehouse.path(name)}/run={run}"
    rows.sortWithinPartitions(*sort_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return warehouse.spark.read.schema(rows.schema).parquet(path)


def _require_key(warehouse: Warehouse, name: str, new: DataFrame) -> None:
    """The key rule over the new rows together with the stored rows of the same keys."""
    key = list(KEYS[name])
    stored = imported_rows(warehouse, name).select(*key).join(new.select(*key).distinct(), key, "left_semi")
    require_key(new.select(*key).unionByName(stored), key, name, max_lengths={"nuts_code": 5} if name == "nuts" else None)


def import_new_files(raw: RawInputs, warehouse: Warehouse, before: dt.datetime | None = None) -> int | None:
    """Import the selected files that no earlier run imported (``before``: only those landed
    before that time); returns the number of the run, or None when there was nothing to import.

    Only new files are read. The small tables are written and checked first. A broken key rule
    raises :class:`KeyViolation`, and the tables stay as they were. Failed minimum checks are
    logged.
    """
    files = raw.landed_files.where(selected())
    if before is not None:
        files = files.where(F.col("landed_at") < F.lit(before))
    done = imported_files(warehouse)
    files = prove_small(files.select("file_id", "folder").join(done.select("file_id"), "file_id", "left_anti"))
    if files.isEmpty():
        return None
    run = (done.agg(F.max("run")).first()[0] or 0) + 1

    def ids(name: str) -> DataFrame:
        return files.where(F.col("folder") == name).select("file_id")

    written = {}
    for name, rows in (
        ("nuts", regions_table_rows(raw.region_sheet, ids("nuts"), "file_id")),
        ("weather", weather_rows_loaded(raw.weather_rows, ids("weather"), "file_id")),
    ):
        written[name] = _write_run(warehouse, name, rows, run)
        _require_key(warehouse, name, written[name])
    written["mortality"] = _write_run(warehouse, "mortality", mortality_rows(raw.death_series, ids("mortality"), keep_file=True), run)

    counts = None
    for rows in written.values():
        part = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_stored"))
        counts = part if counts is None else counts.unionByName(part)
    listed = files.join(counts, "file_id", "left").select("file_id", "folder", F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"))
    # one file, so that the run appears at once or not at all
    listed.coalesce(1).write.mode("overwrite").parquet(f"{warehouse.path('imported_files')}/run={run}")
    warn_on_failures(minimum_checks(imported_rows(warehouse, "weather"), imported_rows(warehouse, "mortality")))
    return run


def import_in_turn(raw: RawInputs, warehouse: Warehouse, times: list[dt.datetime | None]) -> DataFrame:
    """One run per entry of ``times``, each over the files landed before it (None: all); a run
    with a broken key rule is logged and left out.

    Returns every selected file with the run that imported it: ``file_id, folder, run,
    rows_stored``; ``run`` is NULL for a file that no run could import.
    """
    for before in times:
        try:
            import_new_files(raw, warehouse, before)
        except KeyViolation as broken:
            log.warning("nothing imported: %s", broken)
    files = raw.landed_files.where(selected()).select("file_id", "folder")
    found = files.join(imported_files(warehouse).drop("folder"), "file_id", "left")
    return found.select("file_id", "folder", "run", F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"))
