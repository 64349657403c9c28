"""From the sparse region hierarchy sheet to a flat region dimension.

Each sheet line names one level: the filled name column says which. A leaf's
ancestors are the lines whose codes are its 2-, 3- and 4-character prefixes,
looked up in the leaf's own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mortwx.functions.parsing import code_prefix

# Ancestor levels: (name column, prefix length, stored column).
ANCESTORS = (
    ("country", 2, "country_name"),
    ("level_1", 3, "region_name"),
    ("level_2", 4, "province_name"),
)

NUTS_COLUMNS = ("nuts_code", "country_name", "region_name", "province_name", "area_name")


def lines_of_files(region_sheet: DataFrame, files: DataFrame) -> DataFrame:
    """Sheet lines of the given files (a relation of ``file_id``)."""
    return region_sheet.join(files.select("file_id"), "file_id", "left_semi")


def level_lines(sheet: DataFrame, name_column: str, key: str) -> DataFrame:
    """Lines that name a level: ``file_id, <key> = code, <name_column>``."""
    return sheet.where(F.col(name_column).isNotNull()).select(
        "file_id", F.col("code").alias(key), name_column
    )


def leaf_lines(sheet: DataFrame) -> DataFrame:
    """Leaf lines with the prefix keys of their ancestors."""
    leaves = sheet.where(F.col("level_3").isNotNull()).select("file_id", "line_no", "code", "level_3")
    for _, n, _ in ANCESTORS:
        leaves = leaves.withColumn(f"prefix_{n}", code_prefix("code", n))
    return leaves


def flatten_regions(sheet: DataFrame, *keep: str) -> DataFrame:
    """One row per leaf line and combination of ancestor lines of the same file.

    Inner joins drop a leaf missing any ancestor in its own file. Ancestor
    relations are a fraction of the sheet, which is itself a dimension, so Spark
    broadcasts them by its own size estimate. ``keep`` names further columns of the leaf line.
    """
    rows = leaf_lines(sheet)
    for name_column, n, _ in ANCESTORS:
        rows = rows.join(level_lines(sheet, name_column, f"prefix_{n}"), ["file_id", f"prefix_{n}"])
    return rows.select(
        F.rtrim("code").alias("nuts_code"),
        *[F.col(name_column).alias(stored) for name_column, _, stored in ANCESTORS],
        F.col("level_3").alias("area_name"),
        *keep,
    )


def regions_table_rows(region_sheet: DataFrame, files: DataFrame | None = None, *keep: str) -> DataFrame:
    """What the region load stores, before its key check."""
    sheet = region_sheet
    if files is not None:
        sheet = lines_of_files(sheet, files)
    return flatten_regions(sheet, *keep)


def missing_ancestors(region_sheet: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Leaf lines the region load drops, with the absent levels named.

    ``missing`` lists ``country``, ``level_1``, ``level_2`` in that order, joined
    by commas. Ancestors are looked up within the leaf's own file.
    """
    sheet = region_sheet
    if files is not None:
        sheet = lines_of_files(sheet, files)
    rows = leaf_lines(sheet)
    flags = []
    for name_column, n, _ in ANCESTORS:
        present = level_lines(sheet, name_column, f"prefix_{n}").select("file_id", f"prefix_{n}").distinct()
        present = present.withColumn(f"has_{name_column}", F.lit(True))
        rows = rows.join(present, ["file_id", f"prefix_{n}"], "left")
        flags.append(F.when(F.col(f"has_{name_column}").isNull(), F.lit(name_column)))
    return rows.select(
        "file_id", "line_no", "code", F.concat_ws(",", *flags).alias("missing")
    ).where(F.col("missing") != "")
