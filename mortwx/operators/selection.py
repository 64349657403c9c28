"""Which landed files each load reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name suffix each landing folder's loader reads. The match is case-sensitive
# and needs no dot, so "x_9xml" is read while ".XML" and ".csv.bak" are not.
FOLDER_SUFFIXES = {"mortality": "xml", "weather": "csv", "nuts": "csv"}


def selected(folder: Column | str = "folder", file_name: Column | str = "file_name") -> Column:
    """True for a landed file that its folder's loader reads."""
    folder = F.col(folder) if isinstance(folder, str) else folder
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    rule = None
    for name, suffix in FOLDER_SUFFIXES.items():
        term = (folder == name) & file_name.endswith(suffix)
        rule = term if rule is None else rule | term
    return F.coalesce(rule, F.lit(False))


def scan_folder(landed_files: DataFrame) -> DataFrame:
    """One row per landed file a load reads: ``file_id, folder, file_name``."""
    return landed_files.where(selected()).select("file_id", "folder", "file_name")


def selected_files(landed_files: DataFrame, folder: str) -> DataFrame:
    """The selected files of one folder, with their landing time."""
    return landed_files.where((F.col("folder") == folder) & selected()).select(
        "file_id", "file_name", "landed_at"
    )
