"""The raw inputs of a load, as they land.

A landing area holds three folders of files (``mortality`` XML, ``weather`` CSV
and ``nuts`` CSV) plus the calendar settings. Its contents reach the library in
five relations:

``landed_files``
    one row per landed file: ``file_id, folder, file_name, bytes, landed_at, header``.
``death_series``
    one row per ``Series`` element of a mortality XML file:
    ``file_id, geo, sex, age, freq, obs`` with ``obs`` an array of
    ``struct<time_period, obs_value, obs_status>``.
``weather_rows``
    one row per data line of a weather CSV file, columns matched by header name:
    ``file_id, line_no, nuts, year, month, mean_max_t, mean_min_t, mean_avg,
    mean_pre, mean_snow, note``, all text.
``region_sheet``
    one row per data line of a region hierarchy CSV file:
    ``file_id, line_no, code, country, level_1, level_2, level_3``.
``calendar_span``
    the calendar settings: ``calendar, start_date, days``.

:class:`RawInputs` bundles them. :meth:`RawInputs.from_folder` reads them from a
folder of Parquet tables (one ``<name>.parquet`` each); the readers in
:mod:`mortwx.sources.files` build the same shapes straight from XML and CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("landed_files", "death_series", "weather_rows", "region_sheet", "calendar_span")


@dataclass
class RawInputs:
    """The five raw relations of one landing area."""

    landed_files: DataFrame
    death_series: DataFrame
    weather_rows: DataFrame
    region_sheet: DataFrame
    calendar_span: DataFrame
    _files: dict = field(default_factory=dict, repr=False, compare=False)

    def __setattr__(self, name, value):
        # a new inventory invalidates the file selection derived from the old one
        if name == "landed_files":
            self.__dict__.get("_files", {}).clear()
        super().__setattr__(name, value)

    def files(self, folder: str) -> DataFrame:
        """``file_id`` of the files the loader of ``folder`` reads.

        The selection of all folders is counted once; when the count proves it
        small it is broadcast to the tasks that filter the inputs by file.
        """
        if folder not in self._files:
            from mortwx.operators.joins import DEFAULT_BROADCAST_ROWS
            from mortwx.operators.selection import selected

            chosen = self.landed_files.where(selected()).select("file_id", "folder")
            small = chosen.count() <= DEFAULT_BROADCAST_ROWS
            for name in ("mortality", "weather", "nuts"):
                ids = chosen.where(F.col("folder") == name).select("file_id")
                self._files[name] = F.broadcast(ids) if small else ids
        return self._files[folder]

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawInputs":
        """Read the five relations from ``<folder>/<name>.parquet``."""
        folder = folder.rstrip("/")
        return cls(**{name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLE_NAMES})
