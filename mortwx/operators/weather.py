"""From weather CSV lines to typed monthly weather rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortwx.functions.parsing import lenient_double, lenient_int
from mortwx.schemas import WEATHER_MEASURES

# Stored measure -> raw line column (the CSV header names are NUTS, YEAR, MONTH,
# Mean_MAX_T, Mean_MIN_T, Mean_AVG, Mean_Pre and Mean_snow).
MEASURE_SOURCES = {
    "mean_maxT": "mean_max_t",
    "mean_minT": "mean_min_t",
    "mean_avgT": "mean_avg",
    "precipitation": "mean_pre",
    "snow": "mean_snow",
}

WEATHER_COLUMNS = ("year", "month", "nuts", *WEATHER_MEASURES)


def lines_of_files(weather_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Weather lines of the given files (a relation of ``file_id``)."""
    return weather_rows.join(files.select("file_id"), "file_id", "left_semi")


def parse_weather(lines: DataFrame, *keep: str, float32_measures: bool = False) -> DataFrame:
    """Typed columns for every line, dropped or not.

    ``year`` and ``month`` are the trimmed text read as a decimal number and
    truncated; measures are read as numbers. Unparsable text gives NULL.
    ``float32_measures`` rounds measures through a 32-bit float first, as a
    loader with single-precision columns would.
    """

    def measure(src: str) -> Column:
        value = lenient_double(src)
        return value.cast("float").cast("double") if float32_measures else value

    return lines.select(
        *keep,
        lenient_int("year").alias("year"),
        lenient_int("month").alias("month"),
        F.col("nuts"),
        *[measure(src).alias(dst) for dst, src in MEASURE_SOURCES.items()],
    )


def weather_table_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """Kept weather rows: lines whose year parsed."""
    return parsed.where(F.col("year").isNotNull()).select(*WEATHER_COLUMNS, *keep)


def weather_rows_loaded(
    weather_rows: DataFrame,
    files: DataFrame | None = None,
    *keep: str,
    float32_measures: bool = False,
) -> DataFrame:
    """What the weather load stores: one row per kept line of the given files."""
    lines = weather_rows
    if files is not None:
        lines = lines_of_files(lines, files)
    return weather_table_rows(parse_weather(lines, *keep, float32_measures=float32_measures), *keep)


def unparsable_measure() -> Column:
    """True when a measure text is present and not blank, yet not a number."""
    flag = F.lit(False)
    for dst, src in MEASURE_SOURCES.items():
        text = F.trim(F.col(src))
        bad = text.isNotNull() & (text != "") & F.col(dst).isNull()
        flag = flag | F.coalesce(bad, F.lit(False))
    return flag
