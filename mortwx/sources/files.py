"""Readers of landing folders of real files: statistical XML and header-led CSV.

They build the raw relations of :mod:`mortwx.inputs` straight from a landing
root holding the folders ``mortality`` (XML), ``weather`` and ``nuts`` (CSV),
so every load, report and stream runs the same on files as on landing tables.

* The inventory lists each folder with the ``binaryFile`` source without
  reading file contents; a file's id is a 64-bit hash of its path, so the same
  file gets the same id in every run and on every executor.
* XML series are read with a declared schema (inference is unstable on
  series with one observation) and the ``data:`` prefixes in the row tag.
* CSV files may order their columns differently or add columns. A multi-file
  CSV scan would apply one header to every file by position, so files are read
  as text instead: each line is numbered within its file, split as CSV, and
  every column is picked by its name in that file's own header line. One scan
  serves any number of header layouts, and no file passes through the driver.

Spark cannot read files whose names start with ``_`` or ``.``. The inventory
fails and names them rather than leaving them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from mortwx.functions.parsing import csv_fields, header_names, named_fields
from mortwx.inputs import RawInputs
from mortwx.operators.joins import prove_small

FOLDERS = ("mortality", "weather", "nuts")

# Attributes of a statistical XML series element and of its observations.
XML_SERIES = StructType(
    [
        StructField("_geo", StringType()),
        StructField("_sex", StringType()),
        StructField("_age", StringType()),
        StructField("_freq", StringType()),
        StructField(
            "data:Obs",
            ArrayType(
                StructType(
                    [
                        StructField("_TIME_PERIOD", StringType()),
                        StructField("_OBS_VALUE", StringType()),
                        StructField("_OBS_STATUS", StringType()),
                    ]
                )
            ),
        ),
    ]
)

XML_ROW_TAG = "data:Series"

# A series element without content, whatever its attribute values hold.
SELF_CLOSING_SERIES = f"""^<{XML_ROW_TAG}(?:[^>"'/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""

# Values are kept byte for byte: a code with a trailing space is not a leaf code.
XML_OPTIONS = {"rowTag": XML_ROW_TAG, "ignoreSurroundingSpaces": "false"}

# Columns of a weather line and the CSV header names they are read from.
WEATHER_HEADERS = {
    "nuts": "NUTS",
    "year": "YEAR",
    "month": "MONTH",
    "mean_max_t": "Mean_MAX_T",
    "mean_min_t": "Mean_MIN_T",
    "mean_avg": "Mean_AVG",
    "mean_pre": "Mean_Pre",
    "mean_snow": "Mean_snow",
    "note": "NOTE",
}

# Columns of a region sheet line and the CSV header names they are read from.
REGION_HEADERS = {
    "code": "Code 2021",
    "country": "Country",
    "level_1": "NUTS level 1",
    "level_2": "NUTS level 2",
    "level_3": "NUTS level 3",
}


def file_id(path: Column) -> Column:
    """Stable id of a file: a 64-bit hash of its full path, with the scheme
    removed, since listings and scans spell ``file:/a`` and ``file:///a`` alike."""
    return F.xxhash64(F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/"))


class HiddenInput(RuntimeError):
    """Raised when a landing folder holds files that Spark would skip without a word."""


def require_no_hidden_files(spark: SparkSession, root: str, folders=FOLDERS) -> None:
    """Fail if a landing folder has files whose names start with ``_`` or ``.``; what file
    systems and writers add themselves (``_SUCCESS``, ``*.crc``) does not count."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    hidden = []
    for folder in folders:
        place = path(f"{root.rstrip('/')}/{folder}")
        for status in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place):
            name = status.getPath().getName()
            if name[0] in "_." and status.isFile() and name != "_SUCCESS" and not name.endswith(".crc"):
                hidden.append(f"{folder}/{name}")
    if hidden:
        raise HiddenInput(f"files that Spark cannot read by their names: {', '.join(sorted(hidden))}")


def _folder_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    listing = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{folder}")
    return listing.select(
        file_id(F.col("path")).alias("file_id"),
        F.lit(folder).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("landed_at"),
        F.col("path"),
    )


def numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of the text files at ``paths``: ``file_id, line_no, value``.

    A file may be read as several splits. Within a task, rows get consecutive
    positions in reading order, so a line's place in its split is its position
    minus the split's first position. A split's offset in its file is the
    number of lines of the file's earlier splits, taken from one small row
    per split. No step gathers a whole file into one task, however large it is.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    splits = lines.groupBy("path", "start").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = lines.join(prove_small(offsets), ["path", "start"])
    return numbered.select(
        file_id(F.col("path")).alias("file_id"),
        (F.col("offset") + F.col("pos") - F.col("first") + 1).cast("int").alias("line_no"),
        F.col("value"),
    )


def landed_files(spark: SparkSession, root: str, folders=FOLDERS) -> DataFrame:
    """The inventory of a landing root: ``file_id, folder, file_name, bytes,
    landed_at, header`` (the first line of a CSV file, NULL for XML)."""
    require_no_hidden_files(spark, root, folders)
    listed = None
    for folder in folders:
        part = _folder_files(spark, root, folder)
        listed = part if listed is None else listed.unionByName(part)
    csv_paths = [f"{root.rstrip('/')}/{f}/*csv" for f in folders if f != "mortality"]
    headers = None
    if csv_paths:
        headers = numbered_lines(spark, csv_paths).where(F.col("line_no") == 1).select(
            "file_id", F.col("value").alias("header")
        )
    inventory = listed.drop("path")
    if headers is not None:
        inventory = inventory.join(headers, "file_id", "left")
        inventory = inventory.withColumn(
            "header", F.when(F.col("folder") != "mortality", F.col("header"))
        )
    else:
        inventory = inventory.withColumn("header", F.lit(None).cast("string"))
    return inventory.select("file_id", "folder", "file_name", "bytes", "landed_at", "header")


def series_texts(text: Column | str) -> Column:
    """The texts that begin with a series start tag, each up to the next one."""
    return F.filter(F.split(text, f"(?=<{XML_ROW_TAG}[\\s/>])"), lambda p: p.startswith(f"<{XML_ROW_TAG}"))


def _observations(obs: Column) -> Column:
    return F.transform(
        obs,
        lambda o: F.struct(
            o["_TIME_PERIOD"].alias("time_period"),
            o["_OBS_VALUE"].alias("obs_value"),
            o["_OBS_STATUS"].alias("obs_status"),
        ),
    )


def parsed_series(pieces: DataFrame) -> DataFrame:
    """The series of ``pieces`` (``file_id, piece``; one text of :func:`series_texts` each):
    ``file_id, geo, sex, age, freq, obs``.

    A self-closing series ends at its start tag, any other at its end tag, however that is
    spaced; what follows in the piece belongs to no series.

    The series is unpacked from an array of one struct. Spark would otherwise parse the XML again
    for each condition on its attributes that a query adds.
    """
    empty = F.regexp_extract("piece", SELF_CLOSING_SERIES, 0)
    whole = F.concat(F.substring_index("piece", f"</{XML_ROW_TAG}", 1), F.lit(f"</{XML_ROW_TAG}>"))
    series = F.from_xml(F.when(empty != "", empty).otherwise(whole), XML_SERIES, XML_OPTIONS)
    return pieces.select("file_id", F.inline(F.array(series))).select(
        "file_id",
        F.col("_geo").alias("geo"),
        F.col("_sex").alias("sex"),
        F.col("_age").alias("age"),
        F.col("_freq").alias("freq"),
        _observations(F.col("`data:Obs`")).alias("obs"),
    )


def read_death_series(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per series element of the XML files at ``paths``:
    ``file_id, geo, sex, age, freq, obs``."""
    xml = spark.read.format("xml").options(**XML_OPTIONS).schema(XML_SERIES).load(paths)
    return xml.select(
        file_id(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_geo").alias("geo"),
        F.col("_sex").alias("sex"),
        F.col("_age").alias("age"),
        F.col("_freq").alias("freq"),
        _observations(F.col("`data:Obs`")).alias("obs"),
    )


def read_death_series_split(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """As :func:`read_death_series`, for XML files too large for one task.

    The XML source reads each file in one task. Here files are read as text
    records ending at each closing series tag, so a large file splits across
    tasks like any text file. A record is cut at every series start tag; each
    piece is a self-closing element or is closed again, and is parsed with
    ``from_xml`` against the declared schema.
    """
    records = spark.read.option("lineSep", f"</{XML_ROW_TAG}>").text(paths)
    pieces = records.select(file_id(F.col("_metadata.file_path")).alias("file_id"), F.explode(series_texts("value")).alias("piece"))
    return parsed_series(pieces)


def read_csv_lines(spark: SparkSession, paths: str | list[str], columns: dict[str, str]) -> DataFrame:
    """Data lines of the CSV files at ``paths`` with ``columns`` (output name ->
    header name, matched case-insensitively in each file's own header):
    ``file_id, line_no`` and the columns, all text; a column a file lacks is NULL."""
    lines = numbered_lines(spark, paths)
    headers = lines.where(F.col("line_no") == 1).select("file_id", header_names("value").alias("names"))
    data = lines.where(F.col("line_no") > 1).join(prove_small(headers), "file_id")
    data = data.select("file_id", "line_no", "names", csv_fields("value").alias("fields"))
    return data.select("file_id", "line_no", *named_fields("fields", "names", columns))


def raw_inputs(
    spark: SparkSession, root: str, calendar_span: DataFrame, split_large_xml: bool = False
) -> RawInputs:
    """The raw relations of a landing root of real files. Only files a load
    would select are parsed; ``calendar_span`` supplies the calendar settings.
    ``split_large_xml`` reads the XML series with :func:`read_death_series_split`."""
    root = root.rstrip("/")
    series_reader = read_death_series_split if split_large_xml else read_death_series
    return RawInputs(
        landed_files=landed_files(spark, root),
        death_series=series_reader(spark, f"{root}/mortality/*xml"),
        weather_rows=read_csv_lines(spark, f"{root}/weather/*csv", WEATHER_HEADERS),
        region_sheet=read_csv_lines(spark, f"{root}/nuts/*csv", REGION_HEADERS),
        calendar_span=calendar_span,
    )
