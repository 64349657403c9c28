"""Schemas of the four stored tables and of the raw series.

The stored column order is part of the contract with readers of the tables, so
every writer selects these columns in this order before writing.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MORTALITY = StructType(
    [
        StructField("year", IntegerType()),
        StructField("week", IntegerType()),
        StructField("nuts", StringType()),
        StructField("sex", StringType()),
        StructField("age", StringType()),
        StructField("number", IntegerType()),
    ]
)

WEATHER = StructType(
    [
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("nuts", StringType(), False),
        StructField("mean_maxT", DoubleType()),
        StructField("mean_minT", DoubleType()),
        StructField("mean_avgT", DoubleType()),
        StructField("precipitation", DoubleType()),
        StructField("snow", DoubleType()),
    ]
)

NUTS = StructType(
    [
        StructField("nuts_code", StringType(), False),
        StructField("country_name", StringType()),
        StructField("region_name", StringType()),
        StructField("province_name", StringType()),
        StructField("area_name", StringType()),
    ]
)

DATES = StructType(
    [
        StructField("date", DateType(), False),
        StructField("month", IntegerType()),
        StructField("week", IntegerType()),
        StructField("year", IntegerType()),
    ]
)

# Keys the tables promise; ``mortality`` has none (the source repeats cells).
KEYS = {
    "mortality": (),
    "weather": ("year", "month", "nuts"),
    "nuts": ("nuts_code",),
    "dates": ("date",),
}

SCHEMAS = {"mortality": MORTALITY, "weather": WEATHER, "nuts": NUTS, "dates": DATES}

OBSERVATION = StructType(
    [
        StructField("time_period", StringType()),
        StructField("obs_value", StringType()),
        StructField("obs_status", StringType()),
    ]
)

DEATH_SERIES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("geo", StringType()),
        StructField("sex", StringType()),
        StructField("age", StringType()),
        StructField("freq", StringType()),
        StructField("obs", ArrayType(OBSERVATION)),
    ]
)

WEATHER_MEASURES = ("mean_maxT", "mean_minT", "mean_avgT", "precipitation", "snow")
