"""Hand-made raw landing relations with known results.

Every value is made up for the tests. The mortality file holds leaf series,
aggregate series the load must drop, a series without observations, a NULL
value and a week spelled with a ``W``; a second, partly landed mortality file
and a stale weather copy must not be read.
"""

from __future__ import annotations

import datetime as dt

from mortwx.inputs import RawInputs
from mortwx.schemas import DEATH_SERIES

LANDED = [
    (1, "mortality", "a.xml", 100, dt.datetime(2021, 1, 5), None),
    (2, "weather", "nl.csv", 100, dt.datetime(2021, 1, 5), "NUTS,YEAR,MONTH,Mean_MAX_T,Mean_MIN_T,Mean_AVG,Mean_Pre,Mean_snow"),
    (3, "weather", "other.csv", 100, dt.datetime(2021, 1, 6), "YEAR,MONTH,NUTS,NOTE,Mean_snow,Mean_Pre,Mean_AVG,Mean_MIN_T,Mean_MAX_T"),
    (4, "nuts", "codes.csv", 100, dt.datetime(2021, 1, 4), "Code 2021,Country,NUTS level 1,NUTS level 2,NUTS level 3"),
    (5, "mortality", "b.xml.part", 100, dt.datetime(2021, 1, 7), None),
    (6, "weather", "nl.csv.bak", 100, dt.datetime(2021, 1, 8), "NUTS,YEAR,MONTH,Mean_MAX_T,Mean_MIN_T,Mean_AVG,Mean_Pre,Mean_snow"),
]


def obs(*items):
    return [
        {"time_period": p, "obs_value": v, "obs_status": s}
        for p, v, s in (item if len(item) == 3 else (*item, None) for item in items)
    ]


SERIES = [
    (1, "NL111", "M", "Y70-79", "W", obs(("2014-52", "9"), ("2015-14", "3", "p"), ("2015-53", "4"), ("2017-52", "8"), ("2019-01", "9"))),
    (1, "NL111", "F", "Y_GE90", "W", obs(("2015-14", "2", "e"), ("2016-10", None))),
    (1, "NL112", "F", "Y_LT10", "W", obs(("2015-14", "1"))),
    (1, "BE100", "M", "Y10-19", "W", obs(("2015-14", "7"))),
    (1, "XX999", "F", "Y20-29", "W", obs(("2016-W01", "6"))),
    (1, "NL11", "M", "Y70-79", "W", obs(("2015-14", "100"))),
    (1, "NL111", "T", "Y70-79", "W", obs(("2015-14", "200"))),
    (1, "NL111", "M", "TOTAL", "W", obs(("2015-14", "400"))),
    (1, "NL111", "M", "Y30-39", "W", None),
    (5, "NL111", "M", "Y70-79", "W", obs(("2015-14", "1000"))),
]

WEATHER_COLUMNS = "file_id long, line_no int, nuts string, year string, month string, mean_max_t string, mean_min_t string, mean_avg string, mean_pre string, mean_snow string, note string"

WEATHER = [
    (2, 2, "NL111", "2014", "12", "6.0", "1.0", "3.5", "3.0", "0.25", None),
    (2, 3, "NL111", "2015", "3", "9.5", "1.5", "5.5", "2.25", "0", None),
    (2, 4, "NL111", "2015", "4", "13.0", "3.0", "8.0", "0.75", "0", None),
    (2, 5, "NL111", "2015", "12", "10.5", "6.5", "8.5", "1.75", "NA", None),
    (2, 6, "NL111", "2016", "3", "8.5", "0.5", "4.5", "1.5", "0", None),
    (2, 7, "NL111", "2017", "1", "4.0", "-1.5", "1.25", "2.0", "0.5", None),
    (2, 8, "NL111", "2017", "12", "6.5", "2.5", "4.5", "3.5", "0.25", None),
    (2, 9, "NL111", "2019", "1", "5.0", "1.0", "3.0", "2.0", "0.5", None),
    (2, 10, "NL111", "", "1", "1", "1", "1", "1", "1", None),
    (2, 11, "NL111", "n/a", "1", "1", "1", "1", "1", "1", None),
    (3, 2, "BE100", "2015", "3", "10.5", "2.5", "6.5", "1.25", "0", "x"),
    (3, 3, "ZZ999", "2015", "3", "8.0", "2.0", "5.0", "1.0", "0", "x"),
    (6, 2, "NL111", "2015", "3", "99.0", "99.0", "99.0", "99.0", "99", None),
]

SHEET_COLUMNS = "file_id long, line_no int, code string, country string, level_1 string, level_2 string, level_3 string"

SHEET = [
    (4, 2, "NL", "Nederland", None, None, None),
    (4, 3, "NL1", None, "North", None, None),
    (4, 4, "NL11", None, None, "North A", None),
    (4, 5, "NL111", None, None, None, "Town, East"),
    (4, 6, "NL112 ", None, None, None, "Town West"),
    (4, 7, "NL221", None, None, None, "No parents"),
    (4, 8, "BE", "Belgique/België", None, None, None),
    (4, 9, "BE1", None, "Capital", None, None),
    (4, 10, "BE10", None, None, "Capital A", None),
    (4, 11, "BE100", None, None, None, "Centre"),
    (4, 12, None, None, None, None, None),
]

CALENDAR = [("dates", dt.date(2000, 1, 1), 11000)]


def raw_inputs(spark) -> RawInputs:
    return RawInputs(
        landed_files=spark.createDataFrame(
            LANDED, "file_id long, folder string, file_name string, bytes long, landed_at timestamp, header string"
        ),
        death_series=spark.createDataFrame(SERIES, DEATH_SERIES),
        weather_rows=spark.createDataFrame(WEATHER, WEATHER_COLUMNS),
        region_sheet=spark.createDataFrame(SHEET, SHEET_COLUMNS),
        calendar_span=spark.createDataFrame(CALENDAR, "calendar string, start_date date, days int"),
    )


def write_landing(spark, raw: RawInputs, folder: str) -> str:
    """Write the relations as a landing folder of Parquet tables."""
    for name in ("landed_files", "death_series", "weather_rows", "region_sheet", "calendar_span"):
        getattr(raw, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
