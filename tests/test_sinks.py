import csv
import os

from mortwx.sinks.files import read_jdbc_query, write_jdbc, write_report_csv


def test_report_csv_keeps_text_byte_for_byte(spark, tmp_path):
    # made-up names with a comma, a quote, spaces and a no-break space
    rows = [("Town, East", 1), ('Say "hi"', 2), ("  padded  ", 3), ("Ελλάδα ", 4), (None, 5), ("", 6)]
    df = spark.createDataFrame(rows, "name string, n int")
    path = str(tmp_path / "report.csv")
    assert write_report_csv(df, path, ["n"]) == 6
    with open(path, encoding="utf-8", newline="") as fh:
        text = fh.read()
    assert '"Say ""hi"""' in text and "  padded  " in text and "Ελλάδα " in text
    lines = list(csv.reader(text.splitlines()))
    assert lines[0] == ["name", "n"]
    assert [r[0] for r in lines[1:]] == ["Town, East", 'Say "hi"', "  padded  ", "Ελλάδα ", "", ""]
    assert text.splitlines()[5] == ",5" and text.splitlines()[6] == '"",6'
    # writing again replaces the old file
    assert write_report_csv(df.limit(2), path, ["n"]) == 2
    with open(path, encoding="utf-8") as fh:
        assert len(fh.readlines()) == 3
    assert [n for n in os.listdir(tmp_path) if not n.startswith(".")] == ["report.csv"]


def test_jdbc_round_trip_on_embedded_derby(spark):
    url = "jdbc:derby:memory:mortwx_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([(2015, 3, "NL111", 9.5), (2015, 4, "NL111", 13.0)], "year int, month int, nuts string, t double")
    write_jdbc(df, url, "WEATHER_T", props, mode="overwrite", num_partitions=2)
    back = read_jdbc_query(spark, url, "SELECT COUNT(*) AS N, MAX(\"t\") AS M FROM WEATHER_T", props).first()
    assert (back["N"], back["M"]) == (2, 13.0)


def test_catalog_tables_are_typed_and_reject_over_long_codes(spark, tmp_path):
    import pytest

    from mortwx.sinks.tables import Warehouse

    warehouse = Warehouse(spark, str(tmp_path / "wh"), prefix="t1_")
    names = warehouse.create_tables()
    try:
        assert names == ["`t1_mortality`", "`t1_weather`", "`t1_nuts`", "`t1_dates`"]
        spark.sql("INSERT INTO t1_weather VALUES (2015, 3, 'NL111', 1.0, 0.5, 0.75, 2.0, 0.0)")
        with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|exceeds"):
            spark.sql("INSERT INTO t1_weather VALUES (2015, 4, 'NL1111', 1.0, 0.5, 0.75, 2.0, 0.0)")
        spark.sql("INSERT INTO t1_mortality (year, week, nuts, sex, age, number) VALUES (2015, 3, 'NL111', 'M', 'Y10-19', 4)")
        assert warehouse.read("mortality").collect()[0]["number"] == 4
        assert warehouse.read("weather").count() == 1
        # creating again leaves existing tables alone
        warehouse.create_tables()
        assert spark.table("t1_weather").count() == 1
    finally:
        warehouse.drop_tables()
    assert warehouse.read("weather").count() == 1


def test_catalog_follows_writes_and_resets(spark, tmp_path):
    from mortwx.schemas import SCHEMAS
    from mortwx.sinks.tables import Warehouse

    warehouse = Warehouse(spark, str(tmp_path / "wh"), prefix="t2_")
    rows = [(2015, 3, "NL111", "M", "Y10-19", 4), (2016, 1, "NL111", "F", "Y10-19", 5)]
    some = spark.createDataFrame(rows, "year int, week int, nuts string, sex string, age string, number int")
    count = lambda: (spark.table("t2_mortality").count(), warehouse.read("mortality").count())
    warehouse.replace("mortality", some.where("year = 2015"))
    try:
        warehouse.create_tables()
        assert count() == (1, 1)
        warehouse.append("mortality", some)
        assert count() == (3, 3)
        warehouse.reset_tables()
        assert count() == (0, 0) and all(warehouse.read(name).isEmpty() for name in SCHEMAS)
        warehouse.append("mortality", some)
        assert count() == (2, 2)
    finally:
        warehouse.drop_tables()


def test_reports_are_plain_files(spark, data_dir):
    from mortwx import jobs

    folder = f"{data_dir}/sf0.001"
    for _ in range(2):  # a second run replaces the files
        counts = {r.file_name: r.rows for r in jobs.export_reports(spark, folder).collect()}
    out = f"{jobs.Landing(spark, folder).warehouse('export_reports').root}/reports".removeprefix("file:")
    headers = {"overviewWeather.csv": "country_name", "overviewMortality.csv": "country_name", "dutchExample.csv": "year"}
    assert counts.keys() == headers.keys()
    for name, first in headers.items():
        with open(f"{out}/{name}", encoding="utf-8", newline="") as fh:
            lines = list(csv.reader(fh))
        assert lines[0][0] == first and len(lines) - 1 == counts[name]
