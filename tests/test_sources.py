"""Readers of real landing files: XML series and CSV files with their own headers
give the same loads as the landing relations they were written from."""

import pytest
import csv
import io
import os
from xml.sax.saxutils import quoteattr

import compare
import fixtures
from pyspark.sql import functions as F

from mortwx.plans import loads
from mortwx.sources import files

NAMES = {row[0]: (row[1], row[2], row[5]) for row in fixtures.LANDED}
WEATHER_FIELDS = ["nuts", "year", "month", "mean_max_t", "mean_min_t", "mean_avg", "mean_pre", "mean_snow", "note"]
SHEET_FIELDS = ["code", "country", "level_1", "level_2", "level_3"]


def _xml(series) -> str:
    out = ['<?xml version="1.0" encoding="UTF-8"?>',
           '<message:GenericData xmlns:message="urn:m" xmlns:data="urn:d">', "<data:DataSet>"]
    for _, geo, sex, age, freq, obs in series:
        attrs = " ".join(f"{k}={quoteattr(v)}" for k, v in (("geo", geo), ("sex", sex), ("age", age), ("freq", freq)) if v is not None)
        out.append(f"<data:Series {attrs}>")
        for o in obs or []:
            parts = [(k, o[v]) for k, v in (("TIME_PERIOD", "time_period"), ("OBS_VALUE", "obs_value"), ("OBS_STATUS", "obs_status"))]
            out.append("<data:Obs " + " ".join(f"{k}={quoteattr(v)}" for k, v in parts if v is not None) + "/>")
        out.append("</data:Series>")
    out += ["</data:DataSet>", "</message:GenericData>"]
    return "\n".join(out) + "\n"


def _field(header_name: str) -> str:
    """The line column read from a CSV header name."""
    lookup = {v.lower(): k for k, v in {**files.WEATHER_HEADERS, **files.REGION_HEADERS}.items()}
    return lookup[header_name.lower()]


def _csv(header: str, rows, fields) -> str:
    """A CSV file with ``header`` and the given lines, each value in its header's column."""
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    buf.write(header + "\n")
    for row in sorted(rows, key=lambda r: r[1]):
        values = dict(zip(fields, row[2:]))
        writer.writerow(["" if values[_field(n)] is None else values[_field(n)] for n in header.split(",")])
    return buf.getvalue()


def write_files(root):
    """A landing root of XML and CSV files holding the hand-made fixture rows."""
    for fid, (folder, name, header) in NAMES.items():
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{name}", "w", encoding="utf-8") as fh:
            if folder == "mortality":
                fh.write(_xml([s for s in fixtures.SERIES if s[0] == fid]))
            elif folder == "weather":
                fh.write(_csv(header, [r for r in fixtures.WEATHER if r[0] == fid], WEATHER_FIELDS))
            else:
                # this sheet spells its level headers in lower case
                fh.write(_csv(header.replace("NUTS level", "nuts level"), [r for r in fixtures.SHEET if r[0] == fid], SHEET_FIELDS))
    return str(root)


def test_files_give_the_same_loads_as_the_landing_relations(spark, tmp_path):
    root = write_files(tmp_path / "landing")
    expected = fixtures.raw_inputs(spark)
    raw = files.raw_inputs(spark, root, expected.calendar_span)
    for table in (loads.mortality_table, loads.weather_table, loads.nuts_table):
        assert compare.diff(compare.spark_rows(table(raw)), compare.spark_rows(table(expected))) == ""


def test_csv_lines_keep_their_numbers_and_text(spark, tmp_path):
    root = write_files(tmp_path / "landing")
    got = files.read_csv_lines(spark, f"{root}/weather/*csv", files.WEATHER_HEADERS).drop("file_id")
    # an empty unquoted CSV field reads as NULL
    expected = [tuple(None if v == "" else v for v in r[1:]) for r in fixtures.WEATHER if NAMES[r[0]][1].endswith("csv")]
    assert compare.diff(compare.spark_rows(got), expected) == ""


def test_inventory_lists_files_with_csv_headers(spark, tmp_path):
    root = write_files(tmp_path / "landing")
    got = {r["file_name"]: r for r in files.landed_files(spark, root).collect()}
    assert set(got) == {name for _, name, _ in NAMES.values()}
    assert got["a.xml"]["header"] is None
    assert got["other.csv"]["header"] == NAMES[3][2]
    assert got["nl.csv"]["bytes"] == os.path.getsize(f"{root}/weather/nl.csv")
    # ids agree between the listing and the scans of the same files
    series_ids = {r["file_id"] for r in files.read_death_series(spark, f"{root}/mortality/*xml").select("file_id").distinct().collect()}
    assert series_ids == {got["a.xml"]["file_id"]}


def test_large_xml_splits_across_tasks_with_the_same_series(spark, tmp_path):
    # made-up series: many regions, one file large enough to span several splits
    series = [
        (1, f"QA{i:03d}", "MF"[i % 2], "Y10-19", "W", fixtures.obs(*[(f"2015-{w:02d}", str(i + w)) for w in range(1, 30)]))
        for i in range(1500)
    ]
    folder = tmp_path / "big"
    folder.mkdir()
    (folder / "big.xml").write_text(_xml(series), encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        split = files.read_death_series_split(spark, str(folder / "big.xml"))
        assert split.rdd.getNumPartitions() > 1
        got = compare.spark_rows(split.select("geo", "sex", F.size("obs"), F.col("obs")[28]["obs_value"]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    whole = files.read_death_series(spark, str(folder / "big.xml"))
    expected = compare.spark_rows(whole.select("geo", "sex", F.size("obs"), F.col("obs")[28]["obs_value"]))
    assert len(got) == 1500
    assert compare.diff(got, expected) == ""


def test_csv_values_survive_quotes_commas_and_spaces(spark, tmp_path):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # made-up cell texts: commas, doubled quotes, padding, no-break spaces, Greek letters
    text = st.text(alphabet=st.sampled_from(list('ab ," λ9-')), min_size=1, max_size=8)
    counter = iter(range(10_000))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(st.tuples(text, text), min_size=1, max_size=6))
    def check(rows):
        folder = tmp_path / f"csv{next(counter)}"
        folder.mkdir()
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        writer.writerow(["Country", "Code 2021"])
        writer.writerows(rows)
        (folder / "x.csv").write_text(buf.getvalue(), encoding="utf-8")
        got = files.read_csv_lines(spark, str(folder / "x.csv"), {"code": "Code 2021", "country": "Country"})
        back = sorted((r["line_no"], r["code"], r["country"]) for r in got.collect())
        assert back == [(i + 2, code, country) for i, (country, code) in enumerate(rows)]

    check()


def test_xml_attributes_survive_escaping(spark, tmp_path):
    # made-up region codes and values holding characters XML must escape
    odd = ["Q&A1", "<QB>", 'Q"C', "Q'D ", "ΚΑ1", "  "]
    series = [(1, geo, "M", "Y10-19", "W", fixtures.obs(("2015-01", f"{i}&{geo}"))) for i, geo in enumerate(odd)]
    (tmp_path / "x.xml").write_text(_xml(series), encoding="utf-8")
    for reader in (files.read_death_series, files.read_death_series_split):
        got = sorted((r["geo"], r["obs"][0]["obs_value"]) for r in reader(spark, str(tmp_path / "x.xml")).collect())
        assert got == sorted((geo, f"{i}&{geo}") for i, geo in enumerate(odd))


def test_lines_of_a_file_read_in_many_splits_are_numbered_in_order(spark, tmp_path):
    # made-up weather lines, each carrying its own line number in the note column
    lines = ["NUTS,YEAR,MONTH,NOTE"] + [f"QA111,2000,1,line {i}" for i in range(2, 30_002)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = files.read_csv_lines(spark, str(tmp_path / "big.csv"), {"note": "NOTE"})
        assert got.rdd.getNumPartitions() > 1 or spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 1
        wrong = got.where(F.concat(F.lit("line "), F.col("line_no").cast("string")) != F.col("note"))
        assert got.count() == 30_000 and wrong.count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_split_reader_finds_self_closing_series_anywhere(spark, tmp_path):
    # made-up series without observations before, between and after full ones
    full = '<data:Series geo="{0}" sex="M" age="Y10-19" freq="W"><data:Obs TIME_PERIOD="2015-01" OBS_VALUE="{1}"/></data:Series>'
    empty = "<data:Series geo='{0}' sex=\"F\" title=\"a/b &gt; c\" />"
    parts = [empty.format("QA001"), full.format("QA002", 1), empty.format("QA003"), empty.format("QA004"), full.format("QA005", 2), empty.format("QA006")]
    path = tmp_path / "mixed.xml"
    path.write_text(f'<?xml version="1.0"?><x xmlns:data="urn:d"><data:DataSet>{"".join(parts)}</data:DataSet></x>', encoding="utf-8")
    read = lambda reader: sorted(compare.spark_rows(reader(spark, str(path)).select("geo", "sex", F.coalesce(F.col("obs")[0]["obs_value"], F.lit("")))))
    assert read(files.read_death_series_split) == read(files.read_death_series)
    assert [r[0] for r in read(files.read_death_series_split)] == [f"QA00{k}" for k in range(1, 7)]


def test_inventory_names_files_it_cannot_read(spark, tmp_path):
    for folder in files.FOLDERS:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "_SUCCESS").write_text("")
    (tmp_path / "weather" / "_late.csv").write_text("NUTS\n")
    with pytest.raises(files.HiddenInput, match="weather/_late.csv"):
        files.landed_files(spark, str(tmp_path))
