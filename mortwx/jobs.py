"""Runnable jobs: each takes a session and a landing area and returns a DataFrame.

A landing area is a folder holding the raw relations described in
:mod:`mortwx.inputs` as Parquet tables. Jobs that store tables write them to
their own warehouse folder under the session's ``spark.sql.warehouse.dir`` (see
:func:`mortwx.sinks.tables.job_warehouse`) and return what they stored, read
back from there.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mortwx.inputs import RawInputs
from mortwx.operators import calendar as cal
from mortwx.operators.mortality import MORTALITY_COLUMNS, mortality_rows
from mortwx.operators.regions import missing_ancestors
from mortwx.operators.selection import scan_folder as select_landed
from mortwx.operators.joins import DEFAULT_BROADCAST_ROWS, prove_small
from mortwx.operators.weather import parse_weather
from mortwx.plans import approx, climate, deaths, facts, loads, marts, models, quality, recurring, reports, revisions
from mortwx.sinks.files import write_report_csv
from mortwx.sinks.tables import Warehouse, ensure_checkpoint_dir, job_warehouse

# The country of the flagship report, selected by the code of its regions.
FLAGSHIP_COUNTRY_CODE = "QA"

# Years of the flagship report: 2015 inclusive to 2019 exclusive.
FLAGSHIP_YEARS = (2015, 2019)

# Landing time separating files already stored from newer deliveries in the
# incremental-load jobs.
INCREMENTAL_CUTOFF = dt.datetime(2022, 1, 1)

# Years replaced by the partial reload job.
RELOAD_YEARS = (2015, 2019)

# Landing times (from, to before) of the mortality files that the withdrawal job takes back.
WITHDRAWN = (dt.datetime(2022, 6, 1), dt.datetime(2022, 7, 1))

# Cached relations are computed lazily per job; nothing is persisted.


class Landing:
    """The derived relations of one landing area, built on first use."""

    def __init__(self, spark: SparkSession, inputs_dir: str):
        self.spark = spark
        self.inputs_dir = inputs_dir
        self.raw = RawInputs.from_folder(spark, inputs_dir)

    @cached_property
    def mortality(self) -> DataFrame:
        return loads.mortality_table(self.raw)

    @cached_property
    def mortality_with_files(self) -> DataFrame:
        return mortality_rows(self.raw.death_series, self.raw.files("mortality"), keep_file=True)

    @cached_property
    def weather(self) -> DataFrame:
        return loads.weather_table(self.raw)

    @cached_property
    def nuts(self) -> DataFrame:
        return loads.nuts_table(self.raw)

    @cached_property
    def nuts_is_small(self) -> bool:
        """Whether a count proves the region dimension small enough to broadcast.

        Every relation derived from the dimension by filters, projections and
        distinct has at most as many rows, so one count covers all of them.
        """
        return self.nuts.count() <= DEFAULT_BROADCAST_ROWS

    def bounded_by_nuts(self, df: DataFrame) -> DataFrame:
        """``df``, derived from the region dimension without growing it, marked for
        broadcast when the dimension is proven small."""
        return F.broadcast(df) if self.nuts_is_small else df

    @cached_property
    def nuts_small(self) -> DataFrame:
        """The region dimension for joins against fact rows that are not
        aggregated first."""
        return self.bounded_by_nuts(self.nuts)

    @cached_property
    def dates(self) -> DataFrame:
        return loads.dates_table(self.raw)

    @cached_property
    def bridge(self) -> DataFrame:
        return cal.week_month_bridge(self.dates)

    @cached_property
    def mart(self) -> DataFrame:
        return reports.deaths_weather_mart(self.mortality, self.nuts, self.weather, self.bridge)

    def warehouse(self, job: str) -> Warehouse:
        return job_warehouse(self.spark, self.inputs_dir, job)

    def checkpoints(self, job: str) -> str:
        """The session's checkpoint folder, set under the job's warehouse only
        when the session names none."""
        return ensure_checkpoint_dir(self.spark, f"{self.warehouse(job).root}/_checkpoints")


# --- sources and loads ------------------------------------------------------


def scan_folder(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Landed files each load reads: ``file_id, folder, file_name``."""
    return select_landed(Landing(spark, inputs_dir).raw.landed_files)


def load_mortality(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the leaf-level mortality rows; returns the stored table."""
    land = Landing(spark, inputs_dir)
    return loads.load_mortality(land.raw, land.warehouse("load_mortality"))


def load_weather(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the typed weather rows after the key check; returns the stored table."""
    land = Landing(spark, inputs_dir)
    return loads.load_weather(land.raw, land.warehouse("load_weather"))


def load_regions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the flat region dimension after the key check; returns the stored table."""
    land = Landing(spark, inputs_dir)
    return loads.load_regions(land.raw, land.warehouse("load_regions"))


def load_dates(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the calendar dimension; returns the stored table."""
    land = Landing(spark, inputs_dir)
    return loads.load_dates(land.raw, land.warehouse("load_dates"))


def load_all(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Rebuild the four tables and return the minimum checks over them."""
    land = Landing(spark, inputs_dir)
    return loads.load_all(land.raw, land.warehouse("load_all"))


def check_minimums(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The two minimum checks over the rows the loads give."""
    land = Landing(spark, inputs_dir)
    return loads.minimum_checks(land.weather, land.mortality)


def load_mortality_newer_periods(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store mortality of files landed before the cutoff, then append only newer
    weeks from later files; returns the appended rows."""
    land = Landing(spark, inputs_dir)
    return loads.load_mortality_newer_periods(
        land.raw, land.warehouse("load_mortality_newer_periods"), INCREMENTAL_CUTOFF
    )


def reload_mortality_years(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store mortality of files landed before the cutoff, then reload a range of
    years from the whole input; returns the table afterwards."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("reload_mortality_years")
    earlier = loads.files_landed(land.raw, "mortality", before=INCREMENTAL_CUTOFF)
    warehouse.replace("mortality", mortality_rows(land.raw.death_series, earlier))
    return loads.reload_years(land.raw, warehouse, RELOAD_YEARS)


def upsert_mortality_latest(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Merge every delivery into the current-values mortality table."""
    land = Landing(spark, inputs_dir)
    return loads.upsert_mortality_latest(land.raw, land.warehouse("upsert_mortality_latest"))


def upsert_weather_latest(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Merge every weather delivery into the current-values weather table."""
    land = Landing(spark, inputs_dir)
    return loads.upsert_weather_latest(land.raw, land.warehouse("upsert_weather_latest"))


def load_new_files(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Two recurring imports, of the files landed before the cutoff and then of all others;
    returns each selected file with the run that imported it and its number of stored rows."""
    land = Landing(spark, inputs_dir)
    return recurring.import_in_turn(land.raw, land.warehouse("load_new_files"), [INCREMENTAL_CUTOFF, None])


def withdraw_mortality_files(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Merge every delivery, then take those of one month back out; returns the changed cells."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("withdraw_mortality_files")
    loads.upsert_mortality_latest(land.raw, warehouse)
    since, before = WITHDRAWN
    return revisions.withdraw_files(land.raw, warehouse, loads.files_landed(land.raw, "mortality", before=before, since=since))


def region_month_facts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the central fact table of deaths and weather per region and month; returns it."""
    land = Landing(spark, inputs_dir)
    return facts.store_facts(land.raw, land.warehouse("region_month_facts"), land.nuts, land.bridge)


def refresh_region_month_facts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Store the fact table of the files landed before the cutoff, then bring in the others;
    returns the region-months that this added or changed."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("refresh_region_month_facts")
    facts.store_facts(land.raw, warehouse, land.nuts, land.bridge, before=INCREMENTAL_CUTOFF)
    return facts.refresh_facts(land.raw, warehouse, land.nuts, land.bridge)


# --- reports ------------------------------------------------------------------


def report_weather_coverage(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return reports.weather_coverage(land.weather, land.nuts)


def report_mortality_coverage(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return reports.mortality_coverage(land.mortality, land.nuts)


def report_deaths_weather(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Flagship report: the flagship country's weekly deaths per region beside the
    month's weather.

    Only the country's series are expanded from the nested input: the region
    restriction drops whole series before their observations are unpacked.
    """
    land = Landing(spark, inputs_dir)
    codes = land.bounded_by_nuts(reports.country_region_codes(land.nuts, None, FLAGSHIP_COUNTRY_CODE))
    rows = mortality_rows(
        land.raw.death_series, land.raw.files("mortality"), regions=codes
    )
    return reports.deaths_weather_report(
        rows, land.nuts, land.weather, land.bridge, None, FLAGSHIP_YEARS, codes=codes
    )


EXPORT_SCHEMA = StructType([StructField("file_name", StringType(), False), StructField("rows", LongType(), False)])


def export_reports(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Load the tables, compute the three reports from them and write each as CSV.

    Returns ``file_name, rows`` per written file.
    """
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("export_reports")
    loads.load_all(land.raw, warehouse)
    return export_from_tables(warehouse, f"{warehouse.root}/reports")


def export_from_tables(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Compute the three reports from stored tables and write them under ``out_dir``."""
    mortality, weather = warehouse.read("mortality"), warehouse.read("weather")
    nuts, dates = warehouse.read("nuts"), warehouse.read("dates")
    bridge = cal.week_month_bridge(dates)
    outputs = {
        "overviewWeather.csv": (reports.weather_coverage(weather, nuts), ["country_name", "year"]),
        "overviewMortality.csv": (reports.mortality_coverage(mortality, nuts), ["country_name"]),
        "dutchExample.csv": (
            reports.deaths_weather_report(
                mortality, nuts, weather, bridge, None, FLAGSHIP_YEARS, FLAGSHIP_COUNTRY_CODE
            ),
            ["year", "week", "nuts"],
        ),
    }
    written = []
    for name, (df, order) in outputs.items():
        written.append((name, write_report_csv(df, f"{out_dir}/{name}", order)))
    return warehouse.spark.createDataFrame(written, EXPORT_SCHEMA)


def limit_preview(spark: SparkSession, inputs_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` mortality rows in ascending order of every column."""
    land = Landing(spark, inputs_dir)
    order = [F.col(c).asc_nulls_first() for c in MORTALITY_COLUMNS]
    return land.mortality.orderBy(*order).limit(n)


# --- calendar -------------------------------------------------------------------


def week_month_bridge(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return Landing(spark, inputs_dir).bridge


def week_month_bridge_thursday(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return cal.week_month_bridge_thursday(Landing(spark, inputs_dir).dates)


def bridge_month_differences(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return cal.bridge_differences(land.bridge, cal.week_month_bridge_thursday(land.dates))


# --- audits -------------------------------------------------------------------


def regions_missing_ancestors(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return missing_ancestors(land.raw.region_sheet, land.raw.files("nuts"))


def unknown_region_codes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return quality.unknown_region_codes(land.mortality, land.weather, land.nuts)


def quarantine_mortality_series(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Series the mortality load drops, stored in table ``quarantine_mortality``."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("quarantine_mortality_series")
    quality.quarantined_series(land.raw).write.mode("overwrite").parquet(warehouse.path("quarantine_mortality"))
    return spark.read.parquet(warehouse.path("quarantine_mortality"))


def quarantine_weather_lines(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Problem weather lines, stored in table ``quarantine_weather``."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("quarantine_weather_lines")
    quality.flagged_weather_lines(land.raw, land.nuts).write.mode("overwrite").parquet(
        warehouse.path("quarantine_weather")
    )
    return spark.read.parquet(warehouse.path("quarantine_weather"))


def reconcile_load_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Load the facts file by file and compare what was read with what is stored."""
    land = Landing(spark, inputs_dir)
    warehouse = land.warehouse("reconcile_load_counts")
    quality.load_by_file(land.raw, warehouse)
    return quality.reconcile_counts(land.raw, warehouse)


def weather_duplicate_keys(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Key audit over every landed weather file, selected by the loader or not."""
    land = Landing(spark, inputs_dir)
    weather_files = prove_small(land.raw.landed_files.where(F.col("folder") == "weather").select("file_id"))
    lines = land.raw.weather_rows.join(weather_files, "file_id", "left_semi")
    return climate.weather_duplicate_keys(parse_weather(lines, "file_id"))


def mortality_revisions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    raw = Landing(spark, inputs_dir).raw
    return deaths.mortality_revisions(mortality_rows(raw.death_series, raw.files("mortality"), keep_file=True, by_cell=True))


def invalid_period_counts(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.invalid_period_counts(Landing(spark, inputs_dir).mortality_with_files)


def mortality_missing_weeks(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.mortality_missing_weeks(Landing(spark, inputs_dir).mortality)


def cube_total_consistency(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return quality.cube_total_consistency(Landing(spark, inputs_dir).raw)


def generated_quality_checks(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Rules drawn from the files landed before the cutoff, applied to the later ones."""
    return quality.checks_of_deliveries(Landing(spark, inputs_dir).raw, INCREMENTAL_CUTOFF)


def provisional_share(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    observations = mortality_rows(land.raw.death_series, land.raw.files("mortality"), keep_status=True)
    return deaths.provisional_share(observations, land.nuts)


# --- deaths -------------------------------------------------------------------


def weekly_deaths_by_region(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.weekly_deaths_by_region(Landing(spark, inputs_dir).mortality)


def weekly_deaths_current(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Weekly deaths per region counting each cell's latest delivery once."""
    land = Landing(spark, inputs_dir)
    return deaths.weekly_deaths_current(loads.mortality_latest_rows(land.raw, land.raw.files("mortality")))


def weekly_deaths_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.weekly_deaths_by_country(land.mortality, land.nuts)


def monthly_deaths_by_region(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.monthly_deaths_by_region(land.mortality, land.bridge)


def deaths_cube_sex_age(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.deaths_cube_sex_age(Landing(spark, inputs_dir).mortality)


def deaths_rollup_hierarchy(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.deaths_rollup_hierarchy(land.mortality, land.nuts)


def excess_mortality(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.excess_mortality(Landing(spark, inputs_dir).mortality)


def excess_mortality_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Weekly excess deaths per country against the five previous years."""
    land = Landing(spark, inputs_dir)
    return deaths.excess_mortality_by_country(land.mortality, land.nuts)


def excess_mortality_waves(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Runs of at least four weeks with more deaths than in the years before, per country."""
    land = Landing(spark, inputs_dir)
    return deaths.excess_mortality_waves(loads.mortality_latest_rows(land.raw, land.raw.files("mortality")), land.nuts)


def deaths_as_known(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Deaths per country and year as they were known at each month end."""
    land = Landing(spark, inputs_dir)
    return revisions.deaths_as_known(land.raw, land.nuts)


def rolling_deaths_4week(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return deaths.rolling_deaths_4week(Landing(spark, inputs_dir).mortality)


def year_over_year_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.year_over_year_deaths(land.mortality, land.nuts)


def top_regions_by_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.top_regions_by_deaths(land.mortality, land.nuts)


def seasonal_week_profile(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.seasonal_week_profile(land.mortality, land.nuts)


def age_share_of_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.age_share_of_deaths(land.mortality, land.nuts)


def deaths_sex_ratio(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return deaths.deaths_sex_ratio(land.mortality, land.nuts)


# --- weather ------------------------------------------------------------------


def weather_completeness(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return climate.weather_completeness(Landing(spark, inputs_dir).weather)


def weather_count_stability(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return climate.weather_count_stability(reports.weather_coverage(land.weather, land.nuts))


def weather_anomaly(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return climate.weather_anomaly(Landing(spark, inputs_dir).weather)


def weather_monthly_by_country(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return climate.weather_monthly_by_country(land.weather, land.nuts_small)


def weather_extremes(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return climate.weather_extremes(Landing(spark, inputs_dir).weather)


def weather_region_year_summary(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return climate.weather_region_year_summary(Landing(spark, inputs_dir).weather)


def impute_missing_weather(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return climate.impute_missing_weather(Landing(spark, inputs_dir).weather)


# --- deaths beside weather ----------------------------------------------------


def deaths_weather_all_countries(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return Landing(spark, inputs_dir).mart


def deaths_by_temperature_band(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return marts.deaths_by_temperature_band(Landing(spark, inputs_dir).mart)


def weather_mortality_correlation(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return marts.weather_mortality_correlation(Landing(spark, inputs_dir).mart)


def deaths_weather_lagged_correlation(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return marts.deaths_weather_lagged_correlation(land.mart, land.weather)


def hot_month_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return marts.hot_month_deaths(Landing(spark, inputs_dir).mart)


def heat_cold_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Deaths that go with cold and with heat, per country."""
    land = Landing(spark, inputs_dir)
    latest = loads.mortality_latest_rows(land.raw, land.raw.files("mortality"))
    return marts.heat_cold_deaths(latest, land.nuts, land.weather, land.bridge)


def weather_for_all_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every region-month with deaths beside the weather of its nearest measured surroundings."""
    land = Landing(spark, inputs_dir)
    return facts.weather_for_all_deaths(deaths.monthly_deaths_by_region(land.mortality, land.bridge), land.weather)


# --- approximate ----------------------------------------------------------------


def approx_distinct_series(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return approx.approx_distinct_series(land.mortality, land.nuts)


def approx_temperature_quantiles(spark: SparkSession, inputs_dir: str) -> DataFrame:
    land = Landing(spark, inputs_dir)
    return approx.approx_temperature_quantiles(land.weather, land.nuts_small)


def approx_top_regions(spark: SparkSession, inputs_dir: str) -> DataFrame:
    return approx.approx_top_regions(Landing(spark, inputs_dir).mortality)


# --- models -----------------------------------------------------------------------


def predict_deaths_from_weather(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Predicted weekly deaths per region for 2014-2018 from a model trained up to 2013."""
    land = Landing(spark, inputs_dir)
    land.checkpoints("predict_deaths_from_weather")
    return models.predict_deaths_from_weather(land.mart)


def forecast_weekly_deaths(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """The next four weeks of deaths per region after its last observed week,
    learned from each region's weekly deaths counted from current cell values."""
    land = Landing(spark, inputs_dir)
    land.checkpoints("forecast_weekly_deaths")
    weekly = deaths.weekly_deaths_current(loads.mortality_latest_rows(land.raw, land.raw.files("mortality")))
    return models.forecast_weekly_deaths(models.weekly_series(weekly, land.weather, land.bridge))


def climate_region_clusters(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Leaf regions grouped into four clusters of similar monthly climate."""
    land = Landing(spark, inputs_dir)
    land.checkpoints("climate_region_clusters")
    return models.climate_region_clusters(land.weather)
