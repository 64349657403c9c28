"""From nested weekly death series to flat leaf-level mortality rows.

The source cube carries its own totals (countries, sexes summed as ``T``, ages
summed as ``TOTAL`` and wider bands). The load keeps only leaf cells, so any
later sum counts each death once: 5-character regions, ``M`` or ``F``, and the
ten age bands below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mortwx.functions.parsing import lenient_int, period_week, period_week_lenient, period_year

# The ten leaf age bands the mortality load keeps.
AGE_BANDS = (
    "Y_LT10",
    "Y10-19",
    "Y20-29",
    "Y30-39",
    "Y40-49",
    "Y50-59",
    "Y60-69",
    "Y70-79",
    "Y80-89",
    "Y_GE90",
)

# The two sexes the load keeps; the source's ``T`` is their total.
SEXES = ("M", "F")

LEAF_CODE_LENGTH = 5


def is_leaf_region(geo: Column | str = "geo") -> Column:
    geo = F.col(geo) if isinstance(geo, str) else geo
    return F.length(geo) == LEAF_CODE_LENGTH


def is_leaf_sex(sex: Column | str = "sex") -> Column:
    sex = F.col(sex) if isinstance(sex, str) else sex
    return sex.isin(*SEXES)


def is_leaf_age(age: Column | str = "age") -> Column:
    age = F.col(age) if isinstance(age, str) else age
    return age.isin(*AGE_BANDS)


def leaf_series(series: DataFrame) -> DataFrame:
    """Series of leaf cells only. The sex and age tests reach the Parquet scan."""
    return series.where(is_leaf_sex() & is_leaf_age() & is_leaf_region())


def series_of_files(death_series: DataFrame, files: DataFrame, *keep: str) -> DataFrame:
    """Series rows of the given files (a relation of ``file_id``), with the ``keep`` columns of
    their file, which then must be listed once."""
    return death_series.join(files.select("file_id", *keep), "file_id", "inner" if keep else "left_semi")


def spread(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the input scan gives fewer
    splits than that.

    A few large row groups of nested series would otherwise leave most cores
    idle while their observations are expanded. Rows are hashed on the series
    key (file, region, sex, age), which needs no sort and keeps a region that
    holds a large share of the series spread over its many sex and age cells.
    A scan with at least as many splits as the parallelism is left as it is; on a
    cluster with more cores than splits, even a large input is shuffled once.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if reference.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "file_id", "geo", "sex", "age")
    return df


# Tasks that group the observations of one split of nested series, which can hold tens of millions.
TASKS_PER_SPLIT = 16


def together(series: DataFrame, reference: DataFrame, *by: str) -> DataFrame:
    """Bring all series with equal ``by`` columns to one task, for groupings by these columns and
    others such as the week.

    Nested series take less room in a shuffle than their observations with all columns, and Spark
    then groups the observations where they are. The number of tasks grows with the splits of
    ``reference``, the scanned input, so that each can group its share in memory.
    """
    return series.repartition(TASKS_PER_SPLIT * reference.rdd.getNumPartitions(), *by)


def observations(series: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``obs``; a NULL or empty array gives none.

    ``inline`` unpacks the struct fields as ``time_period, obs_value, obs_status``
    next to the kept series columns, in one generator without an intermediate
    array of structs.
    """
    return series.select(*keep, F.inline("obs"))


def parse_observations(obs: DataFrame, *keep: str, accept_w_weeks: bool = False) -> DataFrame:
    """Typed mortality columns from flattened observations.

    ``year`` is the integer before the first dash of the period and ``week`` the
    integer after it; ``number`` is the value read as a decimal and truncated.
    ``accept_w_weeks`` also reads the ``2015-W07`` spelling, which the default
    rule leaves NULL.

    The period is unpacked from an array of one struct. Spark would otherwise parse the text
    again for each condition on ``year`` or ``week`` that a query adds.
    """
    week = period_week_lenient if accept_w_weeks else period_week
    period = F.struct(period_year("time_period").alias("year"), week("time_period").alias("week"))
    return obs.select("geo", "sex", "age", "obs_value", *keep, F.inline(F.array(period))).select(
        "year",
        "week",
        F.col("geo").alias("nuts"),
        "sex",
        "age",
        lenient_int("obs_value").alias("number"),
        *keep,
    )


MORTALITY_COLUMNS = ("year", "week", "nuts", "sex", "age", "number")


def mortality_rows(
    death_series: DataFrame,
    files: DataFrame | None = None,
    *,
    keep_file: bool = False,
    keep_status: bool = False,
    accept_w_weeks: bool = False,
    regions: DataFrame | None = None,
    by_cell: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Leaf-level mortality rows: ``year, week, nuts, sex, age, number``.

    Only series of the given files (a relation of ``file_id``, when given) and
    of leaf cells are expanded; every observation of them gives one row, repeats
    included. ``keep_file`` adds ``file_id`` and ``keep_status`` adds
    ``obs_status`` for lineage and audit queries.

    ``regions`` (a relation with a ``nuts`` column) restricts the result
    before any observation is expanded: series outside the regions are
    dropped whole. ``by_cell`` prepares a grouping by region, sex, age band and week
    (:func:`together`), and ``keep`` names columns of ``files`` to add.
    """
    series = death_series
    if files is not None:
        series = series_of_files(series, files, *keep)
    series = leaf_series(series)
    if regions is not None:
        series = series.join(regions.select(F.col("nuts").alias("geo")), "geo", "left_semi")
    kept = [*(["file_id"] if keep_file else []), *keep]
    if by_cell:
        series = together(series.select("geo", "sex", "age", *kept, "obs"), death_series, "geo", "sex", "age")
    else:
        series = spread(series, death_series)
    obs = observations(series, "geo", "sex", "age", *kept)
    return parse_observations(obs, *kept, *(["obs_status"] if keep_status else []), accept_w_weeks=accept_w_weeks)


def quarantine_reason() -> Column:
    """First rule a series fails, or NULL when the load expands it."""
    geo, sex, age, obs = F.col("geo"), F.col("sex"), F.col("age"), F.col("obs")
    return (
        F.when(geo.isNull() | ~is_leaf_region(geo), "region")
        .when(sex.isNull() | ~is_leaf_sex(sex), "sex")
        .when(age.isNull() | ~is_leaf_age(age), "age")
        .when(obs.isNull() | (F.size(obs) == 0), "no_observations")
    )
