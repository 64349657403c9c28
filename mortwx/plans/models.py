"""Learned models over the loaded tables, fitted and applied with Spark ML.

Every model trains on aggregates (one row per region and week, or one per
region), never on raw fact rows, so its training set grows with regions times
weeks rather than with the number of delivered observations. Features are
DataFrame expressions, windows share one partitioning by region, and fitting
and scoring run as distributed Spark ML jobs. The only values that reach the
driver are a handful of scalars (training means, validation errors).

Regions differ in size by orders of magnitude, so the regression models learn
a region's deaths *relative to its own level*, and one model serves small and
large regions alike.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mortwx.functions.calendar import iso_week_year, iso_weekday, iso_weeks_in_year

# Weather measures of the deaths-beside-weather rows.
MART_MEASURES = ("mean_maxt", "mean_mint", "mean_avgt", "precipitation", "snow")

# Mean length of an ISO year in weeks, for the seasonal angle of a week number.
WEEKS_PER_YEAR = 52.1775

# A Monday from which week indexes are counted.
EPOCH_MONDAY = "1970-01-05"

DEFAULT_SEED = 17


def materialized(df: DataFrame) -> DataFrame:
    """A model input written once to the session's checkpoint folder.

    Fits pass over their input many times; reading the written aggregate
    instead of recomputing it from the raw tables each time keeps every pass
    cheap and cuts the lineage a lost executor would replay. Without a
    checkpoint folder the input is returned as it is.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def season(week: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of a week number's position in the year."""
    w = F.col(week) if isinstance(week, str) else week
    angle = (w.cast("double") - 1.0) * (2.0 * math.pi / WEEKS_PER_YEAR)
    return F.sin(angle), F.cos(angle)


# --- deaths from the month's weather ---------------------------------------------


def _with_filled_measures(df: DataFrame, means: dict[str, float | None]) -> tuple[DataFrame, list[str]]:
    """Each measure with NULL replaced by its training mean, plus a missing flag."""
    names = []
    for m in MART_MEASURES:
        fill = means.get(m)
        df = df.withColumn(f"{m}_f", F.coalesce(F.col(m), F.lit(0.0 if fill is None else fill)))
        df = df.withColumn(f"{m}_missing", F.col(m).isNull().cast("double"))
        names += [f"{m}_f", f"{m}_missing"]
    return df, names


def _region_levels(train: DataFrame) -> DataFrame:
    """Mean and median weekly deaths per region over the training rows:
    ``nuts, level, typical``.

    One row per region, so joining it back onto region-week rows is bounded by
    the dimension; adaptive execution broadcasts it when its measured size
    allows. A region's median holds at most one value per training week.
    """
    return train.groupBy("nuts").agg(F.avg("totalmort").alias("level"), F.median("totalmort").alias("typical"))


def _fit_relative_gbt(train: DataFrame, features: list[str], seed: int) -> tuple:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="log_ratio",
        lossType="absolute",
        maxIter=60,
        maxDepth=5,
        stepSize=0.1,
        seed=seed,
    )
    return assembler, gbt.fit(assembler.transform(train))


def predict_deaths_from_weather(
    mart: DataFrame,
    train_until: int = 2013,
    test_years: tuple[int, int] = (2014, 2018),
    validation_years: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Learn weekly regional deaths from the month's weather, the week and the
    region, and predict them for the test years.

    ``mart`` holds the deaths-beside-weather rows (one per region and week).
    Training uses years up to ``train_until``, testing the inclusive range
    ``test_years``. The region enters through its training mean and median
    (target encoding); a gradient-boosted tree model with absolute loss learns
    the logarithm of a week's deaths relative to the region's median from the
    five measures (NULL allowed, with a missing flag), the week's season and
    the two levels. Working in relative terms lets one model serve regions of
    any size, and the logarithm keeps weeks delivered twice from dominating.
    The last ``validation_years`` training years are first held out to
    choose, by mean absolute error there, between the model, the per-region
    median and the per-region mean. Regions without training rows use the
    overall training mean.

    Columns: ``year, week, nuts, actual, predicted``.
    """
    rows = materialized(mart.where(F.col("totalmort").isNotNull()))
    train = rows.where(F.col("year") <= train_until)
    test = rows.where(F.col("year").between(*test_years))
    fit_part = train.where(F.col("year") <= train_until - validation_years)
    held_out = train.where(F.col("year") > train_until - validation_years)

    def prepare(df: DataFrame, levels: DataFrame, overall: float, means: dict) -> tuple[DataFrame, list[str]]:
        df = df.join(levels, "nuts", "left").withColumn("level", F.coalesce("level", F.lit(overall)))
        df = df.withColumn("typical", F.coalesce("typical", F.col("level")))
        df = df.withColumn("log_typical", F.log1p(F.greatest(F.col("typical"), F.lit(0.0))))
        df = df.withColumn("log_ratio", F.log1p(F.greatest(F.col("totalmort"), F.lit(0))) - F.col("log_typical"))
        sin_w, cos_w = season("week")
        df = df.withColumn("week_sin", sin_w).withColumn("week_cos", cos_w)
        df = df.withColumn("week_f", F.col("week").cast("double"))
        df = df.withColumn("log_level", F.log1p(F.greatest("level", F.lit(0.0))))
        df, measure_cols = _with_filled_measures(df, means)
        return df, ["week_f", "week_sin", "week_cos", "log_level", "log_typical", *measure_cols]

    def training_stats(df: DataFrame) -> tuple[float, dict]:
        row = df.agg(F.avg("totalmort").alias("overall"), *[F.avg(m).alias(m) for m in MART_MEASURES]).first()
        return (row["overall"] or 0.0), {m: row[m] for m in MART_MEASURES}

    with_model = True

    def fit_and_score(fit_rows: DataFrame, score_rows: DataFrame) -> DataFrame:
        overall, means = training_stats(fit_rows)
        levels = _region_levels(fit_rows)
        prepared_fit, features = prepare(fit_rows, levels, overall, means)
        prepared_score, _ = prepare(score_rows, levels, overall, means)
        if not with_model or prepared_fit.limit(2).count() < 2:
            return prepared_score.withColumn("model", F.col("level"))
        assembler, model = _fit_relative_gbt(prepared_fit, features, seed)
        scored = model.transform(assembler.transform(prepared_score))
        predicted = F.expm1(F.col("prediction") + F.col("log_typical"))
        return scored.withColumn("model", F.greatest(predicted, F.lit(0.0)))

    choice = "model"
    if held_out.limit(1).count() and fit_part.limit(1).count():
        checked = fit_and_score(fit_part, held_out)
        errors = checked.agg(
            *[F.avg(F.abs(F.col("totalmort") - F.col(c))).alias(c) for c in ("model", "typical", "level")]
        ).first()
        ranked = sorted((errors[c], i, c) for i, c in enumerate(("model", "typical", "level")) if errors[c] is not None)
        choice = ranked[0][2] if ranked else "level"
    with_model = choice == "model"
    scored = fit_and_score(train, test)
    predicted = F.col(choice)
    return scored.select(
        "year", "week", "nuts", F.col("totalmort").cast("long").alias("actual"), predicted.cast("double").alias("predicted")
    )


# --- weekly forecasts ------------------------------------------------------------


def week_index(year: Column | str, week: Column | str) -> Column:
    """Consecutive number of an ISO week (year, week): weeks since a fixed Monday."""
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    monday = F.date_add(jan4, (w - 1) * 7 - (iso_weekday(jan4) - 1))
    return (F.datediff(monday, F.lit(EPOCH_MONDAY).cast("date")) / 7).cast("int")


def week_of_index(index: Column) -> tuple[Column, Column]:
    """ISO year and week of a week index (the inverse of :func:`week_index`)."""
    monday = F.date_add(F.lit(EPOCH_MONDAY).cast("date"), index * 7)
    return iso_week_year(monday), F.weekofyear(monday)


def weekly_series(weekly: DataFrame, weather: DataFrame, bridge: DataFrame) -> DataFrame:
    """Weekly deaths per region on real ISO weeks, with the month's mean
    temperature where measured: ``nuts, year, week, idx, deaths, temperature``.

    ``weekly`` holds deaths per ``nuts, year, week``, already summed (partial
    aggregation before the shuffle), so a region holding a large share of the
    fact rows yields at most one row per week here.
    """
    # years outside 1..9999 have no calendar date, which the week index needs
    dated = F.col("year").between(1, 9999) & F.col("week").between(F.lit(1), iso_weeks_in_year("year"))
    weekly = weekly.where(F.col("deaths").isNotNull() & dated)
    months = weekly.join(bridge, ["year", "week"], "left")
    temps = weather.select("year", "month", "nuts", F.col("mean_avgT").alias("temperature"))
    with_temp = months.join(temps, ["year", "month", "nuts"], "left")
    return with_temp.select(
        "nuts", "year", "week", week_index("year", "week").alias("idx"), F.col("deaths").cast("double").alias("deaths"),
        "temperature",
    )


LAGS = 4


def _origin_features(series: DataFrame, horizon: int) -> DataFrame:
    """Per region and week (the forecast origin), the features and the targets
    of the next ``horizon`` weeks, all from windows over one partitioning by
    region and one ordering by week index.

    ``scale`` is the mean of the region's last four weeks up to the origin;
    lags and the same week a year before each target are taken relative to it.
    """
    by_region = Window.partitionBy("nuts").orderBy("idx")

    def at(offset: int) -> Column:
        return F.sum("deaths").over(by_region.rangeBetween(offset, offset))

    df = series.withColumn("scale", F.greatest(F.avg("deaths").over(by_region.rangeBetween(-3, 0)), F.lit(1.0)))
    df = df.withColumn("temp_f", F.coalesce("temperature", F.avg("temperature").over(by_region.rangeBetween(-52, 0)), F.lit(0.0)))
    df = df.withColumn("temp_missing", F.col("temperature").isNull().cast("double"))
    df = df.withColumn("last_idx", F.max("idx").over(Window.partitionBy("nuts")))
    for j in range(LAGS):
        df = df.withColumn(f"lag{j}", F.coalesce(at(-j) / F.col("scale"), F.lit(1.0)))
    targets, last_year = [], []
    for k in range(1, horizon + 1):
        targets.append(at(k))
        last_year.append(F.coalesce(at(k - 52) / F.col("scale"), F.lit(1.0)))
    return df.withColumn("targets", F.array(*targets)).withColumn("last_year", F.array(*last_year))


def _stack_horizons(df: DataFrame, horizon: int) -> DataFrame:
    """One row per origin and horizon step ``k`` with that step's features."""
    df = df.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target_year, target_week = week_of_index(F.col("idx") + F.col("k"))
    sin_w, cos_w = season(target_week)
    return (
        df.withColumn("target", F.element_at("targets", F.col("k")))
        .withColumn("same_week_last_year", F.element_at("last_year", F.col("k")))
        .withColumn("target_year", target_year)
        .withColumn("target_week", target_week)
        .withColumn("week_sin", sin_w)
        .withColumn("week_cos", cos_w)
        .withColumn("k_f", F.col("k").cast("double"))
        .withColumn("ratio", F.col("target") / F.col("scale"))
    )


FORECAST_FEATURES = [
    *[f"lag{j}" for j in range(LAGS)],
    "same_week_last_year",
    "week_sin",
    "week_cos",
    "k_f",
    "temp_f",
    "temp_missing",
]


def fit_forecaster(series: DataFrame, horizon: int = 4):
    """Fit the weekly forecaster on every origin whose targets are known.

    A linear model of the ratio of deaths ``k`` weeks ahead to the region's
    recent level, each row weighted by that level so the squared error counts
    in deaths, from the recent weeks, the same week a year before,
    the season, the step and the recent temperature. Its normal equations
    aggregate in one distributed pass, whatever the number of rows.
    """
    stacked = _stack_horizons(_origin_features(series, horizon), horizon).where(F.col("target").isNotNull())
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="ratio", weightCol="scale", regParam=0.01, elasticNetParam=0.0,
        solver="normal",
    ).fit(assembler.transform(stacked))
    return assembler, model


def forecast_weekly_deaths(series: DataFrame, horizon: int = 4, model=None) -> DataFrame:
    """Forecast each region's next ``horizon`` weeks after its last observed week.

    Columns: ``nuts, origin_year, origin_week, horizon, year, week, forecast``.
    """
    series = materialized(series)
    assembler, fitted = model or fit_forecaster(series, horizon)
    features = _origin_features(series, horizon).where(F.col("idx") == F.col("last_idx"))
    stacked = _stack_horizons(features, horizon)
    scored = fitted.transform(assembler.transform(stacked))
    return scored.select(
        "nuts",
        F.col("year").alias("origin_year"),
        F.col("week").alias("origin_week"),
        F.col("k").alias("horizon"),
        F.col("target_year").alias("year"),
        F.col("target_week").alias("week"),
        F.greatest(F.col("prediction") * F.col("scale"), F.lit(0.0)).alias("forecast"),
    )


def forecast_backtest(series: DataFrame, horizon: int = 4) -> DataFrame:
    """Held-out check of the forecaster: each region's last ``horizon`` weeks are
    cut off, the model is fitted on what remains and forecasts them.

    One row per region and step with ``actual``, ``forecast`` and ``naive``
    (the last value before the cut), for comparing errors.
    """
    last = Window.partitionBy("nuts")
    marked = series.withColumn("cut", F.max("idx").over(last) - horizon)
    history = marked.where(F.col("idx") <= F.col("cut")).drop("cut")
    actual = marked.where(F.col("idx") > F.col("cut")).select("nuts", "year", "week", F.col("deaths").alias("actual"))
    naive = (
        history.withColumn("last_idx", F.max("idx").over(last))
        .where(F.col("idx") == F.col("last_idx"))
        .select("nuts", F.col("deaths").alias("naive"))
    )
    forecasts = forecast_weekly_deaths(history, horizon)
    return forecasts.join(actual, ["nuts", "year", "week"]).join(naive, "nuts")


# --- climate clusters ------------------------------------------------------------


def climate_profiles(weather: DataFrame) -> DataFrame:
    """Per leaf region, its mean temperature and precipitation for each calendar
    month over all years: ``nuts, months_measured, t1..t12, p1..p12``.

    A month never measured takes the region's mean over its measured months.
    """
    monthly = weather.where(F.col("month").between(1, 12)).groupBy("nuts", "month").agg(
        F.avg("mean_avgT").alias("t"), F.avg("precipitation").alias("p")
    )
    wide = monthly.groupBy("nuts").pivot("month", list(range(1, 13))).agg(F.first("t").alias("t"), F.first("p").alias("p"))
    overall = monthly.groupBy("nuts").agg(
        F.avg("t").alias("t_all"), F.avg("p").alias("p_all"), F.count("t").alias("months_measured")
    )
    profiles = wide.join(overall, "nuts")
    cols = [F.col("nuts"), F.col("months_measured")]
    for m in range(1, 13):
        cols.append(F.coalesce(F.col(f"{m}_t"), F.col("t_all"), F.lit(0.0)).alias(f"t{m}"))
    for m in range(1, 13):
        cols.append(F.coalesce(F.col(f"{m}_p"), F.col("p_all"), F.lit(0.0)).alias(f"p{m}"))
    return profiles.where(F.col("nuts").isNotNull()).select(*cols)


def climate_region_clusters(weather: DataFrame, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """Group leaf regions by their monthly climate profile into ``k`` clusters.

    Profiles (12 monthly temperatures, 12 monthly precipitations) are
    standardised and clustered with k-means (k-means|| initialisation), all in
    Spark ML. Columns: ``nuts, cluster, months_measured, mean_temperature,
    mean_precipitation, distance`` (to the cluster centre, standardised units).
    """
    profiles = materialized(climate_profiles(weather))
    inputs = [f"t{m}" for m in range(1, 13)] + [f"p{m}" for m in range(1, 13)]
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw").transform(profiles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(scaled)
    clustered = model.transform(scaled)
    # distance to the assigned centre, computed JVM-side from the centres as literals
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    centre = F.element_at(centres, F.col("cluster") + 1)
    squares = F.zip_with(vector_to_array("features"), centre, lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))

    return clustered.select(
        "nuts",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("months_measured").cast("int").alias("months_measured"),
        ((sum(F.col(f"t{m}") for m in range(1, 13))) / 12.0).alias("mean_temperature"),
        ((sum(F.col(f"p{m}") for m in range(1, 13))) / 12.0).alias("mean_precipitation"),
        distance.alias("distance"),
    )
