"""Search demand over time, from weekly search interest per keyword and region."""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import norm_key, utc_date
from ..sources.sinks import stable_copy


def weekly_interest(search_interest: DataFrame) -> DataFrame:
    """One row per keyword_key, region_key and week: the interest that was pulled last (ties: higher id)."""
    return (search_interest.groupBy(norm_key("keyword_term").alias("keyword_key"), norm_key("region").alias("region_key"),
                                    "week_start")
            .agg(F.max_by("interest", F.struct("pulled_at", "interest_id")).alias("interest")))


def regional_demand_growth(search_interest: DataFrame) -> DataFrame:
    """Per keyword, region and month: demand, and its growth on the month before and on a year before.

    Growth compares calendar months; without a value there (or with a mean of 0) it is NULL.
    The window runs over monthly means, a few rows per keyword and region.
    """
    month = F.trunc(utc_date("week_start"), "month")
    months = (weekly_interest(search_interest).groupBy("keyword_key", "region_key", month.alias("month"))
              .agg(F.avg("interest").alias("mean")).where(F.col("mean").isNotNull())
              .withColumn("number", F.year("month") * 12 + F.month("month")))
    series = Window.partitionBy("keyword_key", "region_key").orderBy("number")
    growth = lambda back: F.try_divide("mean", F.max("mean").over(series.rangeBetween(-back, -back))) - 1
    return months.select("keyword_key", "region_key", "month", (F.col("mean") / 100).alias("demand"),
                         growth(1).alias("month_growth"), growth(12).alias("year_growth"))


def trend_features_build(search_interest: DataFrame) -> DataFrame:
    """Per keyword: mean demand, and the growth of the last 13 weeks on the same weeks a year before."""
    last = search_interest.select(F.max("week_start")).scalar()
    after = lambda days: F.col("week_start") > last - F.make_dt_interval(F.lit(days))
    recent = F.avg(F.when(after(91), F.col("interest")))
    earlier = F.avg(F.when(after(455) & ~after(364), F.col("interest")))
    return (weekly_interest(search_interest).groupBy(F.col("keyword_key").alias("keyword_term"))
            .agg((F.avg("interest") / 100).alias("mean_demand"), (F.try_divide(recent, earlier) - 1).alias("growth_rate")))


# Monday from which weeks are counted.
FIRST_WEEK = "2025-01-06"
WEEKS_A_YEAR = 52
SERIES = ["keyword_key", "region_key"]


def week_number(week_start: str) -> Column:
    """Weeks from ``FIRST_WEEK`` to a timestamp."""
    return (F.unix_timestamp(week_start) - F.unix_timestamp(F.lit(FIRST_WEEK).cast("timestamp"))) / (7 * 86_400)


def wave(t: Column) -> tuple[Column, Column]:
    """Sine and cosine of the yearly wave in week ``t``."""
    angle = t * (2 * math.pi / WEEKS_A_YEAR)
    return F.sin(angle), F.cos(angle)


def yearly_fit(weeks: DataFrame, series: list[str], least_weeks: int = WEEKS_A_YEAR) -> DataFrame:
    """Per series of ``weeks`` (equal in the columns ``series``): week_count, and level, slope, sine and cosine of its least-squares line and yearly wave.

    They follow from the covariances of week, sine, cosine and interest. These are partial
    aggregates, so no series is gathered or sorted. Series of fewer than ``least_weeks`` values are left out; with
    that many, the fit is always unique.
    """
    s, c = wave(F.col("t"))
    values = (weeks.where(F.col("interest").isNotNull())
              .select(*series, week_number("week_start").alias("t"), F.col("interest").cast("double").alias("y"))
              .withColumns({"s": s, "c": c}))
    pairs = ["tt", "ts", "tc", "ss", "sc", "cc", "ty", "sy", "cy"]
    sums = (values.groupBy(*series)
            .agg(F.count("*").alias("week_count"), *[F.avg(x).alias(x) for x in "tscy"],
                 *[F.covar_pop(a, b).alias(a + b) for a, b in pairs])
            .where(F.col("week_count") >= least_weeks))

    def determinant(*columns: str) -> Column:
        """Determinant of the 3 x 3 matrix with these columns, each given by its three covariances."""
        (a, d, g), (b, e, h), (c, f, i) = [[F.col(x) for x in column.split()] for column in columns]
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    line, sine, cosine, interest = "tt ts tc", "ts ss sc", "tc sc cc", "ty sy cy"
    whole = determinant(line, sine, cosine)
    return (sums.withColumns({"slope": determinant(interest, sine, cosine) / whole,
                              "sine": determinant(line, interest, cosine) / whole,
                              "cosine": determinant(line, sine, interest) / whole})
            .select(*series, "week_count", "slope", "sine", "cosine",
                    (F.col("y") - F.col("slope") * F.col("t") - F.col("sine") * F.col("s") - F.col("cosine") * F.col("c")).alias("level")))


def keyword_seasonality(search_interest: DataFrame) -> DataFrame:
    """Per keyword and region with a year of values: the yearly wave in search interest, its peak, and the trend beneath."""
    def height(t: Column) -> Column:
        s, c = wave(t)
        return F.struct((F.col("sine") * s + F.col("cosine") * c).alias("height"), (-t).alias("t"))

    peak = -F.array_max(F.transform(F.sequence(F.lit(0), F.lit(WEEKS_A_YEAR - 1)), height))["t"]
    swing = F.sqrt(F.col("sine") * F.col("sine") + F.col("cosine") * F.col("cosine"))
    return yearly_fit(weekly_interest(search_interest), SERIES).select(
        *SERIES, "week_count", (WEEKS_A_YEAR * F.col("slope")).alias("trend_per_year"), swing.alias("swing"),
        F.when(swing >= 0.000001, peak).alias("peak_week"))


FORECAST_WEEKS = 13
# Latest weeks whose distance from the fit is carried forward, and how much of it.
RECENT_WEEKS, CARRIED = 8, 0.8


def forecast_after(weeks: DataFrame, last: Column) -> DataFrame:
    """(series, week_start, forecast) for the ``FORECAST_WEEKS`` weeks after ``last``, from values up to it.

    The forecast is the series' line and yearly wave, moved by part of the distance that its latest values have from them.
    """
    known = weeks.where((F.col("week_start") <= last) & F.col("interest").isNotNull())
    s, c = wave(week_number("week_start"))
    fitted = F.col("level") + F.col("slope") * week_number("week_start") + F.col("sine") * s + F.col("cosine") * c
    fit = stable_copy(yearly_fit(known, ["series"]))
    distance = (known.where(F.col("week_start") > last - F.make_dt_interval(F.lit(7 * RECENT_WEEKS))).join(fit, "series")
                .groupBy("series").agg((CARRIED * F.avg(F.col("interest") - fitted)).alias("distance")))
    ahead = (fit.join(distance, "series", "left").withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS))))
             .withColumn("week_start", last + F.make_dt_interval(7 * F.col("ahead"))))
    value = fitted + F.coalesce("distance", F.lit(0.0))
    return ahead.select("series", "week_start", F.greatest(F.lit(0.0), F.least(F.lit(100.0), value)).alias("forecast"))


def demand_forecast(search_interest: DataFrame) -> DataFrame:
    """Per keyword and region: forecasts of the next 13 weeks, and of the latest 13 with what really came.

    Forecasts of past weeks use only values from before them. Series with less than a year of such values are left out.
    """
    # one column for keyword and region, in which a NULL region equals itself
    weeks = stable_copy(weekly_interest(search_interest).select(F.struct(*SERIES).alias("series"), "week_start", "interest"))
    last = search_interest.select(F.max("week_start")).scalar()
    past = stable_copy(forecast_after(weeks, last - F.make_dt_interval(F.lit(7 * FORECAST_WEEKS))))
    future = forecast_after(weeks, last).join(past.select("series").distinct(), "series", "left_semi")
    return (past.unionByName(future).join(weeks, ["series", "week_start"], "left")
            .select("series.*", "week_start", F.col("interest").alias("actual"), "forecast"))
