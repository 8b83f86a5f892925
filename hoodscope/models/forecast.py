"""Forecast daily check-ins per neighborhood."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoodscope.functions.columns import total
from hoodscope.functions.times import to_day
from hoodscope.operators.frames import materialize
from hoodscope.operators.joins import join_null_safe
from hoodscope.plans.checkins.activity import count_neighborhood_checkins
from hoodscope.plans.inputs import NEIGHBORHOOD_KEY
from hoodscope.sources.tables import read_tables

_WEEKDAYS = range(7)


def forecast_checkins(
    business: DataFrame,
    checkin: DataFrame,
    first_day: date,
    days: int = 28,
    half_life_days: float = 42,
    prior_checkins: float = 200,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts for ``days`` days from ``first_day``, fitting on earlier data only.

    The expected count is a level times a day-of-week factor. The level is an exponentially weighted mean of the daily
    counts with a half-life of ``half_life_days``. The factor comes from the neighborhood's day-of-week distribution,
    smoothed toward the global one with a pseudocount of ``prior_checkins``. The forecast is the median of a Poisson
    distribution with that expected count, because the median minimizes absolute error.
    """
    daily_counts = materialize(
        count_neighborhood_checkins(
            business, checkin, checkin_date=to_day("checkin_time")
        )
    )
    history = daily_counts.filter(F.col("checkin_date") < first_day)
    checkins = F.col("checkins")
    age_days = F.datediff(F.lit(first_day), "checkin_date")
    weekday_counts = F.array(
        *[
            total(F.when(F.weekday("checkin_date") == weekday, checkins))
            for weekday in _WEEKDAYS
        ]
    )
    global_counts = history.agg(weekday_counts).first()[0]
    prior = F.lit(
        [prior_checkins * count / max(sum(global_counts), 1) for count in global_counts]
    )

    decay = 0.5 ** (1 / half_life_days)
    # Days without check-ins have no row, so sum the weights as a geometric series back to the first check-in,
    # covering at least a week.
    total_weight = (
        1 - F.pow(F.lit(decay), F.greatest(F.max(age_days), F.lit(len(_WEEKDAYS))))
    ) / (1 - decay)
    neighborhood_stats = history.groupBy(*NEIGHBORHOOD_KEY).agg(
        (F.sum(checkins * F.pow(F.lit(decay), age_days - 1)) / total_weight).alias(
            "level"
        ),
        F.sum(checkins).alias("seen"),
        weekday_counts.alias("week"),
    )

    horizon = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=days - 1)))
    weekday = F.weekday("checkin_date")
    weekday_share = (F.get("week", weekday) + F.get(prior, weekday)) / (
        F.col("seen") + prior_checkins
    )
    forecast = _poisson_median(F.col("level") * weekday_share * len(_WEEKDAYS))
    forecast_grid = neighborhood_stats.withColumn("checkin_date", F.explode(horizon))
    actuals = daily_counts.filter(F.col("checkin_date") >= first_day)
    return join_null_safe(
        forecast_grid, actuals, [*NEIGHBORHOOD_KEY, "checkin_date"], "left"
    ).select(
        *NEIGHBORHOOD_KEY,
        "checkin_date",
        F.coalesce(checkins, F.lit(0)).alias("actual"),
        forecast.alias("forecast")
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median. Off by at most one, and only near where the median steps up (Choi, 1994)."""
    return F.floor(mean + 1 / 3).cast("double")


def forecast_checkins_query(
    spark: SparkSession, data_dir: str, first_day: date = date(2019, 5, 13)
) -> DataFrame:
    """Return four weeks of forecast and actual check-ins per neighborhood."""
    return forecast_checkins(
        *read_tables(spark, data_dir, "business", "checkin"), first_day
    )
