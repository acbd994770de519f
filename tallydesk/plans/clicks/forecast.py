"""One-week forecast of daily clicks per provider.

Most providers have too few clicks to estimate their own weekly seasonality or trend. Both are fitted
on site-wide totals, and the site forecast is allocated to providers by their historical share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from tallydesk.functions.dates import Period
from tallydesk.plans.clicks.metrics import sum_measure, totals
from tallydesk.plans.clicks.trends import daily_provider_clicks
from tallydesk.settings import DEFAULTS, Settings
from tallydesk.sources.folders import materialize, get_output_dir
from tallydesk.sources.models import ModelStore
from tallydesk.sources.tables import read_table

WEEK = timedelta(weeks=1)
# Trend, seasonality and provider shares use the full history, exponentially weighted with this half-life.
HALF_LIFE_DAYS = 42
# Minimum history required to fit a trend, in exponentially weighted weeks.
MIN_TREND_WEEKS = 3


def forecast_next_week(daily_totals: list[int]) -> list[float]:
    """Forecast the next seven days using a linear trend in weekly totals and day-of-week seasonality.

    Seven or more consecutive days without clicks are treated as a tracking outage and excluded.
    Shorter gaps count as zeros.
    """
    series = np.pad(
        np.array(daily_totals, dtype=float), (7 + -len(daily_totals) % 7, 0)
    )
    if not series.any():
        return [0.0] * 7
    is_zero_window = np.convolve(series, np.ones(7), "valid") == 0
    is_tracked = (np.convolve(is_zero_window, np.ones(7)) == 0).reshape(-1, 7)
    weeks = np.flatnonzero(is_tracked.any(axis=1))
    clicks = series.reshape(-1, 7)[weeks]
    is_tracked = is_tracked[weeks]
    weights = 0.5 ** ((weeks[-1] - weeks) * 7 / HALF_LIFE_DAYS)

    # Smooth toward the daily mean, so a weekday with no tracked data falls back to it.
    daily_mean = (weights @ clicks).sum() / (weights @ is_tracked).sum()
    smoothing = 1e-3
    weekday_means = (weights @ clicks + smoothing * daily_mean) / (
        weights @ is_tracked + smoothing
    )
    weekday_shares = weekday_means / weekday_means.sum()
    coverage = is_tracked @ weekday_shares
    degree = int(weights.sum() >= MIN_TREND_WEEKS)
    trend = np.polyfit(
        weeks - weeks[-1],
        clicks.sum(axis=1) / coverage,
        degree,
        w=np.sqrt(weights * coverage),
    )
    return (max(np.polyval(trend, 1), 0.0) * weekday_shares).tolist()


def forecast_clicks(daily_clicks: DataFrame, start: date) -> DataFrame:
    """Return ``predicted_clicks`` for the week beginning at ``start``, for every provider with earlier clicks."""
    history = daily_clicks.filter(col("activity_date") < start)
    # Collects only one row per day of history to the driver.
    site_totals = dict(
        history.groupBy("activity_date").agg(*totals("clicks")).collect()
    )
    site_forecast = forecast_next_week(
        [
            site_totals.get(day, 0)
            for day in Period(min(site_totals, default=start), start).days
        ]
    )

    site_weight = sum(
        clicks * 0.5 ** ((start - day).days / HALF_LIFE_DAYS)
        for day, clicks in site_totals.items()
    )
    weight = col("clicks") * F.pow(
        0.5, datediff(lit(start), "activity_date") / HALF_LIFE_DAYS
    )
    share = zeroifnull(try_divide(F.sum(weight), lit(site_weight)))
    return (
        history.groupBy("provider")
        .agg(share.alias("share"))
        .select("*", posexplode(lit(site_forecast)).alias("days_ahead", "site_clicks"))
        .select(
            "provider",
            date_add(lit(start), "days_ahead").alias("forecast_date"),
            _poisson_median(col("share") * col("site_clicks")).alias(
                "predicted_clicks"
            ),
        )
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which gives a lower absolute error than the mean."""
    return floor(mean + 1 / 3).cast("double")


def backtest_forecast(store: ModelStore, activity: DataFrame, start: date) -> DataFrame:
    """Return forecasts and actuals for the week from ``start``, recording errors against a prior-week baseline."""
    daily_clicks = materialize(
        daily_provider_clicks(activity.filter(col("activity_date") < start + WEEK))
    )
    is_past = col("activity_date") < start
    forecast_date = when(is_past, date_add("activity_date", WEEK.days)).otherwise(
        col("activity_date")
    )
    actuals = (
        daily_clicks.filter(col("activity_date") >= start - WEEK)
        .groupBy("provider", forecast_date.alias("forecast_date"))
        .agg(
            sum_measure("clicks", ~is_past).alias("actual_clicks"),
            sum_measure("clicks", is_past).alias("week_before"),
        )
    )
    results = (
        forecast_clicks(daily_clicks, start)
        .join(actuals, ["provider", "forecast_date"], "left")
        .fillna(0)
    )
    store.record_errors(
        results,
        absolute_error=F.sum(F.abs(col("predicted_clicks") - col("actual_clicks"))),
        baseline_absolute_error=F.sum(F.abs(col("week_before") - col("actual_clicks"))),
    )
    return results.select(
        "provider", "forecast_date", "actual_clicks", "predicted_clicks"
    )


def provider_click_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the forecast on the last week, returning predicted and actual clicks per provider."""
    store = ModelStore(spark, f"{get_output_dir(spark, settings)}/click_forecast")
    return backtest_forecast(
        store, read_table(spark, data_dir, "activity"), settings.as_of - WEEK
    )
