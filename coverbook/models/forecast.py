"""Forecast monthly payments and claims for each policy type and state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    ifnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from coverbook.feeds import CLAIMS, PAYMENTS
from coverbook.functions.periods import yearmonth
from coverbook.operators.joins import join_null_safe
from coverbook.operators.timeseries import densify_periods, sparse_trend_coefficients
from coverbook.plans.book import Book
from coverbook.plans.totals import monthly_totals

FORECAST_KEYS = ("policy_type", "state")
FORECAST_COLUMNS = {"total_payments": "payments_forecast", "claims": "claims_forecast"}
RECENT_MONTHS = 12


def segment_forecast(book: Book, train_end: date, horizon: int = 3) -> DataFrame:
    """Return forecasts and actuals for the ``horizon`` months after the month of ``train_end``.

    State-level data is too sparse for a reliable trend, so the linear trend is extrapolated per
    policy type and allocated to states by their share of the last twelve training months.
    """
    totals = monthly_totals(book, FORECAST_KEYS, train_end, [CLAIMS, PAYMENTS])
    train_periods = totals.periods
    forecast_periods = range(train_periods.stop, train_periods.stop + horizon)

    trends = totals.sums.groupBy(*FORECAST_KEYS).agg(
        *(_fit_trend(m, train_periods).alias(f"{m}_fit") for m in FORECAST_COLUMNS)
    )
    actuals = densify_periods(
        totals.sums, FORECAST_KEYS, list(FORECAST_COLUMNS), forecast_periods
    )
    return join_null_safe(actuals, trends, FORECAST_KEYS, "inner").select(
        *FORECAST_KEYS,
        yearmonth("period").alias("yearmonth"),
        *FORECAST_COLUMNS,
        *(
            _extrapolate_trend(col(f"{m}_fit"), train_periods).alias(name)
            for m, name in FORECAST_COLUMNS.items()
        ),
    )


def _fit_trend(measure: str, train_periods: range) -> Column:
    """Return a segment's linear trend and recent total. Under two training months, slope is 0."""
    slope, intercept = sparse_trend_coefficients(measure, train_periods)
    is_recent = col("period").isin(list(train_periods[-RECENT_MONTHS:]))
    recent_total = F.sum(when(is_recent, col(measure)).otherwise(0)).cast("double")
    return struct(
        zeroifnull(slope).alias("slope"),
        ifnull(intercept, recent_total).alias("intercept"),
        recent_total.alias("recent"),
    )


def _extrapolate_trend(trend: Column, train_periods: range) -> Column:
    """Extrapolate the policy type's trend and allocate the forecast to its states.

    Least-squares fits are additive, so the policy type's trend is the sum of its state trends.
    """
    window = Window.partitionBy("policy_type", "period")
    trend_value = trend.intercept + trend.slope * (col("period") - train_periods.start)
    type_forecast = greatest(F.sum(trend_value).over(window), lit(0.0))
    state_share = try_divide(trend.recent, F.sum(trend.recent).over(window))
    return type_forecast * ifnull(state_share, 1 / count("*").over(window))
