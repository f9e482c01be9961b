"""Claim trends using least absolute deviations (LAD) regression, robust to outlier months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    sign,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from coverbook.feeds import CLAIMS, PAYMENTS
from coverbook.functions.money import money_sum
from coverbook.functions.periods import period_filter_sql
from coverbook.plans.book import Book
from coverbook.plans.totals import monthly_totals

# Enough iterations to narrow any slope interval to double precision.
BISECTION_STEPS = 56


def robust_claim_trend(book: Book, run_date: date) -> DataFrame:
    """Fit a LAD trend line to monthly claims for each policy type and state."""
    group_keys = ["policy_type", "state"]
    totals = monthly_totals(book, group_keys, run_date, [CLAIMS, PAYMENTS])
    return fit_lad_regression(totals.sums, group_keys, "claims", totals.periods)


def fit_lad_regression(
    period_totals: DataFrame, keys: Sequence[str], measure: str, periods: range
) -> DataFrame:
    """Return each key's total, ``slope``, ``intercept`` and ``abs_error`` over ``periods``.

    For a given slope the optimal intercept is the median residual, and the remaining error is
    convex in the slope, so bisection on its gradient finds the optimum. Each series is an array
    with one value per period, zero-filled where missing. The fit is null with fewer than two
    periods.
    """
    num_periods = len(periods)
    entry = when(
        expr(period_filter_sql(periods)), struct("period", col(measure).cast("double"))
    )
    series = period_totals.groupBy(*keys).agg(
        money_sum("total", measure, period_filter_sql(periods)),
        map_from_entries(collect_list(entry)).alias("by_period"),
    )
    all_periods = expr(
        f"if({num_periods} > 1, sequence({periods.start}, {periods.stop - 1}), NULL)"
    )
    values = transform(all_periods, lambda period: zeroifnull(col("by_period")[period]))

    median_residual = get(_ranked_residuals(col("slope")), num_periods // 2).residual
    abs_errors = transform(
        "values", lambda y, x: F.abs(y - col("slope") * x - col("intercept"))
    )
    return (
        series.withColumn("values", values)
        .withColumn("slope", _best_slope(num_periods))
        .withColumn("intercept", median_residual)
        .select(
            *keys,
            col("total").alias(measure),
            "slope",
            "intercept",
            _array_sum(abs_errors).alias("abs_error"),
        )
    )


def _best_slope(num_periods: int) -> Column:
    """Find the slope that minimises absolute error by bisection.

    An optimal line passes through two data points, so the range of the values bounds the search.
    """
    value_range = array_max("values") - array_min("values")

    def update_slope(slope: Column, iteration: Column) -> Column:
        # Increase the slope if the points above the line occur later than those below it.
        residuals = _ranked_residuals(slope)
        descent_terms = transform(
            residuals, lambda point, rank: sign(rank * 2 - (num_periods - 1)) * point.x
        )
        return slope + sign(_array_sum(descent_terms)) * value_range / F.pow(
            lit(2), iteration
        )

    return aggregate(sequence(lit(1), lit(BISECTION_STEPS)), lit(0.0), update_slope)


def _ranked_residuals(slope: Column) -> Column:
    def to_residual_struct(y: Column, x: Column) -> Column:
        return struct((y - slope * x).alias("residual"), x.alias("x"))

    return sort_array(transform("values", to_residual_struct))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
