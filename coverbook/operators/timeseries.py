"""Time series operators over integer periods: gap filling, period-end balances and linear trends.

Every window is partitioned by series and holds one row per period, so its size is bounded by the
number of periods, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from coverbook.functions import ColumnOrName
from coverbook.functions.periods import period_spine, period_filter_sql


def densify_periods(
    period_totals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    periods: range,
) -> DataFrame:
    """Return one row per key and ``period`` in ``periods``, zero-filling missing periods.

    Each row is exploded to fill the gap up to the next one, which avoids a calendar join. Rows with
    a null or out-of-range period contribute only their key.
    """
    sentinel_period = periods.start - 1
    normalized_df = period_totals.withColumn(
        "_own", expr(f"if({period_filter_sql(periods)}, period, {sentinel_period})")
    )
    next_period = lead("_own", default=periods.stop).over(
        Window.partitionBy(*keys).orderBy("_own")
    )
    fill_periods = period_spine(greatest("_own", lit(periods.start)), col("_next") - 1)
    dense_df = normalized_df.withColumn("_next", next_period).withColumn(
        "period", explode(fill_periods)
    )
    return dense_df.selectExpr(
        *keys, "period", *(f"if(period = _own, {m}, 0) AS {m}" for m in measures)
    )


def running_balances(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str], last: int
) -> DataFrame:
    """Accumulate signed deltas into a balance per key and ``period``, through ``last``.

    Each key's series starts at its first delta. Deltas are summed per period before accumulation,
    so a record that is active for years needs two rows rather than one per period.
    """
    net_deltas = (
        deltas.filter(col("period") <= last)
        .groupBy(*keys, "period")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    series_window = Window.partitionBy(*keys).orderBy("period")
    balances = net_deltas.withColumns(
        {
            **{measure: F.sum(measure).over(series_window) for measure in measures},
            "_next": lead("period", default=last + 1).over(series_window),
        }
    )
    fill_periods = period_spine(col("period"), col("_next") - 1)
    return balances.withColumn("period", explode(fill_periods)).drop("_next")


def active_interval_totals(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str], last: int
) -> DataFrame:
    """Sum the measures of active intervals per key and ``period``, through ``last``.

    An interval runs from ``period`` (inclusive) to ``until`` (exclusive; open-ended if null).
    """
    start_fields = ", ".join(["period", *measures])
    end_fields = ", ".join(["until AS period", *(f"-{m} AS {m}" for m in measures)])
    deltas = intervals.selectExpr(
        *keys, f"inline(array(struct({start_fields}), struct({end_fields})))"
    )
    return running_balances(deltas, keys, measures, last)


def linear_trend(
    series: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Fit a least-squares line to each measure of each gapless monthly series.

    Adds a zero-based ``month_index`` and, per measure, ``<name>_slope`` and the fitted value
    ``<name>_trend``. Slope and trend are null for a single-month series.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(month_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trend_columns = {}
    for name, measure in measures.items():
        slope = regr_slope(measure, "month_index").over(full_window)
        intercept = regr_intercept(measure, "month_index").over(full_window)
        trend_columns[f"{name}_slope"] = slope
        trend_columns[f"{name}_trend"] = intercept + slope * col("month_index")
    return series.withColumn(
        "month_index", row_number().over(ordered_window) - 1
    ).withColumns(trend_columns)


def sparse_trend_coefficients(measure: str, periods: range) -> tuple[Column, Column]:
    """Return aggregate expressions for the least-squares slope and intercept over ``periods``.

    Missing periods count as zero and add nothing to either sum, so no gap filling is needed.
    Multiple rows may share a period. The intercept is the fitted value at the first period. Both
    results are null with fewer than two periods.
    """
    num_periods = len(periods)
    period_index = col("period") - periods.start
    value = when(period_index.between(0, num_periods - 1), col(measure)).otherwise(0)
    centred_sum = zeroifnull(
        F.sum((period_index * 2 - (num_periods - 1)) * value)
    ).cast("double")
    slope = try_divide(centred_sum, lit(num_periods * (num_periods**2 - 1) / 6))
    mean = try_divide(F.sum(value).cast("double"), lit(num_periods))
    return slope, mean - slope * ((num_periods - 1) / 2)
