"""Project ultimate losses for each loss quarter using the chain-ladder method."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, ifnull, lit, product, zeroifnull

from coverbook.analyses.claim_development import quarterly_valuations
from coverbook.functions.money import zero_fill
from coverbook.functions.periods import Grain, yearquarter
from coverbook.sources.scratch import materialize


def chain_ladder(claim_history: DataFrame, run_date: date) -> DataFrame:
    """Estimate ``ultimate`` losses and ``reserve`` (ultimate less closed claims) per loss quarter.

    Claims are valued at the last quarter end on or before the run date. The development factor from
    each ``age`` (in quarters) to the next is volume-weighted across all older loss quarters.
    ``to_ultimate`` is the cumulative product of these factors up to the oldest observed age. Once
    the triangle is aggregated there is one row per age, so the number of quarters bounds the size.
    """
    valuation_period = Grain.QUARTER.containing(run_date + timedelta(days=1)) - 1
    triangle = materialize(
        quarterly_valuations(claim_history, run_date)
        .filter(f"period BETWEEN loss_period AND {valuation_period}")
        .withColumn("age", expr("period - loss_period"))
    )

    next_period_window = (
        Window.partitionBy("loss_period").orderBy("period").rangeBetween(1, 1)
    )
    valuation_pairs = triangle.withColumn(
        "next", zeroifnull(F.sum("incurred").over(next_period_window))
    )
    factor = expr("double(sum(next)) / sum(incurred) AS factor")
    factors = (
        valuation_pairs.filter(col("period") < valuation_period)
        .groupBy("age")
        .agg(factor)
    )

    latest_diagonal = triangle.filter(col("period") == valuation_period).join(
        factors, "age", "full"
    )
    to_ultimate = ifnull(product("factor").over(Window.orderBy(desc("age"))), lit(1.0))
    loss_quarters = latest_diagonal.withColumn("to_ultimate", to_ultimate).filter(
        "loss_period IS NOT NULL"
    )
    return loss_quarters.select(
        yearquarter("loss_period").alias("loss_quarter"),
        "age",
        zero_fill("incurred").alias("incurred"),
        zero_fill("closed_claims").alias("closed_claims"),
        "to_ultimate",
        expr("incurred * to_ultimate AS ultimate"),
        expr("incurred * to_ultimate - closed_claims AS reserve"),
    )
