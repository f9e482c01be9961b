"""Loss ratios and trends across all portfolio segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from coverbook.feeds import CLAIMS, CUSTOMERS, PAYMENTS, POLICIES, SEGMENT_COLUMNS
from coverbook.functions.money import money_sum
from coverbook.functions.periods import yearmonth
from coverbook.operators.ranking import lowest_first, running_totals
from coverbook.operators.timeseries import sparse_trend_coefficients
from coverbook.plans.book import Book
from coverbook.plans.ledger import MEASURES
from coverbook.plans.totals import income_and_losses, monthly_totals, segment_totals

DIMENSIONS = (*SEGMENT_COLUMNS, "customer_name")

# Bitmask of rolled-up columns (4 = type, 2 = state, 1 = industry), to tell subtotals from nulls.
GROUPING_LEVEL_SQL = "CAST(grouping_id() AS int) AS level"


def risk_all_segments(book: Book) -> DataFrame:
    """Compute loss ratios for every combination of type, state and industry, with all subtotals.

    The cube runs on pre-aggregated segment totals to avoid expanding the fact rows.
    """
    cube = segment_totals(book, SEGMENT_COLUMNS).cube(*SEGMENT_COLUMNS)
    totals = cube.agg(
        expr(GROUPING_LEVEL_SQL),
        F.sum("policies").alias("policies"),
        *map(money_sum, MEASURES),
    )
    return totals.select("level", *SEGMENT_COLUMNS, "policies", *income_and_losses())


def trend_all_segments(book: Book, run_date: date) -> DataFrame:
    """Fit linear trends to monthly payments and claims for every combination of segment columns."""
    totals = monthly_totals(book, SEGMENT_COLUMNS, run_date, [CLAIMS, PAYMENTS])
    coefficients = []
    for name, measure in {"payments": "total_payments", "claims": "claims"}.items():
        slope, intercept = sparse_trend_coefficients(measure, totals.periods)
        coefficients += [
            slope.alias(f"{name}_slope"),
            intercept.alias(f"{name}_intercept"),
        ]
    trends = totals.sums.cube(*SEGMENT_COLUMNS).agg(
        expr(GROUPING_LEVEL_SQL), *coefficients
    )
    return trends.selectExpr("level", "* EXCEPT (level)")


def rolling_loss_ratio(book: Book, run_date: date, months: int = 12) -> DataFrame:
    """Compute each month's loss ratio over the trailing ``months``, by policy type and state."""
    segment_keys = ["policy_type", "state"]
    trailing_window = (
        Window.partitionBy(*segment_keys).orderBy("period").rowsBetween(1 - months, 0)
    )
    rolling_sums = {
        measure: F.sum(measure).over(trailing_window) for measure in MEASURES
    }
    totals = monthly_totals(book, segment_keys, run_date).dense()
    totals = totals.withColumns(
        {"months": count("*").over(trailing_window).cast("int"), **rolling_sums}
    )
    return totals.select(
        yearmonth("period").alias("yearmonth"),
        *segment_keys,
        "months",
        *income_and_losses(),
    )


def dimension_members(book: Book) -> DataFrame:
    """Return each reporting dimension's distinct values across policies, with their sort rank."""
    accounts = book.select(POLICIES, ["customer_id", "policy_type"]).distinct()
    enriched = accounts.join(book.rows(CUSTOMERS), "customer_id")
    members = enriched.unpivot([], list(DIMENSIONS), "dimension", "member")
    return running_totals(
        members.distinct(), lowest_first("member"), {"place": lit(1)}, ["dimension"]
    )
