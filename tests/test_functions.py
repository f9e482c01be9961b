"""Tests for the money, period and text helper functions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import array, expr, lit

from coverbook.functions import periods
from coverbook.functions.money import MONEY, loss_ratio, money_sum
from coverbook.functions.periods import Grain
from coverbook.functions.text import concat_label, normalize_status
from coverbook.plans.sql_functions import LOSS_RATIO_FUNCTION

# Maps amounts (payments, endorsements, closed, open and pending claims) to the expected loss ratio.
RATIO_CASES = {
    "2, 1, 1, 0.5, 0.5": Decimal("0.66666667"),
    "2000000, 0, 0.01, 0, 0": Decimal("0.00000001"),
    "0, -2000000, 0.01, 0, 0": Decimal("-0.00000001"),
    "0.01, 0, 9999999999999999.99, 0, 0": Decimal("999999999999999999"),
    "5, -5, 1, 1, 1": None,
    "5, 0, 1, NULL, 1": None,
}


def test_loss_ratio_matches_between_python_and_sql(spark):
    spark.sql(LOSS_RATIO_FUNCTION)
    ratios = [
        array(
            loss_ratio(*(expr(amount).cast(MONEY) for amount in amounts.split(","))),
            expr(f"loss_ratio({amounts})"),
        )
        for amounts in RATIO_CASES
    ]
    assert list(spark.range(1).select(*ratios).first()) == [
        [r, r] for r in RATIO_CASES.values()
    ]


def test_money_sums_are_exact_and_never_null(spark):
    amounts = spark.range(1000).selectExpr("9999999999999.99 AS amount")
    sums = amounts.agg(
        money_sum("amount"), money_sum("none", "amount", where="amount < 0")
    )
    assert tuple(sums.first()) == (Decimal("9999999999999990.00"), 0)


def test_period_boundaries_and_labels(spark):
    for day, expected in {
        date(2024, 2, 29): (
            202402,
            "2024Q1",
            date(2024, 2, 29),
            date(2024, 1, 1),
            date(2024, 3, 31),
        ),
        date(1999, 12, 1): (
            199912,
            "1999Q4",
            date(1999, 12, 31),
            date(1999, 10, 1),
            date(1999, 12, 31),
        ),
    }.items():
        month, quarter = (periods.period_of(lit(day), grain) for grain in Grain)
        row = spark.range(1).select(
            month,
            quarter,
            periods.yearmonth(month),
            periods.yearquarter(quarter),
            periods.period_end(month, Grain.MONTH),
            periods.period_start(quarter, Grain.QUARTER),
            periods.period_end(quarter, Grain.QUARTER),
        )
        assert tuple(row.first()) == (
            *(grain.containing(day) for grain in Grain),
            *expected,
        )


def test_timestamp_format_ignores_session_time_zone_and_round_trips(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    for timestamp in (
        dst_gap_timestamp,
        datetime(2020, 10, 10),
        datetime(2025, 1, 1, 0, 0, 0, 500),
    ):
        (text,) = (
            session.range(1)
            .select(
                periods.format_timestamp_column(
                    periods.timestamp_ntz_literal(timestamp)
                )
            )
            .first()
        )
        assert text == periods.stamp_of(timestamp)
        assert datetime.fromisoformat(text) == timestamp


def test_normalize_status_trims_only_spaces_and_concat_label_propagates_null(spark):
    row = spark.range(1).select(
        normalize_status(lit("  révisé\t ")),
        concat_label(lit("IL"), lit(" Retail")),
        concat_label(lit("IL"), lit(None)),
    )
    assert tuple(row.first()) == ("RÉVISÉ\t", "IL -  Retail", None)
