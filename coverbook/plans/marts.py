"""Build the five reporting marts. Each scans the facts once, however many periods it covers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from coverbook.feeds import CLAIMS, CUSTOMERS, PAYMENTS, POLICIES, SEGMENT_COLUMNS
from coverbook.functions.periods import Grain, yearmonth, yearquarter
from coverbook.operators.relational import roll_up
from coverbook.plans.book import Book
from coverbook.plans.ledger import MEASURES
from coverbook.plans.totals import (
    PeriodTotals,
    attach_totals,
    monthly_totals,
    quarters_in_force,
    segment_totals,
    with_derived_metrics,
)
from coverbook.session import run_concurrently
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import (
    CUSTOMER_RISK,
    LOSS_RATIO_BY_TYPE,
    LOSS_RATIO_MONTHLY,
    POLICY_QUARTERLY,
    SEGMENT_MONTHLY,
    Table,
)

_TYPE_MART_NAMES = {
    measure: f"type_{measure}"
    for measure in (
        "total_payments",
        "total_endorsements",
        "payments_endorsements",
        "claims",
    )
}


def loss_ratio_by_type(book: Book) -> DataFrame:
    """Compute all-time income, claims and loss ratio per policy type."""
    return _type_mart(LOSS_RATIO_BY_TYPE, segment_totals(book, ["policy_type"]))


def loss_ratio_monthly(book: Book, run_date: date) -> DataFrame:
    """Compute monthly income, claims and loss ratio per policy type since the first payment."""
    return _loss_ratio_monthly(monthly_totals(book, ["policy_type"], run_date))


def segment_monthly(
    book: Book, run_date: date, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute payments and claims per segment for every month since the first payment.

    The stored mart groups by type, state and industry. Ad hoc reports can use fewer dimensions.
    """
    return _segment_monthly(monthly_totals(book, by, run_date, [CLAIMS, PAYMENTS]))


def customer_risk(book: Book) -> DataFrame:
    """Compute all-time income and claims per customer and policy type.

    The mart stores additive measures rather than ratios, so reports can re-aggregate it.
    """
    return customer_risk_rows(book, segment_totals(book, CUSTOMER_RISK.key))


def customer_risk_rows(book: Book, totals: DataFrame) -> DataFrame:
    """Build customer risk rows by adding customer attributes and derived metrics to ``totals``."""
    return CUSTOMER_RISK.conform(
        with_derived_metrics(totals.join(book.rows(CUSTOMERS), "customer_id"))
    )


def policy_quarterly(book: Book, run_date: date) -> DataFrame:
    """Compute income, claims and loss ratio per policy for every quarter it is in force."""
    return _policy_quarterly(book, _quarterly_totals(book, run_date))


def _quarterly_totals(book: Book, run_date: date) -> PeriodTotals:
    return PeriodTotals.of(book.ledger(), ["policy_id"], Grain.QUARTER, run_date)


def _policy_quarterly(book: Book, totals: PeriodTotals) -> DataFrame:
    in_force = book.rows(POLICIES, ["customer_name"]).select(
        "policy_id",
        "customer_id",
        "customer_name",
        explode(quarters_in_force(totals.periods)).alias("period"),
    )
    policy_quarters = attach_totals(in_force, totals.sums, ["policy_id", "period"])
    with_yearquarter = policy_quarters.withColumn("yearquarter", yearquarter("period"))
    return POLICY_QUARTERLY.conform(with_derived_metrics(with_yearquarter))


def refresh_marts(warehouse: Warehouse, run_date: date, refresh_id: str) -> None:
    """Rebuild the five marts from the stored current tables in two passes over the facts.

    Marts that already have a slice named ``refresh_id`` are complete and are skipped.
    """
    book = Book.stored_in(warehouse)

    def write_if_stale(table: Table, build: Callable[[], DataFrame]) -> None:
        if refresh_id not in warehouse.slices(table):
            warehouse.replace(table, build(), refresh_id)

    def build_loss_ratio_by_type() -> DataFrame:
        totals = roll_up(warehouse.read(CUSTOMER_RISK), ["policy_type"], MEASURES)
        return _type_mart(LOSS_RATIO_BY_TYPE, totals)

    def build_customer_risk(quarterly_totals: PeriodTotals) -> DataFrame:
        # The sums also include undated facts and those outside the reported quarters.
        policies = book.select(POLICIES, ["policy_id", *CUSTOMER_RISK.key])
        policy_totals = attach_totals(
            policies, quarterly_totals.sums.drop("period"), ["policy_id"]
        )
        return customer_risk_rows(
            book, roll_up(policy_totals, CUSTOMER_RISK.key, MEASURES)
        )

    def refresh_all_time_marts(quarterly_totals: PeriodTotals) -> None:
        write_if_stale(CUSTOMER_RISK, lambda: build_customer_risk(quarterly_totals))
        write_if_stale(LOSS_RATIO_BY_TYPE, build_loss_ratio_by_type)

    def refresh_monthly_marts() -> None:
        get_totals = cache(lambda: monthly_totals(book, SEGMENT_COLUMNS, run_date))
        write_if_stale(SEGMENT_MONTHLY, lambda: _segment_monthly(get_totals()))
        write_if_stale(
            LOSS_RATIO_MONTHLY,
            lambda: _loss_ratio_monthly(get_totals().rolled_up(["policy_type"])),
        )

    def refresh_policy_marts() -> None:
        tables = (CUSTOMER_RISK, LOSS_RATIO_BY_TYPE, POLICY_QUARTERLY)
        if any(refresh_id not in warehouse.slices(table) for table in tables):
            quarterly_totals = _quarterly_totals(book, run_date)
            refresh_quarterly_mart = partial(
                write_if_stale,
                POLICY_QUARTERLY,
                lambda: _policy_quarterly(book, quarterly_totals),
            )
            run_concurrently(
                warehouse.spark,
                [
                    partial(refresh_all_time_marts, quarterly_totals),
                    refresh_quarterly_mart,
                ],
            )

    run_concurrently(warehouse.spark, [refresh_policy_marts, refresh_monthly_marts])


def _type_mart(table: Table, totals: DataFrame) -> DataFrame:
    return table.conform(
        with_derived_metrics(totals).withColumnsRenamed(_TYPE_MART_NAMES)
    )


def _loss_ratio_monthly(totals: PeriodTotals) -> DataFrame:
    monthly_df = totals.dense().withColumn("yearmonth", yearmonth("period"))
    return _type_mart(LOSS_RATIO_MONTHLY, monthly_df)


def _segment_monthly(totals: PeriodTotals) -> DataFrame:
    measures = [column for column in SEGMENT_MONTHLY.columns if column in MEASURES]
    return totals.dense().select(
        yearmonth("period").alias("yearmonth"), *totals.by, *measures
    )
