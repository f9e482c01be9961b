"""Portfolio analysis queries: segments, customers, policy terms and claim development."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.analyses import (
    claim_development,
    coverage,
    customers,
    estimates,
    segments,
    what_if,
)
from coverbook.analyses.renewals import RENEWALS, link_renewals, retention
from coverbook.feeds import CLAIMS
from coverbook.plans import marts
from coverbook.queries.common import (
    LAST_YEAR,
    RUN_DATE,
    START_OF_YEAR,
    open_book,
    write_and_read_back,
)
from coverbook.sources.dataset import Dataset


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted members of each reporting dimension, for use in report filters."""
    return segments.dimension_members(open_book(spark, data_dir))


def risk_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratios for each policy type, state and industry combination, with subtotals."""
    return segments.risk_all_segments(open_book(spark, data_dir))


def trend_all_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit payment and claim trend lines for each policy type, state and industry combination."""
    return segments.trend_all_segments(open_book(spark, data_dir), run_date)


def loss_ratio_rolling_year(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the trailing 12-month loss ratio per policy type and state."""
    return segments.rolling_loss_ratio(open_book(spark, data_dir), run_date)


def top_risk_customers_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest loss ratio above 1 per state and policy type."""
    return customers.top_risk_per_segment(
        marts.customer_risk(open_book(spark, data_dir))
    )


def customer_loss_streaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find customers who were unprofitable for two or more consecutive quarters."""
    return customers.loss_streaks(open_book(spark, data_dir), run_date)


def claims_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by claims, with their cumulative share of the portfolio's claims."""
    return customers.claims_concentration(open_book(spark, data_dir))


def linked_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss ratio of each group of customers linked by policy transfers."""
    return customers.linked_customer_risk(open_book(spark, data_dir))


def claims_outside_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and amount of claims that fall outside their policy's term."""
    return coverage.claims_outside_term(open_book(spark, data_dir))


def policies_without_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies that have no payments, along with their claims."""
    return coverage.policies_without_payments(open_book(spark, data_dir))


def premium_earned_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare daily pro rata earned premium with payments received, per month and policy type."""
    return coverage.premium_earned(open_book(spark, data_dir), run_date)


def claim_frequency_severity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute claims per policy year and mean claim size, by policy type and inception year."""
    return coverage.frequency_and_severity(open_book(spark, data_dir), run_date)


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of each claim status transition."""
    return claim_development.status_transitions(
        Dataset(spark, data_dir).history(CLAIMS)
    )


def claim_development_triangle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a quarterly development triangle of claim growth and closures by loss quarter."""
    history = Dataset(spark, data_dir).history(CLAIMS)
    return claim_development.development_triangle(history, run_date)


def open_exposure_by_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report open and pending claims as of each month end, per policy type."""
    return claim_development.open_exposure(open_book(spark, data_dir), run_date)


def placeholder_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policies with placeholders for missing ones and return the placeholder totals."""
    book = open_book(spark, data_dir)
    policies = write_and_read_back(
        what_if.POLICIES_WITH_PLACEHOLDERS, what_if.policies_with_placeholders(book)
    )
    return what_if.placeholder_totals(book, policies)


def loss_ratio_sign_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss ratios by type under alternative endorsement sign and negative payment rules."""
    return what_if.loss_ratio_sign_rules(open_book(spark, data_dir))


def loss_ratio_restatement(
    spark: SparkSession,
    data_dir: str,
    year: int = LAST_YEAR,
    cutoff: datetime = START_OF_YEAR,
) -> DataFrame:
    """Return a year's loss ratios as of ``cutoff`` and restated for late and corrected records."""
    return what_if.loss_ratio_restatement(open_book(spark, data_dir), year, cutoff)


def approx_claim_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of claim size per policy type and year."""
    return estimates.claim_percentiles(open_book(spark, data_dir))


def approx_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of paying customers per month and trailing year, by policy type."""
    return estimates.paying_customers(open_book(spark, data_dir))


def renewal_retention(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the renewal links and report retention and rate change per policy type and month."""
    book = open_book(spark, data_dir)
    return retention(book, write_and_read_back(RENEWALS, link_renewals(book)), run_date)
