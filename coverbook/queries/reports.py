"""Standard report queries, each building its mart directly from a dataset's history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.plans import marts, reports
from coverbook.plans.totals import segment_totals
from coverbook.queries.common import LAST_YEAR, RUN_DATE, open_book


def loss_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank policy types by all-time loss ratio, highest first."""
    return reports.loss_ratio_ranking(
        marts.loss_ratio_by_type(open_book(spark, data_dir))
    )


def loss_ratio_for_year(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the monthly loss ratio per policy type for ``year``."""
    mart = marts.loss_ratio_monthly(open_book(spark, data_dir), run_date)
    return reports.loss_ratio_for_year(mart, year)


def trend_by_policy_type(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report monthly payments and claims by status per policy type, with trend lines."""
    mart = marts.segment_monthly(open_book(spark, data_dir), run_date, ["policy_type"])
    return reports.trend_by_policy_type(mart)


def trend_by_state(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report monthly payments and claims per state, with trend lines."""
    mart = marts.segment_monthly(open_book(spark, data_dir), run_date, ["state"])
    return reports.trend_by_state(mart)


def trend_by_industry(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report monthly payments and claims per industry, with trend lines."""
    mart = marts.segment_monthly(open_book(spark, data_dir), run_date, ["industry"])
    return reports.trend_by_industry(mart)


def trend_extreme_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report monthly payments, claims and trends for the five best and worst type/state pairs."""
    mart = marts.segment_monthly(
        open_book(spark, data_dir), run_date, ["policy_type", "state"]
    )
    return reports.trend_extreme_segments(mart)


def risk_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest loss ratio above 1."""
    return reports.risk_by_customer(marts.customer_risk(open_book(spark, data_dir)))


def risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by loss ratio, highest first."""
    return reports.risk_by_state(segment_totals(open_book(spark, data_dir), ["state"]))


def risk_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all industries by loss ratio, highest first."""
    return reports.risk_by_industry(
        segment_totals(open_book(spark, data_dir), ["industry"])
    )


def risk_by_state_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten state and industry pairs with the highest loss ratio."""
    totals = segment_totals(open_book(spark, data_dir), ["state", "industry"])
    return reports.risk_by_state_industry(totals)


def risk_by_state_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten state and policy type pairs with the highest loss ratio."""
    totals = segment_totals(open_book(spark, data_dir), ["state", "policy_type"])
    return reports.risk_by_state_policy_type(totals)


def exposure_by_quarter(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report portfolio-wide income, claims and net income per quarter."""
    return reports.exposure_by_quarter(
        marts.policy_quarterly(open_book(spark, data_dir), run_date)
    )


def exposure_by_customer(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report income, claims and net income per customer name and quarter."""
    mart = marts.policy_quarterly(open_book(spark, data_dir), run_date)
    return reports.exposure_by_customer(mart)
