"""Build the marts and their underlying policy totals from a dataset's history tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook import tables
from coverbook.analyses import coverage
from coverbook.plans import marts
from coverbook.plans.incremental import update_customer_risk
from coverbook.plans.sql_functions import register_sql_functions
from coverbook.queries.common import (
    LAST_YEAR,
    RUN_DATE,
    START_OF_MONTH,
    open_book,
    write_and_read_back,
)
from coverbook.sources.warehouse import Warehouse


def policy_totals(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(LAST_YEAR, 1, 1),
    end: date | None = date(LAST_YEAR, 12, 31),
) -> DataFrame:
    """Return income and claims per policy for a date range via the policy_totals SQL function."""
    register_sql_functions(spark, open_book(spark, data_dir))
    return spark.sql("SELECT * FROM policy_totals(?, ?)", args=[start, end])


def policy_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time totals and loss ratio per policy via the registered SQL functions."""
    register_sql_functions(spark, open_book(spark, data_dir))
    return spark.sql("""
        SELECT *, loss_ratio(
            total_payments, total_endorsements, closed_claims, open_claims, pending_claims
        ) AS loss_ratio
        FROM policy_totals_all()""")


def mart_loss_ratio_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of all-time income, claims and loss ratio per policy type."""
    return write_and_read_back(
        tables.LOSS_RATIO_BY_TYPE, marts.loss_ratio_by_type(open_book(spark, data_dir))
    )


def mart_loss_ratio_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the mart of income, claims and loss ratio per policy type and month."""
    book = open_book(spark, data_dir)
    return write_and_read_back(
        tables.LOSS_RATIO_MONTHLY, marts.loss_ratio_monthly(book, run_date)
    )


def mart_segment_monthly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the mart of monthly payments and claims per policy type, state and industry."""
    book = open_book(spark, data_dir)
    return write_and_read_back(
        tables.SEGMENT_MONTHLY, marts.segment_monthly(book, run_date)
    )


def mart_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of all-time income and claims per customer and policy type."""
    return write_and_read_back(
        tables.CUSTOMER_RISK, marts.customer_risk(open_book(spark, data_dir))
    )


def mart_policy_quarterly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild the mart of income, claims and loss ratio per policy and quarter in force."""
    book = open_book(spark, data_dir)
    return write_and_read_back(
        tables.POLICY_QUARTERLY, marts.policy_quarterly(book, run_date)
    )


def mart_customer_risk_incremental(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_MONTH
) -> DataFrame:
    """Incrementally update the customer risk mart from ``since`` onward and return the changes."""
    warehouse = Warehouse.temporary(spark)
    book = open_book(spark, data_dir)
    update_customer_risk(warehouse, book.known_before(since))
    return update_customer_risk(warehouse, book)


def mart_reconciliation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconcile amounts included in the all-time marts but excluded from the periodic marts."""
    return coverage.mart_reconciliation(open_book(spark, data_dir), run_date)
