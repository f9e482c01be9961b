"""Data quality queries on history tables: the quality log, per-rule audits and diagnostics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.analyses import data_quality, estimates
from coverbook.feeds import (
    CHILD_FEEDS,
    CLAIMS,
    ENDORSEMENTS,
    FACT_FEEDS,
    FEEDS,
    PAYMENTS,
    POLICIES,
)
from coverbook.operators.relational import union_all
from coverbook.plans import quality
from coverbook.queries.common import (
    RUN_DATE,
    START_OF_YEAR,
    open_book,
    write_and_read_back,
)
from coverbook.sources.dataset import Dataset
from coverbook.sources.warehouse import Warehouse


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log inverted terms, non-positive payments and every feed's orphans to cleaned_data."""
    return quality.refresh_log(Warehouse.temporary(spark), open_book(spark, data_dir))


def replace_log_slice(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Build the quality log as of ``since``, then refresh only the rows for claims."""
    warehouse = Warehouse.temporary(spark)
    book = open_book(spark, data_dir)
    quality.refresh_log(warehouse, book.known_before(since))
    return quality.refresh_log(warehouse, book, [CLAIMS])


def append_new_issues(
    spark: SparkSession,
    data_dir: str,
    since: datetime = START_OF_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Build the quality log as of ``since``, then append and return the issues not yet logged."""
    warehouse = Warehouse.temporary(spark)
    book = open_book(spark, data_dir)
    quality.refresh_log(warehouse, book.known_before(since))
    return quality.append_new_issues(warehouse, book, run=f"appended-{run_date}")


def audit_policy_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies with a version that expires before it starts."""
    return quality.rule_issues(
        Dataset(spark, data_dir).history(POLICIES), quality.INVERTED_TERM
    )


def audit_nonpositive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with a zero or negative amount in any version."""
    history = Dataset(spark, data_dir).history(PAYMENTS)
    return quality.rule_issues(history, quality.NON_POSITIVE_PAYMENT)


def audit_orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies that have referenced a customer missing from the book."""
    return quality.orphan_issues(open_book(spark, data_dir).orphans(POLICIES), POLICIES)


def audit_orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that have referenced a policy missing from the book."""
    return quality.orphan_issues(open_book(spark, data_dir).orphans(CLAIMS), CLAIMS)


def audit_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that have referenced a policy missing from the book."""
    return quality.orphan_issues(open_book(spark, data_dir).orphans(PAYMENTS), PAYMENTS)


def audit_orphan_endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endorsements that have referenced a policy missing from the book."""
    return quality.orphan_issues(
        open_book(spark, data_dir).orphans(ENDORSEMENTS), ENDORSEMENTS
    )


def missing_values_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every business column of the five history tables."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        data_quality.missing_values(dataset.history(feed), feed) for feed in FEEDS
    )


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite orphaned_data with the orphans' missing parents, excluding the placeholder ID."""
    alerts = data_quality.orphan_alerts(open_book(spark, data_dir))
    return write_and_read_back(data_quality.ORPHAN_ALERTS, alerts)


def dropped_record_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why a record's latest version is excluded from the book, even if it is not logged."""
    book = open_book(spark, data_dir)
    return union_all(data_quality.dropped_records(book, feed) for feed in CHILD_FEEDS)


def issue_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each inverted term and non-positive payment appeared and was corrected."""
    read_history = Dataset(spark, data_dir).history
    return union_all(
        data_quality.issue_timeline(read_history(rule.feed), rule)
        for rule in quality.RULES
    )


def fact_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag until first load for each month's claims, payments and endorsements."""
    read_history = Dataset(spark, data_dir).history
    return union_all(
        data_quality.arrival_lag(read_history(feed), feed) for feed in FACT_FEEDS
    )


def approx_hot_policy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy IDs that skew a feed, such as placeholder IDs and master policies."""
    return estimates.hot_policy_keys(open_book(spark, data_dir))
