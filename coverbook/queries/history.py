"""Merge a dataset's pending snapshots into its history tables, and analyze both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.analyses import changes, snapshots
from coverbook.feeds import (
    CLAIMS,
    CSV_FEEDS,
    CUSTOMERS,
    ENDORSEMENTS,
    PAYMENTS,
    POLICIES,
    Feed,
)
from coverbook.operators.relational import union_all
from coverbook.plans.history import (
    ChangeRule,
    append_nights,
    compact_history,
    list_load_times,
)
from coverbook.plans.loads import parse_raw_records
from coverbook.queries.common import (
    open_book,
    write_and_read_back,
    create_temp_warehouse,
)
from coverbook.sources.dataset import Dataset


def history_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's unseen customer versions to col_customers and return them."""
    return _append_snapshots(spark, data_dir, CUSTOMERS)


def history_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's unseen policy versions to col_policies and return them."""
    return _append_snapshots(spark, data_dir, POLICIES)


def history_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's unseen claim versions to col_claims and return them."""
    return _append_snapshots(spark, data_dir, CLAIMS)


def history_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's unseen payment versions to col_payments and return them."""
    return _append_snapshots(spark, data_dir, PAYMENTS)


def history_endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each snapshot's unseen endorsement versions to col_endorsements and return them."""
    return _append_snapshots(spark, data_dir, ENDORSEMENTS)


def history_true_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append policy versions that differ from the previous version, including reverts."""
    return _append_snapshots(spark, data_dir, POLICIES, ChangeRule.CHANGED)


def compact_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite col_payments without consecutive duplicate versions."""
    return compact_history(
        create_temp_warehouse(Dataset(spark, data_dir), [PAYMENTS]), PAYMENTS
    )


def snapshot_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each snapshot and report whether their rows conflict."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        snapshots.duplicate_keys(dataset.snapshots(feed), feed) for feed in CSV_FEEDS
    )


def snapshot_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments added, changed or removed between consecutive snapshots."""
    return snapshots.snapshot_differences(
        Dataset(spark, data_dir).snapshots(PAYMENTS), PAYMENTS
    )


def policy_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the policy history as an SCD Type 2 dimension with valid-from and valid-to times."""
    history = Dataset(spark, data_dir).history(POLICIES)
    return write_and_read_back(
        changes.POLICY_DIMENSION, changes.validity_intervals(history, POLICIES)
    )


def customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer field change with its timestamp, old value and new value."""
    return changes.field_changes(Dataset(spark, data_dir).history(CUSTOMERS), CUSTOMERS)


def claims_at_policy_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the policy version on record as of the loss date."""
    return changes.claims_at_policy_version(open_book(spark, data_dir))


def _append_snapshots(
    spark: SparkSession, data_dir: str, feed: Feed, rule: ChangeRule = ChangeRule.UNSEEN
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    pending = dataset.snapshots(feed)
    warehouse = create_temp_warehouse(dataset, [feed])
    return append_nights(
        warehouse,
        feed,
        parse_raw_records(pending, feed),
        list_load_times(pending),
        rule,
    )
