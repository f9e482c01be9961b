"""Load a dataset's latest archived delivery into a raw table, or quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import CLAIMS, CUSTOMERS, ENDORSEMENTS, PAYMENTS, POLICIES, Feed
from coverbook.plans.loads import load_latest
from coverbook.plans.quarantine import quarantine_lines, quarantine_objects
from coverbook.sources.archive import restore_landing
from coverbook.sources.dataset import Dataset
from coverbook.sources.warehouse import Warehouse


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw_customers with the valid records from the latest CSV delivery."""
    return _load(spark, data_dir, CUSTOMERS)


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw_policies with the valid records from the latest CSV delivery."""
    return _load(spark, data_dir, POLICIES)


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw_claims with the valid records from the latest CSV delivery."""
    return _load(spark, data_dir, CLAIMS)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw_payments with the valid records from the latest CSV delivery."""
    return _load(spark, data_dir, PAYMENTS)


def load_endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite raw_endorsements with the latest JSON delivery and return typed records."""
    return _load(spark, data_dir, ENDORSEMENTS)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected CSV lines from all deliveries, with their location and reason."""
    return quarantine_lines(
        Warehouse.temporary(spark), Dataset(spark, data_dir).csv_lines()
    )


def load_json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed JSON files and unparsable endorsements; return locations and reasons."""
    files = Dataset(spark, data_dir).json_files()
    return quarantine_objects(Warehouse.temporary(spark), files).drop("variant_col")


def _load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    landing = restore_landing(Dataset(spark, data_dir), [feed], newest_only=True)
    return load_latest(Warehouse.temporary(spark), landing, feed)
