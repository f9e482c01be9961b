"""Build and update the current tables from a dataset's history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import CLAIMS, CUSTOMERS, ENDORSEMENTS, PAYMENTS, POLICIES, Feed
from coverbook.plans.current import merge_changes, refresh_current
from coverbook.queries.common import START_OF_YEAR, open_book, create_temp_warehouse
from coverbook.sources.dataset import Dataset
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import CURRENT


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest version into trn_customers."""
    return _refresh(spark, data_dir, CUSTOMERS)


def current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each policy's latest version with a customer into trn_policies; log issues."""
    return _refresh(spark, data_dir, POLICIES)


def current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each claim's latest positive version with a policy into trn_claims; log orphans."""
    return _refresh(spark, data_dir, CLAIMS)


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each payment's latest positive version with a policy into trn_payments; log issues."""
    return _refresh(spark, data_dir, PAYMENTS)


def current_endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each endorsement's latest version with a policy into trn_endorsements; log orphans."""
    return _refresh(spark, data_dir, ENDORSEMENTS)


def upsert_claim_changes(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_YEAR
) -> DataFrame:
    """Merge changes from ``since`` onward into trn_claims and return each claim's merge action."""
    warehouse = Warehouse.temporary(spark)
    book = open_book(spark, data_dir)
    warehouse.replace(CURRENT[CLAIMS], book.known_before(since).rows(CLAIMS))
    return merge_changes(warehouse, book, CLAIMS)


def _refresh(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_temp_warehouse(Dataset(spark, data_dir), [feed])
    return refresh_current(warehouse, feed, parents=open_book(spark, data_dir))
