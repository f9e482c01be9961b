"""Run the end-to-end pipeline on a dataset's archived deliveries, from raw files to marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import FEEDS, PAYMENTS, Feed
from coverbook.plans import refresh
from coverbook.plans.sql_functions import open_warehouse, trace_policies
from coverbook.queries.common import LAST_YEAR, RUN_DATE, create_temp_warehouse
from coverbook.session import new_isolated_session
from coverbook.sources.archive import restore_landing
from coverbook.sources.dataset import Dataset
from coverbook.sources.landing import Delivery, list_deliveries
from coverbook.sources.scratch import create_scratch_folder
from coverbook.tables import RUN_RECORD


def rebuild_all(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rebuild all 21 tables from only the latest files and report row counts and amounts."""
    landing_dir = restore_landing(Dataset(spark, data_dir), newest_only=True)
    warehouse = refresh.rebuild_all(
        spark, landing_dir, create_scratch_folder(spark), run_date
    )
    return refresh.table_report(warehouse)


def nightly_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest every delivery into the history tables, refresh all 21 tables and report on them."""
    dataset = Dataset(spark, data_dir)
    landing_dir = restore_landing(dataset)
    warehouse_dir = create_temp_warehouse(dataset).root
    return refresh.table_report(
        refresh.nightly_refresh(spark, landing_dir, warehouse_dir, run_date)
    )


def nightly_refresh_resume(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stop the refresh before the final night's payments, resume it and return the run record."""
    dataset = Dataset(spark, data_dir)
    landing_dir = restore_landing(dataset)
    warehouse_dir = create_temp_warehouse(dataset).root
    delivery_limit = _count_deliveries_before_last(
        list_deliveries(spark, landing_dir), PAYMENTS
    )
    refresh.nightly_refresh(
        spark, landing_dir, warehouse_dir, run_date, max_deliveries=delivery_limit
    )
    return refresh.nightly_refresh(spark, landing_dir, warehouse_dir, run_date).read(
        RUN_RECORD
    )


def warehouse_sql_session(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, year: int = LAST_YEAR
) -> DataFrame:
    """Refresh a warehouse, open it in a new session, and trace each policy through its layers."""
    dataset = Dataset(spark, data_dir)
    sql_session = new_isolated_session(spark)
    landing_dir = restore_landing(dataset)
    warehouse_dir = create_temp_warehouse(dataset).root
    refresh.nightly_refresh(spark, landing_dir, warehouse_dir, run_date)
    open_warehouse(sql_session, warehouse_dir)
    return trace_policies(sql_session, year)


def _count_deliveries_before_last(deliveries: Sequence[Delivery], feed: Feed) -> int:
    """Count the deliveries that precede the final night's ``feed`` delivery in load order."""
    earlier_feeds = FEEDS[: FEEDS.index(feed)]
    return sum(
        delivery.delivered_at < deliveries[-1].delivered_at
        or delivery.feed in earlier_feeds
        for delivery in deliveries
    )
