"""Load delivered files into the raw tables, which hold one snapshot per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coverbook.feeds import Feed
from coverbook.sources.csv_files import read_csv_snapshot
from coverbook.sources.json_files import parse_json_objects, read_json_objects
from coverbook.sources.landing import Delivery, latest_deliveries, list_deliveries
from coverbook.sources.records import skip_bad_rows
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import RAW

BYTES_PER_TASK = 32 * 2**20


def load_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Overwrite a feed's raw table with a delivery, tolerating bad records and corrupt files."""
    if delivery.feed.file_format == "csv":
        df = read_csv_snapshot(warehouse.spark, delivery.path, delivery.feed)
    else:
        df = read_json_objects(warehouse.spark, delivery.path)
    # Spark counts each file as at least 4 MB, so small files produce many tiny partitions. Coalesce
    # to avoid tiny tasks here and a small-files problem for readers of the raw table.
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism, delivery.size // BYTES_PER_TASK
    )
    warehouse.replace(RAW[delivery.feed], df.coalesce(num_partitions), delivery.night)


def load_latest(warehouse: Warehouse, landing_path: str, feed: Feed) -> DataFrame:
    """Load a feed's latest delivery, even if it was loaded before, and return its records."""
    if delivery := latest_deliveries(
        list_deliveries(warehouse.spark, landing_path)
    ).get(feed):
        load_delivery(warehouse, delivery)
    return read_records(warehouse, feed)


def parse_raw_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse raw JSON into typed columns, skipping bad records. CSV rows are returned unchanged."""
    if feed.file_format == "csv":
        return raw_df
    return skip_bad_rows(parse_json_objects(raw_df, feed)).drop("variant_col")


def read_records(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's raw table as typed records."""
    return parse_raw_records(warehouse.read(RAW[feed]), feed)
