"""Default parameters and dataset helpers shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import FEEDS, Feed
from coverbook.plans.book import HistoryBook
from coverbook.sources.dataset import Dataset
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import HISTORY, Table

# Use fixed dates instead of the system clock so that results are reproducible.
RUN_DATE = date(2026, 6, 15)
LAST_YEAR = RUN_DATE.year - 1
START_OF_YEAR = datetime(RUN_DATE.year, 1, 1)
START_OF_MONTH = datetime(RUN_DATE.year, RUN_DATE.month, 1)


def open_book(spark: SparkSession, data_dir: str) -> HistoryBook:
    """Return a book backed by the dataset's five history tables."""
    return HistoryBook(Dataset(spark, data_dir).history)


def create_temp_warehouse(dataset: Dataset, feeds: Sequence[Feed] = FEEDS) -> Warehouse:
    """Create a temporary warehouse seeded with the dataset's history, without copying the data."""
    warehouse = Warehouse.temporary(dataset.spark)
    for feed in feeds:
        warehouse.adopt(HISTORY[feed], dataset.history_path(feed))
    return warehouse


def write_and_read_back(table: Table, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)
