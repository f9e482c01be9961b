"""Backfill each stream from a dataset, restarting between batches, and return its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import CLAIMS, FACT_FEEDS, PAYMENTS, POLICIES, Feed
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.plans.book import Book
from coverbook.queries.common import open_book, create_temp_warehouse
from coverbook.sources.archive import restore_csv_files
from coverbook.sources.dataset import Dataset
from coverbook.sources.scratch import create_scratch_folder, stage
from coverbook.sources.warehouse import ADOPTED, Warehouse
from coverbook.streaming import alerts, files, loss_ratios, tables
from coverbook.streaming.replay import replay, assign_nights_to_batches
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import CURRENT, HISTORY

DEFAULT_NUM_BATCHES = 3


def stream_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file once as its delivery arrives and report per-file counts."""
    lines = Dataset(spark, data_dir).csv_lines()
    runner = StreamRunner(
        Warehouse.temporary(spark), inbox=create_scratch_folder(spark)
    )
    for (delivered_at,) in sorted(lines.select("delivered_at").distinct().collect()):
        restore_csv_files(
            lines.filter(col("delivered_at") == timestamp_ntz_literal(delivered_at)),
            runner.inbox,
        )
        files.load_new_files(runner).awaitTermination()
    return files.file_report(runner.warehouse)


def stream_history_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into col_payments in two batches: the earliest snapshot, then the rest."""
    dataset = Dataset(spark, data_dir)
    table = HISTORY[PAYMENTS]
    warehouse = create_temp_warehouse(dataset, [PAYMENTS])
    snapshots = dataset.snapshots(PAYMENTS)
    is_after_first_load = col("loaded_at") > snapshots.agg(F.min("loaded_at")).scalar()
    start = partial(tables.grow_history, feed=PAYMENTS)
    replay(warehouse, {PAYMENTS: snapshots}, is_after_first_load.cast("int"), start)
    return warehouse.read_slices(table, warehouse.slices(table).keys() - {ADOPTED})


def stream_current_claims(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Keep trn_claims up to date from claim versions that arrive out of order."""
    start = partial(tables.keep_current, feed=CLAIMS, book=open_book(spark, data_dir))
    return _replay(spark, data_dir, [CLAIMS], batches, start).read(CURRENT[CLAIMS])


def stream_late_parents(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Buffer streamed claims until their policy arrives and return those that were buffered."""
    warehouse = _replay(
        spark, data_dir, [POLICIES, CLAIMS], batches, alerts.hold_early_claims
    )
    return warehouse.read(alerts.EARLY_CLAIMS)


def stream_quality_alerts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Emit one alert per invalid streamed policy or payment, deduplicating repeated errors."""
    warehouse = _replay(
        spark, data_dir, [POLICIES, PAYMENTS], batches, alerts.raise_quality_alerts
    )
    return warehouse.read(alerts.QUALITY_ALERTS)


def stream_loss_ratio_monthly(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain monthly loss ratios per policy type, retracting values superseded by corrections."""
    source_book = open_book(spark, data_dir)
    # Policies are static, so stage them once and reuse them across stream restarts.
    staged_book = Book(lambda feed: stage(source_book.rows(feed)))
    start = partial(loss_ratios.keep_loss_ratios, book=staged_book)
    warehouse = _replay(spark, data_dir, FACT_FEEDS, batches, start)
    return warehouse.read(loss_ratios.LIVE_LOSS_RATIOS).drop("facts")


def _replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    batches: int,
    start: Callable[[StreamRunner], StreamingQuery],
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    histories = {feed: dataset.history(feed).drop("record_source") for feed in feeds}
    replay(warehouse, histories, assign_nights_to_batches(batches), start)
    return warehouse
