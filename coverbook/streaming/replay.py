"""Backfill a stream by replaying stored tables into its input directory in batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import Feed
from coverbook.session import run_concurrently
from coverbook.sources.filesystem import FileSystem
from coverbook.sources.scratch import create_scratch_folder
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.runner import StreamRunner


def assign_nights_to_batches(num_batches: int) -> Column:
    """Hash whole nightly loads into batches of roughly equal size, ignoring chronological order."""
    return pmod(xxhash64("loaded_at"), lit(num_batches))


def replay(
    warehouse: Warehouse,
    tables: Mapping[Feed, DataFrame],
    batch_col: Column,
    start_query: Callable[[StreamRunner], StreamingQuery],
    partitions: int | None = None,
) -> None:
    """Run a stream over all rows of ``tables``, one batch at a time in ``batch_col`` order.

    The query stops once it has caught up and restarts from its checkpoint for the next batch. The
    checkpoint fixes ``partitions`` (by default the session's setting) for the stream's lifetime.
    """
    spark = warehouse.spark
    scratch_dir = create_scratch_folder(spark)
    staging_dir = f"{scratch_dir}/held"
    inbox = f"{scratch_dir}/inbox"
    _stage_batches(spark, tables, batch_col, staging_dir)

    runner = StreamRunner(warehouse, inbox, partitions=partitions)
    fs = FileSystem(spark, scratch_dir)
    batch_dirs = {
        feed: fs.partitions_in(f"{staging_dir}/{feed.name}", "instalment")
        for feed in tables
    }
    for batch_id in sorted(set().union(*batch_dirs.values()), key=int):
        for feed in tables:
            if batch_id in batch_dirs[feed]:
                fs.make_folder(f"{inbox}/{feed.name}")
                fs.move(batch_dirs[feed][batch_id], f"{inbox}/{feed.name}/{batch_id}")
        start_query(runner).awaitTermination()


def _stage_batches(
    spark: SparkSession,
    tables: Mapping[Feed, DataFrame],
    batch_col: Column,
    staging_dir: str,
) -> None:
    def write_feed(feed: Feed) -> None:
        df = tables[feed].withColumn("instalment", batch_col)
        df.write.partitionBy("instalment").parquet(f"{staging_dir}/{feed.name}")

    run_concurrently(spark, [partial(write_feed, feed) for feed in tables])
