"""Incrementally update history and current tables from a stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import Feed
from coverbook.operators.versions import latest_version
from coverbook.plans.book import Book, filter_positive_amounts
from coverbook.plans.history import merge_snapshots_into_history
from coverbook.plans.loads import parse_raw_records
from coverbook.sources.dataset import snapshot_types
from coverbook.sources.scratch import stage
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import CURRENT


def grow_history(runner: StreamRunner, feed: Feed) -> StreamingQuery:
    """Append streamed snapshots to the feed's history table.

    Nightly snapshots must arrive in chronological order, so each batch reads all available files.
    A batch may contain several snapshots, and a snapshot may span batches. Rows from an older
    snapshot fail the query.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        merge_snapshots_into_history(
            runner.warehouse, feed, parse_raw_records(batch_df, feed)
        )

    snapshots = replace(runner, files_per_batch=None).read(feed, snapshot_types(feed))
    return runner.start(f"history_{feed.name}", snapshots, write_batch)


def keep_current(runner: StreamRunner, feed: Feed, book: Book) -> StreamingQuery:
    """Upsert streamed versions into the feed's current table, regardless of arrival order.

    The state store holds the latest version of each ID, so a batch never reads the table and
    writes only the IDs it contains. The state is seeded from the table when the query first
    starts, so the stream can take over from a batch job.

    Args:
        runner: Provides the input stream and the target warehouse.
        feed: The feed to process.
        book: Provides the parent records, which are static while the stream runs.
    """
    table = CURRENT[feed]
    name = f"current_{feed.name}"
    versions = filter_positive_amounts(runner.read(feed), feed)
    if feed.parent:
        parent_ids = stage(book.ids(feed.parent))
        versions = runner.link([feed], parent_ids).keep_with_parent(
            versions, parent_ids
        )
    latest = latest_version(
        versions.unionByName(runner.read_once(name, table)), table.key
    )
    return runner.start(
        name, latest, lambda batch_df, _: runner.warehouse.patch(table, batch_df)
    )
