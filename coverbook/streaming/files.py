"""Ingest each CSV file exactly once as it arrives in the landing directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import CSV_FEEDS, Feed
from coverbook.functions.money import MONEY, money_sum_sql
from coverbook.operators.relational import union_all
from coverbook.session import run_concurrently
from coverbook.sources.csv_files import mark_headers, parse_csv_lines, read_lines
from coverbook.sources.landing import feed_from_path, file_name_from_path
from coverbook.sources.records import skip_bad_rows
from coverbook.sources.scratch import materialize
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import Table

RECEIVED = {
    feed: Table(f"received_{feed.name}", {**feed.types, "file_name": "string"})
    for feed in CSV_FEEDS
}

RECEIVED_FILES = Table(
    "received_files",
    {
        "file_name": "string",
        "feed": "string",
        "accepted": "bigint",
        "skipped": "bigint",
        "amount": MONEY,
    },
)


def load_new_files(runner: StreamRunner) -> StreamingQuery:
    """Append each new CSV file's valid records to its feed's table and log per-file counts.

    The runner's inbox must be a landing directory. The checkpoint tracks processed files.
    """
    warehouse = runner.warehouse

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        lines = materialize(
            mark_headers(batch_df).withColumn(
                "file_name", file_name_from_path("file_path")
            )
        )

        def append_feed(feed: Feed) -> None:
            records = lines.filter(f"feed = '{feed.name}' AND NOT is_header")
            warehouse.put_slice(
                RECEIVED[feed],
                skip_bad_rows(parse_csv_lines(records, feed)),
                batch_name,
            )

        run_concurrently(
            batch_df.sparkSession, [partial(append_feed, feed) for feed in CSV_FEEDS]
        )
        accepted = {
            feed: warehouse.read_slices(RECEIVED[feed], [batch_name])
            for feed in CSV_FEEDS
        }
        warehouse.put_slice(RECEIVED_FILES, _file_counts(lines, accepted), batch_name)

    stream_df = read_lines(runner.reader(), runner.inbox)
    stream_df = stream_df.withColumn("feed", feed_from_path("file_path"))
    csv_lines = stream_df.filter(col("feed").isin([feed.name for feed in CSV_FEEDS]))
    return runner.start("new_files", csv_lines, write_batch)


def file_report(warehouse: Warehouse) -> DataFrame:
    """Return ingestion totals per file name and feed, summed across parts and deliveries."""
    sums = (F.sum(column).alias(column) for column in ("accepted", "skipped", "amount"))
    file_totals = warehouse.read(RECEIVED_FILES).groupBy("file_name", "feed").agg(*sums)
    return RECEIVED_FILES.conform(file_totals)


def _file_counts(
    lines: DataFrame, accepted_by_feed: dict[Feed, DataFrame]
) -> DataFrame:
    """Count and total each file's accepted records; other non-header lines count as skipped."""
    received = lines.selectExpr("file_name", "feed", "int(NOT is_header) AS sent")
    accepted = union_all(
        df.selectExpr(
            "file_name",
            f"'{feed.name}' AS feed",
            "1 AS stored",
            f"{feed.amount or 'NULL'} AS amount",
        )
        for feed, df in accepted_by_feed.items()
    )
    has_amounts = col("feed").isin(
        [feed.name for feed in accepted_by_feed if feed.amount]
    )
    return (
        received.unionByName(accepted, allowMissingColumns=True)
        .groupBy("file_name", "feed")
        .agg(
            count("stored").alias("accepted"),
            expr("sum(sent) - count(stored) AS skipped"),
            when(has_amounts, expr(money_sum_sql("amount"))).alias("amount"),
        )
    )
