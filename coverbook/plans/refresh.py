"""End-to-end pipeline entry points: the nightly refresh and the full rebuild."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, expr, lit

from coverbook.feeds import FEEDS
from coverbook.functions.money import MONEY
from coverbook.functions.periods import format_timestamp_column, timestamp_ntz_literal
from coverbook.operators.relational import union_all
from coverbook.plans.current import refresh_current_tables
from coverbook.plans.history import append_nights
from coverbook.plans.loads import load_delivery, read_records
from coverbook.plans.marts import refresh_marts
from coverbook.session import run_concurrently
from coverbook.sources.landing import Delivery, latest_deliveries, list_deliveries
from coverbook.sources.scratch import stage
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import (
    FLAGGED,
    PENDING_ORPHANS,
    HISTORY,
    NIGHTLY_TABLES,
    RAW,
    RUN_RECORD,
)

log = logging.getLogger(__name__)

# Separates the step name from the delivery's size in bytes at load time in a marker name.
SIZE_SEPARATOR = " of bytes "


def nightly_refresh(
    spark: SparkSession,
    landing: str,
    target: str,
    run_date: date,
    max_deliveries: int | None = None,
) -> Warehouse:
    """Ingest pending deliveries into the history tables, then refresh all derived tables.

    The job is safe to interrupt at any point. On restart it resumes from the run record and
    produces the same tables as an uninterrupted run.

    Args:
        spark: The Spark session.
        landing: The landing directory containing the delivered files.
        target: The warehouse root directory.
        run_date: The date that determines the last month and quarter in the marts.
        max_deliveries: Maximum number of deliveries to ingest, to spread a backlog over several
            runs. Derived tables are refreshed only once no deliveries remain pending.

    Raises:
        ValueError: If files were added to a delivery that is already in the history.
    """
    warehouse = Warehouse(spark, target)
    deliveries = list_deliveries(spark, landing)
    _check_no_late_files(warehouse, deliveries)
    completed_steps = warehouse.slices(RUN_RECORD)
    pending = [
        delivery
        for delivery in deliveries
        if _step_name(delivery) not in completed_steps
    ]
    batch = pending[:max_deliveries]
    _ingest(warehouse, batch)
    if len(batch) < len(pending):
        log.info("stopped with %d deliveries still waiting", len(pending) - len(batch))
        return warehouse
    _restore_latest_raw(warehouse, deliveries)
    _refresh_derived_tables(warehouse, run_date)
    return warehouse


def rebuild_all(
    spark: SparkSession, landing: str, target: str, run_date: date
) -> Warehouse:
    """Clear every table, including history, and rebuild from each feed's latest delivery.

    Older deliveries are marked as skipped, so the next nightly refresh ignores them.
    """
    warehouse = Warehouse(spark, target)
    deliveries = list_deliveries(spark, landing)
    latest = list(latest_deliveries(deliveries).values())
    for table in (
        RUN_RECORD,
        *PENDING_ORPHANS.values(),
        *FLAGGED.values(),
        *NIGHTLY_TABLES,
    ):
        warehouse.clear(table)
    warehouse.mark(RUN_RECORD, [_step_name(d) for d in deliveries if d not in latest])
    _ingest(warehouse, latest)
    _refresh_derived_tables(warehouse, run_date)
    return warehouse


def table_report(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and control total (``amount``) of each stored nightly table."""
    feed_by_raw_table = {table: feed for feed, table in RAW.items()}
    table_dfs, default_rows = [], []
    for table in NIGHTLY_TABLES:
        feed = feed_by_raw_table.get(table)
        df = read_records(warehouse, feed) if feed else warehouse.read(table)
        amount = f"CAST({table.amount or 'NULL'} AS {MONEY}) AS amount"
        table_dfs.append(
            df.selectExpr(f"'{table.name}' AS table_name", "1 AS row_count", amount)
        )
        default_rows.append(
            f"('{table.name}', 0, CAST({0 if table.amount else 'NULL'} AS {MONEY}))"
        )
    defaults = warehouse.spark.sql(
        f"VALUES {', '.join(default_rows)} AS blanks (table_name, row_count, amount)"
    )
    return (
        union_all([defaults, *table_dfs])
        .groupBy("table_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount").cast(MONEY).alias("amount"),
        )
    )


def _step_name(delivery: Delivery) -> str:
    return f"{delivery.feed.name}-{delivery.night}"


def _check_no_late_files(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> None:
    """Raise if an ingested delivery has grown, since its late files would be silently missed."""
    markers = (name.partition(SIZE_SEPARATOR) for name in warehouse.slices(RUN_RECORD))
    loaded_sizes = {step: int(size) for step, _, size in markers if size}
    for delivery in deliveries:
        has_grown = delivery.size > loaded_sizes.get(
            _step_name(delivery), delivery.size
        )
        if has_grown and delivery.night in warehouse.slices(HISTORY[delivery.feed]):
            raise ValueError(
                f"{delivery.path} has grown since it was loaded: "
                "move the late files into a delivery of their own"
            )


def _ingest(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> None:
    """Ingest feeds concurrently. They are independent because history appends are not validated."""
    batches = (
        [delivery for delivery in deliveries if delivery.feed is feed] for feed in FEEDS
    )
    run_concurrently(
        warehouse.spark,
        [partial(_ingest_feed, warehouse, batch) for batch in batches if batch],
    )


def _ingest_feed(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> None:
    """Load one feed's deliveries, append them to its history and update the run record.

    Completion is recorded last. If the job stops before then, the load and append are idempotent
    and can be retried.
    """
    feed, snapshot_dfs = deliveries[0].feed, []
    warehouse.mark(
        RUN_RECORD, [f"{_step_name(d)}{SIZE_SEPARATOR}{d.size}" for d in deliveries]
    )
    for delivery in deliveries:
        load_delivery(warehouse, delivery)
        loaded_at = timestamp_ntz_literal(delivery.delivered_at)
        snapshot_dfs.append(
            read_records(warehouse, feed).withColumn("loaded_at", loaded_at)
        )
    snapshots = union_all(snapshot_dfs)
    if feed.file_format == "json":
        # The snapshots are read three times, so stage them to avoid reparsing the raw JSON.
        snapshots = stage(snapshots)
    appended = append_nights(
        warehouse, feed, snapshots, [d.delivered_at for d in deliveries]
    )

    run_record = _build_run_record(
        deliveries, snapshots, appended, warehouse.read(HISTORY[feed])
    )
    step_name = concat("feed", lit("-"), format_timestamp_column("delivered_at"))
    warehouse.put_slices(
        RUN_RECORD, run_record, step_name, [_step_name(d) for d in deliveries]
    )
    log.info("took %d deliveries of %s into history", len(deliveries), feed.name)


def _build_run_record(
    deliveries: Sequence[Delivery],
    accepted: DataFrame,
    appended: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Count the accepted, appended and history rows for each delivery.

    ``history_rows`` is the current history row count minus the rows appended by later deliveries.
    """
    counts = union_all(
        [
            accepted.groupBy(lit("accepted").alias("kind"), "loaded_at").count(),
            appended.groupBy(lit("appended").alias("kind"), "loaded_at").count(),
            history.selectExpr(
                "'history' AS kind", "NULL AS loaded_at", "count(*) AS count"
            ),
        ]
    )

    def count_where(condition: str) -> Column:
        return expr(f"sum(if({condition}, count, 0))")

    appended_later = count_where("kind = 'appended' AND loaded_at > delivered_at")
    load_times = array(
        *(timestamp_ntz_literal(delivery.delivered_at) for delivery in deliveries)
    )
    return (
        counts.withColumn("delivered_at", explode(load_times))
        .groupBy(lit(deliveries[0].feed.name).alias("feed"), "delivered_at")
        .agg(
            count_where("kind = 'accepted' AND loaded_at = delivered_at").alias(
                "accepted"
            ),
            count_where("kind = 'appended' AND loaded_at = delivered_at").alias(
                "appended"
            ),
            (count_where("kind = 'history'") - appended_later).alias("history_rows"),
        )
    )


def _restore_latest_raw(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> None:
    """Reload a feed's latest delivery if an out-of-order delivery overwrote its raw table."""
    for feed, delivery in latest_deliveries(deliveries).items():
        if delivery.night not in warehouse.slices(RAW[feed]):
            load_delivery(warehouse, delivery)


def _refresh_derived_tables(warehouse: Warehouse, run_date: date) -> None:
    """Refresh the current tables, the quality log and the marts from the history tables.

    Marts are versioned by a fingerprint of the history state, so up-to-date ones aren't rewritten.
    """
    history_state = repr([warehouse.slices(table) for table in HISTORY.values()])
    fingerprint = f"history-{hashlib.sha256(history_state.encode()).hexdigest()[:16]}"
    refresh_current_tables(warehouse)
    refresh_marts(warehouse, run_date, f"{fingerprint}-on-{run_date}")
    log.info("current tables, quality log and marts are up to date for %s", run_date)
