"""Build each feed's append-only version history from its nightly snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coverbook.feeds import Feed
from coverbook.functions.periods import format_timestamp_column, stamp_of
from coverbook.functions.text import normalize_status
from coverbook.operators.joins import prefilter_by_ids
from coverbook.operators.versions import (
    changed_versions,
    deduplicate_by_key,
    drop_consecutive_duplicates,
    unseen_versions,
)
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import HISTORY, RAW


class ChangeRule(Enum):
    """Change detection strategy that decides whether a snapshot row is a new version.

    ``UNSEEN``, used by the nightly job, appends rows that match no earlier version. It misses
    reverts to an older value and appends rows containing a null on every load. ``UNSEEN_NULL_SAFE``
    uses null-safe equality. ``CHANGED`` is also null-safe but compares only with the latest
    version, so it records every change and nothing else.
    """

    UNSEEN = "unseen"
    UNSEEN_NULL_SAFE = "unseen_null_safe"
    CHANGED = "changed"


def normalize_status_column(df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize the feed's status column, if it has one."""
    return (
        df.withColumn(feed.status, normalize_status(feed.status)) if feed.status else df
    )


def dedupe_snapshots(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Keep the greatest raw row per key and load time, so the result is deterministic."""
    df = snapshots.select(*feed.columns, "loaded_at")
    return normalize_status_column(
        deduplicate_by_key(df, [*feed.snapshot_key, "loaded_at"]), feed
    )


def new_versions(
    snapshots: DataFrame,
    history: DataFrame,
    feed: Feed,
    rule: ChangeRule = ChangeRule.UNSEEN,
) -> DataFrame:
    """Return the versions to append to the history from one or more typed nightly snapshots.

    The history is prefiltered by the snapshots' ids, so shuffle cost scales with the snapshots.
    """
    history = prefilter_by_ids(history, snapshots, feed.key)
    candidates = dedupe_snapshots(snapshots, feed)
    if rule is ChangeRule.CHANGED:
        versions = changed_versions(
            candidates, history, feed.snapshot_key, feed.columns
        )
    else:
        null_safe = rule is ChangeRule.UNSEEN_NULL_SAFE
        versions = unseen_versions(candidates, history, feed.columns, null_safe)
    return versions.withColumn("record_source", lit(RAW[feed].name))


def list_load_times(snapshots: DataFrame) -> list[datetime]:
    """Return the snapshots' distinct load times, one per nightly batch, oldest first."""
    return sorted(
        load_time for (load_time,) in snapshots.select("loaded_at").distinct().collect()
    )


def append_nights(
    warehouse: Warehouse,
    feed: Feed,
    snapshots: DataFrame,
    nights: Sequence[datetime],
    rule: ChangeRule = ChangeRule.UNSEEN,
) -> DataFrame:
    """Append the batches for ``nights`` to the history in order and return their new versions.

    All batches are processed in one pass over the history. Each is committed as its own slice, and
    committed batches are skipped, so a restart neither loses nor duplicates versions.
    """
    table = HISTORY[feed]
    slice_column = format_timestamp_column("loaded_at")
    slice_names = [stamp_of(load_time) for load_time in nights]
    committed = warehouse.slices(table)
    if pending := [name for name in slice_names if name not in committed]:
        if len(pending) < len(slice_names):
            snapshots = snapshots.filter(slice_column.isin(pending))
        versions = new_versions(snapshots, warehouse.read(table), feed, rule)
        warehouse.put_slices(table, versions, slice_column, pending)
    return warehouse.read_slices(table, slice_names)


def merge_snapshots_into_history(
    warehouse: Warehouse, feed: Feed, snapshots: DataFrame
) -> None:
    """Append snapshots that may include late-arriving rows for the latest stored batch.

    A batch that is already stored is recomputed from its existing versions and the late rows.
    The operation is idempotent.

    Raises:
        ValueError: If rows arrive for a stored batch after a later one was committed without them.
    """
    table = HISTORY[feed]
    stored_slices = list(warehouse.slices(table))
    incoming_slices = list(map(stamp_of, list_load_times(snapshots)))
    unchanged_slices = [name for name in stored_slices if name not in incoming_slices]
    if unchanged_slices != stored_slices[: len(unchanged_slices)]:
        raise ValueError(
            f"late rows for {table.name}: nights after {incoming_slices[0]} are already settled"
        )
    to_reprocess = warehouse.read_slices(table, stored_slices[len(unchanged_slices) :])
    candidates = snapshots.unionByName(to_reprocess, allowMissingColumns=True)
    versions = new_versions(
        candidates, warehouse.read_slices(table, unchanged_slices), feed
    )
    warehouse.put_slices(
        table, versions, format_timestamp_column("loaded_at"), incoming_slices
    )


def dedupe_history(history: DataFrame, feed: Feed) -> DataFrame:
    """Drop consecutive duplicate versions from a history, keeping all rows with a null id."""
    rows_with_id = history.filter(f"{feed.key} IS NOT NULL")
    changes = drop_consecutive_duplicates(
        rows_with_id, [feed.key], feed.attributes, ["loaded_at", *feed.attributes]
    )
    return changes.unionByName(history.filter(f"{feed.key} IS NULL"))


def compact_history(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Rewrite a history table to remove the duplicates that rows with nulls add on every load."""
    table = HISTORY[feed]
    warehouse.rewrite(table, dedupe_history(warehouse.read(table), feed))
    return warehouse.read(table)
