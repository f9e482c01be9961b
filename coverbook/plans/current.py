"""Incrementally refresh the five current tables from the history tables.

Histories are append-only and parents are never deleted, so a valid version stays valid. A refresh
therefore processes only the batches appended since the last refresh, plus any pending orphans, and
writes only the ids that changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from coverbook.feeds import CUSTOMERS, FACT_FEEDS, POLICIES, Feed
from coverbook.operators.joins import join_null_safe, split_orphans
from coverbook.operators.versions import (
    compare_by_key,
    latest_version,
    find_superseding_versions,
)
from coverbook.plans.book import Book, HistoryBook, filter_positive_amounts
from coverbook.plans.quality import RULES, feed_issues, replace_log_slices
from coverbook.session import run_concurrently
from coverbook.sources.scratch import materialize, stage
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import CURRENT, FLAGGED, PENDING_ORPHANS, HISTORY


def refresh_current(warehouse: Warehouse, feed: Feed, parents: Book) -> DataFrame:
    """Upsert a feed's stored history into its current table and replace its quality log rows.

    A row is updated only when a valid version supersedes it, and is never deleted. History slices
    are marked as merged last, so an interrupted refresh is retried on the next run.

    Args:
        warehouse: Holds the feed's history, its current table and the quality log.
        feed: The feed to refresh.
        parents: The book used to look up the feed's parent records.
    """
    table = CURRENT[feed]
    unmerged = _find_unmerged_slices(warehouse, feed)
    valid = incoming = warehouse.read_slices(HISTORY[feed], unmerged).select(
        *table.columns
    )
    if parent := feed.parent:
        candidates = incoming.unionByName(warehouse.read(PENDING_ORPHANS[feed]))
        valid, orphans = split_orphans(candidates, parents.ids(parent), parent.key)

    valid = filter_positive_amounts(valid, feed)
    if any(warehouse.slices(table).values()):
        upserts = stage(
            find_superseding_versions(warehouse.read(table), valid, table.key)
        )
        if not upserts.isEmpty():
            warehouse.patch(table, upserts.select(*table.key, "new.*"))
    else:
        warehouse.rewrite(table, latest_version(valid, table.key))
    if parent:
        warehouse.replace(PENDING_ORPHANS[feed], orphans.distinct())
        flagged = _append_flagged_versions(warehouse, feed, incoming)
        pending_orphans = warehouse.read(PENDING_ORPHANS[feed])
        replace_log_slices(
            warehouse, [feed], feed_issues(feed, flagged, pending_orphans)
        )
    warehouse.mark(table, unmerged.values())
    return warehouse.read(table)


def _find_unmerged_slices(warehouse: Warehouse, feed: Feed) -> dict[str, str]:
    """Map each history slice not yet merged into the current table to its merge marker."""
    merged = warehouse.slices(CURRENT[feed])
    parts = warehouse.slices(HISTORY[feed])
    markers = {
        slice_name: f"merged {part}" for slice_name, part in parts.items() if part
    }
    return {
        slice_name: marker
        for slice_name, marker in markers.items()
        if marker not in merged
    }


def _append_flagged_versions(
    warehouse: Warehouse, feed: Feed, incoming: DataFrame
) -> DataFrame:
    """Add incoming versions that violate a rule to the flagged table and return the full table."""
    table = FLAGGED[feed]
    if violation_sql := " OR ".join(
        f"({rule.violated_when})" for rule in RULES if rule.feed is feed
    ):
        violations = table.conform(incoming.filter(violation_sql))
        warehouse.replace(table, warehouse.read(table).union(violations).distinct())
    return warehouse.read(table)


def refresh_current_tables(warehouse: Warehouse) -> None:
    """Refresh the current tables and the quality log, processing parents before their children.

    A feed is skipped if neither its history nor its parent table has changed.
    """

    def refresh_if_stale(feed: Feed) -> None:
        parent_parts = (
            warehouse.slices(CURRENT[feed.parent]).values() if feed.parent else ()
        )
        parent_marker = (
            f"checked against {max(filter(None, parent_parts), default='no parents')}"
        )
        if _find_unmerged_slices(
            warehouse, feed
        ) or parent_marker not in warehouse.slices(CURRENT[feed]):
            refresh_current(warehouse, feed, Book.stored_in(warehouse))
            warehouse.mark(CURRENT[feed], [parent_marker])

    refresh_if_stale(CUSTOMERS)
    refresh_if_stale(POLICIES)
    run_concurrently(
        warehouse.spark, [partial(refresh_if_stale, feed) for feed in FACT_FEEDS]
    )


def merge_changes(
    warehouse: Warehouse, history_book: HistoryBook, feed: Feed
) -> DataFrame:
    """Upsert changes into a feed's current table and return it with each row's ``action``.

    The action is inserted, updated or unchanged. Existing ids are never deleted.
    """
    table = CURRENT[feed]
    diff = compare_by_key(warehouse.read(table), history_book.rows(feed), table.key)
    changes = materialize(diff.filter("action IN ('inserted', 'updated')"))
    warehouse.patch(table, changes)
    actions = changes.select(*table.key, "action")
    merged = join_null_safe(warehouse.read(table), actions, table.key, "left")
    return merged.fillna({"action": "unchanged"})
