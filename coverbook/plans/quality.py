"""The data quality log. Rules check every version, so issues stay logged after a correction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from coverbook.feeds import CHILD_FEEDS, PAYMENTS, POLICIES, Feed
from coverbook.operators.relational import union_all
from coverbook.plans.book import HistoryBook
from coverbook.session import run_concurrently
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import CURRENT, QUALITY_LOG


@dataclass(frozen=True)
class Rule:
    """A row-level quality check: a SQL predicate for violations, and the details to log."""

    feed: Feed
    violated_when: str
    reason: str
    action_taken: str


# Reasons and actions written to the log. Downstream alerts match on these exact strings.
INVERTED_TERM = Rule(
    POLICIES,
    violated_when="expiration_date < effective_date",
    reason="expiration_date before effective_date",
    action_taken="transform data and alert",
)
NON_POSITIVE_PAYMENT = Rule(
    PAYMENTS,
    violated_when="payment_amount <= 0",
    reason="negative or zero value",
    action_taken="remove from transform and alert",
)
ORPHAN_REASON = "missing parent in {parent_table} "
ORPHAN_ACTION = "record not transformed"

RULES = (INVERTED_TERM, NON_POSITIVE_PAYMENT)


def rule_issues(history: DataFrame, rule: Rule) -> DataFrame:
    """Return one log row for each record with a version that violates the rule."""
    violating_ids = history.filter(rule.violated_when).select(rule.feed.key).distinct()
    return _to_log_rows(violating_ids, rule.feed, lit(rule.reason), rule.action_taken)


def orphan_issues(orphans: DataFrame, feed: Feed) -> DataFrame:
    """Return one log row for each distinct pair of orphan id and missing parent id."""
    parent = feed.parent
    reason_prefix = lit(ORPHAN_REASON.format(parent_table=CURRENT[parent].name))
    reason = concat(reason_prefix, col(parent.key).cast("string"))
    return _to_log_rows(
        orphans.select(feed.key, parent.key).distinct(), feed, reason, ORPHAN_ACTION
    )


def feed_issues(feed: Feed, history: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return all distinct issues for a feed. A record may violate several rules."""
    violations = [rule_issues(history, rule) for rule in RULES if rule.feed is feed]
    return union_all([*violations, orphan_issues(orphans, feed)])


def quality_issues(book: HistoryBook, feeds: Sequence[Feed] = CHILD_FEEDS) -> DataFrame:
    """Return the issues found in the full history of each feed."""
    return union_all(
        feed_issues(feed, book.table(feed), book.orphans(feed)) for feed in feeds
    )


def replace_log_slices(
    warehouse: Warehouse, feeds: Sequence[Feed], issues: DataFrame
) -> None:
    """Overwrite only the given feeds' log slices, clearing those that have no issues."""
    slice_names = [CURRENT[feed].name for feed in feeds]
    warehouse.put_slices(QUALITY_LOG, issues, col("table_name"), slice_names)


def refresh_log(
    warehouse: Warehouse, book: HistoryBook, feeds: Sequence[Feed] = CHILD_FEEDS
) -> DataFrame:
    """Rebuild the feeds' log rows from their full histories and return the entire log."""
    replace_log_slices(warehouse, feeds, quality_issues(book, feeds))
    return warehouse.read(QUALITY_LOG)


def exclude_logged(issues: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Return issues not yet logged. Null ids never match, so their issues always count as new."""
    return issues.join(quality_log, ["table_name", "table_id", "reason"], "left_anti")


def append_new_issues(warehouse: Warehouse, book: HistoryBook, run: str) -> DataFrame:
    """Append issues that are not yet logged and return them. Resolved issues stay in the log.

    This maintains the log as an audit trail instead of overwriting it. ``run`` is the idempotency
    key: repeating a completed run appends nothing.
    """
    # Supplement each feed's existing slice, so overwriting that slice also removes these rows.
    slice_names = {feed: f"{CURRENT[feed].name}+{run}" for feed in CHILD_FEEDS}
    quality_log = warehouse.read(QUALITY_LOG)
    committed = warehouse.slices(QUALITY_LOG)
    issues_by_slice = {
        slice_names[f]: quality_issues(book, [f])
        for f in CHILD_FEEDS
        if slice_names[f] not in committed
    }

    def append_slice(name: str) -> None:
        warehouse.put_slice(
            QUALITY_LOG, exclude_logged(issues_by_slice[name], quality_log), name
        )

    run_concurrently(
        warehouse.spark, [partial(append_slice, name) for name in issues_by_slice]
    )
    return warehouse.read_slices(QUALITY_LOG, slice_names.values())


def _to_log_rows(
    records: DataFrame, feed: Feed, reason: Column, action_taken: str
) -> DataFrame:
    issues = records.select(
        lit(CURRENT[feed].name), feed.key, reason, lit(action_taken)
    )
    return issues.toDF(*QUALITY_LOG.columns)
