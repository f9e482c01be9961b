"""Incrementally update the customer risk mart without re-aggregating all facts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from coverbook.feeds import CUSTOMERS, FACT_FEEDS, FEEDS, POLICIES
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.operators.joins import SkewAwareJoin, join_null_safe
from coverbook.operators.relational import roll_up, union_all
from coverbook.operators.versions import compare_by_key, latest_version
from coverbook.plans.book import HistoryBook
from coverbook.plans.ledger import LEDGER_KEY, MEASURES, has_valid_amount, sum_ledger
from coverbook.plans.marts import customer_risk, customer_risk_rows
from coverbook.sources.scratch import materialize, stage
from coverbook.sources.warehouse import DELETED, Warehouse
from coverbook.tables import CUSTOMER_RISK

ACCOUNT_KEY = CUSTOMER_RISK.key
OLD, NEW = -1, 1
MIN_LOADED_AT = datetime(1900, 1, 1)


def customer_risk_changes(
    mart: DataFrame, book: HistoryBook, since: datetime
) -> DataFrame:
    """Compute the inserts, updates and deletes for a mart built from versions before ``since``.

    The measures are additive, so each potentially changed fact has its old amount subtracted and
    its new amount added. The fact histories are scanned, but only those facts' versions are
    deduplicated and aggregated, and only the rows of affected customers are compared.
    """
    is_recent = col("loaded_at") >= timestamp_ntz_literal(since)
    owners = _policy_owners(book, since)
    reassigned = stage(owners.filter("size(sides) = 1").drop("sides"))
    deltas = stage(_fact_deltas(book, owners, reassigned, is_recent))

    updated_customers = book.table(CUSTOMERS).filter(is_recent)
    affected_ids = union_all(
        df.select("customer_id") for df in (deltas, reassigned, updated_customers)
    )
    affected_ids = stage(affected_ids.distinct())

    old_rows = mart.join(affected_ids, "customer_id", "left_semi")
    accounts = (
        owners.filter(array_contains("sides", NEW)).select(*ACCOUNT_KEY).distinct()
    )
    accounts = accounts.join(affected_ids, "customer_id", "left_semi")
    amounts = old_rows.select(*ACCOUNT_KEY, *MEASURES).unionByName(deltas)
    totals = roll_up(
        join_null_safe(accounts, amounts, ACCOUNT_KEY, "left"), ACCOUNT_KEY, MEASURES
    )

    return _diff_customer_risk(old_rows, customer_risk_rows(book, totals))


def apply_changes(warehouse: Warehouse, changes: DataFrame, checkpoint: str) -> None:
    """Write only the changed rows. They are full rows, not deltas, so the write is idempotent."""
    patch_rows = changes.withColumn(DELETED, col("action") == "deleted")
    warehouse.patch(CUSTOMER_RISK, patch_rows, checkpoint)


def update_customer_risk(warehouse: Warehouse, book: HistoryBook) -> DataFrame:
    """Update the stored mart from the book and return the changes.

    The mart's checkpoint holds a ``loaded_at`` watermark and the number of versions processed. If
    the book's count up to the watermark matches, only later versions are processed. Otherwise, as
    for a new mart or after a late-arriving batch, the mart is diffed against a full rebuild.
    """
    mart = warehouse.read(CUSTOMER_RISK)
    checkpoint = warehouse.last_note(CUSTOMER_RISK)
    watermark_iso, _, checkpoint_count = checkpoint.partition(" ")
    watermark = (
        datetime.fromisoformat(watermark_iso) if watermark_iso else MIN_LOADED_AT
    )
    load_times = union_all(book.table(feed).select("loaded_at") for feed in FEEDS)
    is_old = col("loaded_at") <= timestamp_ntz_literal(watermark)
    old_count, total_count, max_loaded_at = load_times.agg(
        count_if(is_old), count("*"), F.max("loaded_at")
    ).first()

    if checkpoint_count != str(old_count):
        changes = _diff_customer_risk(mart, customer_risk(book))
    elif old_count < total_count:
        changes = customer_risk_changes(
            mart, book, watermark + timedelta(microseconds=1)
        )
    else:
        return mart.selectExpr("'' AS action", "*").limit(0)
    changes = materialize(changes)
    apply_changes(
        warehouse,
        changes,
        f"{(max_loaded_at or MIN_LOADED_AT).isoformat()} {total_count}",
    )
    return changes


def _diff_customer_risk(old: DataFrame, new: DataFrame) -> DataFrame:
    diff = compare_by_key(old, new, ACCOUNT_KEY)
    return diff.filter("action != 'unchanged'").select("action", *CUSTOMER_RISK.columns)


def _policy_owners(book: HistoryBook, since: datetime) -> DataFrame:
    """Return each policy's customer and type, with the ``sides`` (old, new) they appear on."""
    columns = ["policy_id", *ACCOUNT_KEY]
    old = (
        book.known_before(since).select(POLICIES, columns).withColumn("side", lit(OLD))
    )
    new = book.select(POLICIES, columns).withColumn("side", lit(NEW))
    sides = array_distinct(array(F.min("side"), F.max("side")))
    return stage(old.unionByName(new).groupBy(*columns).agg(sides.alias("sides")))


def _fact_deltas(
    book: HistoryBook, owners: DataFrame, reassigned: DataFrame, is_recent: Column
) -> DataFrame:
    """Compute per-account deltas (new minus old) from facts with a new version or policy owner."""
    versions = book.stored_facts().filter(has_valid_amount())
    fact_keys = versions.select(*LEDGER_KEY, "policy_id")
    reassigned_facts = SkewAwareJoin.measure(
        fact_keys, reassigned, "policy_id"
    ).keep_with_parent(fact_keys, reassigned)
    affected_keys = union_all(
        df.select(*LEDGER_KEY) for df in (versions.filter(is_recent), reassigned_facts)
    )
    candidates = join_null_safe(
        versions, stage(affected_keys.distinct()), LEDGER_KEY, "left_semi"
    )

    with_owners = book.link(*FACT_FEEDS).join(candidates, owners)
    exploded = with_owners.withColumn("side", explode("sides"))
    visible_versions = exploded.filter((col("side") == NEW) | ~is_recent).drop("sides")
    latest = latest_version(visible_versions, [*LEDGER_KEY, "side"])
    return sum_ledger(latest.withColumn("amount", expr("amount * side")), ACCOUNT_KEY)
