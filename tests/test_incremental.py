"""Tests that incremental jobs match a full rebuild and are idempotent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import desc, least, lit

from coverbook.feeds import CLAIMS, CUSTOMERS, FEEDS, PAYMENTS
from coverbook.plans import marts, quality
from coverbook.plans.book import Book
from coverbook.plans.current import (
    merge_changes,
    refresh_current,
    refresh_current_tables,
)
from coverbook.plans.incremental import apply_changes, update_customer_risk
from coverbook.queries.catalog import load_reference_sql
from coverbook.queries.common import open_book
from coverbook.streaming.replay import assign_nights_to_batches
from coverbook.tables import CURRENT, CUSTOMER_RISK, HISTORY, QUALITY_LOG
from tests.compare import assert_matches_sql, collect_sorted

CUTOFF = datetime(2025, 3, 1)


def test_incremental_refresh_of_current_tables_matches_full_rebuild(
    spark, warehouse, dirty_data
):
    book = open_book(spark, dirty_data)
    # The first batch is small, so most parent records arrive after some of their child records.
    batch_id_col = least(assign_nights_to_batches(8), lit(2))
    for batch_id in range(3):
        for feed in FEEDS:
            versions = book.table(feed).filter(batch_id_col == batch_id)
            warehouse.put_slice(HISTORY[feed], versions, f"step-{batch_id}")
        refresh_current_tables(warehouse)
    for feed in FEEDS:
        sql = load_reference_sql(f"current_{feed.name}")
        assert_matches_sql(warehouse.read(CURRENT[feed]), dirty_data, sql)
    assert_matches_sql(
        warehouse.read(QUALITY_LOG), dirty_data, load_reference_sql("quality_log")
    )

    # A nightly load that updates one payment writes only that row; other tables are unchanged.
    before = {feed: warehouse.slices(CURRENT[feed]) for feed in FEEDS}
    payment = warehouse.read(CURRENT[PAYMENTS]).orderBy(desc("payment_id")).limit(1)
    lineage = {"loaded_at": lit("2027-01-01"), "record_source": lit("test")}
    warehouse.put_slice(HISTORY[PAYMENTS], payment.withColumns(lineage), "one-payment")
    refresh_current_tables(warehouse)
    assert [
        feed for feed in FEEDS if warehouse.slices(CURRENT[feed]) != before[feed]
    ] == [PAYMENTS]
    after = warehouse.slices(CURRENT[PAYMENTS])
    assert before[PAYMENTS].items() <= after.items()
    assert (
        warehouse.read_slices(
            CURRENT[PAYMENTS], after.keys() - before[PAYMENTS]
        ).count()
        == 1
    )


def test_refresh_retains_ids_missing_from_history_and_is_idempotent(spark, warehouse):
    def make_customers(*rows):
        return spark.createDataFrame(
            [(*row, None, None, CUTOFF, "test") for row in rows],
            HISTORY[CUSTOMERS].schema,
        )

    warehouse.replace(CURRENT[CUSTOMERS], make_customers((1, "Gone"), (None, "A")))
    warehouse.replace(HISTORY[CUSTOMERS], make_customers((2, "New"), (None, "B")))
    for _ in range(2):
        current = refresh_current(warehouse, CUSTOMERS, Book.stored_in(warehouse))
        assert collect_sorted(current, "customer_id", "customer_name") == [
            (None, "B"),
            (1, "Gone"),
            (2, "New"),
        ]


def test_claims_merge_is_idempotent(spark, warehouse, dirty_data):
    book = open_book(spark, dirty_data)
    first, second = (merge_changes(warehouse, book, CLAIMS) for _ in range(2))
    assert collect_sorted(first.select("action").distinct()) == [("inserted",)]
    assert collect_sorted(second) == collect_sorted(
        first.withColumn("action", lit("unchanged"))
    )


def test_risk_mart_update_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, dirty_data
):
    book = open_book(spark, dirty_data)
    reference_sql = load_reference_sql("mart_customer_risk")
    actions = set()
    for book_as_of in (
        book.known_before(CUTOFF),
        book.known_before(datetime(2026, 1, 1)),
        book,
    ):
        changes = update_customer_risk(warehouse, book_as_of)
        actions |= {row.action for row in changes.collect()}
        assert collect_sorted(warehouse.read(CUSTOMER_RISK)) == collect_sorted(
            marts.customer_risk(book_as_of)
        )
        latest_slice = warehouse.read_slices(
            CUSTOMER_RISK, list(warehouse.slices(CUSTOMER_RISK))[-1:]
        )
        assert latest_slice.count() == changes.count()
    assert actions == {"inserted", "updated", "deleted"}

    apply_changes(warehouse, changes, warehouse.last_note(CUSTOMER_RISK))
    assert update_customer_risk(warehouse, book).isEmpty()
    assert_matches_sql(warehouse.read(CUSTOMER_RISK), dirty_data, reference_sql)


def test_backfill_and_mart_overwrite_do_not_double_count_amounts(
    spark, warehouse, dirty_data
):
    book = open_book(spark, dirty_data)
    reference_sql = load_reference_sql("mart_customer_risk")
    book_with_gaps = book.derived(
        lambda _, history: history.filter("month(loaded_at) > 3")
    )
    update_customer_risk(warehouse, book_with_gaps)
    update_customer_risk(warehouse, book)
    assert_matches_sql(warehouse.read(CUSTOMER_RISK), dirty_data, reference_sql)
    warehouse.replace(CUSTOMER_RISK, warehouse.read(CUSTOMER_RISK))
    assert update_customer_risk(warehouse, book).isEmpty()


def test_append_new_issues_retains_resolved_issues_and_is_idempotent_per_run(
    spark, warehouse, dirty_data
):
    book = open_book(spark, dirty_data)
    initial_log = quality.refresh_log(warehouse, book.known_before(CUTOFF))
    for _ in range(2):
        appended = quality.append_new_issues(warehouse, book, run="today")
        assert collect_sorted(warehouse.read(QUALITY_LOG)) == collect_sorted(
            initial_log.unionByName(appended)
        )

    assert_matches_sql(
        quality.refresh_log(warehouse, book),
        dirty_data,
        load_reference_sql("quality_log"),
    )
    quality.replace_log_slices(warehouse, [PAYMENTS], initial_log.limit(0))
    assert warehouse.read(QUALITY_LOG).filter("table_name = 'trn_payments'").isEmpty()
