"""Tests that streaming results are independent of batch size and survive mid-batch failures."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from coverbook.feeds import CLAIMS, CUSTOMERS, PAYMENTS, POLICIES
from coverbook.operators import joins
from coverbook.plans.book import Book
from coverbook.queries import streams
from coverbook.queries.catalog import load_reference_sql
from coverbook.sources import warehouse as warehouse_module
from coverbook.sources.warehouse import Warehouse
from coverbook.streaming.alerts import EARLY_CLAIMS, hold_early_claims
from coverbook.streaming.files import RECEIVED, RECEIVED_FILES, load_new_files
from coverbook.streaming.loss_ratios import (
    COUNTED_FACTS,
    LIVE_LOSS_RATIOS,
    keep_loss_ratios,
)
from coverbook.streaming.runner import StreamRunner
from coverbook.streaming.tables import grow_history, keep_current
from coverbook.tables import CURRENT, HISTORY
from tests.compare import assert_matches_sql, collect_sorted
from tests.datasets import write_landing_file, write_parquet

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.fixture
def restarts(monkeypatch) -> list[str]:
    """Restart each failed stream once, as a supervisor would, and record its name."""
    original_start = StreamRunner.start
    restarted_streams = []

    def start_with_retry(self, name, stream_df, write_batch):
        query = original_start(self, name, stream_df, write_batch)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            restarted_streams.append(name)
            return original_start(self, name, stream_df, write_batch)
        return query

    monkeypatch.setattr(StreamRunner, "start", start_with_retry)
    return restarted_streams


def test_loss_ratios_recover_from_failure_between_writes(
    spark, dirty_data, monkeypatch, restarts
):
    original_patch = Warehouse.patch

    def failing_patch(self, table, df):
        if self.slices(COUNTED_FACTS) and not restarts:
            raise ConnectionError
        original_patch(self, table, df)

    monkeypatch.setattr(Warehouse, "patch", failing_patch)
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 1)
    loss_ratios_df = streams.stream_loss_ratio_monthly(spark, dirty_data, batches=4)
    assert_matches_sql(
        loss_ratios_df, dirty_data, load_reference_sql("stream_loss_ratio_monthly")
    )
    assert len(restarts) == 1


def test_corrected_payment_is_retracted_once_without_stream_state(
    warehouse, tmp_path, monkeypatch
):
    runner = StreamRunner(warehouse, str(tmp_path / "inbox"), partitions=2)
    policy = (1, 1, "Cyber", None, None, None, datetime(2025, 1, 1))
    write_parquet(tmp_path / "policies" / "rows", CURRENT[POLICIES].types, [policy])
    warehouse.adopt(CURRENT[POLICIES], str(tmp_path / "policies"))

    def write_payments(month: int, *ids: int | None) -> None:
        rows = [
            (n, 1, date(2025, month, 1), Decimal(10), datetime(2025, month, 2))
            for n in ids
        ]
        write_parquet(
            tmp_path / "inbox" / "payments" / str(month), CURRENT[PAYMENTS].types, rows
        )

    def run_stream() -> list[tuple]:
        query = keep_loss_ratios(runner, Book.stored_in(warehouse))
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        return collect_sorted(warehouse.read(LIVE_LOSS_RATIOS), "yearmonth", "income")

    def raise_connection_error(*_):
        raise ConnectionError

    write_payments(2, None, *range(19))
    assert run_stream() == [(202502, 200)]
    write_payments(3, None, 7)
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "replace", raise_connection_error)
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            run_stream()
    write_payments(1, 7, 8)
    assert run_stream() == [(202502, 180), (202503, 20)]


def test_stream_session_overrides_partitions_and_inherits_other_config(
    shuffling_spark, tmp_path
):
    runner = StreamRunner(
        Warehouse(shuffling_spark, str(tmp_path)), str(tmp_path), partitions=3
    )
    assert runner.session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert runner.session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert shuffling_spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Provide a helper that streams one record and returns each early claim's ID and days waited."""
    runner = StreamRunner(warehouse, str(tmp_path / "inbox"), files_per_batch=1)
    reader = Warehouse(warehouse.spark, warehouse.root)

    def ingest_record(feed, ids: tuple, day: int) -> list[tuple]:
        row = (
            *ids,
            *[None] * (len(feed.columns) - len(ids)),
            datetime(2025, 1, day, 23),
        )
        write_parquet(
            tmp_path / "inbox" / feed.name / f"{day}.parquet",
            CURRENT[feed].types,
            [row],
        )
        hold_early_claims(runner).awaitTermination()
        return collect_sorted(reader.read(EARLY_CLAIMS), "claim_id", "waited_days")

    return ingest_record


def test_early_claim_is_held_until_policy_arrives(arrive):
    assert arrive(CLAIMS, (7, 10), day=5) == [(7, None)]
    assert arrive(POLICIES, (10,), day=9) == [(7, 4)]
    assert arrive(POLICIES, (10,), day=3) == []
    assert arrive(CLAIMS, (7, 10), day=1) == [(7, 2)]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_claim_release_does_not_affect_adjacent_policy_ids(
    session, request, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_ID_BLOCKS", 1)
    warehouse = Warehouse(request.getfixturevalue(session), str(tmp_path / "warehouse"))
    runner = StreamRunner(warehouse, str(tmp_path / "inbox"), partitions=2)

    def write_records(feed, day: int, *ids: tuple) -> None:
        trailing_values = [
            *[None] * (len(feed.columns) - len(ids[0])),
            datetime(2025, 1, day),
        ]
        rows = [(*row_ids, *trailing_values) for row_ids in ids]
        write_parquet(
            tmp_path / "inbox" / feed.name / f"{day}.parquet", CURRENT[feed].types, rows
        )

    write_records(CLAIMS, 5, (7, 10), (8, 11), (9, 12))
    write_records(POLICIES, 6, (10,))
    hold_early_claims(runner).awaitTermination()
    write_records(POLICIES, 9, (11,), (12,))
    hold_early_claims(runner).awaitTermination()
    wait_times = collect_sorted(warehouse.read(EARLY_CLAIMS), "claim_id", "waited_days")
    assert wait_times == [(7, 1), (8, 4), (9, 4)]


def test_only_claim_release_reads_table_and_is_retried_on_failure(
    arrive, warehouse, monkeypatch
):
    def raise_connection_error(table):
        raise ConnectionError

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "read", raise_connection_error)
        assert arrive(CLAIMS, (7, 10), day=5) == [(7, None)]
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            arrive(POLICIES, (10,), day=9)
    assert arrive(POLICIES, (11,), day=10) == [(7, 4)]

    monkeypatch.setattr(warehouse, "read", raise_connection_error)
    assert arrive(POLICIES, (10,), day=12) == [(7, 4)]
    assert arrive(CLAIMS, (8, 10), day=6) == [(7, 4), (8, 3)]


def test_ingested_file_is_not_reprocessed(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    runner = StreamRunner(warehouse, str(landing_dir), files_per_batch=1)
    write_landing_file(
        landing_dir,
        PAYMENTS,
        "20250701T0100",
        "1,1,,9\n2,1,,2.50\n\nbad\n",
        "first 1+1.csv",
    )
    load_new_files(runner).awaitTermination()

    write_landing_file(
        landing_dir, PAYMENTS, "20250701T0100", "header\n3,1,,9\n", "first 1+1.csv"
    )
    write_landing_file(landing_dir, PAYMENTS, "20250702T0100", "header\n", "second.csv")
    load_new_files(runner).awaitTermination()

    assert collect_sorted(
        warehouse.read(RECEIVED[PAYMENTS]), "payment_id", "file_name"
    ) == [(2, "first 1+1.csv")]
    assert collect_sorted(warehouse.read(RECEIVED_FILES)) == [
        ("first 1+1.csv", "payments", 1, 2, Decimal("2.50")),
        ("second.csv", "payments", 0, 0, 0),
    ]


def write_customer_versions(path, *rows: tuple) -> None:
    """Write customer versions to Parquet from (customer ID, name, load day) tuples."""
    versions = [
        (key, name, None, None, datetime(2025, 1, day)) for key, name, day in rows
    ]
    write_parquet(path, CURRENT[CUSTOMERS].types, versions)


def test_history_merges_load_split_across_batches_and_raises_on_late_rows(
    warehouse, tmp_path
):
    def ingest_customers(file_name: str, *rows: tuple) -> list[tuple]:
        write_customer_versions(tmp_path / "inbox" / "customers" / file_name, *rows)
        grow_history(
            StreamRunner(warehouse, str(tmp_path / "inbox")), CUSTOMERS
        ).awaitTermination()
        return collect_sorted(
            warehouse.read(HISTORY[CUSTOMERS]), "customer_id", "customer_name"
        )

    ingest_customers("first", (1, "A", 1), (2, "A", 1))
    history_rows = ingest_customers("second", (2, "B", 1), (3, "A", 1), (4, "A", 2))
    assert history_rows == [(1, "A"), (2, "B"), (3, "A"), (4, "A")]
    with pytest.raises(StreamingQueryException, match="late rows"):
        ingest_customers("third", (5, "A", 1))


def test_current_table_stream_resumes_without_rereading_table(
    warehouse, tmp_path, monkeypatch
):
    table = CURRENT[CUSTOMERS]
    runner = StreamRunner(warehouse, str(tmp_path), partitions=2)
    write_customer_versions(
        tmp_path / "built" / "rows", (1, "Built", 5), (2, "Built", 5)
    )
    warehouse.adopt(table, str(tmp_path / "built"))
    keep_current(runner, CUSTOMERS, Book.stored_in(warehouse)).awaitTermination()

    write_customer_versions(
        tmp_path / "customers" / "rows", (1, "Older", 4), (2, "Newer", 6)
    )
    with monkeypatch.context() as patched:
        patched.delattr(Warehouse, "read")
        keep_current(runner, CUSTOMERS, Book.stored_in(warehouse)).awaitTermination()
    assert collect_sorted(warehouse.read(table), "customer_name") == [
        ("Built",),
        ("Newer",),
    ]
