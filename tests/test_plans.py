"""Test the physical plan properties that jobs need in order to scale to very large tables."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from coverbook.feeds import CLAIMS, FEEDS, POLICIES
from coverbook.operators import joins
from coverbook.plans import marts, reports
from coverbook.plans.book import Book
from coverbook.plans.history import new_versions
from coverbook.plans.totals import policy_totals
from coverbook.queries import portfolio
from coverbook.queries.common import RUN_DATE, open_book
from coverbook.sources.csv_files import read_csv_snapshot
from coverbook.sources.dataset import Dataset
from tests.datasets import write_landing_file, write_dataset


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def test_foreign_key_checks_prune_columns_and_push_down_filters(
    spark, small_data, plan_of
):
    plan = plan_of(
        open_book(spark, small_data).known_before(datetime(2026, 1, 1)).rows(CLAIMS)
    )
    assert "ReadSchema: struct<customer_id:bigint,loaded_at:timestamp_ntz>" in plan
    assert (
        "ReadSchema: struct<policy_id:bigint,customer_id:bigint,loaded_at:timestamp_ntz>"
        in plan
    )
    assert "GreaterThan(claim_amount,0.00)" in plan
    assert plan.count("LessThan(loaded_at,2026-01-01T00:00)") == 3


def test_totals_over_stored_tables_push_down_filters_and_shuffle_each_side_once(
    shuffling_spark, small_data, plan_of
):
    book = Book(Dataset(shuffling_spark, small_data).history)
    plan = plan_of(policy_totals(book, start=date(2025, 1, 1)))
    assert len(re.findall(r"GreaterThanOrEqual\(\w+_date,2025-01-01\)", plan)) == 3
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Broadcast" not in plan


def test_csv_load_parses_each_line_once_without_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(
        read_csv_snapshot(
            spark, str(write_landing_file(tmp_path, POLICIES, "20250701", "")), POLICIES
        )
    )
    assert plan.count("from_csv(") == 1
    assert "Exchange" not in plan


@pytest.fixture
def stored_plans(monkeypatch, plan_of, spark) -> list[str]:
    """Capture the plan before each checkpoint, since checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_and_checkpoint)
    return plans


def test_history_is_scanned_once_and_prefiltered_before_shuffle(
    shuffling_spark, small_data, plan_of
):
    dataset = Dataset(shuffling_spark, small_data)
    plan = plan_of(
        new_versions(dataset.snapshots(CLAIMS), dataset.history(CLAIMS), CLAIMS)
    )
    assert plan.count("claim_history") == plan.count("Join") == 1
    assert (
        "Exchange"
        not in plan[plan.index("BroadcastHashJoin") : plan.index("claim_history")]
    )


@pytest.mark.parametrize(("blocks", "kept"), [(1000, 100), (10, 112), (1, 256)])
def test_prefilter_keeps_all_requested_ids_for_any_block_limit(
    spark, monkeypatch, blocks, kept
):
    monkeypatch.setattr(joins, "MAX_ID_BLOCKS", blocks)
    filtered = joins.prefilter_by_ids(
        spark.range(100_000), spark.range(1024, 1124), "id"
    )
    assert sorted(row.id for row in filtered.collect()) == list(
        range(1024, 1024 + kept)
    )


@pytest.mark.parametrize(
    ("mart", "scans"),
    [(marts.loss_ratio_by_type, len(FEEDS)), (marts.customer_risk, len(FEEDS) + 1)],
)
def test_all_time_marts_scan_each_history_once_with_at_most_one_extra_customer_scan(
    shuffling_spark, small_data, plan_of, mart, scans
):
    df = mart(open_book(shuffling_spark, small_data))
    df.collect()
    assert plan_of(df).count("FileScan") == scans


def test_broadcast_decision_uses_uncompressed_size_of_repeated_names(spark, tmp_path):
    name = "n" * 4000
    load_metadata = (datetime(2025, 1, 1), "test")
    customers = [(n, name, "IL", None, *load_metadata) for n in range(3000)]
    policies = [
        (n, n % 2, "Auto", None, None, None, *load_metadata) for n in range(3000)
    ]
    for customer_count in (2, 3000):
        tables = {
            "customer_history": customers[:customer_count],
            "policy_history": policies,
        }
        book = open_book(spark, write_dataset(tmp_path / str(customer_count), **tables))
        assert book.link(POLICIES, carrying=["customer_name"]).broadcasts == (
            customer_count == 2
        )
        assert not book.link(CLAIMS, carrying=["customer_name"]).broadcasts
        assert book.link(CLAIMS, carrying=["state"]).broadcasts
        name_counts = (
            book.rows(POLICIES, ["customer_name"]).groupBy("customer_name").count()
        )
        assert name_counts.collect() == [(name, 3000)]


@pytest.mark.parametrize(
    "mart", [marts.loss_ratio_monthly, marts.segment_monthly, marts.policy_quarterly]
)
def test_periods_are_filled_without_cross_joins_or_python_udfs(
    spark, small_data, plan_of, stored_plans, mart
):
    plan = plan_of(mart(open_book(spark, small_data), RUN_DATE)) + "".join(stored_plans)
    assert "payment_history" in plan
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_top_n_limits_are_applied_before_shuffle(spark, small_data, plan_of):
    assert "TakeOrdered" in plan_of(
        reports.risk_by_customer(marts.customer_risk(open_book(spark, small_data)))
    )
    per_segment_plan = plan_of(
        portfolio.top_risk_customers_per_segment(spark, small_data)
    )
    assert re.search("WindowGroupLimit.*Partial", per_segment_plan)
