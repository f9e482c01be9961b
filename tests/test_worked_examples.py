"""Tests for analytical queries against hand-calculated results on a small synthetic portfolio."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from coverbook.queries.catalog import all_queries
from tests.compare import assert_same_rows
from tests.datasets import write_dataset


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def night(text: str) -> datetime:
    return datetime.fromisoformat(text)


def build_version_rows(*rows: tuple) -> list[tuple]:
    return [(*row[:-1], night(row[-1]), "test") for row in rows]


@pytest.fixture(scope="module")
def book_folder(tmp_path_factory) -> str:
    """Write the sample portfolio and return its path.

    Policy 10 earns a premium of 1 per day in 2025 and is renewed as policy 11, which earns
    2 per day. Policy 12 lapses.
    """
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        customer_history=build_version_rows((1, "Acme", "IL", "Retail", "2025-10-01")),
        policy_history=build_version_rows(
            (
                10,
                1,
                "Auto",
                parse_date("2025-10-20"),
                parse_date("2025-12-31"),
                Decimal(300),
                "2025-10-01",
            ),
            (
                10,
                1,
                "Auto",
                parse_date("2025-10-20"),
                parse_date("2025-12-31"),
                Decimal(365),
                "2025-12-15",
            ),
            (
                11,
                1,
                "Auto",
                parse_date("2026-01-01"),
                parse_date("2026-03-14"),
                Decimal(730),
                "2026-02-20",
            ),
            (
                12,
                1,
                "Auto",
                parse_date("2025-10-20"),
                parse_date("2025-12-31"),
                None,
                "2025-10-01",
            ),
        ),
        claim_history=build_version_rows(
            (1, 10, parse_date("2025-12-01"), Decimal(100), "OPEN", "2025-12-11"),
            (1, 10, parse_date("2025-12-01"), Decimal(150), "CLOSED", "2026-02-05"),
            (2, 11, parse_date("2026-02-01"), Decimal(40), "PENDING", "2026-03-13"),
            (2, 11, parse_date("2026-02-01"), Decimal(40), "DENIED", "2026-04-02"),
        ),
        payment_history=build_version_rows(
            (1, 10, parse_date("2025-12-05"), Decimal(50), "2025-12-06")
        ),
        json_files=[
            (
                "a",
                night("2026-06-14"),
                '[{"policy_id": 1}, {"policy_id": 1.0}, "{}", null]',
            ),
            ("b", night("2026-06-14"), '[{"endorsement_id": 1}], "x": 1'),
            (
                "c",
                night("2026-06-14"),
                '[{"x": 1, "x": 2}, {"endorsement_amount": 0.0001}, "{}"]',
            ),
        ],
    )


EXPECTED_RESULTS = {
    # Claim 1 grew 50% in its second quarter, so claim 2 gets a development factor of 1.5.
    "chain_ladder_reserves": [
        ("2025Q4", 1, 150, 150, 1.0, 150.0, 0.0),
        ("2026Q1", 0, 40, 0, 1.5, 60.0, 60.0),
    ],
    "claim_development_triangle": [
        ("2025Q4", parse_date("2025-12-31"), 1, 100, 0),
        ("2025Q4", parse_date("2026-03-31"), 1, 150, 150),
        ("2025Q4", parse_date("2026-06-30"), 1, 150, 150),
        ("2026Q1", parse_date("2026-03-31"), 1, 40, 0),
    ],
    # Each policy term is 73 days (0.2 exposure years). The denied claim is excluded from losses.
    "claim_frequency_severity": [
        ("Auto", 2025, 2, 0.4, 1, 150, 2.5, 150.0),
        ("Auto", 2026, 1, 0.2, 0, 0, 0.0, None),
    ],
    # Policy 11 was first loaded after the loss date, so the as-of join finds no version.
    "claims_at_policy_version": [
        (1, 10, parse_date("2025-12-01"), night("2025-10-01"), 1, "Auto", 300),
        (2, 11, parse_date("2026-02-01"), None, None, None, None),
    ],
    # Payments minus claims: 50 - 150 in 2025Q4 and -40 in 2026Q1.
    "customer_loss_streaks": [(1, "2025Q4", "2026Q1", 2, -140)],
    "fact_arrival_lag": [
        ("claims", 202512, 1, 1, 0, 0, 10.0, 10),
        ("claims", 202602, 1, 1, 1, 0, 40.0, 40),
        ("payments", 202512, 1, 0, 0, 0, 1.0, 1),
    ],
    "load_json_rejects": [
        ("a", 2, "policy_id"),
        ("a", 3, "shape"),
        ("a", 4, "shape"),
        ("b", None, "file"),
        ("c", 3, "shape"),
    ],
    "open_exposure_by_month": [
        (202512, "Auto", 1, 100, 0),
        (202601, "Auto", 1, 100, 0),
        (202603, "Auto", 1, 0, 40),
    ],
    "premium_earned_monthly": [
        (202512, "Auto", 2, 31, 50),
        (202601, "Auto", 1, 62, 0),
        (202602, "Auto", 1, 56, 0),
        (202603, "Auto", 1, 28, 0),
        *((month, "Auto", 0, 0, 0) for month in (202604, 202605, 202606)),
    ],
    "renewal_retention": [
        ("Auto", 202512, 2, 1, Decimal("0.5"), 365, 730, 1),
        ("Auto", 202603, 1, 0, 0, 0, 0, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, book_folder, name):
    assert_same_rows(
        all_queries()[name](spark, book_folder).collect(), EXPECTED_RESULTS[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        *EXPECTED_RESULTS,
        "load_claims",
        "history_claims",
        "current_claims",
        "segment_relativities",
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, name):
    assert all_queries()[name](spark, empty_data).collect() == []
