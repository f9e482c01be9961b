"""Tests that the materialized marts share scans of the fact tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from coverbook.feeds import CUSTOMERS, PAYMENTS, POLICIES
from coverbook.plans.book import Book
from coverbook.plans.marts import refresh_marts
from coverbook.tables import CURRENT, CUSTOMER_RISK, POLICY_QUARTERLY
from tests.compare import collect_sorted
from tests.datasets import write_parquet


def test_five_marts_share_two_scans_without_dropping_facts(
    warehouse, tmp_path, monkeypatch
):
    day = date(2025, 1, 1)
    payment_dates = (day, None, date(2031, 1, 1))
    rows_by_feed = {
        CUSTOMERS: [(1, "A", "IL", "Retail")],
        POLICIES: [
            (1, 1, "Cyber", day, day, None),
            (None, 1, "Marine", None, None, None),
        ],
        PAYMENTS: [
            (n, 1, paid_on, Decimal(10**n)) for n, paid_on in enumerate(payment_dates)
        ],
    }
    for feed, rows in rows_by_feed.items():
        versions = [(*row, datetime(2025, 1, 2)) for row in rows]
        write_parquet(tmp_path / feed.name / "rows", CURRENT[feed].types, versions)
        warehouse.adopt(CURRENT[feed], str(tmp_path / feed.name))
    original_ledger, ledger_calls = Book.ledger, []

    def ledger_spy(*args):
        ledger_calls.append(args)
        return original_ledger(*args)

    monkeypatch.setattr(Book, "ledger", ledger_spy)
    refresh_marts(warehouse, day, "first")

    risk_rows = collect_sorted(
        warehouse.read(CUSTOMER_RISK), "policy_type", "total_payments"
    )
    assert risk_rows == [("Cyber", 111), ("Marine", 0)]
    assert collect_sorted(warehouse.read(POLICY_QUARTERLY), "total_payments") == [(1,)]
    assert len(ledger_calls) == 2
