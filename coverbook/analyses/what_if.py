"""What-if analyses using alternative cleaning rules or an earlier as-of time."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from coverbook.feeds import PAYMENTS, POLICIES, Feed
from coverbook.functions.money import money_sum
from coverbook.operators.relational import union_all
from coverbook.operators.versions import latest_version
from coverbook.plans.book import HistoryBook
from coverbook.plans.ledger import LEDGER_KEY, has_valid_amount, sum_ledger
from coverbook.plans.totals import (
    attach_totals,
    income_and_losses,
    segment_ledger,
    segment_totals,
)
from coverbook.tables import CURRENT, Table

# The sign that an endorsement's type implies for its amount; null if it implies none.
IMPLIED_SIGN_SQL = """
    CASE endorsement_type
        WHEN 'Coverage Increase' THEN 1
        WHEN 'Coverage Decrease' THEN -1
        WHEN 'Cancellation' THEN -1
    END"""

POLICIES_WITH_PLACEHOLDERS = Table(
    "trn_policies_with_placeholders",
    {**CURRENT[POLICIES].types, "is_placeholder": "boolean"},
)


def loss_ratio_sign_rules(book: HistoryBook) -> DataFrame:
    """Compute the loss ratio per policy type under three sign rules.

    The rules are amounts as sent, endorsements signed by type, and absolute payments. A payment
    made positive becomes valid and may supersede an older version, so that rule reselects the
    latest payments. They are unioned into the ledger as a separate feed, so a single aggregation
    covers all rules.
    """

    def with_absolute_payments(feed: Feed, history: DataFrame) -> DataFrame:
        return (
            history.withColumn(feed.amount, F.abs(feed.amount))
            if feed is PAYMENTS
            else history
        )

    group_keys = ["policy_type"]
    absolute_payments = book.derived(with_absolute_payments).ledger(
        [PAYMENTS], group_keys
    )
    absolute_payments = absolute_payments.withColumn("feed", lit("absolute"))
    signed_amount_sql = f"ifnull({IMPLIED_SIGN_SQL} * abs(amount), amount)"
    totals = sum_ledger(
        segment_ledger(book, group_keys).unionByName(absolute_payments),
        group_keys,
        money_sum("absolute_payments", "amount", where="feed = 'absolute'"),
        money_sum(
            "signed_endorsements", signed_amount_sql, where="feed = 'endorsements'"
        ),
    )
    rule_totals = totals.withColumnsRenamed(
        {"total_payments": "paid", "total_endorsements": "endorsed"}
    )
    rule_totals = rule_totals.selectExpr(
        "*",
        """stack(3,
            'as_sent', paid, endorsed,
            'endorsement_by_type', paid, signed_endorsements,
            'payments_absolute', absolute_payments, endorsed
        ) AS (rule, total_payments, total_endorsements)""",
    )
    return rule_totals.select("rule", *group_keys, *income_and_losses())


def loss_ratio_restatement(book: HistoryBook, year: int, cutoff: datetime) -> DataFrame:
    """Compare a year's loss ratios from loads before ``cutoff`` (year_end) and all loads (now)."""
    books = {"year_end": book.known_before(cutoff), "now": book}
    totals = union_all(
        segment_totals(
            as_of_book, ["policy_type"], date(year, 1, 1), date(year, 12, 31)
        ).withColumn("known_at", lit(known_at))
        for known_at, as_of_book in books.items()
    )
    return totals.select("known_at", "policy_type", *income_and_losses())


def policies_with_placeholders(book: HistoryBook) -> DataFrame:
    """Return the book's policies plus a flagged placeholder per unmatched fact policy id."""
    referenced_ids = (
        book.stored_facts()
        .select("policy_id")
        .filter("policy_id IS NOT NULL")
        .distinct()
    )
    missing_ids = referenced_ids.join(book.ids(POLICIES), "policy_id", "left_anti")
    policies = book.rows(POLICIES).withColumn("is_placeholder", lit(False))
    placeholders = missing_ids.withColumn("is_placeholder", lit(True))
    return policies.unionByName(placeholders, allowMissingColumns=True)


def placeholder_totals(book: HistoryBook, policies: DataFrame) -> DataFrame:
    """Return fact counts and totals for each placeholder from :func:`policies_with_placeholders`.

    Every referenced policy now exists, so selecting the latest facts needs no foreign key check.
    """
    versions = book.stored_facts().filter(has_valid_amount() & isnotnull("policy_id"))
    facts = latest_version(versions, LEDGER_KEY)
    totals = sum_ledger(facts, ["policy_id"], count("*").alias("facts"))
    placeholders = policies.filter("is_placeholder").select("policy_id")
    return attach_totals(placeholders, totals, ["policy_id"]).selectExpr(
        "policy_id",
        "facts",
        "total_payments",
        "total_endorsements",
        "claims AS total_claims",
    )
