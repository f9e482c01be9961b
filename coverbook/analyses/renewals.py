"""Link renewals, which arrive in the feed as unrelated policies, and measure retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from coverbook.feeds import POLICIES
from coverbook.functions.money import money_sum, safe_ratio
from coverbook.functions.periods import Grain, period_of, yearmonth
from coverbook.operators.joins import join_lookup
from coverbook.operators.ranking import running_totals
from coverbook.plans.book import Book
from coverbook.tables import Table

RENEWALS = Table(
    "policy_renewals",
    {
        "policy_id": "bigint",
        "renewal_id": "bigint",
        "renewal_premium": POLICIES.types["premium"],
    },
)
# A policy and its renewal must match on these keys; "day" is the first day of the new term.
RENEWAL_JOIN_KEYS = ("customer_id", "policy_type", "day")


def _valid_policy_terms(book: Book) -> DataFrame:
    return book.rows(POLICIES).filter(
        "policy_id IS NOT NULL AND effective_date <= expiration_date"
    )


def link_renewals(book: Book) -> DataFrame:
    """Match policies to renewals with the same customer and type that start the day after expiry.

    Multiple expiring and starting policies are paired in id order. Ranks come from a single
    range-partitioned ranking to avoid skew, since a large customer may renew all its policies on
    the same day.
    """
    boundaries_sql = (
        "stack(2, false, expiration_date + 1, true, effective_date) AS (starts, day)"
    )
    boundaries = _valid_policy_terms(book).selectExpr(
        "customer_id", "policy_type", "policy_id", "premium", boundaries_sql
    )
    group_keys = [*RENEWAL_JOIN_KEYS, "starts"]
    ranked = running_totals(
        boundaries, [*map(col, group_keys), col("policy_id")], {"place": lit(1)}
    )
    ranked = join_lookup(
        ranked,
        ranked.groupBy(*group_keys).agg(F.min("place").alias("first")),
        group_keys,
    )
    pairs = ranked.groupBy(*RENEWAL_JOIN_KEYS, col("place") - col("first")).agg(
        expr("max(policy_id) FILTER (WHERE NOT starts) AS policy_id"),
        expr("max(policy_id) FILTER (WHERE starts) AS renewal_id"),
        expr("max(premium) FILTER (WHERE starts) AS renewal_premium"),
    )
    return RENEWALS.conform(pairs.dropna(subset=["policy_id", "renewal_id"]))


def retention(book: Book, renewals: DataFrame, run_date: date) -> DataFrame:
    """Compute retention and rate change for expired policies by type and expiration month.

    Premiums are compared only for pairs in which both are non-null.
    """
    expired = _valid_policy_terms(book).filter(col("expiration_date") < run_date)
    month = yearmonth(period_of("expiration_date", Grain.MONTH)).alias("yearmonth")
    has_both_premiums = "premium IS NOT NULL AND renewal_premium IS NOT NULL"
    grouped = expired.join(renewals, "policy_id", "left").groupBy("policy_type", month)
    return grouped.agg(
        count("*").alias("expired"),
        count("renewal_id").alias("renewed"),
        safe_ratio(count("renewal_id"), count("*")).alias("retention"),
        money_sum("old_premium", "premium", has_both_premiums),
        money_sum("new_premium", "renewal_premium", has_both_premiums),
    ).withColumn(
        "rate_change", safe_ratio(expr("new_premium - old_premium"), "old_premium")
    )
