"""Rank facts that pass validation but are anomalous for their policy, for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    stddev,
    try_divide,
    when,
    zip_with,
)

from coverbook.analyses.what_if import IMPLIED_SIGN_SQL
from coverbook.feeds import FACT_FEEDS
from coverbook.functions import computed_once
from coverbook.operators.joins import join_lookup
from coverbook.operators.ranking import highest_first, running_totals
from coverbook.plans.book import Book
from coverbook.sources.scratch import materialize

PEER_GROUP_KEYS = ("feed", "policy_type")
TRANSACTION_KEYS = ("feed", "policy_id", "fact_date", "amount")

# Z-score above which an amount is an outlier. Amounts are compared on a log scale.
OUTLIER_THRESHOLD = 3
# Floor on the standard deviation of a policy's payments, since instalments barely vary.
MIN_SPREAD = 0.5
# Facts are often dated slightly outside the policy term for legitimate reasons.
GRACE_DAYS = 30

SIGNALS = {
    "unusually large for the premium": f"feed != 'payments' AND deviations > {OUTLIER_THRESHOLD}",
    "unlike the policy's other payments": f"feed = 'payments' AND deviations > {OUTLIER_THRESHOLD}",
    "above the yearly premium": "feed != 'claims' AND abs(amount) > premium",
    "booked more than once": "bookings > 1",
    # Skip inverted terms: they are policy errors that the data quality log already reports.
    "dated outside the term": f"""
        effective_date <= expiration_date
        AND fact_date NOT BETWEEN effective_date - {GRACE_DAYS} AND expiration_date + {GRACE_DAYS}
    """,
    "dated after it was received": "fact_date > date(loaded_at)",
    "sign contradicts the type": f"amount * {IMPLIED_SIGN_SQL} < 0",
}


def suspect_records(book: Book) -> DataFrame:
    """Return facts that trigger an anomaly signal, ranked by descending ``score``, with ``reasons``.

    Each triggered signal adds its surprisal: the negative log of its rate in the fact's peer group
    (same feed and policy type). This down-weights common signals without hand-tuned weights. An
    outlier amount also adds its z-score in excess of the threshold.
    """
    flagged_df = materialize(
        _with_anomaly_signals(book).filter(array_contains("signs", True))
    )
    signal_rates = [
        count_if(col("signs")[i]) / F.max("peers") for i in range(len(SIGNALS))
    ]
    peer_rates = flagged_df.groupBy(*PEER_GROUP_KEYS).agg(
        array(*signal_rates).alias("shares")
    )
    flagged_df = join_lookup(flagged_df, peer_rates, PEER_GROUP_KEYS)

    surprisals = zip_with("signs", "shares", lambda flag, rate: when(flag, -log(rate)))
    excess_z_score = greatest(col("deviations") - OUTLIER_THRESHOLD, lit(0.0))
    score = aggregate(array_compact(surprisals), excess_z_score, lambda acc, x: acc + x)
    reasons = zip_with(
        "signs", lit(list(SIGNALS)), lambda flag, reason: when(flag, reason)
    )
    scored_df = flagged_df.select(
        "feed",
        "record_id",
        "policy_id",
        "fact_date",
        "amount",
        F.round(score, 4).alias("score"),
        array_join(reasons, "; ").alias("reasons"),
    )
    order_by = highest_first("score", ["feed", "record_id"])
    return running_totals(scored_df, order_by, {"place": lit(1)}).select(
        "place", *scored_df.columns
    )


def _with_anomaly_signals(book: Book) -> DataFrame:
    """Return facts with their peer count (``peers``), z-score (``deviations``) and signal flags."""
    ledger = book.ledger(
        inherited=["policy_type", "effective_date", "expiration_date", "premium"]
    )
    facts = materialize(ledger.withColumn("size", log(F.abs("amount"))))

    log_premium_ratio = col("size") - log("premium")
    peer_stats = facts.groupBy(*PEER_GROUP_KEYS).agg(
        count("*").alias("peers"),
        avg(log_premium_ratio).alias("peer_size"),
        stddev(log_premium_ratio).alias("peer_spread"),
    )
    payments = facts.filter("feed = 'payments'")
    payment_stats = payments.groupBy("policy_id").agg(
        expr("count(*) AS payments"),
        expr("sum(size) AS sizes"),
        expr("sum(size * size) AS squares"),
    )
    transaction_counts = (
        facts.dropna(subset=TRANSACTION_KEYS)
        .groupBy(*TRANSACTION_KEYS)
        .agg(count("*").alias("bookings"))
    )

    enriched_df = join_lookup(
        join_lookup(facts, peer_stats, PEER_GROUP_KEYS),
        transaction_counts.filter("bookings > 1"),
        TRANSACTION_KEYS,
    )
    enriched_df = book.link(*FACT_FEEDS).join(enriched_df, payment_stats, "left")

    peer_z_score = try_divide(log_premium_ratio - col("peer_size"), "peer_spread")
    z_score = when(
        col("feed") == "payments", _leave_one_out_payment_deviation()
    ).otherwise(peer_z_score)
    signal_flags = array(
        *(expr(f"ifnull({predicate}, false)") for predicate in SIGNALS.values())
    )
    z_scores_df = enriched_df.withColumn("deviations", computed_once(z_score))
    output_columns = [
        "record_id",
        "policy_id",
        "fact_date",
        "amount",
        *PEER_GROUP_KEYS,
        "peers",
        "deviations",
    ]
    return z_scores_df.select(
        *output_columns, computed_once(signal_flags).alias("signs")
    )


def _leave_one_out_payment_deviation() -> Column:
    """Return a payment's absolute z-score against the other payments on its policy.

    The result is null with fewer than three other payments. Policies may be paid monthly or yearly,
    so the premium is not a useful baseline for payments.
    """
    log_amount = col("size")
    other_count = when(col("payments") > 3, col("payments") - 1)
    mean = (col("sizes") - log_amount) / other_count
    variance = (col("squares") - log_amount**2) / other_count - mean**2
    return F.abs(log_amount - mean) / sqrt(greatest(variance, lit(MIN_SPREAD**2)))
