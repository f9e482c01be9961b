"""Predict a claim's closing amount from its first report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    median,
    try_divide,
    when,
    zeroifnull,
)

from coverbook.feeds import CLAIMS
from coverbook.functions.money import LOSS_STATUSES
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.operators.joins import join_lookup
from coverbook.plans.book import HistoryBook, filter_positive_amounts
from coverbook.sources.scratch import materialize

PEER_GROUP_KEYS = ("reported_closed", "policy_type")
# Number of closed claims at which the peer group and portfolio estimates get equal weight.
CREDIBILITY = 10


def predict_closing_amounts(book: HistoryBook, cutoff: datetime) -> DataFrame:
    """Return a ``predicted_amount`` for each claim that had not closed before ``cutoff``.

    The first reported amount is scaled by the median growth of the claim's peer group, defined by
    policy type and whether the claim was already closed when first reported. ``closed_amount``
    holds the actual amount if the claim has since closed.
    """
    claims = book.rows(CLAIMS, ["policy_type"]).filter(
        col("claim_status").isin(*LOSS_STATUSES)
    )
    closed_amount = when(col("claim_status") == "CLOSED", col("claim_amount"))
    is_training = closed_amount.isNotNull() & (
        col("loaded_at") < timestamp_ntz_literal(cutoff)
    )
    claims = materialize(
        claims.join(_first_reports(book.table(CLAIMS)), "claim_id").select(
            "claim_id",
            *PEER_GROUP_KEYS,
            "first_amount",
            closed_amount.alias("closed_amount"),
            is_training.alias("is_example"),
        )
    )
    return join_lookup(
        claims.filter("NOT is_example"),
        _estimate_growth_factors(claims),
        PEER_GROUP_KEYS,
    ).selectExpr(
        "claim_id",
        "first_amount",
        "closed_amount",
        "first_amount * growth AS predicted_amount",
    )


def _first_reports(claim_history: DataFrame) -> DataFrame:
    """Return each claim's earliest version with a positive amount; ties use the largest amount."""
    earliest = expr(
        "min(struct(loaded_at, -claim_amount AS negated, claim_status)) AS first"
    )
    return (
        filter_positive_amounts(claim_history, CLAIMS)
        .groupBy("claim_id")
        .agg(earliest)
        .selectExpr(
            "claim_id",
            "-first.negated AS first_amount",
            "first.claim_status <=> 'CLOSED' AS reported_closed",
        )
    )


def _estimate_growth_factors(claims: DataFrame) -> DataFrame:
    """Estimate ``growth`` per peer group, shrinking small groups towards the portfolio estimate."""
    # Rounding to 0.1% steps keeps cardinality low, so the exact median needs little memory.
    log_growth = expr(
        "if(is_example, round(ln(closed_amount) - ln(first_amount), 3), NULL)"
    )
    group_stats = claims.groupBy(*PEER_GROUP_KEYS).agg(
        count(log_growth).alias("examples"), median(log_growth).alias("median")
    )
    weighted_growth = zeroifnull(col("examples") * col("median"))
    window = Window.partitionBy("reported_closed")
    prior = try_divide(
        F.sum(weighted_growth).over(window), F.sum("examples").over(window)
    )
    blended = (weighted_growth + zeroifnull(prior) * CREDIBILITY) / (
        col("examples") + CREDIBILITY
    )
    return group_stats.select(*PEER_GROUP_KEYS, exp(blended).alias("growth"))
