"""Analyses based on mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    year,
)

from coverbook.feeds import CLAIMS, FACT_FEEDS, PAYMENTS, POLICIES
from coverbook.functions.periods import Grain, period_of, yearmonth
from coverbook.operators.relational import union_all
from coverbook.plans.book import Book
from coverbook.sources.scratch import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 registers give a standard error of 0.8% on distinct counts.
HLL_PRECISION = 14


def claim_percentiles(book: Book) -> DataFrame:
    """Estimate the median and tail percentiles of claim amounts by policy type and year."""
    estimates = percentile_approx(
        "claim_amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        book.rows(CLAIMS, ["policy_type"])
        .groupBy("policy_type", year("claim_date").alias("claim_year"))
        .agg(
            count("*").alias("claim_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def paying_customers(book: Book) -> DataFrame:
    """Estimate distinct paying customers by policy type, per month and trailing 12 months.

    The trailing count merges the monthly HLL sketches, so payments are scanned only once.
    """
    monthly_sketches = (
        book.rows(PAYMENTS, ["customer_id", "policy_type"])
        .filter("payment_date IS NOT NULL")
        .groupBy(period_of("payment_date", Grain.MONTH).alias("period"), "policy_type")
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("payers"),
        )
    )
    trailing_window = (
        Window.partitionBy("policy_type").orderBy("period").rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        yearmonth("period").alias("yearmonth"),
        "policy_type",
        "payments",
        hll_sketch_estimate("payers").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("payers").over(trailing_window)).alias(
            "year_customers"
        ),
    )


def hot_policy_keys(book: Book, min_share: float = 0.005) -> DataFrame:
    """Find policy ids with at least ``min_share`` of a fact table's rows and flag known policies.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan
    counts only those candidates, so the many low-frequency policy ids are never shuffled.
    """
    facts_by_feed = {
        feed: book.stored_facts([feed]).filter("policy_id IS NOT NULL")
        for feed in FACT_FEEDS
    }
    frequent_keys = (
        facts.stat.freqItems(["policy_id"], min_share / 2).selectExpr(
            f"'{feed.name}' AS feed", "explode(policy_id_freqItems) AS policy_id"
        )
        for feed, facts in facts_by_feed.items()
    )
    candidates = broadcast(materialize(union_all(frequent_keys)))

    candidate_lookup = candidates.withColumn("candidate", col("policy_id"))
    hot_keys = (
        union_all(facts_by_feed.values())
        .join(candidate_lookup, ["feed", "policy_id"], "left")
        .groupBy("feed", col("candidate").alias("policy_id"))
        .count()
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("feed"))
        )
        .filter(isnotnull("policy_id") & (col("share") >= min_share))
    )
    policies = book.table(POLICIES).join(candidates, "policy_id", "left_semi")
    known_policies = policies.selectExpr("policy_id", "true AS known").distinct()
    return hot_keys.join(known_policies, "policy_id", "left").selectExpr(
        "feed", "policy_id", "count AS versions", "ifnull(known, false) AS known"
    )
