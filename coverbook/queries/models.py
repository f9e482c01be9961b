"""Queries that fit statistical models to a dataset's book of business."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import CLAIMS, FACT_FEEDS
from coverbook.models import (
    closing_amounts,
    clusters,
    elevated_risk,
    forecast,
    intervals,
    relativities,
    reserves,
    robust_trend,
    suspects,
    verdicts,
)
from coverbook.operators.relational import union_all
from coverbook.queries.common import LAST_YEAR, RUN_DATE, START_OF_YEAR, open_book
from coverbook.sources.dataset import Dataset


def loss_ratio_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each policy type's loss ratio."""
    return intervals.loss_ratio_intervals(open_book(spark, data_dir))


def segment_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate multiplicative loss ratio relativities for policy type, state and industry."""
    return relativities.segment_relativities(open_book(spark, data_dir))


def robust_claim_trend(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a claims trend per policy type and state that is robust to outlier months."""
    return robust_trend.robust_claim_trend(open_book(spark, data_dir), run_date)


def customer_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by payments, claims and policy count."""
    return clusters.customer_clusters(open_book(spark, data_dir))


def elevated_risk_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(LAST_YEAR, 1, 1)
) -> DataFrame:
    """Train on older policies and predict the probability that each newer one is unprofitable."""
    return elevated_risk.score_policies(open_book(spark, data_dir), scored_from)


def claim_closing_amount_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = START_OF_YEAR
) -> DataFrame:
    """Predict each claim's closing amount, training on claims closed before ``cutoff``."""
    return closing_amounts.predict_closing_amounts(open_book(spark, data_dir), cutoff)


def chain_ladder_reserves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Project ultimate losses and the required reserve for each loss quarter."""
    return reserves.chain_ladder(Dataset(spark, data_dir).history(CLAIMS), run_date)


def segment_forecast(
    spark: SparkSession, data_dir: str, learn_through: date = date(LAST_YEAR, 12, 31)
) -> DataFrame:
    """Forecast a quarter's monthly payments and claims per policy type and state, with actuals."""
    return forecast.segment_forecast(open_book(spark, data_dir), learn_through)


def suspect_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid facts that are anomalous for their policy, with reasons, most suspect first."""
    return suspects.suspect_records(open_book(spark, data_dir))


def review_verdict_model(
    spark: SparkSession, data_dir: str, learn_before: datetime = START_OF_YEAR
) -> DataFrame:
    """Predict each fact's probability of being judged illegitimate, training on past reviews."""
    reviews = union_all(map(Dataset(spark, data_dir).reviews, FACT_FEEDS))
    return verdicts.score_facts(open_book(spark, data_dir), reviews, learn_before)
