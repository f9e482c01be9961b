"""Claim status transitions and loss development, derived from claim version history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    lead,
    lit,
)

from coverbook.feeds import CLAIMS
from coverbook.functions.money import LOSS_STATUSES, zero_fill
from coverbook.functions.periods import (
    Grain,
    period_end,
    period_of,
    yearmonth,
    yearquarter,
)
from coverbook.operators.timeseries import active_interval_totals
from coverbook.operators.versions import (
    deduplicate_by_key,
    latest_version,
    drop_consecutive_duplicates,
)
from coverbook.plans.book import HistoryBook, filter_positive_amounts
from coverbook.tables import CURRENT


def status_transitions(claim_history: DataFrame) -> DataFrame:
    """Return the count and duration in days of transitions between each pair of claim statuses."""
    versions = claim_history.filter("claim_id IS NOT NULL").select(
        *CURRENT[CLAIMS].columns
    )
    deduplicated = deduplicate_by_key(versions, ["claim_id", "loaded_at"])
    version_window = Window.partitionBy("claim_id").orderBy("loaded_at")
    transitions = drop_consecutive_duplicates(
        deduplicated, ["claim_id"], ["claim_status"]
    ).select(
        "claim_id",
        col("claim_status").alias("from_status"),
        lead("claim_status").over(version_window).alias("to_status"),
        datediff(lead("loaded_at").over(version_window), "loaded_at").alias("days"),
    )
    return (
        transitions.filter("days IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            count_distinct("claim_id").alias("claim_count"),
            avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def development_triangle(claim_history: DataFrame, run_date: date) -> DataFrame:
    """Return losses by loss quarter as of each quarter end. Foreign keys aren't validated."""
    return quarterly_valuations(claim_history, run_date).select(
        yearquarter("loss_period").alias("loss_quarter"),
        period_end("period", Grain.QUARTER).alias("valued_on"),
        "claim_count",
        zero_fill("incurred").alias("incurred"),
        zero_fill("closed_claims").alias("closed_claims"),
    )


def quarterly_valuations(claim_history: DataFrame, run_date: date) -> DataFrame:
    """Return the loss triangle keyed by integer ``loss_period`` and valuation ``period``."""
    versions = filter_positive_amounts(claim_history, CLAIMS).select(
        *CURRENT[CLAIMS].columns
    )
    is_loss = col("claim_status").isin(*LOSS_STATUSES) & isnotnull("claim_date")
    intervals = _version_period_ranges(versions, Grain.QUARTER).filter(is_loss)
    measures = {
        "claim_count": lit(1),
        "incurred": col("claim_amount"),
        "closed_claims": expr("if(claim_status = 'CLOSED', claim_amount, 0)"),
    }
    intervals = intervals.withColumns(
        {"loss_period": period_of("claim_date", Grain.QUARTER), **measures}
    )
    last_period = Grain.QUARTER.containing(run_date)
    return active_interval_totals(
        intervals, ["loss_period"], list(measures), last_period
    ).filter("claim_count > 0")


def open_exposure(book: HistoryBook, run_date: date) -> DataFrame:
    """Return open and pending claim totals as of each month end, by current policy type."""
    versions = book.valid_versions(CLAIMS, ["policy_type"])
    intervals = _version_period_ranges(versions, Grain.MONTH).filter(
        "claim_status IN ('OPEN', 'PENDING')"
    )
    measures = {
        "claim_count": lit(1),
        "open_claims": expr("if(claim_status = 'OPEN', claim_amount, 0)"),
        "pending_claims": expr("if(claim_status = 'PENDING', claim_amount, 0)"),
    }
    last_period = Grain.MONTH.containing(run_date)
    totals = active_interval_totals(
        intervals.withColumns(measures), ["policy_type"], list(measures), last_period
    )
    return totals.filter("claim_count > 0").select(
        yearmonth("period").alias("yearmonth"),
        "policy_type",
        "claim_count",
        zero_fill("open_claims").alias("open_claims"),
        zero_fill("pending_claims").alias("pending_claims"),
    )


def _version_period_ranges(versions: DataFrame, grain: Grain) -> DataFrame:
    """Return each claim's latest version per ``period``, valid ``until`` the next one's period."""
    with_period = versions.withColumn("period", period_of("loaded_at", grain))
    latest_per_period = latest_version(
        with_period.filter("claim_id IS NOT NULL"), ["claim_id", "period"]
    )
    period_window = Window.partitionBy("claim_id").orderBy("period")
    return latest_per_period.withColumn("until", lead("period").over(period_window))
