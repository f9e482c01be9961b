"""Read the append-only history tables as slowly changing dimensions.

Each load stores at most one version of a customer or policy, so window partition size is bounded
by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, struct, to_date

from coverbook.feeds import CLAIMS, POLICIES, Feed
from coverbook.operators.versions import drop_consecutive_duplicates
from coverbook.plans.book import HistoryBook
from coverbook.tables import Table

POLICY_DIMENSION = Table(
    "dim_policy_versions",
    {
        **POLICIES.types,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
)


def validity_intervals(history: DataFrame, feed: Feed) -> DataFrame:
    """Return one SCD Type 2 row per record state, valid from its first load to the next change."""
    states = drop_consecutive_duplicates(
        history.filter(f"{feed.key} IS NOT NULL"), [feed.key], feed.attributes
    )
    next_changed_at = lead("loaded_at").over(
        Window.partitionBy(feed.key).orderBy("loaded_at")
    )
    return states.withColumn("valid_to", next_changed_at).selectExpr(
        *feed.columns,
        "loaded_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def field_changes(history: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field changed since the previous version, with both values as strings."""
    version_window = Window.partitionBy(feed.key).orderBy("loaded_at")
    previous_values = lag(struct(*feed.attributes)).over(version_window)
    versions = history.filter(f"{feed.key} IS NOT NULL").withColumn(
        "before", previous_values
    )
    stack_args = ", ".join(
        f"'{c}', string(before.{c}), string({c})" for c in feed.attributes
    )
    field_values = versions.filter("before IS NOT NULL").selectExpr(
        feed.key,
        "loaded_at AS changed_at",
        f"stack({len(feed.attributes)}, {stack_args}) AS (field, old_value, new_value)",
    )
    return field_values.filter("NOT old_value <=> new_value")


def claims_at_policy_version(book: HistoryBook) -> DataFrame:
    """Join each claim to its policy version as of the loss date, including invalid versions.

    A version applies from its load date until the next version's load date. These intervals don't
    overlap, so the join returns one row per claim, and a policy has at most one interval per day.
    """
    policy_columns = ["customer_id", "policy_type", "premium"]
    next_loaded_at = lead("loaded_at").over(
        Window.partitionBy("policy_id").orderBy("loaded_at")
    )
    intervals = book.table(POLICIES).select(
        "policy_id",
        col("loaded_at").alias("version_loaded_at"),
        *policy_columns,
        to_date("loaded_at").alias("from_day"),
        to_date(next_loaded_at).alias("until_day"),
    )
    intervals = intervals.filter("NOT from_day <=> until_day")
    claims = book.select(CLAIMS, ["claim_id", "policy_id", "claim_date"])
    in_interval = expr(
        "claim_date >= from_day AND (until_day IS NULL OR claim_date < until_day)"
    )
    return (
        book.link(CLAIMS)
        .join(claims, intervals, "left", in_interval)
        .drop("from_day", "until_day")
    )
