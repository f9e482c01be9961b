"""Checks on raw source snapshots before they are loaded into the history tables."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from coverbook.feeds import Feed
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.plans.history import list_load_times, normalize_status_column


def duplicate_keys(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Find ids duplicated within a snapshot, counting ``copies`` and distinct ``variants``."""
    normalized = normalize_status_column(
        snapshots.filter(f"{feed.key} IS NOT NULL"), feed
    )
    variants = normalized.groupBy("loaded_at", *feed.columns).count()
    key_counts = variants.groupBy("loaded_at", col(feed.key).alias("record_id")).agg(
        F.sum("count").alias("copies"), count("*").alias("variants")
    )
    return key_counts.filter("copies > 1").select(lit(feed.name).alias("feed"), "*")


def snapshot_differences(snapshots: DataFrame, feed: Feed) -> DataFrame:
    """Return ids added, changed or removed between consecutive snapshots, with their amounts.

    Each row is emitted as the new side of its own load and the old side of the next load, so a
    single aggregation both deduplicates rows and pairs the snapshots.
    """
    load_pairs = [
        struct(
            timestamp_ntz_literal(previous_load).alias("before"),
            timestamp_ntz_literal(current_load).alias("night"),
        )
        for previous_load, current_load in pairwise(list_load_times(snapshots))
    ]
    all_pairs = array(*load_pairs).cast(
        "array<struct<before timestamp_ntz, night timestamp_ntz>>"
    )
    matching_pairs = F.filter(
        all_pairs, lambda pair: col("loaded_at").isin(pair.before, pair.night)
    )
    exploded = snapshots.filter(f"{feed.key} IS NOT NULL").select(
        "*", inline(matching_pairs)
    )

    max_attributes_sql = f"max(struct({', '.join(feed.attributes)}))"
    paired = exploded.groupBy("night", feed.key).agg(
        expr(f"{max_attributes_sql} FILTER (WHERE loaded_at = before) AS old"),
        expr(f"{max_attributes_sql} FILTER (WHERE loaded_at = night) AS new"),
    )
    return paired.filter("NOT old <=> new").selectExpr(
        "night AS loaded_at",
        feed.key,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        f"old.{feed.amount} AS old_amount",
        f"new.{feed.amount} AS new_amount",
    )
