"""Data quality diagnostics for the history tables, in more detail than the quality log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    lit,
    row_number,
    struct,
)

from coverbook.feeds import CHILD_FEEDS, POLICIES, Feed
from coverbook.functions.periods import Grain, period_of, yearmonth
from coverbook.operators.relational import union_all
from coverbook.operators.versions import drop_consecutive_duplicates
from coverbook.plans.book import HistoryBook
from coverbook.plans.quality import Rule
from coverbook.tables import CURRENT, Table

# Sentinel policy id that the source system assigns to facts with an unknown policy.
PLACEHOLDER_POLICY_ID = 999999
LAG_THRESHOLD_DAYS = (7, 30, 90)

ORPHAN_ALERTS = Table(
    "orphaned_data",
    {
        "table_name": "string",
        "foreign_table": "string",
        "key_value": "bigint",
        "records": "bigint",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
)


def missing_values(history: DataFrame, feed: Feed) -> DataFrame:
    """Count the versions and distinct records with a null in each business column.

    Rows without nulls collapse into one group, so only the ids of rows with nulls are shuffled.
    """
    has_null = " OR ".join(f"{column} IS NULL" for column in feed.columns)
    records = history.groupBy(
        expr(f"if({has_null}, {feed.key}, NULL) AS record_id")
    ).agg(
        count("*").alias("versions"),
        *(expr(f"count_if({column} IS NULL) AS {column}") for column in feed.columns),
    )
    column_stats_sql = ", ".join(f"""struct(
            '{column}' AS column_name,
            ifnull(sum(versions), 0) AS versions,
            ifnull(sum({column}), 0) AS null_versions,
            count(record_id) FILTER (WHERE {column} > 0) AS null_records
        )""" for column in feed.columns)
    counts = records.selectExpr(f"array({column_stats_sql}) AS counts")
    return counts.select(lit(feed.name).alias("feed"), inline("counts"))


def orphan_alerts(
    book: HistoryBook, ignored_policies: Sequence[int] = (PLACEHOLDER_POLICY_ID,)
) -> DataFrame:
    """Return the orphaned record count and first and last seen times per missing parent key."""

    def drop_ignored_policies(feed: Feed, history: DataFrame) -> DataFrame:
        is_ignored = col("policy_id").isin(*ignored_policies)
        return history.filter(~is_ignored) if feed.parent is POLICIES else history

    filtered_book = book.derived(drop_ignored_policies)

    def find_orphans(feed: Feed) -> DataFrame:
        parent = feed.parent
        return filtered_book.orphans(feed, ["loaded_at"]).selectExpr(
            f"'{CURRENT[feed].name}' AS table_name",
            f"'{CURRENT[parent].name}' AS foreign_table",
            f"{parent.key} AS key_value",
            f"{feed.key} AS record_id",
            "loaded_at AS first_seen",
            "loaded_at AS last_seen",
        )

    group_keys = ["table_name", "foreign_table", "key_value"]
    seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    records = (
        union_all(map(find_orphans, CHILD_FEEDS))
        .groupBy(*group_keys, "record_id")
        .agg(*seen_aggs)
    )
    return records.groupBy(*group_keys).agg(count("*").alias("records"), *seen_aggs)


def dropped_records(book: HistoryBook, feed: Feed) -> DataFrame:
    """Return records whose latest version fails validation, with the ``reason``.

    The ``outcome`` is ``stale`` if the book falls back to an older version, otherwise ``dropped``.
    """
    parent = feed.parent
    checks = {
        f"{parent.key} IS NULL": "null parent",
        "parent_found IS NULL": "missing parent",
    }
    if feed.positive_only:
        checks[f"{feed.amount} IS NULL"] = "null amount"
        checks[f"{feed.amount} <= 0"] = "non-positive amount"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for condition, reason in checks.items()
    )

    parents = book.ids(parent).distinct().withColumn("parent_found", lit(True))
    versions = book.table(feed).select(*CURRENT[feed].columns)
    records = (
        book.link(feed)
        .join(versions, parents, "left")
        .withColumn("reason", expr(f"CASE {when_clauses} END"))
        .groupBy(feed.key)
        .agg(
            F.max(struct("loaded_at", *feed.attributes, "reason")).alias("newest"),
            expr("bool_or(reason IS NULL) AS in_book"),
        )
    )
    return records.filter("newest.reason IS NOT NULL").selectExpr(
        f"'{feed.name}' AS feed",
        f"{feed.key} AS record_id",
        "newest.reason",
        "if(in_book, 'stale', 'dropped') AS outcome",
    )


def issue_timeline(history: DataFrame, rule: Rule) -> DataFrame:
    """Return the start, fix time and version count of each run of violations, per record."""
    key = rule.feed.key
    version_window = Window.partitionBy(key).orderBy("loaded_at")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = history.filter(f"{key} IS NOT NULL").selectExpr(
        key, "loaded_at", f"ifnull({rule.violated_when}, false) AS is_bad"
    )
    numbered = versions.withColumns(
        {
            "position": row_number().over(version_window),
            "beyond": count("*").over(unbounded_window) + 1,
        }
    )
    runs = drop_consecutive_duplicates(numbered, [key], ["is_bad"]).withColumns(
        {
            "fixed_at": lead("loaded_at").over(version_window),
            "next_position": lead("position").over(version_window),
        }
    )
    return runs.filter("is_bad").selectExpr(
        f"'{rule.feed.name}' AS feed",
        f"{key} AS record_id",
        "loaded_at AS started_at",
        "fixed_at",
        "ifnull(next_position, beyond) - position AS versions",
    )


def arrival_lag(history: DataFrame, feed: Feed) -> DataFrame:
    """Summarize the lag from fact date to first load for a fact feed, by month of the fact date.

    This shows how long late-arriving data keeps changing a month's totals. Each record is measured
    by its first version with a non-null date, and future-dated records have zero lag.
    """
    first_version = expr(f"min(struct(loaded_at, {feed.date} AS fact_date)) AS first")
    records = (
        history.dropna(subset=[feed.key, feed.date])
        .groupBy(feed.key)
        .agg(first_version)
    )
    lag_days = expr("greatest(datediff(first.loaded_at, first.fact_date), 0)")
    month = yearmonth(period_of("first.fact_date", Grain.MONTH)).alias("yearmonth")
    return records.groupBy(lit(feed.name).alias("feed"), month).agg(
        count("*").alias("records"),
        *(
            count_if(lag_days > threshold).alias(f"over_{threshold}_days")
            for threshold in LAG_THRESHOLD_DAYS
        ),
        avg(lag_days).alias("mean_days"),
        F.max(lag_days).alias("max_days"),
    )
