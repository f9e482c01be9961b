"""Common schema for claims, payments and endorsements, so they share one join and aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from coverbook.feeds import FACT_FEEDS, Feed
from coverbook.functions import ColumnOrName
from coverbook.functions.money import LOSS_STATUSES, money_sum_sql

# Each feed's columns keep their relative order, so ties between versions are broken in the
# ledger exactly as in the feed's own table.
LEDGER_TYPES = {
    "record_id": "bigint",
    "feed": "string",
    "policy_id": "bigint",
    "endorsement_type": "string",
    "fact_date": "date",
    "amount": "decimal(12,2)",
    "claim_status": "string",
    "loaded_at": "timestamp_ntz",
}
LEDGER_KEY = ("record_id", "feed")

# Maps each additive measure to the SQL predicate that selects the ledger rows to sum.
MEASURES = {
    "total_payments": "feed = 'payments'",
    "total_endorsements": "feed = 'endorsements'",
    **{
        f"{status.lower()}_claims": f"claim_status = '{status}'"
        for status in LOSS_STATUSES
    },
    "claims": "feed = 'claims'",
}

MEASURE_SUMS = [
    f"{money_sum_sql('amount', predicate)} AS {name}"
    for name, predicate in MEASURES.items()
]


def as_ledger(
    feed: Feed, df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Map a fact feed's history or current rows to the ledger schema, plus ``extra_columns``."""
    source_exprs = {
        **{column: column for column in (*feed.columns, "loaded_at")},
        "record_id": feed.key,
        "feed": f"'{feed.name}'",
        "fact_date": feed.date,
        "amount": feed.amount,
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(column, 'NULL')} AS {sql_type}) AS {column}"
            for column, sql_type in LEDGER_TYPES.items()
        ),
        *extra_columns,
    )


def has_valid_amount() -> Column:
    """Return a ledger predicate that requires a positive amount for ``positive_only`` feeds."""
    exempt_feeds = [feed.name for feed in FACT_FEEDS if not feed.positive_only]
    return col("feed").isin(exempt_feeds) | (col("amount") > 0)


def sum_ledger(
    ledger: DataFrame, group_by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Aggregate all :data:`MEASURES` and any ``extra_aggs`` for each group."""
    return ledger.groupBy(*group_by).agg(*map(expr, MEASURE_SUMS), *extra_aggs)
