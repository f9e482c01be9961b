"""Names, schemas and keys of the tables that the nightly refresh maintains."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverbook.feeds import CHILD_FEEDS, CUSTOMERS, FEEDS, SEGMENT_COLUMNS
from coverbook.functions.money import MONEY, RATIO


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{column} {sql_type}" for column, sql_type in column_types.items()
    )


def money_columns(*columns: str) -> dict[str, str]:
    """Map each column to the SQL type used for monetary totals."""
    return dict.fromkeys(columns, MONEY)


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A stored table with a fixed schema.

    Attributes:
        name: The table's folder name in the warehouse and its SQL view name.
        types: Column names mapped to SQL types, in schema order.
        key: The columns that identify a row in upserts. Comparison is null-safe.
        amount: The column whose sum is the table's control total.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    amount: str | None = None

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        casts = (
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return df.selectExpr(*casts)


LOADED_AT = {"loaded_at": "timestamp_ntz"}
JSON_OBJECT = {"variant_col": "string"}

RAW = {
    feed: Table(
        f"raw_{feed.name}",
        feed.types if feed.file_format == "csv" else JSON_OBJECT,
        amount=feed.amount,
    )
    for feed in FEEDS
}

HISTORY = {
    feed: Table(
        f"col_{feed.name}",
        {**feed.types, **LOADED_AT, "record_source": "string"},
        amount=feed.amount,
    )
    for feed in FEEDS
}

CURRENT = {
    feed: Table(
        f"trn_{feed.name}", {**feed.types, **LOADED_AT}, (feed.key,), feed.amount
    )
    for feed in FEEDS
}

# Versions whose parent record has not arrived yet. They are rechecked on every refresh.
PENDING_ORPHANS = {
    feed: Table(f"held_{feed.name}", CURRENT[feed].types) for feed in CHILD_FEEDS
}
# Versions that violate a quality rule, so the quality log can be built without scanning history.
FLAGGED = {feed: Table(f"flagged_{feed.name}", feed.types) for feed in CHILD_FEEDS}

QUALITY_LOG = Table(
    "cleaned_data",
    {
        "table_name": "string",
        "table_id": "bigint",
        "reason": "string",
        "action_taken": "string",
    },
)

_TYPE_MEASURES = money_columns(
    "type_total_payments",
    "type_total_endorsements",
    "type_payments_endorsements",
    "closed_claims",
    "open_claims",
    "pending_claims",
    "type_claims",
    "net_income",
)

_ACCOUNT_MEASURES = money_columns(
    "total_payments",
    "total_endorsements",
    "payments_endorsements",
    "closed_claims",
    "open_claims",
    "pending_claims",
    "claims",
    "net_income",
)

LOSS_RATIO_BY_TYPE = Table(
    "prs_loss_ratio_by_policy_type",
    {"policy_type": "string", **_TYPE_MEASURES, "loss_ratio": RATIO},
    amount="type_claims",
)

LOSS_RATIO_MONTHLY = Table(
    "prs_loss_ratio_by_policy_type_yearmonth",
    {"yearmonth": "int", **LOSS_RATIO_BY_TYPE.types},
    amount="type_claims",
)

SEGMENT_MONTHLY = Table(
    "prs_claims_payments_by_segment_yearmonth",
    {
        "yearmonth": "int",
        **dict.fromkeys(SEGMENT_COLUMNS, "string"),
        **money_columns(
            "total_payments", "closed_claims", "open_claims", "pending_claims", "claims"
        ),
    },
    amount="claims",
)

CUSTOMER_RISK = Table(
    "prs_customer_risk",
    {**CUSTOMERS.types, "policy_type": "string", **_ACCOUNT_MEASURES},
    key=("customer_id", "policy_type"),
    amount="claims",
)

POLICY_QUARTERLY = Table(
    "prs_quarterly_policy_data",
    {
        "policy_id": "bigint",
        "customer_id": "string",
        "customer_name": "string",
        "yearquarter": "string",
        **_ACCOUNT_MEASURES,
        "loss_ratio": RATIO,
    },
    amount="claims",
)

MARTS = (
    LOSS_RATIO_BY_TYPE,
    LOSS_RATIO_MONTHLY,
    SEGMENT_MONTHLY,
    CUSTOMER_RISK,
    POLICY_QUARTERLY,
)

# Tables included in the refresh report. PENDING_ORPHANS, FLAGGED and RUN_RECORD are internal.
NIGHTLY_TABLES = (
    *RAW.values(),
    *HISTORY.values(),
    *CURRENT.values(),
    QUALITY_LOG,
    *MARTS,
)

RUN_RECORD = Table(
    "run_record",
    {
        "feed": "string",
        "delivered_at": "timestamp_ntz",
        "accepted": "bigint",
        "appended": "bigint",
        "history_rows": "bigint",
    },
)
