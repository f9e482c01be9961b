"""Definitions of the insurer's five source feeds, shared by all jobs that process them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False, repr=False)
class Feed:
    """A source feed's schema, parent feed and validation rules.

    Attributes:
        name: Plural name, used in table names and delivery directories.
        types: Business columns and their SQL types in file order. The business key comes first.
        parent: The feed that each record must reference to be included in the book of business.
        date: The event date column of a claim, payment or endorsement.
        amount: The monetary amount column.
        positive_only: Whether a version needs a positive amount to be included in the book.
        status: A status column whose case and padding vary between deliveries and are ignored.
        once_per_parent: Whether a nightly snapshot may contain the same id under several parents.
        max_lengths: Maximum accepted length in characters, by string column.
        file_format: The delivery file format, ``csv`` or ``json``.
    """

    name: str
    types: Mapping[str, str]
    parent: Feed | None = None
    date: str | None = None
    amount: str | None = None
    positive_only: bool = False
    status: str | None = None
    once_per_parent: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    file_format: str = "csv"

    def __repr__(self) -> str:
        return f"Feed({self.name})"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """The business columns, excluding the business key."""
        return self.columns[1:]

    @property
    def snapshot_key(self) -> list[str]:
        """The columns used to deduplicate a nightly snapshot."""
        return [self.key, self.parent.key] if self.once_per_parent else [self.key]


CUSTOMERS = Feed(
    name="customers",
    types={
        "customer_id": "bigint",
        "customer_name": "string",
        "state": "string",
        "industry": "string",
    },
    max_lengths={"state": 2},
)

POLICIES = Feed(
    name="policies",
    types={
        "policy_id": "bigint",
        "customer_id": "bigint",
        "policy_type": "string",
        "effective_date": "date",
        "expiration_date": "date",
        "premium": "decimal(8,2)",
    },
    parent=CUSTOMERS,
    amount="premium",
)

CLAIMS = Feed(
    name="claims",
    types={
        "claim_id": "bigint",
        "policy_id": "bigint",
        "claim_date": "date",
        "claim_amount": "decimal(12,2)",
        "claim_status": "string",
    },
    parent=POLICIES,
    date="claim_date",
    amount="claim_amount",
    positive_only=True,
    status="claim_status",
    once_per_parent=True,
)

PAYMENTS = Feed(
    name="payments",
    types={
        "payment_id": "bigint",
        "policy_id": "bigint",
        "payment_date": "date",
        "payment_amount": "decimal(8,2)",
    },
    parent=POLICIES,
    date="payment_date",
    amount="payment_amount",
    positive_only=True,
)

ENDORSEMENTS = Feed(
    name="endorsements",
    types={
        "endorsement_id": "bigint",
        "policy_id": "bigint",
        "endorsement_type": "string",
        "endorsement_date": "date",
        "endorsement_amount": "decimal(8,2)",
    },
    parent=POLICIES,
    date="endorsement_date",
    amount="endorsement_amount",
    file_format="json",
)

# Listed in dependency order: parents before children.
FEEDS = (CUSTOMERS, POLICIES, CLAIMS, PAYMENTS, ENDORSEMENTS)
CHILD_FEEDS = tuple(feed for feed in FEEDS if feed.parent)
FACT_FEEDS = tuple(feed for feed in FEEDS if feed.parent is POLICIES)
CSV_FEEDS = tuple(feed for feed in FEEDS if feed.file_format == "csv")

# Dimension columns used to segment the portfolio.
SEGMENT_COLUMNS = ("policy_type", "state", "industry")
