"""Exact decimal arithmetic for monetary amounts and loss ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, ifnull, lit, try_divide

from coverbook.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"
RATIO = "decimal(26,8)"

# The claim statuses that count as losses. Denied or withdrawn claims only count in claim totals.
LOSS_STATUSES = ("CLOSED", "OPEN", "PENDING")


def zero_fill(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY``, replacing null with zero."""
    return ifnull(amount, lit(0)).cast(MONEY)


def money_sum_sql(amount: str, where: str | None = None) -> str:
    """Build SQL for the exact sum of an amount over matching rows, or zero if none match.

    Summing integer cents is twice as fast as the 128-bit decimals that ``sum`` would use.
    Converting back to decimal is slow, so empty sums skip the conversion.
    """
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    cents_sql = f"sum(bigint(({amount}) * 100)){filter_clause}"
    return f"ifnull(CAST({cents_sql} * 0.01 AS {MONEY}), CAST(0 AS {MONEY}))"


def money_sum(name: str, amount: str | None = None, where: str | None = None) -> Column:
    """Sum ``amount`` (default: ``name``) with :func:`money_sum_sql`, aliased as ``name``."""
    return expr(f"{money_sum_sql(amount or name, where)} AS {name}")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two amounts, rounding HALF_UP to 8 decimals. Return null on division by zero.

    Sums increase decimal precision, and Spark divides high-precision decimals with a scale of only
    6, so both operands are cast to ``MONEY`` first.
    """
    quotient = try_divide(
        as_column(numerator).cast(MONEY), as_column(denominator).cast(MONEY)
    )
    return quotient.cast(RATIO)


def income(
    payments: ColumnOrName = "total_payments",
    endorsements: ColumnOrName = "total_endorsements",
) -> Column:
    """Return payments plus signed endorsements. The policy's stated premium is not income."""
    return (as_column(payments) + as_column(endorsements)).cast(MONEY)


def losses(
    closed_claims: ColumnOrName = "closed_claims",
    open_claims: ColumnOrName = "open_claims",
    pending_claims: ColumnOrName = "pending_claims",
) -> Column:
    """Return incurred losses: the sum of closed, open and pending claim amounts."""
    total = (
        as_column(closed_claims) + as_column(open_claims) + as_column(pending_claims)
    )
    return total.cast(MONEY)


def loss_ratio(
    payments: ColumnOrName = "total_payments",
    endorsements: ColumnOrName = "total_endorsements",
    closed_claims: ColumnOrName = "closed_claims",
    open_claims: ColumnOrName = "open_claims",
    pending_claims: ColumnOrName = "pending_claims",
) -> Column:
    """Return losses divided by income.

    The ratio is null if income is zero or any amount is null, and negative if income is negative.
    """
    return safe_ratio(
        losses(closed_claims, open_claims, pending_claims),
        income(payments, endorsements),
    )
