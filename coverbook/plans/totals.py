"""Income and claim aggregations by policy, segment and period, shared by all marts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, least, lit, when

from coverbook.feeds import FACT_FEEDS, POLICIES, Feed
from coverbook.functions.money import MONEY, income, loss_ratio, losses, safe_ratio
from coverbook.functions.periods import Grain, period_of, period_spine
from coverbook.operators.relational import filter_date_range, roll_up
from coverbook.operators.timeseries import densify_periods
from coverbook.plans.book import Book
from coverbook.plans.ledger import MEASURES, sum_ledger
from coverbook.sources.scratch import materialize


def with_derived_metrics(totals: DataFrame) -> DataFrame:
    """Add ``payments_endorsements``, ``net_income`` and ``loss_ratio`` to aggregated measures.

    Net income subtracts claims of any status; the loss ratio uses only those that count as losses.
    """
    total_income = income()
    return totals.withColumns(
        {
            "payments_endorsements": total_income,
            "net_income": (total_income - col("claims")).cast(MONEY),
            "loss_ratio": loss_ratio(),
        }
    )


def income_and_losses() -> list[Column]:
    """Return the ``income``, ``losses`` and ``loss_ratio`` expressions for aggregated measures."""
    total_income, total_losses = income(), losses()
    ratio = safe_ratio(total_losses, total_income)
    return [
        total_income.alias("income"),
        total_losses.alias("losses"),
        ratio.alias("loss_ratio"),
    ]


def policy_totals(
    book: Book,
    columns: Sequence[str] = ("premium",),
    start: date | None = None,
    end: date | None = None,
    feeds: Sequence[Feed] = FACT_FEEDS,
) -> DataFrame:
    """Return each policy's ID, ``columns`` and measures for a date range; ``None`` is unbounded.

    Facts are aggregated before the join, so each side has one row per policy and there is no skew.
    """
    facts = filter_date_range(book.ledger(feeds), "fact_date", start, end)
    policies = book.select(POLICIES, ["policy_id", *columns])
    return attach_totals(policies, sum_ledger(facts, ["policy_id"]), ["policy_id"])


def attach_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join the measures from ``totals``, filling in zeros for rows without facts."""
    measures = (f"ifnull({c}, 0) AS {c}" for c in totals.columns if c not in keys)
    # Force a sort-merge join: totals grow with the book, and Spark's size estimate for an
    # aggregate is too unreliable to justify a broadcast.
    return df.join(totals.hint("merge"), list(keys), "left").selectExpr(
        *df.columns, *measures
    )


def segment_ledger(
    book: Book,
    by: Sequence[str],
    feeds: Sequence[Feed] = FACT_FEEDS,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return facts enriched with policy or customer columns, plus a placeholder row per policy.

    Placeholder rows have a null feed. They don't affect any measure, but ensure that segments
    without facts appear in every aggregation.
    """
    facts = filter_date_range(book.ledger(feeds, by), "fact_date", start, end)
    return facts.unionByName(book.select(POLICIES, by), allowMissingColumns=True)


def segment_totals(
    book: Book,
    by: Sequence[str],
    start: date | None = None,
    end: date | None = None,
    feeds: Sequence[Feed] = FACT_FEEDS,
) -> DataFrame:
    """Return the measures and ``policies`` count for each segment with at least one policy."""
    policy_count = expr("count_if(feed IS NULL) AS policies")
    return sum_ledger(segment_ledger(book, by, feeds, start, end), by, policy_count)


def reported_periods(payments: DataFrame, grain: Grain, run_date: date) -> range:
    """Return the periods from the first payment through ``run_date``; empty without payments."""
    first = payments.agg(F.min("period")).first()[0]
    stop = grain.containing(run_date) + 1
    return range(stop if first is None else min(first, stop), stop)


@dataclass(frozen=True)
class PeriodTotals:
    """Measures aggregated by group and period, along with the reporting periods.

    Attributes:
        sums: One row per group and ``period`` with facts. Undated rows have a null period.
        by: The grouping columns.
        periods: The reporting periods, from the first payment through the run date.
    """

    sums: DataFrame
    by: Sequence[str]
    periods: range

    @classmethod
    def of(
        cls, ledger: DataFrame, by: Sequence[str], grain: Grain, run_date: date
    ) -> PeriodTotals:
        """Aggregate a ledger in one pass, then find the first payment period in the result."""
        sums = materialize(
            sum_ledger(ledger, [*by, period_of("fact_date", grain).alias("period")])
        )
        return cls(
            sums,
            by,
            reported_periods(sums.filter("total_payments > 0"), grain, run_date),
        )

    def rolled_up(self, by: Sequence[str]) -> PeriodTotals:
        """Roll up the totals to a coarser grouping."""
        return PeriodTotals(
            roll_up(self.sums, [*by, "period"], MEASURES), by, self.periods
        )

    def dense(self) -> DataFrame:
        """Return one row per group and reporting period, filling gaps with zeros."""
        return densify_periods(self.sums, self.by, list(MEASURES), self.periods)


def monthly_totals(
    book: Book, by: Sequence[str], run_date: date, feeds: Sequence[Feed] = FACT_FEEDS
) -> PeriodTotals:
    """Return monthly measures for each segment with a policy. ``feeds`` must include payments."""
    return PeriodTotals.of(segment_ledger(book, by, feeds), by, Grain.MONTH, run_date)


def quarters_in_force(quarters: range) -> Column:
    """Return the array of ``quarters`` that overlap a policy's term, or null if there are none.

    Only the start and end quarters are compared, so an inverted term counts if both dates fall in
    the same quarter. Long terms are clamped to the reporting quarters before being expanded.
    """
    first = greatest(period_of("effective_date", Grain.QUARTER), lit(quarters.start))
    last = least(period_of("expiration_date", Grain.QUARTER), lit(quarters.stop - 1))
    has_term_dates = isnotnull("effective_date") & isnotnull("expiration_date")
    return when(has_term_dates, period_spine(first, last))
