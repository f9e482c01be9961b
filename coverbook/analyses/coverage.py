"""Compare facts with policy terms and premiums, and reconcile the periodic marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    day,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    year,
    zeroifnull,
)

from coverbook.feeds import CLAIMS, FACT_FEEDS, PAYMENTS, POLICIES
from coverbook.functions.money import LOSS_STATUSES, MONEY, money_sum
from coverbook.functions.periods import (
    Grain,
    period_end,
    period_of,
    period_filter_sql,
    yearmonth,
)
from coverbook.operators.timeseries import active_interval_totals
from coverbook.plans.book import Book
from coverbook.plans.ledger import sum_ledger
from coverbook.plans.totals import (
    attach_totals,
    monthly_totals,
    reported_periods,
    segment_ledger,
)
from coverbook.sources.scratch import materialize

POLICY_TERM_COLUMNS = ("effective_date", "expiration_date")
DAYS_PER_YEAR = 365


def is_in_force() -> Column:
    """Return whether a ledger row's policy is in force in the quarter of its ``fact_date``."""
    first_quarter, last_quarter = (
        period_of(column, Grain.QUARTER) for column in POLICY_TERM_COLUMNS
    )
    return period_of("fact_date", Grain.QUARTER).between(first_quarter, last_quarter)


def claims_outside_term(book: Book) -> DataFrame:
    """Aggregate claims by policy type and ``timing`` relative to the policy term."""
    timing = expr("""
        CASE WHEN claim_date IS NULL OR effective_date IS NULL OR expiration_date IS NULL
                  THEN 'unknown'
             WHEN expiration_date < effective_date THEN 'inverted'
             WHEN claim_date < effective_date THEN 'before'
             WHEN claim_date > expiration_date THEN 'after'
             ELSE 'within' END AS timing""")
    return (
        book.rows(CLAIMS, ["policy_type", *POLICY_TERM_COLUMNS])
        .groupBy("policy_type", timing)
        .agg(count("*").alias("claim_count"), money_sum("claims", "claim_amount"))
    )


def policies_without_payments(book: Book) -> DataFrame:
    """Return policies with no valid payments, along with their claim counts and totals."""
    policy_columns = ["policy_id", "customer_id", "policy_type", "premium"]
    claim_count = expr("count_if(feed = 'claims') AS claim_count")
    totals = sum_ledger(book.ledger([CLAIMS, PAYMENTS]), ["policy_id"], claim_count)
    policies = attach_totals(
        book.select(POLICIES, policy_columns), totals, ["policy_id"]
    )
    return policies.filter("total_payments = 0").select(
        *policy_columns, "claim_count", "claims"
    )


def frequency_and_severity(book: Book, run_date: date) -> DataFrame:
    """Compute claim frequency and severity by policy type and inception year.

    Exposure is the coverage through the run date, in ``policy_years``. Only losses dated within
    that period count: ``frequency`` is their number per policy year, ``severity`` their mean amount.
    """
    coverage_end = least("expiration_date", lit(run_date))
    has_coverage = isnotnull("expiration_date") & (
        col("effective_date") <= coverage_end
    )
    policies = book.select(POLICIES, ["policy_type", *POLICY_TERM_COLUMNS])
    exposure = policies.withColumn("days", datediff(coverage_end, "effective_date") + 1)
    losses = book.rows(CLAIMS, ["policy_type", *POLICY_TERM_COLUMNS]).filter(
        col("claim_status").isin(*LOSS_STATUSES)
        & col("claim_date").between(col("effective_date"), coverage_end)
    )
    yearly_totals = (
        exposure.unionByName(losses, allowMissingColumns=True)
        .filter(has_coverage)
        .groupBy("policy_type", year("effective_date").alias("policy_year"))
        .agg(
            count("days").alias("policies"),
            (F.sum("days") / DAYS_PER_YEAR).alias("policy_years"),
            count("claim_amount").alias("claim_count"),
            money_sum("losses", "claim_amount"),
        )
    )
    return yearly_totals.selectExpr(
        "*",
        "claim_count / policy_years AS frequency",
        "try_divide(double(losses), claim_count) AS severity",
    )


def premium_earned(book: Book, run_date: date) -> DataFrame:
    """Return earned premium (prorated daily) and payments received by month and policy type.

    Each term becomes three intervals: the full months from its first through its last, minus the
    days before it starts, minus the days after it ends. This avoids exploding policies by month.
    """
    payment_totals = monthly_totals(book, ["policy_type"], run_date, [PAYMENTS])
    terms = (
        book.select(POLICIES, ["policy_type", *POLICY_TERM_COLUMNS, "premium"])
        .filter("effective_date <= expiration_date")
        .fillna({"premium": 0})
        .withColumn("first", period_of("effective_date", Grain.MONTH))
        .withColumn("last", period_of("expiration_date", Grain.MONTH))
    )
    intervals = terms.selectExpr(
        "policy_type",
        """stack(3,
            first, last + 1, 1, 0,
            first, first + 1, 0, day(effective_date) - 1,
            last, last + 1, 0, datediff(last_day(expiration_date), expiration_date)
        ) AS (period, until, policies, days_off)""",
        "premium",
    )
    measures = {
        "rate": expr("premium * policies"),
        "unearned": expr("premium * days_off"),
    }
    coverage_totals = active_interval_totals(
        intervals.withColumns(measures),
        ["policy_type"],
        ["policies", *measures],
        payment_totals.periods.stop - 1,
    ).filter(col("period") >= payment_totals.periods.start)

    premium_days = col("rate") * day(period_end("period", Grain.MONTH)) - col(
        "unearned"
    )
    return (
        payment_totals.dense()
        .unionByName(coverage_totals, allowMissingColumns=True)
        .groupBy(yearmonth("period").alias("yearmonth"), "policy_type")
        .agg(
            zeroifnull(F.sum("policies")).alias("policies_in_force"),
            (zeroifnull(F.sum(premium_days)) / DAYS_PER_YEAR)
            .cast(MONEY)
            .alias("earned_premium"),
            money_sum("total_payments"),
        )
    )


def mart_reconciliation(book: Book, run_date: date) -> DataFrame:
    """Reconcile all-time totals per policy type against the monthly and quarterly marts."""
    totals = materialize(
        segment_ledger(book, ["policy_type", *POLICY_TERM_COLUMNS])
        .withColumns(
            {"period": period_of("fact_date", Grain.MONTH), "in_force": is_in_force()}
        )
        .groupBy("policy_type", "feed", "period", "in_force")
        .agg(F.sum("amount").alias("amount"))
    )
    months = reported_periods(totals.filter("feed = 'payments'"), Grain.MONTH, run_date)
    quarters = range(months[0] // 3, months[-1] // 3 + 1) if months else months
    measure_filters = {
        "all_time": None,
        "undated": "period IS NULL",
        "in_monthly": period_filter_sql(months),
        "outside_months": f"NOT {period_filter_sql(months)}",
        "in_quarterly": f"in_force AND {period_filter_sql(quarters, 'period DIV 3')}",
    }
    all_feed_names = lit([feed.name for feed in FACT_FEEDS])
    feed_names = when(isnull("feed"), all_feed_names).otherwise(array("feed"))
    return (
        totals.withColumn("kind", explode(feed_names))
        .groupBy("policy_type", "kind")
        .agg(
            *(
                money_sum(name, "amount", condition)
                for name, condition in measure_filters.items()
            )
        )
    )
