"""Loss analyses for individual customers and groups of linked customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, row_number

from coverbook.analyses.coverage import POLICY_TERM_COLUMNS, is_in_force
from coverbook.feeds import CLAIMS, POLICIES
from coverbook.functions.money import MONEY, money_sum
from coverbook.functions.periods import Grain, period_filter_sql, yearquarter
from coverbook.operators.components import connected_components
from coverbook.operators.ranking import highest_first, running_totals, top_per_group
from coverbook.plans.book import Book, HistoryBook
from coverbook.plans.ledger import MEASURES, sum_ledger
from coverbook.plans.reports import BREAK_EVEN_LOSS_RATIO
from coverbook.plans.totals import PeriodTotals, income_and_losses
from coverbook.sources.scratch import materialize


def top_risk_per_segment(customer_risk: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by loss ratio per state and policy type, if above break-even."""
    segment_keys = ["state", "policy_type"]
    accounts = customer_risk.select(*segment_keys, "customer_id", *income_and_losses())
    unprofitable = accounts.filter(col("loss_ratio") > BREAK_EVEN_LOSS_RATIO)
    ranked = top_per_group(
        unprofitable, segment_keys, highest_first("loss_ratio", ["customer_id"]), top_n
    )
    return ranked.select(
        *segment_keys, "place", "customer_id", "income", "losses", "loss_ratio"
    )


def loss_streaks(book: Book, run_date: date, min_quarters: int = 2) -> DataFrame:
    """Find runs of consecutive quarters in which a customer's in-force policies had a net loss."""
    ledger = book.ledger(inherited=["customer_id", *POLICY_TERM_COLUMNS]).withColumn(
        "in_force", is_in_force()
    )
    totals = PeriodTotals.of(
        ledger, ["customer_id", "in_force"], Grain.QUARTER, run_date
    )
    loss_quarters = (
        totals.sums.filter(f"in_force AND {period_filter_sql(totals.periods)}")
        .withColumn("net_income", expr("total_payments + total_endorsements - claims"))
        .filter("net_income < 0")
    )
    # Gaps and islands: period minus row number is constant across consecutive quarters.
    period_window = Window.partitionBy("customer_id").orderBy("period")
    loss_quarters = loss_quarters.withColumn(
        "streak", col("period") - row_number().over(period_window)
    )
    streaks = loss_quarters.groupBy("customer_id", "streak").agg(
        yearquarter(F.min("period")).alias("first_quarter"),
        yearquarter(F.max("period")).alias("last_quarter"),
        count("*").cast("int").alias("quarters"),
        money_sum("net_income"),
    )
    return streaks.filter(col("quarters") >= min_quarters).drop("streak")


def claims_concentration(book: Book) -> DataFrame:
    """Rank customers with claims by descending claim total, with their cumulative share."""
    claims = book.rows(CLAIMS, ["customer_id"])
    customer_totals = materialize(
        claims.groupBy("customer_id").agg(money_sum("claims", "claim_amount"))
    )
    sort_order = highest_first("claims", ["customer_id"])
    ranked = running_totals(
        customer_totals, sort_order, {"place": lit(1), "running_claims": "claims"}
    )
    total_claims = customer_totals.agg(F.sum("claims").cast("double")).scalar()
    return ranked.select(
        "place",
        "customer_id",
        "claims",
        col("running_claims").cast(MONEY),
        (col("running_claims").cast("double") / total_claims).alias("running_share"),
    )


def linked_customer_risk(book: HistoryBook) -> DataFrame:
    """Compute the loss ratio for each group of customers connected by policy transfers.

    An edge from each policy owner to the previous one connects them without generating all pairs.
    """
    owners = book.valid_versions(POLICIES).filter("policy_id IS NOT NULL")
    previous_owner = lag("customer_id").over(
        Window.partitionBy("policy_id").orderBy("loaded_at")
    )
    transfers = owners.withColumn("previous_id", previous_owner).filter(
        "previous_id != customer_id"
    )
    components = connected_components(transfers, "customer_id", "previous_id")

    totals = sum_ledger(book.ledger(inherited=["customer_id"]), ["customer_id"])
    group_totals = (
        components.toDF("customer_id", "group_id")
        .join(totals, "customer_id", "left")
        .groupBy("group_id")
        .agg(count("*").alias("customers"), *map(money_sum, MEASURES))
    )
    return group_totals.select("group_id", "customers", *income_and_losses())
