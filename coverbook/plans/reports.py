"""Report queries for the standard charts. Each report reads exactly one mart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from coverbook import tables
from coverbook.functions.money import loss_ratio, losses
from coverbook.functions.text import concat_label
from coverbook.operators.joins import join_null_safe
from coverbook.operators.ranking import highest_first, rank_rows, top_and_bottom_keys
from coverbook.operators.relational import roll_up
from coverbook.operators.timeseries import linear_trend
from coverbook.sources.warehouse import Warehouse

# Above this loss ratio, claim costs exceed income.
BREAK_EVEN_LOSS_RATIO = 1

_REPORT_NAMES = {
    "total_payments": "t_payments",
    "total_endorsements": "t_endorsements",
    "closed_claims": "t_closed_claims",
    "open_claims": "t_open_claims",
    "pending_claims": "t_pending_claims",
    "claims": "t_claims",
}
_STATUS_SUMS = ("closed_claims", "open_claims", "pending_claims")
_EXPOSURE_SUMS = ("net_income", "claims", "payments_endorsements")


def loss_ratio_ranking(loss_ratio_by_type: DataFrame) -> DataFrame:
    """Rank policy types by all-time loss ratio, highest first."""
    ratios = loss_ratio_by_type.select("policy_type", "loss_ratio")
    return rank_rows(ratios, highest_first("loss_ratio", ["policy_type"]))


def loss_ratio_for_year(loss_ratio_monthly: DataFrame, year: int) -> DataFrame:
    """Return the monthly loss ratio per policy type for the given year."""
    in_year = col("yearmonth").between(year * 100 + 1, year * 100 + 12)
    return loss_ratio_monthly.filter(in_year).select(
        "yearmonth", "policy_type", "loss_ratio"
    )


def trend_by_policy_type(segment_monthly: DataFrame) -> DataFrame:
    """Return monthly payments and claims by status per policy type, with trend lines.

    The claims trend is fitted only to claims that count as losses.
    """
    measures = ["total_payments", *_STATUS_SUMS, "claims"]
    monthly = roll_up(segment_monthly, ["policy_type", "yearmonth"], measures)
    series = {"payments": "total_payments", "claims": losses()}
    return _trend_report(
        linear_trend(monthly, ["policy_type"], "yearmonth", series), ["policy_type"]
    )


def trend_by(segment_monthly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return monthly payments and claims of any status per segment, with a trend line for each."""
    monthly = roll_up(segment_monthly, [*by, "yearmonth"], ["total_payments", "claims"])
    series = {"payments": "total_payments", "claims": "claims"}
    return _trend_report(linear_trend(monthly, by, "yearmonth", series), by)


def trend_by_state(segment_monthly: DataFrame) -> DataFrame:
    """Return monthly payments and claims per state, with a trend line for each."""
    return trend_by(segment_monthly, ["state"])


def trend_by_industry(segment_monthly: DataFrame) -> DataFrame:
    """Return monthly payments and claims per industry, with a trend line for each."""
    return trend_by(segment_monthly, ["industry"])


def trend_extreme_segments(segment_monthly: DataFrame, count: int = 5) -> DataFrame:
    """Return trends for the top and bottom (policy type, state) pairs by payments minus claims."""
    keys = ["policy_type", "state"]
    monthly = roll_up(
        segment_monthly, [*keys, "yearmonth"], ["total_payments", "claims"]
    )
    margins = monthly.groupBy(*keys).agg(expr("sum(total_payments - claims) AS margin"))
    extreme_segments = broadcast(top_and_bottom_keys(margins, keys, "margin", count))
    return trend_by(join_null_safe(monthly, extreme_segments, keys, "left_semi"), keys)


def risk_by(
    customer_risk: DataFrame, by: Sequence[str], top: int | None = None
) -> DataFrame:
    """Rank groups by descending loss ratio, using a ratio of sums, not an average of ratios."""
    return rank_rows(
        _ratio_of_sums(customer_risk, by), highest_first("loss_ratio", by), top
    )


def risk_by_customer(
    customer_risk: DataFrame, top: int = 10, above: float = BREAK_EVEN_LOSS_RATIO
) -> DataFrame:
    """Return the customers with the highest loss ratios above a threshold.

    Grouping includes ``customer_id``, so customers with the same name are not merged.
    """
    customers = _ratio_of_sums(customer_risk, ["customer_id", "customer_name"])
    high_risk = customers.filter(col("loss_ratio") > above)
    return rank_rows(high_risk, highest_first("loss_ratio", ["customer_id"]), top)


def risk_by_state(customer_risk: DataFrame) -> DataFrame:
    """Rank all states by loss ratio, highest first."""
    return risk_by(customer_risk, ["state"])


def risk_by_industry(customer_risk: DataFrame) -> DataFrame:
    """Rank all industries by loss ratio, highest first."""
    return risk_by(customer_risk, ["industry"])


def risk_by_state_industry(customer_risk: DataFrame, top: int = 10) -> DataFrame:
    """Return the (state, industry) pairs with the highest loss ratios."""
    return _risk_by_state_pair(customer_risk, "industry", top)


def risk_by_state_policy_type(customer_risk: DataFrame, top: int = 10) -> DataFrame:
    """Return the (state, policy type) pairs with the highest loss ratios."""
    return _risk_by_state_pair(customer_risk, "policy_type", top)


def exposure_by_quarter(policy_quarterly: DataFrame) -> DataFrame:
    """Return portfolio-wide net income, claims and income per quarter."""
    return roll_up(policy_quarterly, ["yearquarter"], _EXPOSURE_SUMS)


def exposure_by_customer(
    policy_quarterly: DataFrame, key: str = "customer_name"
) -> DataFrame:
    """Return net income, claims and income per customer and quarter.

    Customers with the same name are merged by default; pass ``key="customer_id"`` to separate them.
    """
    return roll_up(policy_quarterly, [key, "yearquarter"], _EXPOSURE_SUMS)


# Maps each report to its source mart.
REPORT_MARTS = {
    loss_ratio_ranking: tables.LOSS_RATIO_BY_TYPE,
    loss_ratio_for_year: tables.LOSS_RATIO_MONTHLY,
    trend_by_policy_type: tables.SEGMENT_MONTHLY,
    trend_by_state: tables.SEGMENT_MONTHLY,
    trend_by_industry: tables.SEGMENT_MONTHLY,
    trend_extreme_segments: tables.SEGMENT_MONTHLY,
    risk_by_customer: tables.CUSTOMER_RISK,
    risk_by_state: tables.CUSTOMER_RISK,
    risk_by_industry: tables.CUSTOMER_RISK,
    risk_by_state_industry: tables.CUSTOMER_RISK,
    risk_by_state_policy_type: tables.CUSTOMER_RISK,
    exposure_by_quarter: tables.POLICY_QUARTERLY,
    exposure_by_customer: tables.POLICY_QUARTERLY,
}


def run_report(
    warehouse: Warehouse, report: Callable[..., DataFrame], **parameters
) -> DataFrame:
    """Read a report's source mart from the warehouse and run the report on it."""
    return report(warehouse.read(REPORT_MARTS[report]), **parameters)


def _trend_report(trends: DataFrame, by: Sequence[str]) -> DataFrame:
    leading_cols = [*by, "yearmonth", "month_index"]
    other_cols = [column for column in trends.columns if column not in leading_cols]
    return trends.select(*leading_cols, *other_cols).withColumnsRenamed(_REPORT_NAMES)


def _ratio_of_sums(customer_risk: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = roll_up(
        customer_risk, by, ["total_payments", "total_endorsements", *_STATUS_SUMS]
    )
    return sums.withColumn("loss_ratio", loss_ratio()).withColumnsRenamed(_REPORT_NAMES)


def _risk_by_state_pair(
    customer_risk: DataFrame, dimension: str, top: int
) -> DataFrame:
    """Rank ``state - dimension`` labels by loss ratio. Pairs containing a null form one group."""
    label = f"state_{dimension}"
    return risk_by(
        customer_risk.withColumn(label, concat_label("state", dimension)), [label], top
    )
