"""Expose the warehouse tables, loss ratio and policy totals as Spark SQL views and functions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverbook.feeds import CUSTOMERS, POLICIES
from coverbook.functions.money import MONEY, RATIO
from coverbook.plans.book import Book
from coverbook.plans.ledger import MEASURE_SUMS
from coverbook.sources.filesystem import FileSystem
from coverbook.sources.warehouse import Warehouse
from coverbook.tables import NIGHTLY_TABLES, RUN_RECORD

LOSS_RATIO_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION loss_ratio(
    payments {MONEY}, endorsements {MONEY},
    closed_claims {MONEY}, open_claims {MONEY}, pending_claims {MONEY}
)
RETURNS {RATIO}
RETURN try_divide(
    CAST(closed_claims + open_claims + pending_claims AS {MONEY}),
    CAST(payments + endorsements AS {MONEY})
)
"""

POLICY_TOTALS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION policy_totals(start_date DATE, end_date DATE)
RETURNS TABLE
RETURN
    SELECT policy_id, premium, total_payments, total_endorsements,
           CAST(total_payments + total_endorsements AS {MONEY}) AS total_pe,
           closed_claims, open_claims, pending_claims, claims AS total_claims,
           CAST(total_payments + total_endorsements - claims AS {MONEY}) AS net_income
    FROM (
        SELECT policy_id, max(premium) AS premium, {", ".join(MEASURE_SUMS)}
        FROM policy_entries
        WHERE feed IS NULL
           OR (start_date IS NULL OR fact_date >= start_date)
              AND (end_date IS NULL OR fact_date <= end_date)
        GROUP BY policy_id
    )
"""

POLICY_TOTALS_ALL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION policy_totals_all()
RETURNS TABLE
RETURN SELECT * FROM policy_totals(NULL, NULL)
"""

POLICY_TRACE_SQL = """
WITH mentions AS (
    SELECT policy_id, 'raw' AS layer FROM raw_policies
    UNION ALL SELECT policy_id, 'history' FROM col_policies
    UNION ALL SELECT policy_id, 'mart' FROM prs_quarterly_policy_data
    UNION ALL SELECT table_id, 'log' FROM cleaned_data WHERE table_name = 'trn_policies'
), counts AS (
    SELECT policy_id, count_if(layer = 'raw') AS raw_rows, count_if(layer = 'history') AS versions,
           count_if(layer = 'mart') AS quarters, count_if(layer = 'log') AS issues
    FROM mentions GROUP BY policy_id
)
SELECT p.policy_id, customer_name, zeroifnull(raw_rows) AS raw_rows,
       zeroifnull(versions) AS versions, zeroifnull(quarters) AS quarters,
       zeroifnull(issues) AS issues, in_range.net_income,
       loss_ratio(ever.total_payments, ever.total_endorsements,
                  ever.closed_claims, ever.open_claims, ever.pending_claims) AS loss_ratio
FROM policy_holders AS p
LEFT JOIN counts ON p.policy_id = counts.policy_id
JOIN policy_totals(:start, :end) AS in_range ON p.policy_id <=> in_range.policy_id
JOIN policy_totals_all() AS ever ON p.policy_id <=> ever.policy_id
"""


def register_sql_functions(spark: SparkSession, book: Book) -> None:
    """Register ``loss_ratio(...)``, ``policy_totals(start, end)`` and ``policy_totals_all()``.

    These are session-scoped SQL functions that Catalyst inlines into the caller's plan. The two
    table functions read the ``policy_entries`` view: the book's ledger plus one placeholder row
    per policy with a null feed, so a single aggregation also covers policies without facts.
    """
    policies = book.select(POLICIES, ["policy_id", "premium"])
    entries = book.ledger().unionByName(policies, allowMissingColumns=True)
    entries.createOrReplaceTempView("policy_entries")
    for definition in (
        LOSS_RATIO_FUNCTION,
        POLICY_TOTALS_FUNCTION,
        POLICY_TOTALS_ALL_FUNCTION,
    ):
        spark.sql(definition)


def open_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Open an existing warehouse and register its views and SQL functions in this session.

    The ``policy_holders`` view adds customer attributes to each policy using a skew-safe join.
    Stored data is not modified. The views are a snapshot unaffected by concurrent refreshes;
    reopen the warehouse to see newer rows.
    """
    if not FileSystem(spark, target).exists(target):
        raise FileNotFoundError(f"the warehouse {target} does not exist")
    warehouse = Warehouse(spark, target)
    warehouse.create_views([*NIGHTLY_TABLES, RUN_RECORD])
    book = Book.stored_in(warehouse)
    book.rows(POLICIES, CUSTOMERS.attributes).createOrReplaceTempView("policy_holders")
    register_sql_functions(spark, book)
    return warehouse


def trace_policies(spark: SparkSession, year: int) -> DataFrame:
    """Return each policy's row counts per layer, net income for ``year`` and all-time loss ratio.

    Call ``open_warehouse`` on this session first.
    """
    trace = spark.sql(
        POLICY_TRACE_SQL, {"start": date(year, 1, 1), "end": date(year, 12, 31)}
    )
    return trace.withColumnRenamed("net_income", f"net_income_{year}")
