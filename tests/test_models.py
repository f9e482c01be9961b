"""Validate estimates and models against exact results, brute-force baselines and holdout data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from coverbook.feeds import CLAIMS, FACT_FEEDS, SEGMENT_COLUMNS
from coverbook.models.elevated_risk import score_policies
from coverbook.models.forecast import segment_forecast
from coverbook.models.relativities import FACTOR_COLUMNS, balance_factors
from coverbook.queries import models, portfolio, quality
from coverbook.queries.catalog import with_shared_sql
from coverbook.queries.common import open_book
from tests.compare import assert_same_rows, connect, collect_sorted
from tests.datasets import write_dataset


@pytest.fixture(params=["medium_data", "dirty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run SQL over the book's tables in DuckDB."""
    uses_directive = "-- uses: book entries calendar segment_months\n"
    return connect(data_dir).sql(with_shared_sql(uses_directive + query)).fetchall()


def test_approx_claim_percentiles_are_within_rank_tolerance(spark, data):
    sql = """SELECT policy_type, year(day), list(claimed ORDER BY claimed)
             FROM entries WHERE kind = 'claims' GROUP BY ALL"""
    groups = {
        (policy_type, year): amounts
        for policy_type, year, amounts in run_duckdb_query(data, sql)
    }
    for row in portfolio.approx_claim_percentiles(spark, data).collect():
        amounts = groups.pop((row.policy_type, row.claim_year))
        count = len(amounts)
        assert row.claim_count == count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )
    assert not groups


def test_approx_paying_customers_are_within_five_percent(spark, data):
    sql = """SELECT year(day) * 100 + month(day), policy_type, list(customer_id)
             FROM entries WHERE kind = 'payments' AND day IS NOT NULL GROUP BY ALL"""
    payers = {
        (month, policy_type): ids
        for month, policy_type, ids in run_duckdb_query(data, sql)
    }
    rows = portfolio.approx_paying_customers(spark, data).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in payers.items()]
    )
    for month, policy_type, _, month_estimate, year_estimate in rows:
        year_payers = {
            c
            for m in range(month - 99, month + 1)
            for c in payers.get((m, policy_type), [])
        }
        assert month_estimate == pytest.approx(
            len(set(payers[month, policy_type])), rel=0.05, abs=2
        )
        assert year_estimate == pytest.approx(len(year_payers), rel=0.05, abs=2)


def test_approx_hot_policy_keys_match_exact_counts(spark, data):
    sql = " UNION ALL ".join(
        f"""SELECT '{entity}s', policy_id, count(*),
                   EXISTS (FROM policy_history WHERE policy_id = h.policy_id)
            FROM {entity}_history AS h WHERE policy_id IS NOT NULL
            GROUP BY policy_id QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()"""
        for entity in ("claim", "payment", "endorsement")
    )
    assert_same_rows(
        quality.approx_hot_policy_keys(spark, data).collect(),
        run_duckdb_query(data, sql),
    )


def test_loss_ratio_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, medium_data
):
    totals_by_type = defaultdict(list)
    sql = "SELECT policy_type, sum(earned), sum(lost) FROM entries GROUP BY policy_id, policy_type"
    for policy_type, *totals in run_duckdb_query(medium_data, sql):
        totals_by_type[policy_type].append(totals)

    rng = np.random.default_rng(0)
    rows = collect_sorted(models.loss_ratio_intervals(spark, medium_data))
    for policy_type, count, ratio, lower, upper in rows:
        income, losses = np.array(totals_by_type.pop(policy_type), dtype=float).T
        assert (count, float(ratio)) == pytest.approx(
            (len(income), losses.sum() / income.sum())
        )
        if count < 100:
            assert lower is upper is None
            continue
        sample_indices = rng.integers(count, size=(4000, count))
        ratios = losses[sample_indices].sum(axis=1) / income[sample_indices].sum(axis=1)
        assert 0.02 < (ratios < lower).mean() < 0.08
        assert 0.92 < (ratios < upper).mean() < 0.98
    assert not totals_by_type
    assert collect_sorted(models.loss_ratio_intervals(spark, medium_data)) == rows


@pytest.mark.parametrize(
    "data", ["small_data", "medium_data", "dirty_data"], indirect=True
)
def test_relativities_balance_every_factor_level(spark, data):
    rows = models.segment_relativities(spark, data).collect()
    sql = """SELECT policy_type, state, industry, sum(earned), sum(lost)
             FROM entries GROUP BY ALL HAVING sum(earned) > 0"""
    assert_same_rows([row[:5] for row in rows], run_duckdb_query(data, sql))
    for row in rows:
        assert row.fitted_ratio == pytest.approx(
            np.prod([row[f] for f in FACTOR_COLUMNS.values()])
        )
    for dimension in SEGMENT_COLUMNS:
        for level in {row[dimension] for row in rows}:
            level_rows = [row for row in rows if row[dimension] == level]
            (factor,) = {row[FACTOR_COLUMNS[dimension]] for row in level_rows}
            assert factor >= 0
            fitted = sum(float(row.income) * row.fitted_ratio for row in level_rows)
            assert fitted == pytest.approx(
                float(sum(row.losses for row in level_rows)), rel=1e-3, abs=1
            )


def test_relativities_balance_high_cardinality_factors(spark):
    segments = spark.range(60_000).selectExpr(
        "string(pmod(hash(id, 1), 7)) AS policy_type",
        "string(pmod(hash(id, 2), 50)) AS state",
        "string(id % 10000) AS industry",
        "1000 + pmod(hash(id, 3), 9000) AS income",
        "pmod(hash(id, 4), 3) * pmod(hash(id, 5), 5000) AS losses",
    )
    fitted = balance_factors(segments).toPandas().eval("fitted = income * fitted_ratio")
    assert fitted.industry.nunique() == 10_000
    for dimension, factor in FACTOR_COLUMNS.items():
        by_level = fitted.groupby(dimension)
        assert (by_level[factor].nunique() == 1).all()
        assert np.allclose(
            by_level.fitted.sum(), by_level.losses.sum(), rtol=1e-3, atol=1
        )


def test_robust_claim_trend_minimizes_absolute_error(spark, data):
    sql = """SELECT policy_type, state, list(claimed ORDER BY month_index)
             FROM (SELECT policy_type, state, month_index, sum(claimed) AS claimed
                   FROM segment_months GROUP BY ALL) GROUP BY ALL"""
    series = {
        (policy_type, state): amounts
        for policy_type, state, amounts in run_duckdb_query(data, sql)
    }
    for row in models.robust_claim_trend(spark, data).collect():
        amounts = series.pop((row.policy_type, row.state))
        y = np.array(amounts, dtype=float)
        x = np.arange(len(amounts))
        i, j = np.array(list(combinations(x, 2))).T[:, :, None]
        min_error = (
            np.abs(y - y[i] - (y[j] - y[i]) / (j - i) * (x - i)).sum(axis=1).min()
        )
        assert row.claims == sum(amounts)
        assert row.abs_error == pytest.approx(
            np.abs(y - row.intercept - row.slope * x).sum()
        )
        assert row.abs_error == pytest.approx(min_error, abs=0.01)
    assert not series


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_data
):
    rows = models.customer_risk_clusters(spark, medium_data).collect()
    sql = """SELECT customer_id, count(*) FILTER (kind IS NULL), sum(paid), sum(claimed)
             FROM entries GROUP BY ALL"""
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(medium_data, sql))

    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    clusters = np.array([row.cluster for row in rows])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_risk_scores_rank_holdout_policies_without_target_leakage(spark, medium_data):
    scored = models.elevated_risk_model(spark, medium_data).collect()
    sql = """SELECT policy_id, sum(lost) > sum(earned) FROM entries
             WHERE effective_date >= '2025-01-01' AND policy_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows([row[:2] for row in scored], run_duckdb_query(medium_data, sql))

    ranks = pd.Series([row.score for row in scored]).rank()[
        [row.elevated for row in scored]
    ]
    roc_auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert roc_auc >= 0.58

    not_in_holdout = f"policy_id NOT IN {tuple(row.policy_id for row in scored)}"
    masked_amount = expr(
        f"if({not_in_holdout} OR claim_amount <= 0, claim_amount, claim_amount * 0 + 0.01)"
    )
    masked_book = open_book(spark, medium_data).derived(
        lambda feed, df: (
            df.withColumn("claim_amount", masked_amount) if feed is CLAIMS else df
        )
    )
    rescored = score_policies(masked_book, date(2025, 1, 1)).collect()
    scores = {row.policy_id: row.score for row in scored}
    assert {row.policy_id: row.score for row in rescored} == pytest.approx(
        scores, abs=1e-4
    )


def test_closing_amount_model_beats_initial_amount_baseline_on_holdout(
    spark, medium_data
):
    rows = models.claim_closing_amount_model(spark, medium_data).collect()
    initial, actual, predicted = np.array(
        [row[1:] for row in rows if row.closed_amount], dtype=float
    ).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        <= 0.95 * np.abs(np.log(initial / actual)).mean()
    )


def test_every_unsettled_claim_gets_a_positive_prediction(spark, data):
    rows = models.claim_closing_amount_model(spark, data).collect()
    sql = """
        SELECT claim_id, first_amount, if(claim_status = 'CLOSED', claim_amount, NULL)
        FROM claims JOIN (
            SELECT claim_id,
                   first(claim_amount ORDER BY loaded_at, claim_amount DESC) AS first_amount
            FROM claim_history WHERE claim_amount > 0 GROUP BY ALL
        ) USING (claim_id)
        WHERE claim_status IN ('OPEN', 'PENDING')
           OR claim_status = 'CLOSED' AND loaded_at >= '2026-01-01'"""
    assert_same_rows([row[:3] for row in rows], run_duckdb_query(data, sql))
    assert all(row.predicted_amount > 0 for row in rows)


def test_state_forecasts_sum_to_policy_type_trend(spark, data):
    rows = models.segment_forecast(spark, data).collect()
    sql = """SELECT policy_type, state, yearmonth, sum(paid), sum(claimed) FROM segment_months
             WHERE yearmonth BETWEEN 202601 AND 202603 GROUP BY ALL"""
    assert_same_rows([row[:5] for row in rows], run_duckdb_query(data, sql))
    assert min(min(row[5:]) for row in rows) >= 0

    sql = """SELECT policy_type, list([paid, claimed] ORDER BY yearmonth)
             FROM (SELECT policy_type, yearmonth, sum(paid) AS paid, sum(claimed) AS claimed
                   FROM segment_months WHERE yearmonth < 202601 GROUP BY ALL) GROUP BY ALL"""
    for policy_type, series in run_duckdb_query(data, sql):
        slopes, intercepts = np.polyfit(
            range(len(series)), np.array(series, dtype=float), 1
        )
        for step in range(3):
            forecasts = [
                row[5:]
                for row in rows
                if row[0] == policy_type and row[2] == 202601 + step
            ]
            expected = np.maximum(intercepts + slopes * (len(series) + step), 0)
            assert np.sum(forecasts, axis=0) == pytest.approx(expected, abs=1e-3)


def test_forecasts_do_not_leak_future_data(spark, small_data):
    def inflate_2026_amounts(feed, df):
        if feed not in FACT_FEEDS:
            return df
        amount_expr = (
            f"if(year({feed.date}) > 2025 AND {feed.amount} > 0, 99999, {feed.amount})"
        )
        return df.withColumn(feed.amount, expr(amount_expr))

    book = open_book(spark, small_data)
    train_end = date(2025, 12, 31)
    baseline, inflated = (
        segment_forecast(input_book, train_end)
        .drop("total_payments", "claims")
        .collect()
        for input_book in (book, book.derived(inflate_2026_amounts))
    )
    assert_same_rows(inflated, baseline)


def test_injected_errors_are_flagged_with_expected_reasons(spark, tmp_path):
    """Use a synthetic book of normal policies, where negative fact IDs mark injected errors."""
    loaded_at = datetime(2026, 1, 1)
    premium = Decimal(1200)
    installment = Decimal(100)
    term = (date(2025, 1, 1), date(2025, 12, 31))
    event_date = date(2025, 6, 15)
    policies = [(n, 1, "Auto", *term, premium) for n in range(31)]
    payments = [
        (n * 20 + m, n, date(2025, m, 1), installment)
        for n in range(30)
        for m in range(1, 13)
    ]
    payments += [
        (999, 30, event_date, premium),
        (-1, 1, date(2025, 1, 1), installment),
        (-2, 2, event_date, Decimal(90_000)),
        (-3, 3, date(2024, 3, 1), installment),
        (-4, 4, date(2026, 1, 9), installment),
    ]
    claims = [(n, n, event_date, Decimal(300 + 10 * n), "OPEN") for n in range(30)]
    tables = {
        "customer_history": [(1, "Acme", "IL", None)],
        "policy_history": policies,
        "payment_history": payments,
        "claim_history": [*claims, (-5, 5, event_date, Decimal(5_000_000), "OPEN")],
        "endorsement_history": [
            (1, 6, "Cancellation", None, -installment),
            (-6, 6, "Cancellation", event_date, installment),
        ],
    }
    tables = {
        name: [(*row, loaded_at, "test") for row in rows]
        for name, rows in tables.items()
    }
    flagged = sorted(
        models.suspect_record_scores(spark, write_dataset(tmp_path, **tables)).collect()
    )

    assert {row.record_id: row.reasons for row in flagged} == {
        21: "booked more than once",
        -1: "booked more than once",
        -2: "unlike the policy's other payments; above the yearly premium",
        -3: "dated outside the term",
        -4: "dated after it was received",
        -5: "unusually large for the premium",
        -6: "sign contradicts the type",
    }
    assert flagged[0].record_id == -2
    assert [row.place for row in flagged] == list(range(1, 8))
    assert [row.score for row in flagged] == sorted(
        (row.score for row in flagged), reverse=True
    )


def test_review_verdict_model_generalizes_to_later_reviews(
    spark, medium_data, dirty_data
):
    scored = models.review_verdict_model(spark, medium_data).toPandas()
    assert not scored.duplicated(["feed", "record_id"]).any()
    holdout = (
        scored[~scored.learnt]
        .dropna(subset="illegitimate")
        .astype({"illegitimate": bool})
    )
    positive_scores = holdout.score[holdout.illegitimate]
    negative_scores = holdout.score[~holdout.illegitimate]
    assert (
        positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()
    ).mean() > 0.7
    assert holdout.score.mean() == pytest.approx(holdout.illegitimate.mean(), abs=0.02)

    unreviewed = models.review_verdict_model(spark, dirty_data)
    assert collect_sorted(unreviewed.select("learnt", "score").distinct()) == [
        (False, 0.5)
    ]
