"""Tests that scores match the fitted regression without materializing every fact's feature tokens."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline

from coverbook.models import verdicts
from coverbook.queries import models
from tests.datasets import write_dataset


def test_feature_tokens_are_staged_only_for_training_examples(
    spark, tmp_path, monkeypatch
):
    start_date = date(2025, 1, 1)
    loaded_at = datetime(2025, 1, 2)
    histories = {
        "customer_history": [(1, "A", "IL", "Retail")],
        "policy_history": [
            (1, 1, "Cyber", start_date, date(2025, 12, 31), Decimal(1000))
        ],
        "payment_history": [(n, 1, start_date, Decimal(50 * n)) for n in range(1, 41)],
    }
    tables = {
        name: [(*row, loaded_at, "test") for row in rows]
        for name, rows in histories.items()
    }
    reviews = [(n, loaded_at, n > 20) for n in (4, *range(4, 41, 4))]
    original_stage = verdicts.stage
    original_fit = Pipeline.fit
    staged_dfs = []
    fitted_models = []

    def stage_spy(*args):
        staged_dfs.append(original_stage(*args))
        return staged_dfs[-1]

    def fit_spy(*args):
        fitted_models.append(original_fit(*args))
        return fitted_models[-1]

    monkeypatch.setattr(verdicts, "stage", stage_spy)
    monkeypatch.setattr(Pipeline, "fit", fit_spy)
    data_dir = write_dataset(tmp_path, **tables, payment_reviews=reviews)
    scored_facts = models.review_verdict_model(spark, data_dir).collect()

    assert sorted(fact.record_id for fact in scored_facts) == sorted([4, *range(1, 41)])
    (training_df,) = (df for df in staged_dfs if "traits" in df.columns)
    assert training_df.count() == len(reviews)
    expected = sorted(
        row.probability[1] for row in fitted_models[0].transform(training_df).collect()
    )
    assert sorted(fact.score for fact in scored_facts if fact.learnt) == pytest.approx(
        expected
    )
