"""Train on older policies to predict which newer ones will have losses exceeding income."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from coverbook.feeds import SEGMENT_COLUMNS
from coverbook.functions.money import income, losses
from coverbook.plans.book import Book
from coverbook.plans.totals import policy_totals
from coverbook.sources.scratch import materialize

# Bin numeric features, so that a missing value is just another category and needs no imputation.
BANDS = {
    "premium_band": "string(floor(log2(premium)))",
    "term_band": "string(round(log2(datediff(expiration_date, effective_date) / 365)))",
}
FEATURE_COLUMNS = [*SEGMENT_COLUMNS, *BANDS]
NUM_HASHED_FEATURES = 2**13
# Precision of the Gaussian prior on each coefficient; shrinks rare categories towards the mean.
PRIOR_PRECISION = 16


def score_policies(book: Book, cutoff: date) -> DataFrame:
    """Return ``score`` and the current ``elevated`` flag for policies effective from ``cutoff``.

    A logistic regression is trained on policies effective before ``cutoff``. All features are
    known when a policy is written, so a scored policy's outcomes cannot leak into its score.
    """
    totals = policy_totals(
        book, [*SEGMENT_COLUMNS, "effective_date", "expiration_date", "premium"]
    )
    policies = materialize(
        totals.filter("policy_id IS NOT NULL AND effective_date IS NOT NULL").select(
            "policy_id",
            *SEGMENT_COLUMNS,
            *(expr(band).alias(name) for name, band in BANDS.items()),
            (losses() > income()).alias("elevated"),
            (col("effective_date") < cutoff).alias("is_older"),
        )
    )
    scoring_df = policies.filter("NOT is_older")
    # Aggregate identical examples into weighted rows, so iteration cost doesn't grow with the book.
    train_df = (
        policies.filter("is_older")
        .groupBy(*FEATURE_COLUMNS, expr("double(elevated) AS label"))
        .count()
    )
    train_df = materialize(train_df)

    num_examples, num_elevated = (
        train_df.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if num_elevated in (0, num_examples):
        base_rate = (num_elevated + 1) / (num_examples + 2)
        return scoring_df.select("policy_id", "elevated", lit(base_rate).alias("score"))

    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / num_examples,
        standardization=False,
        tol=1e-4,
    )
    scored = Pipeline(stages=[hasher, regression]).fit(train_df).transform(scoring_df)
    return scored.select(
        "policy_id", "elevated", vector_to_array("probability")[1].alias("score")
    )
