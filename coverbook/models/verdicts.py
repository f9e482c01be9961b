"""Train on manual review verdicts to predict the probability that a valid fact is illegitimate."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    exp,
    explode,
    inline_outer,
    isnotnull,
    lit,
    struct,
)

from coverbook.analyses.what_if import IMPLIED_SIGN_SQL
from coverbook.feeds import FACT_FEEDS, POLICIES
from coverbook.functions import computed_once
from coverbook.functions.money import money_sum
from coverbook.functions.periods import timestamp_ntz_literal
from coverbook.operators.joins import SkewAwareJoin, join_lookup, with_parent_flag
from coverbook.plans.book import HistoryBook
from coverbook.plans.ledger import LEDGER_KEY, LEDGER_TYPES, has_valid_amount
from coverbook.sources.scratch import stage

NUM_HASHED_FEATURES = 2**14
# Precision of the Gaussian prior on each coefficient (L2 regularisation).
PRIOR_PRECISION = 6

DAY_THRESHOLDS = (-30, 0, 1, 8, 15, 31, 61, 91, 181)
RATIO_THRESHOLDS = tuple(2.0**power for power in range(-4, 5))
# Thermometer encoding: each threshold a measure reaches adds a binary feature. Coefficients are
# cumulative, so the response can take any shape while neighbouring values share training signal.
MEASURE_THRESHOLDS = {
    "try_divide(abs(amount), premium)": RATIO_THRESHOLDS,
    "try_divide(abs(amount) * (facts - 1), volume - abs(amount))": RATIO_THRESHOLDS,
    "try_divide(amount, first_amount)": (0.8, 1, 1.001, 1.25, 1.6, 2.5),
    "try_divide(paid, premium)": (0.001, 0.25, 0.5, 1.1),
    "datediff(fact_date, effective_date)": DAY_THRESHOLDS,
    "datediff(expiration_date, fact_date)": DAY_THRESHOLDS,
    "days_to_report": DAY_THRESHOLDS,
    "versions": (2, 3, 4, 6),
    "facts": (2, 3, 5, 9, 20),
}
POLICY_CATEGORICAL_FEATURES = ("policy_type", "industry")
FACT_CATEGORICAL_FEATURES = {
    "claim_status": "claim_status",
    "endorsement_type": "endorsement_type",
    "sign": "sign(amount)",
    "sign_for_type": f"sign(amount * {IMPLIED_SIGN_SQL})",
    # Use integer cents because decimal modulo is very slow.
    "is_round": "bigint(amount * 100) % 10000 = 0",
    "same_policy": "first.policy_id = policy_id",
    "same_date": "first.fact_date = fact_date",
}
# Maps each measure column to its threshold predicates, in ascending order.
THRESHOLD_PREDICATES = {
    f"measure{i}": [f"measure{i} >= {threshold}" for threshold in thresholds]
    for i, thresholds in enumerate(MEASURE_THRESHOLDS.values())
}
CATEGORICAL_FEATURES = (*POLICY_CATEGORICAL_FEATURES, *FACT_CATEGORICAL_FEATURES)
ALL_FEATURES = (
    *CATEGORICAL_FEATURES,
    *(
        predicate
        for predicates in THRESHOLD_PREDICATES.values()
        for predicate in predicates
    ),
)
FEED_NAMES = [feed.name for feed in FACT_FEEDS]


def _case_by_feed_sql(values: Sequence[object]) -> str:
    """Build a SQL CASE expression that selects the value for the row's feed."""
    cases = (f"WHEN '{name}' THEN {value}" for name, value in zip(FEED_NAMES, values))
    return f"CASE feed {' '.join(cases)} END"


def _categorical_tokens(columns: Sequence[str]) -> Column:
    """Encode categorical columns as feed-prefixed tokens, as reviewers treat feeds differently."""
    tokens = (
        f"concat(feed, '{ALL_FEATURES.index(column)}=', string({column}))"
        for column in columns
    )
    return F.expr(f"array_compact(array({', '.join(tokens)}))")


def _step_lookup_expr(
    predicates: Sequence[str], to_sql: Callable[[list[str]], str]
) -> Column:
    """Look up the precomputed ``to_sql`` value for the tokens of the thresholds a measure meets."""
    tokens_by_feed = (
        [f"{name}{ALL_FEATURES.index(predicate)}=true" for predicate in predicates]
        for name in FEED_NAMES
    )
    values_by_feed = (
        ", ".join(to_sql(tokens[:bucket]) for bucket in range(len(tokens) + 1))
        for tokens in tokens_by_feed
    )
    cases = [
        f"WHEN {predicate} THEN {bucket}"
        for bucket, predicate in enumerate(predicates, start=1)
    ]
    lookup_sql = f"get(array({', '.join(f'array({values})' for values in values_by_feed)}), feed_number)"
    return F.expr(f"get({lookup_sql}, CASE {' '.join(cases[::-1])} ELSE 0 END)")


def _feature_tokens() -> Column:
    """Encode all of a fact's features as an array of tokens."""

    def to_array_sql(tokens: list[str]) -> str:
        return f"CAST(array({', '.join(map(repr, tokens))}) AS array<string>)"

    threshold_tokens = (
        _step_lookup_expr(predicates, to_array_sql)
        for predicates in THRESHOLD_PREDICATES.values()
    )
    return concat(_categorical_tokens(CATEGORICAL_FEATURES), *threshold_tokens).alias(
        "traits"
    )


def _aggregate_facts_with_reviews(
    book: HistoryBook, policies: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Derive categorical and history features per record id in one aggregation; join ``reviews``."""
    versions = book.stored_facts().filter(has_valid_amount() & isnotnull("record_id"))
    versions = with_parent_flag(versions, policies.select("policy_id"), "policy_id")
    value_columns_sql = ", ".join(
        c for c in LEDGER_TYPES if c not in (*LEDGER_KEY, "loaded_at")
    )
    facts = versions.groupBy(*LEDGER_KEY).agg(
        F.expr(
            f"max(struct(loaded_at, {value_columns_sql})) FILTER (WHERE has_parent) AS latest"
        ),
        F.expr("min(struct(loaded_at, policy_id, fact_date, amount)) AS first"),
        F.expr("count(*) AS versions"),
    )
    reviews_agg = collect_list(struct(*reviews.drop(*LEDGER_KEY).columns)).alias(
        "reviews"
    )
    reviews_by_fact = (
        reviews.filter("record_id IS NOT NULL").groupBy(*LEDGER_KEY).agg(reviews_agg)
    )
    return (
        facts.filter("latest IS NOT NULL")
        .join(reviews_by_fact.hint("merge"), list(LEDGER_KEY), "left")
        .select("*", "latest.*")
        .selectExpr(
            *(
                "feed",
                "record_id",
                "policy_id",
                "fact_date",
                "amount",
                "versions",
                "reviews",
            ),
            "first.amount AS first_amount",
            "datediff(first.loaded_at, fact_date) AS days_to_report",
            *(f"{expr} AS {name}" for name, expr in FACT_CATEGORICAL_FEATURES.items()),
        )
    )


def _policy_activity_totals(facts: DataFrame, policies: DataFrame) -> DataFrame:
    """Return policies that have facts, with the fact count and total absolute amount per feed."""
    totals = facts.groupBy("policy_id").agg(
        *(F.expr(f"count_if(feed = '{name}') AS {name}_facts") for name in FEED_NAMES),
        *(
            money_sum(f"{name}_volume", "abs(amount)", f"feed = '{name}'")
            for name in FEED_NAMES
        ),
    )
    return policies.join(totals.hint("merge"), "policy_id")


def _with_numeric_features(facts: DataFrame) -> DataFrame:
    """Add numeric feature columns to facts already joined to their policy activity totals."""
    feed_totals = {
        c: F.expr(_case_by_feed_sql([f"{name}_{c}" for name in FEED_NAMES]))
        for c in ("facts", "volume")
    }
    measures = dict(zip(THRESHOLD_PREDICATES, map(F.expr, MEASURE_THRESHOLDS)))
    facts = facts.withColumns({**feed_totals, "paid": col("payments_volume")})
    # The generator also splits the codegen method, otherwise too large for the JVM to compile.
    feed_number = computed_once(F.expr(_case_by_feed_sql(range(len(FEED_NAMES)))))
    return facts.withColumns(measures).withColumn("feed_number", feed_number)


def _categorical_log_odds(model: PipelineModel, df: DataFrame, name: str) -> DataFrame:
    """Compute the log-odds contribution of each distinct feed and category combination."""
    tokenized_df = df.distinct().withColumn(
        "traits", _categorical_tokens(df.drop("feed").columns)
    )
    contribution = vector_to_array("rawPrediction")[1] - model.stages[-1].intercept
    return model.transform(tokenized_df).select(*df.columns, contribution.alias(name))


def _step_log_odds(model: PipelineModel) -> Column:
    """Return the intercept plus the log-odds contributions of a fact's threshold features."""
    hashing_tf, regression = model.stages
    weights = regression.coefficients.toArray()
    index_of = cache(hashing_tf.indexOf)

    def to_log_odds_sql(tokens: list[str]) -> str:
        return f"{sum(weights[index_of(token)] for token in tokens)}D"

    contributions = (
        _step_lookup_expr(predicates, to_log_odds_sql)
        for predicates in THRESHOLD_PREDICATES.values()
    )
    return sum(contributions, lit(regression.intercept))


def score_facts(
    book: HistoryBook, reviews: DataFrame, training_cutoff: datetime
) -> DataFrame:
    """Return each fact's ``score``, its verdict if any, and a training set flag (``learnt``).

    Trains a logistic regression on ``reviews`` decided before ``training_cutoff``, holding out
    later ones for evaluation. Reviewed facts are sampled at random, so scores can be interpreted
    as probabilities.

    Feature tokens are many times larger than the fact itself, so only training rows are fully
    tokenized. Log odds are additive, so scoring sums the categorical and threshold contributions.
    """
    policy_columns = [
        *POLICY_CATEGORICAL_FEATURES,
        "effective_date",
        "expiration_date",
        "premium",
    ]
    policies = stage(book.select(POLICIES, ["policy_id", *policy_columns]), "zstd")
    facts = stage(_aggregate_facts_with_reviews(book, policies, reviews), "zstd")
    policy_totals = stage(_policy_activity_totals(facts, policies), "zstd")
    skew_join = SkewAwareJoin.measure(facts, policy_totals, "policy_id")

    is_training = isnotnull("illegitimate") & (
        col("reviewed_at") < timestamp_ntz_literal(training_cutoff)
    )
    facts = facts.select("*", inline_outer("reviews")).drop("reviews")
    facts = facts.withColumn("learnt", is_training).drop("reviewed_at")
    verdict_columns = reviews.drop(*LEDGER_KEY, "reviewed_at").columns
    output_columns = [
        "feed",
        "record_id",
        "policy_id",
        "amount",
        *verdict_columns,
        "learnt",
    ]

    training_count, positive_count = (
        facts.filter("learnt").selectExpr("count(*)", "count_if(illegitimate)").first()
    )
    if positive_count in (0, training_count):
        return facts.select(
            *output_columns,
            lit((positive_count + 1) / (training_count + 2)).alias("score"),
        )
    training_df = _with_numeric_features(
        skew_join.join(facts.filter("learnt"), policy_totals)
    )
    training_df = stage(
        training_df.select(_feature_tokens(), F.expr("double(illegitimate) AS label"))
    )
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / training_count, standardization=False, tol=1e-4
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(training_df)

    fact_keys = ["feed", *FACT_CATEGORICAL_FEATURES]
    policy_keys = ["feed", *POLICY_CATEGORICAL_FEATURES]
    segments = policy_totals.select(
        explode(lit(FEED_NAMES)).alias("feed"), *POLICY_CATEGORICAL_FEATURES
    )
    facts = join_lookup(
        facts,
        _categorical_log_odds(model, facts.select(*fact_keys), "fact_effect"),
        fact_keys,
    )
    facts = skew_join.join(facts.drop(*FACT_CATEGORICAL_FEATURES), policy_totals)
    facts = join_lookup(
        facts, _categorical_log_odds(model, segments, "policy_effect"), policy_keys
    )
    log_odds = _step_log_odds(model) + col("fact_effect") + col("policy_effect")
    return _with_numeric_features(facts).select(
        *output_columns, (1 / (1 + exp(-log_odds))).alias("score")
    )
