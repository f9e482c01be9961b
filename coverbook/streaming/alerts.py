"""Streaming queries that detect data quality violations and claims loaded before their policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coverbook.feeds import CLAIMS, POLICIES
from coverbook.operators.joins import SkewAwareJoin, prefilter_by_ids
from coverbook.operators.relational import union_all
from coverbook.plans.quality import RULES
from coverbook.sources.scratch import stage
from coverbook.sources.warehouse import DELETED
from coverbook.streaming.runner import StreamRunner
from coverbook.tables import CURRENT, Table

QUALITY_ALERTS = Table(
    "quality_alerts",
    {
        "table_name": "string",
        "table_id": "bigint",
        "reason": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "versions": "bigint",
    },
    key=("table_id", "table_name", "reason"),
)

EARLY_CLAIMS = Table(
    "claims_before_policy",
    {
        "claim_id": "bigint",
        "policy_id": "bigint",
        "claim_seen_at": "timestamp_ntz",
        "policy_seen_at": "timestamp_ntz",
        "waited_days": "int",
    },
    key=("claim_id", "policy_id"),
)


def raise_quality_alerts(runner: StreamRunner) -> StreamingQuery:
    """Maintain one alert per record and violated rule, aggregating repeated violations.

    Only invalid versions enter the streaming state. Correcting a record does not retract its alert.
    """
    violations = union_all(
        runner.read(rule.feed)
        .filter(rule.violated_when)
        .select(
            lit(CURRENT[rule.feed].name).alias("table_name"),
            col(rule.feed.key).alias("table_id"),
            lit(rule.reason).alias("reason"),
            "loaded_at",
        )
        for rule in RULES
    )
    alerts = violations.groupBy(*QUALITY_ALERTS.key).agg(
        F.min("loaded_at").alias("first_seen"),
        F.max("loaded_at").alias("last_seen"),
        count("*").alias("versions"),
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        runner.warehouse.patch(QUALITY_ALERTS, batch_df)

    return runner.start("quality_alerts", alerts, write_batch)


def _first_seen_times(runner: StreamRunner) -> DataFrame:
    """Track the earliest ``seen_at`` per (claim, policy) pair and per policy (null ``claim_id``).

    Each claim also updates its policy's state with a null timestamp, so the policy's row is emitted
    in the same batch as the claim. ``releases`` is true for a policy that has claims and whose
    first-seen time comes from the current batch.
    """
    claims = runner.read(CLAIMS).select(*EARLY_CLAIMS.key, "loaded_at").dropna()
    fan_out_expr = "stack(2, claim_id, loaded_at, NULL, NULL) AS (claim_id, loaded_at)"
    claims = claims.selectExpr("policy_id", fan_out_expr)
    policies = runner.read(POLICIES).select("policy_id", "loaded_at").dropna()
    # In a streaming query this is the batch's logged start time, so it is stable across retries.
    batch_ts = current_timestamp()
    events = claims.unionByName(policies, allowMissingColumns=True)
    events = events.withColumn("batch", batch_ts)
    states = events.groupBy(*EARLY_CLAIMS.key).agg(
        F.min(when(isnotnull("loaded_at"), struct("loaded_at", "batch"))).alias(
            "first"
        ),
        bool_or(isnull("loaded_at")).alias("has_claims"),
    )
    resolves_claims = col("has_claims") & col("first.batch").eqNullSafe(batch_ts)
    seen_at = col("first.loaded_at").alias("seen_at")
    return states.select(*EARLY_CLAIMS.key, seen_at, resolves_claims.alias("releases"))


def hold_early_claims(runner: StreamRunner) -> StreamingQuery:
    """Maintain a table of claims loaded before their policy, with the wait time in days.

    A claim stays pending, with a null ``policy_seen_at`` and no timeout, until the batch containing
    its policy resolves it. The state holds one first-seen time per policy and per (claim, policy)
    pair, so a policy's claims never accumulate under one key. These times can only decrease, so a
    claim that was not early can only become so if an earlier version of that claim arrives, and it
    needs no row until then.

    Policies are looked up in the state store. The early claims table is read only when a batch
    contains the earliest version of a policy with claims, and is prefiltered to that policy's
    claims before the shuffle.
    """
    warehouse = runner.warehouse
    key_cols = EARLY_CLAIMS.key

    def write_batch(batch_df: DataFrame, _: str) -> None:
        batch_df = stage(batch_df)
        claims = batch_df.filter("claim_id IS NOT NULL")
        claims = claims.selectExpr(
            *key_cols, "seen_at AS claim_seen_at", "false AS was_held"
        )
        if not (
            resolved_ids := batch_df.filter("releases").select("policy_id")
        ).isEmpty():
            # The prefilter may keep claims of other policies, whose times are not in this batch.
            candidates = prefilter_by_ids(
                warehouse.read(EARLY_CLAIMS), resolved_ids, "policy_id"
            )
            skew_join = SkewAwareJoin.measure(candidates, resolved_ids, "policy_id")
            stored = skew_join.keep_with_parent(candidates, resolved_ids)
            merged = claims.union(
                stored.selectExpr(*key_cols, "claim_seen_at", "true")
            ).groupBy(*key_cols)
            merged = merged.agg(F.min("claim_seen_at"), bool_or("was_held"))
            claims = stage(merged.toDF(*claims.columns))

        policies = batch_df.filter("claim_id IS NULL")
        policies = policies.selectExpr("policy_id", "seen_at AS policy_seen_at")
        skew_join = SkewAwareJoin.measure(claims, policies, "policy_id")
        joined = skew_join.join(claims, policies, "left").withColumns(
            {
                "waited_days": datediff("policy_seen_at", "claim_seen_at"),
                DELETED: expr("ifnull(policy_seen_at <= claim_seen_at, false)"),
            }
        )
        warehouse.patch(EARLY_CLAIMS, joined.filter(f"was_held OR NOT {DELETED}"))

    return runner.start("early_claims", _first_seen_times(runner), write_batch)
