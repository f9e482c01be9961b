"""Bootstrap confidence intervals for separating loss ratio differences from sampling noise."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from coverbook.functions.money import money_sum, safe_ratio
from coverbook.operators.joins import join_null_safe
from coverbook.plans.book import Book
from coverbook.plans.totals import income_and_losses, policy_totals
from coverbook.sources.scratch import materialize

NUM_BOOTSTRAP_BLOCKS = 2048
NUM_REPLICATES = 1000
MIN_POLICIES = 100


def loss_ratio_intervals(book: Book, confidence: float = 0.9) -> DataFrame:
    """Return each policy type's loss ratio with a bootstrap confidence interval.

    Policies are hashed into a fixed number of blocks, and each replicate assigns each block a
    Poisson weight (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012), so
    resampling cost is independent of book size. Weights are hash-based and sums use integer cents,
    so results are deterministic. Types with fewer than ``MIN_POLICIES`` policies get null bounds.
    """
    policies = policy_totals(book, ["policy_type"])
    block = pmod(xxhash64("policy_id"), lit(NUM_BOOTSTRAP_BLOCKS)).alias("block")
    sums = [money_sum("income"), money_sum("losses")]
    blocks = materialize(
        policies.select("policy_type", block, *income_and_losses())
        .groupBy("policy_type", "block")
        .agg(F.count("*").alias("policies"), *sums)
    )
    observed = blocks.groupBy("policy_type").agg(
        F.sum("policies").alias("policies"), *sums
    )

    tail_prob = (1 - confidence) / 2
    intervals = _bootstrap_ratios(blocks).groupBy("policy_type")
    intervals = intervals.agg(
        percentile("ratio", [tail_prob, 1 - tail_prob]).alias("bounds")
    )
    bounds = when(col("policies") >= MIN_POLICIES, col("bounds"))
    return join_null_safe(observed, intervals, ["policy_type"], "left").select(
        "policy_type",
        "policies",
        safe_ratio("losses", "income").alias("loss_ratio"),
        bounds[0].alias("ratio_low"),
        bounds[1].alias("ratio_high"),
    )


def _bootstrap_ratios(blocks: DataFrame) -> DataFrame:
    """Return one ``ratio`` per policy type and replicate; null if the replicate has no income."""
    # Repartition before the explode: the input is small, but each row fans out once per replicate.
    num_partitions = blocks.sparkSession.sparkContext.defaultParallelism
    samples = blocks.repartition(num_partitions, "block").selectExpr(
        "policy_type",
        "block",
        "bigint(income * 100) AS income",
        "bigint(losses * 100) AS losses",
    )
    samples = samples.withColumn(
        "replicate", explode(sequence(lit(1), lit(NUM_REPLICATES)))
    )
    weighted = samples.withColumn(
        "weight", _poisson_weight(xxhash64("block", "replicate"))
    )
    ratio = expr("try_divide(sum(weight * losses), sum(weight * income)) AS ratio")
    return weighted.groupBy("policy_type", "replicate").agg(ratio)


def _poisson_weight(random_bits: Column) -> Column:
    """Map a hash to a Poisson(1) count by inverse transform sampling."""
    scale = 2**32
    uniform = random_bits.bitwiseAND(scale - 1)
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    weight = when(uniform < int(cdf[0] * scale), 0)
    for count, cumulative_prob in enumerate(cdf[1:], start=1):
        weight = weight.when(uniform < int(cumulative_prob * scale), count)
    return weight.otherwise(len(cdf))
