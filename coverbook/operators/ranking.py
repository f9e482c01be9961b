"""Ranking operators, from top-N queries to distributed global ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from coverbook.functions import ColumnOrName
from coverbook.sources.scratch import materialize


def highest_first(metric: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Build a descending sort order with ascending tie-breakers, all with nulls last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]


def lowest_first(metric: str, tie_breakers: Sequence[str] = ()) -> list[Column]:
    """Build an ascending sort order with ascending tie-breakers, all with nulls last."""
    return [asc_nulls_last(metric), *map(asc_nulls_last, tie_breakers)]


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], top: int | None = None
) -> DataFrame:
    """Sort rows and add their rank, ``place``, as the first column.

    With ``top``, each task keeps only its local top rows, so the input may be any size. Without it,
    the input must fit in a single partition; use :func:`running_totals` to rank larger tables.
    """
    if top is not None:
        df = df.orderBy(*order_by).limit(top)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.select(rank.alias("place"), "*").orderBy("place")


def top_and_bottom_keys(
    df: DataFrame, keys: Sequence[str], metric: str, n: int
) -> DataFrame:
    """Return the keys of the top and bottom ``n`` rows. A key in both sets appears twice."""
    top_df = df.orderBy(*highest_first(metric, keys)).limit(n)
    bottom_df = df.orderBy(*lowest_first(metric, keys)).limit(n)
    return top_df.unionByName(bottom_df).select(*keys)


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], top: int
) -> DataFrame:
    """Return the first ``top`` rows of each group, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= top)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, ColumnOrName],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums over a total order without moving all rows to a single partition.

    Rows are range-partitioned. Each partition computes local cumulative sums and adds the total of
    the preceding partitions as an offset. Summing a literal 1 gives each row's rank.

    Args:
        df: Input DataFrame.
        order_by: Sort columns, which must not produce ties.
        totals: Mapping of each output column name to the non-null value to sum.
        group_keys: Non-null columns of fixed, low cardinality. The sums restart for each group.
    """
    partitioned_df = df.repartitionByRange(*group_keys, *order_by)
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    materialized_df = materialize(
        partitioned_df.withColumn("_block", spark_partition_id())
    )
    partition_keys = [*group_keys, "_block"]

    ordered_window = Window.partitionBy(*group_keys).orderBy("_block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = materialized_df.groupBy(*partition_keys).agg(
        *(F.sum(v).alias(name) for name, v in totals.items())
    )
    offsets = partition_totals.select(
        *partition_keys,
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
    )

    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Safe to broadcast: the number of offsets scales with partition count, not row count.
    joined_df = materialized_df.join(broadcast(offsets), partition_keys)
    cumulative_sums = {
        name: zeroifnull(name) + F.sum(v).over(cumulative_window)
        for name, v in totals.items()
    }
    return joined_df.withColumns(cumulative_sums).drop("_block")
