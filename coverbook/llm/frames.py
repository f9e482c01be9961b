"""DataFrame helpers shared by the corpus operators. Unrelated input columns are preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64, zeroifnull

from coverbook.operators.joins import SkewAwareJoin, fits_broadcast

# Broadcast lookup tables up to this decoded size to avoid shuffling the document text.
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
# A seeded sort key is split into this many range buckets, which are summed independently.
NUM_RANGE_BUCKETS = 1 << 14


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    packed = df.withColumn(temp_col, struct)
    fields = packed.schema[temp_col].dataType.names
    return packed.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def left_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt_by: Column
) -> DataFrame:
    """Left-join a narrow, materialized lookup table that is unique on its ``key`` column.

    The lookup table is broadcast if its measured size fits ``BROADCAST_THRESHOLD_BYTES``; otherwise
    hot keys are salted using ``salt_by``. Lookup columns replace input columns with the same names.
    """
    value_cols = [column for column in lookup_df.columns if column != "key"]
    packed = df.select(
        F.struct("*").alias("_row"), key.alias("key"), salt_by.alias("_spread")
    )
    if fits_broadcast(lookup_df, BROADCAST_THRESHOLD_BYTES):
        joiner = SkewAwareJoin("key", hot_keys=None)
    else:
        joiner = SkewAwareJoin.salted(packed, "key", spread_by=["_spread"])
    temp_col = unique_column_name(df, "facts")
    joined = joiner.join(packed, lookup_df, "left").select(
        "_row.*", F.struct(*value_cols).alias(temp_col)
    )
    return with_struct_fields(joined, F.col(temp_col)).drop(temp_col)


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    total_col: str | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group, for groups of any size.

    The first of ``order_cols`` must be uniformly distributed over [0, 1), and ``group_cols`` must
    be non-null. Each result is the prefix sum within the row's range bucket plus the total of all
    preceding buckets, so a window holds at most one bucket's rows or one row per bucket. If
    ``total_col`` is given, the group total is added under that name.
    """
    bucketed = df.withColumn("_range", floor(F.col(order_cols[0]) * NUM_RANGE_BUCKETS))
    bucket_keys = [*group_cols, "_range"]

    def sum_preceding(
        col: Column | str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return zeroifnull(F.sum(col).over(window))

    bucket_sums = bucketed.groupBy(*bucket_keys).agg(F.sum(value).alias("_sum"))
    offsets = bucket_sums.withColumn(
        "_offset", sum_preceding("_sum", group_cols, ["_range"])
    )
    if total_col:
        offsets = offsets.withColumn(
            total_col, F.sum("_sum").over(Window.partitionBy(*group_cols))
        )
    joined = bucketed.withColumn(
        output_col, sum_preceding(value, bucket_keys, order_cols)
    ).join(offsets.drop("_sum"), bucket_keys)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_range", "_offset"
    )
