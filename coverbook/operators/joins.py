"""Null-safe and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    expr,
    ifnull,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from coverbook.sources.scratch import materialize, stage

# Sampling only affects how rows are partitioned, never the join result.
HOT_KEY_SAMPLE_FRACTION = 0.01
# Hot key threshold and target salt bucket size, as fractions of an average task's row count.
HOT_KEY_TASK_FRACTION = 1 / 4
SALT_BUCKET_TASK_FRACTION = 1 / 16
# In memory, each row and each value takes one word, plus any variable-length data.
WORD_BYTES = 8
# Maximum number of ids, or id blocks, to broadcast when prefiltering a table.
MAX_ID_BLOCKS = 4_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping one copy of each key column."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def estimate_decoded_bytes(df: DataFrame) -> int:
    """Estimate the decoded in-memory size of ``df`` in bytes, regardless of file compression."""
    sizes = (
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return df.agg(F.sum(sum(sizes, lit(WORD_BYTES).cast("long")))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind),
            lit(WORD_BYTES),
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_value_bytes(element, kind.elementType)
        )
        return zeroifnull(aggregate(sizes, lit(0).cast("long"), add)) + WORD_BYTES
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)) + WORD_BYTES
    return lit(WORD_BYTES)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a stored DataFrame is small enough to broadcast once decoded.

    ``max_bytes`` defaults to the session's broadcast threshold.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and estimate_decoded_bytes(df) <= (max_bytes or threshold)


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each skewed key (``_hot_key``) with its number of salt buckets (``_pieces``).

    Key frequencies sum to one, so the result has at most four keys per shuffle partition,
    regardless of data volume.
    """
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    relative_load = (
        col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    hot_keys = key_counts.withColumn("load", relative_load).filter(
        col("load") >= HOT_KEY_TASK_FRACTION
    )
    num_buckets = ceil(col("load") / SALT_BUCKET_TASK_FRACTION)
    return hot_keys.select(col(key).alias("_hot_key"), num_buckets.alias("_pieces"))


@dataclass(frozen=True)
class SkewAwareJoin:
    """A many-to-one join that handles key skew by broadcasting or salting.

    The strategy is chosen once from the stored tables, which are cheap to profile, and reused for
    DataFrames derived from them. A parent table under the broadcast threshold is broadcast.
    Otherwise, child rows with hot keys are salted and only their parent rows are replicated.

    Attributes:
        key: Join key column, holding the parent id on both sides.
        hot_keys: Keys to salt, or ``None`` if the parent table is broadcast.
        spread_by: Child columns hashed to compute the salt. Defaults to all columns.
    """

    key: str
    hot_keys: DataFrame | None
    spread_by: Sequence[str] = ()

    @classmethod
    def measure(
        cls, children: DataFrame, parents: DataFrame, key: str
    ) -> SkewAwareJoin:
        return (
            cls(key, hot_keys=None)
            if fits_broadcast(parents)
            else cls.salted(children, key)
        )

    @classmethod
    def salted(
        cls, children: DataFrame, key: str, spread_by: Sequence[str] = ()
    ) -> SkewAwareJoin:
        # Materialize so that both sides of the join, and any retries, see the same hot keys.
        return cls(key, materialize(find_hot_keys(children, key)), spread_by)

    @property
    def broadcasts(self) -> bool:
        """Whether the parent table is broadcast, which avoids shuffling the child rows."""
        return self.hot_keys is None

    def join(
        self,
        children: DataFrame,
        parents: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the key and an optional extra condition."""
        parents = parents.withColumnRenamed(self.key, "_parent_key")
        key_predicate = f"{self.key} = _parent_key"
        if self.broadcasts:
            parents = broadcast(parents)
        else:
            children = self._spread(children)
            parents = self._repeat(parents)
            key_predicate += " AND _salt = _parent_salt"
        join_condition = (
            expr(key_predicate)
            if condition is None
            else expr(key_predicate) & condition
        )
        return children.join(parents, join_condition, how).drop(
            "_parent_key", "_salt", "_parent_salt"
        )

    def keep_with_parent(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        """Return child rows that have a matching parent."""
        return self.join(
            self._with_key(children), parents.select(self.key), "left_semi"
        )

    def find_orphans(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        """Return child rows whose foreign key has no matching parent, excluding null keys."""
        return self.join(
            self._with_key(children), parents.select(self.key), "left_anti"
        )

    def _with_key(self, children: DataFrame) -> DataFrame:
        return children.filter(f"{self.key} IS NOT NULL")

    def _with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(broadcast(self.hot_keys), expr(f"{key} <=> _hot_key"), "left")

    def _spread(self, children: DataFrame) -> DataFrame:
        # Hashing the input partition id spreads exact duplicates across buckets. Unlike a random
        # salt, the hash is deterministic across task retries.
        row_hash = xxhash64(spark_partition_id(), *(self.spread_by or children.columns))
        salt = when(isnull("_pieces"), 0).otherwise(pmod(row_hash, "_pieces"))
        joined_df = self._with_pieces(children, self.key)
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_pieces")

    def _repeat(self, parents: DataFrame) -> DataFrame:
        salts = expr("explode(sequence(0L, ifnull(_pieces, 1) - 1))")
        # An equivalent key expression that stops Catalyst pushing down the join's null filter. The
        # upstream plan stays unchanged, so the caller's other uses of it can reuse its shuffles.
        key = ifnull("_hot_key", "_parent_key")
        joined_df = self._with_pieces(parents, "_parent_key")
        replicated_df = joined_df.withColumns(
            {"_parent_key": key, "_parent_salt": salts}
        )
        return replicated_df.drop("_hot_key", "_pieces")


def split_orphans(
    children: DataFrame, parents: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split child rows into matched and orphaned DataFrames, dropping rows with null keys.

    Only distinct keys are joined to the parent table. Child rows are then joined to the orphan
    keys, which can often be broadcast even when the parent table is too large.
    """
    non_null_df = children.filter(f"{key} IS NOT NULL")
    skew_join, orphan_keys = _find_orphan_keys(non_null_df, parents, key)
    return skew_join.join(non_null_df, orphan_keys, "left_anti"), skew_join.join(
        non_null_df, orphan_keys, "left_semi"
    )


def with_parent_flag(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``has_parent`` to each child row, joining to orphan keys rather than all parents."""
    skew_join, orphan_keys = _find_orphan_keys(children, parents, key)
    joined_df = skew_join.join(
        children, orphan_keys.withColumn("_missing", lit(True)), "left"
    )
    return joined_df.withColumn("has_parent", isnotnull(key) & isnull("_missing")).drop(
        "_missing"
    )


def _find_orphan_keys(
    children: DataFrame, parents: DataFrame, key: str
) -> tuple[SkewAwareJoin, DataFrame]:
    """Return a join strategy for the orphan keys, and the keys themselves.

    An id-only table uses little memory, so it has its own broadcast size limit.
    """
    orphan_keys = stage(children.select(key).distinct().join(parents, key, "left_anti"))
    can_broadcast = fits_broadcast(orphan_keys, MAX_ID_BLOCKS * 2 * WORD_BYTES)
    return (
        SkewAwareJoin(key, hot_keys=None)
        if can_broadcast
        else SkewAwareJoin.salted(children, key)
    ), orphan_keys


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe, skew-aware left join to a lookup table with one row per key.

    The lookup table is staged first so that its actual size determines the join strategy.
    """
    key = struct(*keys)
    staged_lookup = stage(lookup_df.withColumn("_key", key).drop(*keys))
    keyed_df = df.withColumn("_key", key)
    return (
        SkewAwareJoin.measure(keyed_df, staged_lookup, "_key")
        .join(keyed_df, staged_lookup, "left")
        .drop("_key")
    )


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df``, without shuffling it, to a superset of the rows with an id in ``ids_df``.

    If there are too many ids to broadcast, adjacent ids are grouped into progressively larger
    blocks. Recent ids are clustered, so this still prunes most old rows. Ids must be integers, and
    null is treated as 0.
    """
    block_id = zeroifnull(key)
    blocks = stage(ids_df.select(block_id.alias("_block")).distinct())
    while blocks.count() > MAX_ID_BLOCKS:
        block_id = shiftright(block_id, 4)
        blocks = stage(
            blocks.select(shiftright("_block", 4).alias("_block")).distinct()
        )
    return df.join(broadcast(blocks), block_id == col("_block"), "left_semi")
