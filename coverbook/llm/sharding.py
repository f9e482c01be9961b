"""Split a corpus into shards stratified by source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from coverbook.llm.frames import (
    left_join_lookup,
    hash_uniform,
    unique_column_name,
    with_struct_fields,
    with_exclusive_prefix_sum,
)
from coverbook.operators.relational import union_all
from coverbook.sources.scratch import stage

# Maximum copies of a row to number in one window partition. Larger groups are range-partitioned.
WINDOW_COPIES = 1024


def _hash_columns() -> tuple[Column, Column]:
    return xxhash64("doc_id", "text", "source").alias("key"), xxhash64("source").alias(
        "source"
    )


def _interleaved_positions(copies: DataFrame, seed: int) -> DataFrame:
    """Return the ``position`` of each (``key``, ``copy``) pair after interleaving the sources."""
    randomized = copies.withColumn("ticket", hash_uniform(seed, "key", "copy"))
    ranked = with_exclusive_prefix_sum(
        randomized, "rank", lit(1), ["ticket", "key", "copy"], ["source"], "n"
    )
    # Add a per-source offset so that small sources don't all collide at the same few fractions.
    fraction = (col("rank") + hash_uniform(seed, "source")) / col("n")
    fractions = stage(ranked.select("key", "copy", fraction.alias("fraction")))
    positions = with_exclusive_prefix_sum(
        fractions, "position", lit(1), ["fraction", "key", "copy"]
    )
    return positions.select("key", "copy", "position")


def _numbered_in_windows(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )


def _number_copies_by_range(rows: DataFrame) -> DataFrame:
    # Duplicates differ only by a generated id. Materialize it so it stays stable across retries.
    rows_with_id = stage(rows.withColumn("serial", monotonically_increasing_id()))
    randomized = rows_with_id.withColumn("ticket", hash_uniform(0, "serial"))
    ranked = with_exclusive_prefix_sum(
        randomized, "before", lit(1), ["ticket", "serial"], ["key"]
    )
    return ranked.withColumn("copy", col("before") + 1)


def _assign_copy_numbers(
    docs: DataFrame, key_counts: DataFrame, max_copies: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``key`` and ``copy`` number, and the numbering without row data.

    Only duplicates are shuffled. ``max_copies`` is the largest row count of any key.
    """
    rows = docs.select(struct("*").alias("row"), *_hash_columns())
    first_copy = lit(1).cast("long")
    fits_window = col("copies") <= WINDOW_COPIES
    copy_numbers = explode(sequence(first_copy, "copies")).alias("copy")
    copies = key_counts.filter(fits_window).select("key", "source", copy_numbers)
    if max_copies == 1:
        return rows.select("row", "key", first_copy.alias("copy")), copies

    rows = left_join_lookup(
        rows, col("key"), key_counts.filter("copies > 1").drop("source"), col("key")
    )
    unique_rows = rows.filter("copies IS NULL").withColumn("copy", first_copy)
    parts = [unique_rows, _numbered_in_windows(rows.filter(fits_window))]
    if max_copies > WINDOW_COPIES:
        parts.append(_number_copies_by_range(rows.filter(~fits_window)))
        copies = copies.union(parts[-1].select(*copies.columns))
    return union_all(part.select("row", "key", "copy") for part in parts), copies


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Rows are ranked in random order within their source, sorted globally by rank divided by source
    size, and split into ranges whose sizes differ by at most one. Every shard, and every slice of
    one, therefore preserves the source proportions. Ranks are computed on range-partitioned hashes,
    so a source of any size is spread over all tasks, and texts are shuffled only to join them to
    their assignments.

    Null is a valid source, and null ids and texts are assigned like any others. Duplicate rows each
    get their own slot and are distributed like unrelated rows; large duplicate groups are also
    spread over all tasks. With fewer rows than shards, some shards are empty. Existing ``shard``
    and ``slot`` columns are replaced. Assignments are deterministic for a given seed, regardless
    of input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    grouped = docs.select(*_hash_columns()).groupBy("key")
    key_counts = stage(
        grouped.agg(F.min("source").alias("source"), F.count("*").alias("copies"))
    )
    total_rows, max_copies = (
        count or 1 for count in key_counts.agg(F.sum("copies"), F.max("copies")).first()
    )
    rows, copies = _assign_copy_numbers(docs, key_counts, max_copies)

    shard = expr(f"position * {num_shards} DIV {total_rows}")
    assignments = _interleaved_positions(copies, seed).withColumn("shard", shard)
    slot = expr(
        f"position - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    assignment = struct(col("shard").cast("int").alias("shard"), slot.alias("slot"))
    temp_column = unique_column_name(docs, "place")
    assignments = assignments.select("key", "copy", assignment.alias(temp_column))

    sharded_docs = rows.join(assignments, ["key", "copy"]).select("row.*", temp_column)
    return with_struct_fields(sharded_docs, col(temp_column)).drop(temp_column)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned as ``shard=<n>``.

    Reading a shard's files in filename order yields its rows in slot order. A shard may be written
    by multiple tasks.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
