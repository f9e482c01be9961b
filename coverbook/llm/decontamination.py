"""Detect benchmark contamination in documents using exact and fuzzy passage matching."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    ifnull,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from coverbook.llm.batches import decode_texts, map_texts
from coverbook.llm.frames import (
    left_join_lookup,
    unique_column_name,
    with_struct_fields,
)
from coverbook.llm.qgram_filter import (
    PassageIndex,
    PassageSearch,
    MatchTolerance,
    build_normalization_table,
)
from coverbook.operators.relational import union_all
from coverbook.sources.scratch import stage

# Index capacity in passages. Each index uses 22 MB plus 1.6 KB per 100 characters.
PASSAGES_PER_INDEX = 50_000
SEARCH_BYTES = 1 << 20
LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"


def _row_key() -> Column:
    """Build a join key that uses a text hash to distinguish rows with null or duplicate ids."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def _search_corpus(
    docs: DataFrame,
    segments: Sequence[str],
    index: PassageIndex,
    tolerance: MatchTolerance,
):
    """Scan the corpus once for matches against a bounded batch of benchmark segments."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast((segments, vars(index)))

    def find_matches(texts: Sequence[bytes]) -> list[list[tuple]]:
        segment_keys, index_fields = broadcast_index.value
        results = PassageSearch(
            PassageIndex(**index_fields), tolerance, texts
        ).matches()
        return [
            [(segment_keys[idx], *details) for idx, *details in matches]
            for matches in results
        ]

    return_type = "array<struct<stretch: string, edits: int, start: int, end: int>>"
    matches_col = map_texts("text", find_matches, return_type, SEARCH_BYTES)
    matches_df = docs.select(_row_key().alias("row"), matches_col.alias("found"))
    matches_df = stage(matches_df.select("row", inline("found")))
    broadcast_index.unpersist()
    return matches_df


def _build_benchmark_segments(
    benchmark: DataFrame, norm_table: np.ndarray, tolerance: MatchTolerance
) -> DataFrame:
    """Build text segments (``key``) of deduplicated passages, keeping the lowest ``item_id``."""
    width = tolerance.passage_chars

    def split_segments(texts: Sequence[bytes]) -> list[list[str]]:
        return [tolerance.stretches(text, norm_table) for text in decode_texts(texts)]

    items = benchmark.select(
        "item_id", map_texts("text", split_segments, "array<string>").alias("pieces")
    )
    items = items.select(col("item_id").cast("long"), explode("pieces").alias("piece"))
    starts_sql = (
        f"explode(sequence(1, greatest(length(piece) - {width}, 0) + 1)) AS start"
    )
    passages = items.selectExpr(
        "*", "xxhash64(piece) AS origin", starts_sql
    ).selectExpr(
        f"substr(piece, start, {width}) AS passage",
        "struct(isnull(item_id) AS nameless, item_id, origin, start) AS place",
    )
    unique_passages = passages.groupBy("passage").agg(F.min("place").alias("place"))

    # Gaps and islands: merge each segment's remaining consecutive passages back together.
    run_id = col("start") - row_number().over(
        Window.partitionBy("origin").orderBy("start")
    )
    runs = unique_passages.select("passage", "place.*").withColumn("run", run_id)
    sorted_passages = sort_array(collect_list(struct("start", "passage")))["passage"]
    runs = runs.groupBy("origin", "item_id", "run").agg(
        sorted_passages.alias("passages")
    )
    parts_sql = (
        "transform(passages, (passage, n) -> if(n = 0, passage, right(passage, 1)))"
    )
    return stage(runs.selectExpr(f"array_join({parts_sql}, '') AS key", "item_id"))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, batch_size: int
) -> DataFrame:
    """Return one row per contaminated document ``key`` and matched benchmark ``item_id``."""
    norm_table = build_normalization_table()
    segments = _build_benchmark_segments(benchmark, norm_table, tolerance)
    num_passages = (
        segments.agg(F.sum(ceil(length("key") / tolerance.passage_chars))).first()[0]
        or 0
    )

    num_batches = num_passages // batch_size + 1
    match_dfs = []
    for batch_id in range(num_batches):
        batch_df = segments.filter(pmod(xxhash64("key"), lit(num_batches)) == batch_id)
        texts = batch_df.select("key").toArrow()["key"].to_pylist()
        match_dfs.append(
            _search_corpus(
                docs, texts, PassageIndex.of(texts, norm_table, tolerance), tolerance
            )
        )
    item_matches = left_join_lookup(
        union_all(match_dfs), col("stretch"), segments, col("row")
    )
    return item_matches.groupBy(col("row").alias("key"), "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    passages_per_index: int = PASSAGES_PER_INDEX,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, replacing existing columns with those names.

    A document is contaminated if it contains any passage of a benchmark item (``item_id``,
    ``text``) within the allowed edit distance, regardless of the passage's offset in the item.
    ``leaks`` lists the matched items, each with the code point span from its first to its last
    matched passage and the minimum edit distance among them. A passage shared by several items is
    attributed to the lowest id.

    Items are indexed and broadcast in batches about the size of ``passages_per_index``
    non-overlapping passages. The corpus is scanned once per batch without a shuffle, so the
    benchmark can be of any size.

    Null and empty texts on either side never match, and an empty benchmark flags no documents.
    Rows with null or duplicate ids are evaluated on their own text.
    """
    temp_col = unique_column_name(docs, "leaks")
    sorted_leaks = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    grouped = _find_leaks(docs, benchmark, tolerance, passages_per_index).groupBy("key")
    joined = left_join_lookup(
        docs,
        _row_key(),
        stage(grouped.agg(sorted_leaks.alias(temp_col))),
        col("doc_id"),
    )
    leaks = ifnull(temp_col, array().cast(LEAKS_SCHEMA)).alias("leaks")
    return with_struct_fields(
        joined, struct(isnotnull(temp_col).alias("contaminated"), leaks)
    ).drop(temp_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    flagged = find_contamination(packed, benchmark, **options)
    return flagged.filter("NOT contaminated").select("row.*")
