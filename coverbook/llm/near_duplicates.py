"""Group near duplicates using MinHash LSH, odd sketches and exact shingle set verification.

1. Compute a shingle set digest, LSH band keys and an odd sketch for each text in one pass.
2. Deduplicate documents with identical shingle sets to one representative, using an aggregation.
3. Group representatives that share a band and have similar sketches into candidate clusters.
4. Shuffle only the candidates' texts by cluster and verify matches with exact Jaccard similarity.

Bucket and cluster sizes are not capped. Comparisons run in tiles and are quadratic only among
documents that share a bucket or cluster but remain unconnected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_and,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from coverbook.llm.batches import map_texts
from coverbook.llm.frames import left_join_lookup, unique_column_name
from coverbook.llm.odd_sketches import SKETCH_BITS, Similarity
from coverbook.llm.tiles import link_within_groups
from coverbook.llm.tokens import WORD_PATTERN
from coverbook.sources.scratch import stage

SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>, sketch binary"


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per non-empty shingle set, and edges to it from its duplicates."""
    non_empty = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
    signature_aggs = (any_value(column).alias(column) for column in ("bands", "sketch"))
    id_bounds = F.min("node").alias("node"), F.max("node").alias("last")
    representatives = stage(
        non_empty.groupBy("digest").agg(*id_bounds, *signature_aggs)
    )
    min_ids = representatives.filter("node < last").selectExpr(
        "digest AS key", "node AS low"
    )
    edges = left_join_lookup(
        non_empty.select("node", "digest"), col("digest"), min_ids, col("node")
    )
    return representatives, edges.filter("low < node").selectExpr("low", "node AS high")


def _candidates(
    texts: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return texts that match another on both band and sketch, with their cluster as ``group``."""
    sketch_bytes = lit(SKETCH_BITS // 8).alias("bytes")
    buckets = representatives.select(
        explode("bands").alias("group"), "node", sketch_bytes
    )
    sketches = representatives.selectExpr("node", "sketch AS payload")
    edges = link_within_groups(buckets, sketches, similarity.sketch_test)

    clusters = edges.selectExpr(
        "explode(array(low, high)) AS key", "low AS group"
    ).distinct()
    matched = left_join_lookup(texts, col("node"), stage(clusters), col("node")).filter(
        "group IS NOT NULL"
    )
    matched = matched.filter(col("text").rlike(WORD_PATTERN))
    matched = matched.selectExpr("group", "node", "binary(text) AS payload")
    return stage(matched.distinct().withColumn("bytes", octet_length("payload")))


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the lowest id in a connected component of similar documents, and only that
    document is kept. The similarity threshold is inclusive. A text shorter than the shingle size
    forms a single shingle. Rows with a null id, null text or no words match nothing and are kept.
    Rows that share an id are treated as one document, with the matches of all its texts. Other
    columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    signature = map_texts("text", similarity.signatures, SIGNATURE_SCHEMA)
    signatures = stage(
        texts.select("node", signature.alias("signature")).select("node", "signature.*")
    )

    representatives, duplicate_edges = _deduplicate_shingle_sets(signatures)
    candidates = _candidates(texts, representatives, similarity)
    payloads = candidates.select("node", "payload")
    edges = link_within_groups(
        candidates, payloads, similarity.exact_test, known=duplicate_edges
    )

    components = edges.selectExpr("high AS key", "low AS component")
    sizes = signatures.select("node", "n_shingles")
    return left_join_lookup(
        sizes, col("node"), components, col("n_shingles")
    ).selectExpr(
        "node AS doc_id",
        "n_shingles",
        "ifnull(component, node) AS component_id",
        "ifnull(component = node, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, unchanged.

    Rows with the same id and text are deduplicated to one.
    """
    statuses = near_duplicate_groups(docs, similarity).groupBy(
        col("doc_id").alias("key")
    )
    kept_col = unique_column_name(docs, "kept")
    rank_col = unique_column_name(docs, "place")
    statuses = statuses.agg(bool_and("kept").alias(kept_col), count("*").alias("rows"))
    duplicates = statuses.filter(~col(kept_col) | (col("rows") > 1)).drop("rows")
    flagged = left_join_lookup(docs, col("doc_id"), duplicates, xxhash64("text"))

    rank = row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id"))
    deduped = (
        flagged.filter(col(kept_col))
        .withColumn(rank_col, rank)
        .filter(col(rank_col) == 1)
    )
    return flagged.filter(isnull(kept_col)).union(deduped.drop(rank_col)).drop(kept_col)
