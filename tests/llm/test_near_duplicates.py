"""Tests for Odd Sketches, tiling and near-duplicate grouping against all-pairs comparison."""

from random import Random

import numpy as np

from coverbook.llm import queries, tiles
from coverbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from coverbook.llm.odd_sketches import Similarity, estimated_similarity
from coverbook.operators.components import connected_components
from tests.llm.corpus import (
    assert_columns_match_sql,
    make_documents,
    make_df,
    random_text,
)


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def test_pairs_at_threshold_have_accurate_estimates_and_no_false_negatives():
    similarity, estimates = Similarity(0.85), []
    for pair_id in range(500):
        texts = [
            numbered_words(0, num_shingles + 4, f"{pair_id}-").encode()
            for num_shingles in (200, 170)
        ]
        (_, _, left_bands, left_sketch), (_, _, right_bands, right_sketch) = (
            similarity.signatures(texts)
        )
        assert (left_bands == right_bands).any()
        assert similarity.sketch_test([left_sketch, right_sketch])(
            0, np.array([1])
        ).all()
        differing_bits = int.from_bytes(left_sketch) ^ int.from_bytes(right_sketch)
        estimates.append(estimated_similarity(differing_bits.bit_count()))
    assert abs(np.mean(estimates) - 0.85) < 0.005 and np.std(estimates) < 0.027


def test_tiling_preserves_connected_components_in_large_group(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(tiles, "PIECE_ROWS", 8)
    values = [0] * 60 + [1, 2, 3] + [50] * 25 + list(range(100, 160, 2)) + [101, 159]

    def make_adjacency_predicate(payloads):
        numbers = np.array([payload[0] for payload in payloads])
        return lambda i, candidates: abs(numbers[candidates] - numbers[i]) <= 1

    rows = [(7, node, 1, bytes([value])) for node, value in enumerate(values)]
    members_df = make_df(
        shuffling_spark, rows, "group long, node long, bytes int, payload binary"
    )
    edges_df = tiles.link_within_groups(
        members_df, members_df.select("node", "payload"), make_adjacency_predicate
    )
    components = dict(connected_components(edges_df, "low", "high").collect())
    root_by_value = {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        50: 50,
        100: 100,
        101: 100,
        102: 100,
        158: 158,
        159: 158,
    }
    assert components == {
        n: values.index(root_by_value[v])
        for n, v in enumerate(values)
        if v in root_by_value
    }


def test_chains_threshold_ties_and_loose_cluster_match_reference_sql(spark, tmp_path):
    rng = Random(0)
    texts = [
        numbered_words(0, 24, "tie"),
        numbered_words(0, 21, "tie"),
        numbered_words(4, 24, "tie"),
    ]
    texts += [numbered_words(start, start + 100) for start in range(0, 40, 5)]
    texts += [
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a " * 4,
        "a " * 5,
        "A " * 9,
        "",
        " ",
        None,
        None,
    ]
    for _ in range(80):
        words = random_text(9, 120).split()
        for pos in rng.sample(range(120), rng.choice([1, 2, 2, 3])):
            words[pos] = f"x{rng.random()}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    docs_df = make_documents(spark, list(enumerate(texts)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = near_duplicate_groups(docs_df, Similarity(0.85))
    assert_columns_match_sql(groups_df, tmp_path, "near_duplicate_groups")


def test_deduplication_keeps_one_row_per_group_with_edge_case_rows(odd_docs, no_docs):
    near_duplicate_df = odd_docs.filter("doc_id = 6").replace(6, 60, "doc_id")
    near_duplicate_df = near_duplicate_df.withColumn(
        "text", near_duplicate_df.text.substr(100, 10**7)
    )
    deduplicated_df = drop_near_duplicates(odd_docs.union(near_duplicate_df))
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
    ]
    assert drop_near_duplicates(no_docs).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, medium_data):
    groups_df = queries.near_duplicates(spark, medium_data)
    assert_columns_match_sql(groups_df, medium_data, "near_duplicate_groups")
