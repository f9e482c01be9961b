"""Tests for the q-gram filter against brute-force alignment. Corrupted quotations are synthetic."""

from random import Random

import pytest

from coverbook.llm import qgram_filter, queries
from coverbook.llm.decontamination import drop_contaminated, find_contamination
from coverbook.llm.qgram_filter import (
    PassageIndex,
    PassageSearch,
    MatchTolerance,
    build_normalization_table,
)
from tests.llm.corpus import make_documents, make_df, random_text

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between the passage and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        row = [costs[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    costs[i] + (passage_char != text_char),
                    costs[i + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


@pytest.mark.parametrize("hits_at_once", [50, 10**6])
def test_qgram_filter_matches_brute_force(hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = Random(hits_at_once)
    tolerance = MatchTolerance(30, 0.1, 4, 20)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcé", k=length))

    passages = [random_string(30), random_string(30), random_string(21), "a" * 30]
    texts = ["", "a" * 300]
    for _ in range(250):
        quotation = rng.choice(passages)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(quotation))
            inserted = random_string(rng.randrange(2))
            num_deleted = rng.randrange(2)
            quotation = quotation[:pos] + inserted + quotation[pos + num_deleted :]
        texts.append(
            random_string(rng.choice([0, 17]))
            + quotation
            + random_string(rng.choice([0, 9]))
        )

    index = PassageIndex.of(passages, build_normalization_table(), tolerance)
    matches_per_text = PassageSearch(
        index, tolerance, [text.encode() for text in texts]
    ).matches()
    for text, matches in zip(texts, matches_per_text):
        distances = [
            (n, substring_edit_distance(passage, text))
            for n, passage in enumerate(passages)
        ]
        expected = [
            (n, edits) for n, edits in distances if edits <= len(passages[n]) // 10
        ]
        assert [match[:2] for match in matches] == expected
        assert all(
            substring_edit_distance(passages[n], text[s:e]) == edits
            for n, edits, s, e in matches
        )


@pytest.mark.parametrize("at_once", [50, 10**6])
def test_qgram_filter_matches_brute_force_over_all_item_passages(at_once, monkeypatch):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", at_once)
    monkeypatch.setattr(qgram_filter, "ALIGNMENTS_AT_ONCE", at_once // 10)
    monkeypatch.setattr(qgram_filter, "PASSAGES_PER_STRETCH", 16)
    rng = Random(at_once)
    tolerance = MatchTolerance(30, 0.1, 4, 20)
    normalization_table = build_normalization_table()
    item = "".join(rng.choices("abcé", k=78))
    texts = []
    for _ in range(100):
        quotation = item[rng.randrange(50) :][: rng.randrange(26, 40)]
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(quotation))
            inserted = rng.choice(["", "a", "é"])
            quotation = quotation[:pos] + inserted + quotation[pos + rng.randrange(2) :]
        texts.append("b" * rng.randrange(5) + quotation)

    index = PassageIndex.of(
        tolerance.stretches(item, normalization_table), normalization_table, tolerance
    )
    matches_per_text = PassageSearch(
        index, tolerance, [text.encode() for text in texts]
    ).matches()
    for text, matches in zip(texts, matches_per_text):
        distances = [
            substring_edit_distance(item[start : start + 30], text)
            for start in range(49)
        ]
        min_distances = [(n, min(distances[16 * n : 16 * n + 16])) for n in range(4)]
        assert [match[:2] for match in matches] == [
            pair for pair in min_distances if pair[1] <= 3
        ]


def test_detects_quotation_at_any_item_offset(spark):
    item = random_text(102, 130).replace(" ", "x")[:700]
    docs_df = make_documents(
        spark, [(start, item[start : start + 100]) for start in range(601)]
    )
    # The second item duplicates passages from the middle of the first.
    items_df = make_df(spark, [(5, item), (2, item[200:330])], ITEMS_SCHEMA)
    results = find_contamination(docs_df, items_df, passages_per_index=5).collect()
    assert sum(row.contaminated for row in results) == 601
    for row in results:
        exact_matches = [tuple(leak) for leak in row.leaks if leak.edits == 0]
        assert exact_matches == [(2 if 200 <= row.doc_id <= 230 else 5, 0, 100, 0)]


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError):
        MatchTolerance(error_rate=0.2)


def test_detects_edited_reformatted_and_partial_quotations_across_index_blocks(
    shuffling_spark,
):
    short_item = random_text(100, 15)
    long_item = random_text(101, 70)
    items_df = make_df(
        shuffling_spark,
        [(1, short_item), (9, short_item), (None, long_item), (3, None), (4, "ta")],
        ITEMS_SCHEMA,
    )
    rows = [
        (1, f"😀 {short_item} {random_text(1)}"),
        (1, random_text(2)),
        (None, short_item.upper().replace(" ", " |\n")),
        (
            3,
            f"{random_text(3, 60_000)} {short_item[:20]}xy{short_item[23:50]}{short_item[52:]}",
        ),
        (4, long_item[130:290]),
        (5, short_item[: len(short_item) // 2]),
        (6, short_item[len(short_item) // 2 :]),
    ]
    result_df = find_contamination(
        make_documents(shuffling_spark, rows), items_df, passages_per_index=6
    )
    leaks_by_text = {row.text: row.leaks for row in result_df.collect()}
    matched_item_ids = [
        [leak.item_id for leak in leaks_by_text[text]] for _, text in rows
    ]
    assert matched_item_ids == [[1], [], [1], [1], [None], [], []]
    assert tuple(leaks_by_text[rows[0][1]][0]) == (1, 2, 2 + len(short_item), 0)


def test_drop_contaminated_handles_edge_case_rows_and_empty_inputs(
    spark, odd_docs, no_docs
):
    items_df = make_df(spark, [(1, random_text(2))], ITEMS_SCHEMA)
    expected = odd_docs.filter("NOT doc_id <=> 5").collect()
    assert drop_contaminated(odd_docs, items_df).collect() == expected
    assert drop_contaminated(odd_docs, items_df.limit(0)).count() == odd_docs.count()
    assert drop_contaminated(no_docs, items_df).collect() == []


def test_detects_verbatim_quotations_in_sample_corpus(spark, medium_data):
    items = [
        row.text
        for row in queries.read_table(spark, medium_data, "benchmark").collect()
    ]
    docs = queries.read_table(spark, medium_data, "documents").collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    report = queries.benchmark_leaks(spark, medium_data).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids - verbatim_ids) <= len(docs) // 100
    )
