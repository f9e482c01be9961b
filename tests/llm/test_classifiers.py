"""Tests for the quality and toxicity classifiers. Low-quality and toxic texts are synthetic."""

import re
import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverbook.llm import queries
from coverbook.llm.quality import (
    RULE_COUNT_COLUMNS,
    calibrate,
    score_quality,
    train_quality_model,
)
from coverbook.llm.tokens import WORD_PATTERN, Words
from coverbook.llm.toxicity import (
    drop_toxic,
    passages_of,
    score_toxicity,
    train_toxicity_model,
)
from coverbook.llm.training import labelled_sample, sigmoid
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_match_sql,
    make_documents,
    make_df,
    random_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@given(st.lists(st.text("ab é \x1c\t\n\v\f\r", max_size=12), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts])
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    assert words.per_text.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = words.whole().hashes.tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_labelled_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs_df = make_documents(
        spark, [(n, "x" * 100) for n in [*range(100), 0]] + [(100, None)]
    )
    labels = [(n, None, int(n < 3)) for n in range(100)]
    labels += [(0, 1, 0), (None, 1, 1), (100, 1, None), (100, 1, 7), (500, 1, 1)]
    sample = labelled_sample(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), "toxic", 40, 2000, seed=0
    )
    assert np.bincount(sample.labels).tolist() == [10, 3]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([97, 3])


def test_quality_rules_match_hand_computed_counts(spark, no_docs):
    ten_words = "a b c d e f g h i j"
    texts = [
        ten_words,
        "x x x x x x",
        "#é|\n\n \n#é|\n \n#é| ",
        f"{ten_words} a b c d e {random_text(0, 35)}",
    ]
    model = train_quality_model(no_docs, make_df(spark, [], LABELS_SCHEMA))
    scored_df = score_quality(make_documents(spark, list(enumerate(texts))), model)
    rows = collect_sorted(
        scored_df, "doc_id", *RULE_COUNT_COLUMNS, "base_failed", "kept"
    )
    assert rows[0] == (0, 10, 10, 0, 0, 0, False, True)
    assert rows[1] == (1, 6, 6, 0, 0, 6, True, False)
    assert rows[2] == (2, 3, 9, 6, 1, 0, True, False)
    assert (rows[3][1], *rows[3][5:]) == (50, 10, False, True)
    assert score_quality(no_docs, model).collect() == []


def test_quality_rules_match_reference_sql(spark, small_data):
    scored_df = queries.document_quality(spark, small_data)
    assert_columns_match_sql(scored_df, small_data, "quality_rule_counts")


def test_quality_model_is_accurate_on_held_out_documents(spark, medium_data, odd_docs):
    docs_df, labels_df = (
        queries.read_table(spark, medium_data, t) for t in ("documents", "labels")
    )
    model = train_quality_model(docs_df, labels_df.filter("doc_id % 3 != 0"))
    rows = (
        score_quality(docs_df, model)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    rows = [row for row in rows if not row.base_failed]
    for quality in (0, 1):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= 0.9
        )
    assert np.mean([(row.probability - row.quality) ** 2 for row in rows]) < 0.02

    edge_case_results = score_quality(odd_docs, model).collect()
    assert [row.n_words for row in edge_case_results] == [
        0,
        0,
        0,
        60,
        60,
        60,
        60_000,
        2,
    ]
    assert not any(row.kept for row in edge_case_results if row.n_words < 10)


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(len(margins)) < sigmoid(3 * margins - 1)).astype(int)
    assert calibrate(margins, labels, np.ones(len(labels))) == pytest.approx(
        [3, -1], abs=0.15
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    """Train a model where "you <any word> turnip" is toxic but the same words further apart are not."""
    gaps = ["", "and a "]
    rows = [
        (n, f"{random_text(n, 20)} you w{n} {gaps[n % 2]}turnip {random_text(-n)}")
        for n in range(300)
    ]
    labels_df = make_df(spark, [(n, 1, 1 - n % 2) for n in range(300)], LABELS_SCHEMA)
    return train_toxicity_model(make_documents(spark, rows), labels_df)


def test_sparse_model_detects_skip_gram_despite_padding(insult_model):
    texts = [
        "You utter TURNIP!",
        f"{random_text(1000, 20_000)} you big turnip",
        "you like a turnip",
        "",
    ]
    scores = insult_model.scores([text.encode() for text in texts])
    assert (scores >= 0.7).tolist() == [True, True, False, False]
    assert len(insult_model.weights) < 50


@pytest.mark.parametrize("count", [0, 1, 256, 257, 512, 513, 768, 769, 2000])
def test_overlapping_passages_contain_every_half_length_window(count):
    passages = passages_of(b"\n".join(b"%d" % i for i in range(count)))
    passage_positions = [set(map(int, passage.split())) for passage in passages]
    assert passage_positions and max(map(len, passage_positions)) <= 512
    for start in range(count):
        window = set(range(start, min(start + 256, count)))
        assert any(window <= positions for positions in passage_positions)


def test_isolated_keywords_do_not_accumulate_toxicity_in_long_text(spark):
    """Non-toxic training texts contain at most one keyword; toxic ones contain three."""
    keywords = ["turnip", "gherkin", "pumpkin"]
    rng, rows = Random(0), []
    for n in range(600):
        tokens = random_text(n).split() + rng.choices(keywords, k=[0, 1, 3, 3][n % 4])
        rows.append((n, " ".join(rng.sample(tokens, len(tokens)))))
    labels_df = make_df(spark, [(n, 1, n % 4 // 2) for n in range(600)], LABELS_SCHEMA)
    model = train_toxicity_model(make_documents(spark, rows), labels_df)

    long_text = " ".join(f"{random_text(n, 600)} {keywords[n % 3]}" for n in range(600))
    texts = [
        long_text,
        f"{long_text} {random_text(1)} gherkin ta turnip re pumpkin",
        "turnip",
        "turnip! " * 3,
    ]
    scores = model.scores([text.encode() for text in texts])
    assert (scores >= 0.7).tolist() == [False, True, False, True]


def test_edge_case_rows_are_scored_and_pass_toxicity_filter_unchanged(
    insult_model, odd_docs, no_docs
):
    scores = [row.toxicity for row in score_toxicity(odd_docs, insult_model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.7 for score in scores
    )
    assert drop_toxic(odd_docs, insult_model).collect() == odd_docs.collect()
    assert drop_toxic(no_docs, insult_model).collect() == []


def test_toxicity_model_without_labels_returns_neutral_scores(spark, odd_docs):
    model = train_toxicity_model(odd_docs, make_df(spark, [], LABELS_SCHEMA))
    assert model.scores([b"", b"any text"]).tolist() == [0.5, 0.5]


def test_toxicity_model_is_accurate_on_held_out_documents(spark, medium_data):
    scores_df = queries.toxicity_scores(spark, medium_data)
    rows = scores_df.join(
        queries.read_table(spark, medium_data, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    rows = [row for row in rows if row.held_out]
    clean_scores, toxic_scores = (
        np.array([row.score for row in rows if row.toxic == t]) for t in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.8
    assert (toxic_scores >= 0.7).mean() >= 0.5 and (clean_scores >= 0.7).mean() <= 0.03
