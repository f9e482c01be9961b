"""Tests for the sequence tagger and PII detection. All personal data here is synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from coverbook.llm import personal_data, queries
from coverbook.llm.personal_rules import passes_luhn, rule_spans
from coverbook.llm.tagger import Tagger
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def plain_rule_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def is_card(value):
        return 14 <= len(extract_digits(value)) <= 19 and passes_luhn(
            extract_digits(value)
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_linear_time_patterns_match_reference_regexes():
    rng = Random(0)
    fragments = [*"a@..+- (_é", "1.2", "255.", "0256", "007", "x.y"]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert list(map(rule_spans, texts)) == list(map(plain_rule_spans, texts))
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert rule_spans("@ " + "1" * 1_000_000 + ".1.1.1") == []


def path_scores(tagger: Tagger, symbols: np.ndarray) -> dict[tuple, np.ndarray]:
    """Return the per-window scores of every possible tag sequence."""
    emissions = tagger.emissions(symbols)
    steps = range(len(symbols))
    return {
        path: emissions[steps, path].sum(axis=0)
        + tagger.transitions[(0, *path[:-1]), path].sum()
        for path in product(range(len(tagger.transitions)), repeat=len(symbols))
    }


@pytest.fixture
def random_tagger():
    rng = np.random.default_rng(0)
    params = vars(Tagger.untrained(3, 4, 3, rng)).values()
    return Tagger(*(param + 0.4 * rng.normal(size=param.shape) for param in params))


def test_gradients_match_finite_differences_of_loss(random_tagger):
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(4, 3))
    tags = rng.integers(3, size=(4, 3))

    def compute_loss() -> float:
        scores = path_scores(random_tagger, symbols)
        gold_score = sum(
            scores[tuple(path)][window] for window, path in enumerate(tags.T)
        )
        return np.logaddexp.reduce(list(scores.values())).sum() - gold_score

    gradients = random_tagger.gradients(symbols, tags)
    for param, gradient in zip(vars(random_tagger).values(), vars(gradients).values()):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_decode_returns_highest_scoring_path(random_tagger):
    symbols = np.random.default_rng(2).integers(100, size=(5, 60))
    scores = path_scores(random_tagger, symbols)
    tagged_windows, tags, _ = random_tagger.decode(symbols)
    decoded = dict(zip(tagged_windows, map(tuple, tags)))
    for window in range(60):
        assert decoded.get(window, (0,) * 5) == max(
            scores, key=lambda path: scores[path][window]
        )


def test_overlapping_spans_merge_by_kind_and_conflicts_resolve_by_total_score():
    candidates = [
        (1, 0, 6, 2),
        (1, 4, 9, 3),
        (2, 8, 22, 5),
        (3, 20, 30, 3),
        (1, 40, 45, -1),
    ]
    assert personal_data.resolve_span_overlaps(candidates) == [(1, 0, 9), (3, 20, 30)]


@pytest.fixture(scope="module")
def model(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents").filter("doc_id % 3 != 0")
    return personal_data.train_span_model(personal_data.label_by_rules(docs))


def test_tagger_precision_and_recall_on_held_out_documents(spark, medium_data, model):
    docs = queries.read_table(spark, medium_data, "documents").filter("doc_id % 3 = 0")
    texts = [row.text for row in docs.collect()]
    expected = {(n, span) for n, text in enumerate(texts) for span in rule_spans(text)}
    predicted = {
        (n, span) for n, spans in enumerate(model.tag(texts)) for span in spans
    }
    assert len(expected & predicted) >= 0.85 * max(len(expected), len(predicted)) > 0


def test_detects_alternate_phone_format_across_window_boundaries(model):
    filler = "and the onre of that thesin " * 40
    phone = "(212) 555-0147"
    starts = range(personal_data.STRIDE - 20, personal_data.WINDOW + 5)
    texts = [f"{filler[: start - 1]} {phone} {filler}" for start in starts]
    detected = [spans for _, spans in model.find(texts)]
    assert (
        np.mean(
            [
                spans == [("phone", s, s + len(phone))]
                for s, spans in zip(starts, detected)
            ]
        )
        >= 0.95
    )
    non_pii_text = (
        "On 2024-01-15 at 10:30 we paid $1,250.00 for version 3.11.2, order 1234567."
    )
    assert list(model.find([non_pii_text])) == [([], [])]


def test_edge_case_rows_and_redaction(spark, model, odd_docs, no_docs):
    rows = personal_data.find_personal_data(odd_docs, model).collect()
    assert [row.personal_spans for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    untrained_model = personal_data.train_span_model(
        personal_data.label_by_rules(no_docs)
    )
    assert personal_data.find_personal_data(no_docs, untrained_model).collect() == []
    docs = make_documents(
        spark, [(1, "😀 to jo@example.com from 192.0.2.1"), (2, None)]
    )
    redacted = personal_data.redact_personal_data(docs, untrained_model).collect()
    assert [row.text for row in redacted] == ["😀 to [email] from [ip]", None]
