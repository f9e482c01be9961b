"""Tests for the multi-pattern automaton and secret scanner. All credentials here are fake."""

import hashlib
import re
from random import Random

import pytest

from coverbook.llm import queries
from coverbook.llm.automaton import compile_automaton
from coverbook.llm.secret_scan import RULES, SecretScanner, find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups].encode()) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_automaton_is_minimal():
    assert len(compile_automaton(["(a|b)*abb"]).moves) == 4
    assert len(compile_automaton(["ab|(a|a)b", "(?i:x)y{2,3}"]).moves) == 7


@pytest.mark.parametrize("pattern", [r"\bx", "a(?=b)", r"(a)\1", "a*", "a[ab]{20}"])
def test_rejects_unsupported_or_too_complex_patterns(pattern):
    with pytest.raises(ValueError):
        compile_automaton([pattern])


def test_vectorized_scan_matches_brute_force_regex_search():
    patterns = ["ab+c", "(ab|ca){2,3}", "c[^c]*d", "(?i)A.B"]
    data = bytes(Random(0).choices(b"aabbc\n", k=3000)) + b"c" + b"ab" * 900 + b"d"
    offsets, masks = compile_automaton(patterns, backwards=True).scan(data[::-1])
    mask_by_start = {
        len(data) - 1 - offset: mask
        for offset, mask in zip(offsets.tolist(), masks.tolist())
    }
    compiled = [re.compile(pattern.encode()) for pattern in patterns]
    for start in range(len(data)):
        expected = sum(
            1 << n for n, pattern in enumerate(compiled) if pattern.match(data, start)
        )
        assert mask_by_start.get(start, 0) == expected


def test_spans_match_per_rule_regex_search():
    rng = Random(1)
    fragments = (
        "token|PassWord|api_key|apikey|toKen|=|: | |\"|'|AKIA|ABCD1234|0123456789abcdef"
    )
    fragments = (
        f"{fragments}|é|😀|\n|eyJ|.eyJ|.|://|me:|@|Bearer |ghp_|xoxb-|sk_live_".split(
            "|"
        )
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(4000)]
    detected = SecretScanner(RULES).spans([text.encode() for text in texts])
    assert detected == [reference_secret_spans(text) for text in texts]
    assert len({kind for spans in detected for kind, _, _ in spans}) >= 6


def test_short_match_suppresses_overlaps_and_matches_do_not_cross_documents():
    scanner = SecretScanner(RULES)
    assert (
        scanner.spans([b"token=token: abcdefghij", b"a" * 20, b"a" * 20, b""])
        == [[]] * 4
    )
    assert scanner.spans([b""]) == [[]]


def test_edge_case_rows_and_redaction(spark, odd_docs, no_docs):
    assert [row.secrets for row in find_secrets(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert find_secrets(no_docs).collect() == []
    padding = "é " * 700_000
    docs = make_documents(
        spark, [(1, f"{padding}token = '{'ab' * 20}' end"), (2, None)]
    )
    assert [row.text for row in redact_secrets(docs).collect()] == [
        f"{padding}[assign]' end",
        None,
    ]


def test_report_lists_and_hashes_spans(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = queries.secret_spans(spark, medium_data).join(docs, "doc_id").collect()
    assert any(row.spans for row in rows)
    for row in rows:
        assert row.spans == ",".join(
            "%s:%d:%d" % span for span in reference_secret_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_hex == row.spans.count("hex")
