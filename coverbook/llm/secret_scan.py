"""Detect credentials in a single pass over each text's bytes, using one automaton for all rules."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from coverbook.llm.automaton import SEPARATOR, compile_automaton
from coverbook.llm.batches import decode_texts, map_texts
from coverbook.llm.spans import SPANS_SCHEMA, Span, redact

SCAN_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class SecretRule:
    """A regex whose last group (or full match, if none) must be at least ``min_length`` bytes."""

    kind: str
    pattern: str
    min_length: int = 0


# Assignments to a name that suggests a secret, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of service tokens, keys, and credentials in headers or URLs.
FORMAT_RULES = (
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 28),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36
    ),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9+/_.=-]+)", 24),
    SecretRule("url_password", r"://[A-Za-z0-9_.-]*:([^\s/@]+)@", 4),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Finds the start offsets of every rule's matches in a single reverse scan.

    Each rule's regex is then applied only at those offsets, to get the match end and capture group.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.automaton = compile_automaton(
            [rule.pattern for rule in rules], backwards=True
        )

    def spans(self, texts: Sequence[bytes]) -> list[list[Span]]:
        data = SEPARATOR.join(texts)
        reverse_offsets, rule_masks = self.automaton.scan(data[::-1])
        starts, rule_masks = len(data) - 1 - reverse_offsets[::-1], rule_masks[::-1]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        boundaries = np.searchsorted(starts, text_starts).tolist()
        return [
            (
                self._spans_of(text, starts[low:high] - offset, rule_masks[low:high])
                if low < high
                else []
            )
            for text, offset, low, high in zip(
                texts, text_starts, boundaries, boundaries[1:]
            )
        ]

    def _spans_of(
        self, text: bytes, starts: np.ndarray, rule_masks: np.ndarray
    ) -> list[Span]:
        matches = []
        for rule_index, rule in enumerate(self.rules):
            pattern, end = re.compile(rule.pattern.encode()), 0
            for start in starts[rule_masks >> rule_index & 1 == 1].tolist():
                if start >= end:
                    match = pattern.match(text, start)
                    end = match.end()
                    if len(match[pattern.groups] or b"") >= rule.min_length:
                        matches.append((start, rule_index, end))

        char_offsets, prev_offset = {0: 0}, 0
        for offset in sorted(
            {offset for start, _, end in matches for offset in (start, end)}
        ):
            char_offsets[offset] = char_offsets[prev_offset] + len(
                text[prev_offset:offset].decode(errors="replace")
            )
            prev_offset = offset
        return [
            (self.rules[i].kind, char_offsets[s], char_offsets[e])
            for s, i, e in sorted(matches)
        ]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add or replace a ``secrets`` column of full-match spans, ordered by start and then by rule.

    Each rule's matches are leftmost and non-overlapping; a match that is too short is dropped and
    its contents are not rescanned. Matches of different rules may overlap. Null and empty texts
    have no spans. All rows are preserved, including duplicates, and no shuffle is needed.
    """
    scanner = SecretScanner(rules)
    return docs.withColumn(
        "secrets", map_texts("text", scanner.spans, SPANS_SCHEMA, SCAN_BLOCK_BYTES)
    )


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret in ``text`` with ``[kind]``. Null texts stay null."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: Sequence[bytes]) -> list[str]:
        return list(map(redact, decode_texts(texts), scanner.spans(texts)))

    redacted = map_texts("text", redact_batch, "string", SCAN_BLOCK_BYTES)
    return docs.withColumn("text", when(isnotnull("text"), redacted))
