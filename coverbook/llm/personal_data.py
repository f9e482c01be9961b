"""Detect personal data (PII) with rules and a character-level tagger trained on labelled spans."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise
from random import Random

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sort_array,
    substring,
    when,
    xxhash64,
)

from coverbook.llm.batches import decode_texts, map_texts
from coverbook.llm.frames import hash_uniform, with_struct_fields
from coverbook.llm.personal_rules import KINDS, is_plausible, augment_value, rule_spans
from coverbook.llm.spans import SPANS_SCHEMA, Span, filter_spans_by_kind, redact
from coverbook.llm.tagger import Tagger, fit_tagger, encode_symbols
from coverbook.llm.tokens import to_code_points
from coverbook.operators.versions import deduplicate_by_key

# Texts are decoded in sliding windows whose overlap exceeds the typical span length.
WINDOW, STRIDE = 512, 448
WINDOW_BATCH_SIZE = 1280
# Log-odds margin by which a span must outscore leaving its characters untagged.
MIN_LOG_ODDS = 3.0
TAGGING_BLOCK_BYTES = 1 << 20
# Training extracts snippets around a labelled position, then crops shorter windows from them.
SNIPPET, TRAINING_WINDOW = 160, 64
WINDOWS_PER_STRATUM = 3000
AUGMENTATION_RATE = 0.9

Snippet = tuple[str, Sequence[Span]]


def resolve_span_overlaps(
    candidates: Sequence[tuple[int, int, int, float]],
) -> list[tuple[int, int, int]]:
    """Resolve the (tag, start, end, score) candidates from a text's windows into disjoint spans.

    Overlapping candidates with the same tag are merged into one span. Across tags, weighted
    interval scheduling selects the non-overlapping set with the highest total score.
    """
    spans = []
    for tag, start, end, score in sorted(candidates):
        if spans and spans[-1][0] == tag and start < spans[-1][2]:
            _, start, prev_end, prev_score = spans.pop()
            end = max(end, prev_end)
            score = max(score, prev_score)
        spans.append((tag, start, end, score))

    spans.sort(key=lambda span: span[2])
    ends = [span[2] for span in spans]
    best_scores = [0.0]
    for _, start, _, score in spans:
        best_scores.append(
            max(best_scores[-1], score + best_scores[bisect_right(ends, start)])
        )
    selected, count = [], len(spans)
    while count:
        if best_scores[count] > best_scores[count - 1]:
            selected.append(spans[count - 1][:3])
            count = bisect_right(ends, spans[count - 1][1])
        else:
            count -= 1
    return selected[::-1]


@dataclass(frozen=True)
class SpanModel:
    """A tagger whose tag ids, starting at 1, map to ``kinds``."""

    kinds: tuple[str, ...]
    tagger: Tagger

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict each text's spans. Windows cover every character and never span two texts."""
        counts = [max(-(-(len(text) - WINDOW) // STRIDE), 0) + 1 for text in texts]
        padded = [
            text.ljust(WINDOW + (n - 1) * STRIDE) for text, n in zip(texts, counts)
        ]
        windows = sliding_window_view(
            encode_symbols(to_code_points("".join(padded))), WINDOW
        )
        positions = [
            (i, STRIDE * n) for i, count in enumerate(counts) for n in range(count)
        ]
        text_indices, offsets = np.transpose(positions)
        starts = np.cumsum([0, *map(len, padded)])[text_indices] + offsets

        candidates = [[] for _ in texts]
        for batch in np.array_split(
            np.arange(len(positions)), len(positions) // WINDOW_BATCH_SIZE + 1
        ):
            for window_idx, tags, scores in zip(
                *self.tagger.decode(windows[starts[batch]].T)
            ):
                text_idx, offset = positions[batch[window_idx]]
                tags = tags[: len(texts[text_idx]) - offset]
                for start, end in pairwise(
                    np.flatnonzero(np.diff(tags, 1, 0, 0, 0)).tolist()
                ):
                    if tags[start]:
                        score = float(scores[start : end + 1].sum()) - MIN_LOG_ODDS
                        candidates[text_idx].append(
                            (tags[start], offset + start, offset + end, score)
                        )
        return [
            [(self.kinds[t - 1], s, e) for t, s, e in resolve_span_overlaps(spans)]
            for spans in candidates
        ]

    def find(self, texts: Sequence[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        """Yield each text's rule spans, and their union with non-overlapping predicted spans."""
        for text, predicted in zip(texts, self.tag(texts)):
            rule_matches = rule_spans(text)
            covered = np.zeros(len(text), bool)
            for _, start, end in rule_matches:
                covered[start:end] = True
            model_spans = [
                (kind, start, end)
                for kind, start, end in predicted
                if not covered[start:end].any() and is_plausible(kind, text[start:end])
            ]
            yield rule_matches, sorted(
                rule_matches + model_spans, key=lambda span: span[1]
            )


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Return each ``text`` with its rule-based ``spans``, as weak labels for unlabelled data."""
    spans = map_texts(
        "text", lambda texts: list(map(rule_spans, decode_texts(texts))), SPANS_SCHEMA
    )
    return docs.select("text", spans.alias("spans"))


def _sample_snippets(
    labelled: DataFrame, kinds: Sequence[str], per_stratum: int, seed: int
) -> DataFrame:
    """Sample snippets around spans of each kind, around digits or "@", and around plain text."""
    texts = labelled.select(
        "text", filter_spans_by_kind(col("spans"), kinds).alias("spans")
    )
    texts = texts.withColumn("draw", hash_uniform(seed, "text"))
    texts = texts.withColumn("span", expr("get(spans, int(draw * size(spans)))"))
    anchors = texts.selectExpr(
        "*",
        """stack(3,
            span.kind, int(span.start + span.end) DIV 2,
            '(number)', bigint(regexp_instr(text, '[0-9@]')) - 1,
            '(plain)', bigint(draw * length(text))
        ) AS (stratum, middle)""",
    ).filter("middle >= 0")
    start = greatest(col("middle") - SNIPPET // 2, lit(0)).cast("int")
    overlapping = F.filter(
        "spans", lambda s: (s["end"] > start) & (s["start"] < start + SNIPPET)
    )
    snippets = anchors.select(
        "stratum",
        start.alias("left"),
        substring("text", start + 1, SNIPPET).alias("text"),
        sort_array(overlapping).alias("spans"),
    )
    # Keep one snippet per hash bucket, which caps each stratum and spreads it across all tasks.
    bucket = pmod(xxhash64(lit(seed), "text"), lit(per_stratum))
    bucketed = snippets.withColumns(
        {"slot": bucket, "draw": hash_uniform(seed + 1, "text")}
    )
    return deduplicate_by_key(bucketed, ["stratum", "slot"], ["draw"])


def _augment_snippet(snippet: Snippet, contexts: Sequence[str], rng: Random) -> Snippet:
    """Generate a variant of one of the snippet's spans and embed it in random context text."""
    text, spans = snippet
    if not (
        complete_spans := [
            span for span in spans if 0 <= span[1] < span[2] <= len(text)
        ]
    ):
        return snippet
    kind, start, end = rng.choice(complete_spans)
    kind, value = augment_value(kind, text[start:end], rng)
    prefix = rng.choice(contexts)[: rng.randrange(SNIPPET // 2)] + rng.choice("    \n")
    suffix = (
        rng.choice([" ", " ", ". ", ", ", "\n"]) + rng.choice(contexts)[: len(prefix)]
    )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


def _training_window(snippet: Snippet, kinds: Sequence[str], rng: Random) -> np.ndarray:
    """Return the symbols and tags of a window cropped near the middle of a snippet."""
    text, spans = snippet
    window = np.zeros((2, len(text) + TRAINING_WINDOW), np.uint8)
    window[0] = encode_symbols(to_code_points(text + " " * TRAINING_WINDOW))
    for kind, start, end in spans:
        window[1, max(start, 0) : min(end, len(text))] = kinds.index(kind) + 1
    offset = max(
        len(text) // 2 - rng.randint(TRAINING_WINDOW // 3, 2 * TRAINING_WINDOW // 3), 0
    )
    return window[:, offset : offset + TRAINING_WINDOW]


def fit_span_model(
    strata: Sequence[Sequence[Snippet]], kinds: Sequence[str], seed: int, **fit_kwargs
) -> SpanModel:
    """Fit a model on windows balanced across strata, so that rare kinds are well represented."""
    kinds = tuple(kinds)
    rng = Random(seed)
    windows = []
    contexts = [
        text for snippets in strata for text, spans in snippets if not spans
    ] or [""]
    for snippets in strata:
        for snippet in islice(cycle(snippets), max(WINDOWS_PER_STRATUM, len(snippets))):
            if rng.random() < AUGMENTATION_RATE:
                snippet = _augment_snippet(snippet, contexts, rng)
            windows.append(_training_window(snippet, kinds, rng))
    symbols, tags = (
        np.array(windows, np.uint8).reshape(-1, 2, TRAINING_WINDOW).transpose(1, 2, 0)
    )
    return SpanModel(
        kinds, fit_tagger(symbols, tags, len(kinds) + 1, seed=seed, **fit_kwargs)
    )


def train_span_model(
    labelled: DataFrame,
    kinds: Sequence[str] = KINDS,
    max_snippets_per_kind: int = 1000,
    seed: int = 0,
    **fit_kwargs,
) -> SpanModel:
    """Train on texts with labelled ``spans``, forwarding ``fit_kwargs`` to ``fit_tagger``.

    Samples at most ``max_snippets_per_kind`` snippets of 160 characters for each kind and for each
    of two types of negative example. Most training windows use an augmented span, so the model
    generalizes beyond the labelled examples. Null texts and spans of other kinds are ignored.
    A model trained without any spans predicts none.
    """
    strata = defaultdict(list)
    for row in _sample_snippets(labelled, kinds, max_snippets_per_kind, seed).collect():
        spans = [
            (s.kind, s.start - row.left, s.end - row.left) for s in row.spans or []
        ]
        strata[row.stratum].append((row.text or "", spans))
    sorted_strata = [sorted(strata[name]) for name in sorted(strata)]
    return fit_span_model(sorted_strata, kinds, seed, **fit_kwargs)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add or replace ``rule_spans`` and ``personal_spans`` (rule and model spans, sorted by start).

    Rule spans are always kept. Model spans are added if they overlap no rule span and their digits
    are plausible. Null and empty texts have no spans. All rows are preserved, including duplicates,
    and no shuffle is required.
    """

    def detect_spans(batch: Sequence[bytes]) -> list[tuple]:
        return list(model.find(decode_texts(batch)))

    schema = f"rule_spans {SPANS_SCHEMA}, personal_spans {SPANS_SCHEMA}"
    return with_struct_fields(
        docs, map_texts("text", detect_spans, schema, TAGGING_BLOCK_BYTES)
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each detected span in ``text`` with ``[kind]``. Null texts remain null."""

    def redact_batch(batch: Sequence[bytes]) -> list[str]:
        texts = decode_texts(batch)
        return [
            redact(text, spans) for text, (_, spans) in zip(texts, model.find(texts))
        ]

    redacted = map_texts("text", redact_batch, "string", TAGGING_BLOCK_BYTES)
    return docs.withColumn("text", when(isnotnull("text"), redacted))
