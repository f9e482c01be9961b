"""Judge documents by fixed rules, then by a calibrated logistic regression over hashed n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from coverbook.llm.batches import iter_text_blocks, decode_texts, map_texts
from coverbook.llm.frames import with_struct_fields
from coverbook.llm.tokens import (
    FeatureCounts,
    Tokens,
    Words,
    tokenize_characters,
    mix_hash64,
)
from coverbook.llm.training import LabelledSample, labelled_sample, sigmoid

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# The calibrated probabilities from which a document is kept, and from which it counts as high.
KEEP_THRESHOLD = 0.5
HIGH_QUALITY_THRESHOLD = 0.9
# Every fifth sampled text that passes the rules is held out to calibrate the model.
CALIBRATION_STRIDE = 5

RULE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def fails_rules(n_words, n_repeat_words):
    """Whether a text is too short or too repetitive, for arrays or columns of its counts."""
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Tokens, texts: int) -> np.ndarray:
    """How many words of each text lie in a window that occurs in it more than once."""
    windows = words.grams(range(REPEAT_WINDOW))
    keys = windows.hashes ^ mix_hash64(windows.owners.astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    owners = windows.owners[repeated]
    # Spaced so that the windows of different texts never overlap.
    places = repeated + REPEAT_WINDOW * owners.astype(np.int64)
    newly_covered = np.diff(places, prepend=-REPEAT_WINDOW).clip(max=REPEAT_WINDOW)
    return np.bincount(owners, newly_covered, texts).astype(np.int64)


class _TextFeatures:
    """What the rules and the model see in one block of texts."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts)
        whole = words.whole()
        self.n_words = words.per_text
        self.n_repeat_words = _count_repeated_words(whole, len(texts))

        # All bigrams that say one word twice share a feature, so that stutter can be learnt.
        twice = (whole.hashes[1:] == whole.hashes[:-1]) & (
            whole.owners[1:] == whole.owners[:-1]
        )
        stutter = Tokens(np.zeros(twice.sum(), np.uint64), whole.owners[1:][twice])
        trigrams = tokenize_characters(decode_texts(texts)).grams((0, 1, 2))
        self.bag = FeatureCounts.of([whole, whole.grams((0, 1)), stutter, trigrams])
        # The roots of the features' shares give every text a vector of length 1.
        totals = np.bincount(self.bag.owners, self.bag.counts, len(texts))
        self.values = np.sqrt(
            self.bag.counts / totals[self.bag.owners], dtype=np.float32
        )


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed feature and a bias, scaled so that margins are calibrated log odds."""

    weights: np.ndarray
    bias: float

    def measure(self, texts: Sequence[bytes]) -> list[tuple]:
        """Each text's ``RULE_COUNTS`` and its probability of being good."""
        reading = _TextFeatures(texts)
        terms = self.weights[reading.bag.features] * reading.values
        columns = (
            reading.n_words.tolist(),
            [
                len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
            map(_count_duplicate_lines, texts),
            reading.n_repeat_words.tolist(),
            sigmoid(
                self.bias + np.bincount(reading.bag.owners, terms, len(texts))
            ).tolist(),
        )
        return list(zip(*columns))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Platt's slope and intercept, which turn held-out margins into log odds.

    The targets are smoothed and the line is drawn weakly towards the identity, so a small or
    separable sample gives no certainties.
    """
    good, bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels, (good + 1) / (good + 2), 1 / (bad + 2))
    weights = weights * len(weights) / max(weights.sum(), 1)
    design = np.stack([margins, np.ones_like(margins)])
    identity, ridge = np.array([1.0, 0.0]), 0.1
    # A quarter bounds the logistic loss's curvature, so each step lowers the loss.
    step = np.linalg.inv(0.25 * (design * weights) @ design.T + ridge * np.eye(2))
    line = identity
    for _ in range(500):
        errors = weights * (sigmoid(line @ design) - targets)
        line = line - step @ (design @ errors + ridge * (line - identity))
    return line


def fit_quality(sample: LabelledSample, rate: float, epochs: int) -> QualityModel:
    """Fit by stochastic gradient descent, then calibrate on held-out texts that pass the rules."""
    rows, passing = [], []
    for block in iter_text_blocks(sample.texts):
        reading = _TextFeatures(block)
        features = reading.bag.split(reading.bag.features, len(block))
        rows += zip(features, reading.bag.split(reading.values, len(block)))
        passing.extend(~fails_rules(reading.n_words, reading.n_repeat_words))
    usable = np.flatnonzero(passing)
    by_class = usable[np.argsort(sample.labels[usable], stable=True)]
    held_out = by_class[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    fitted = np.setdiff1d(np.arange(len(rows)), held_out)

    # Classes weigh the same while fitting. Calibration then restores their true shares.
    importance = (
        len(fitted) / 2 / np.bincount(sample.labels[fitted], minlength=2).clip(1)
    )
    weights, bias = np.zeros(FeatureCounts.FEATURES, np.float32), 0.0
    for epoch in range(1, epochs + 1):
        for row in fitted:
            (features, values), label = rows[row], sample.labels[row]
            error = importance[label] * (
                sigmoid(weights[features] @ values + bias) - label
            )
            step = float(rate / epoch**0.5 * error)
            weights[features] -= step * values
            bias -= step

    margins = np.array(
        [weights[rows[row][0]] @ rows[row][1] + bias for row in held_out]
    )
    slope, intercept = calibrate(
        margins, sample.labels[held_out], sample.weights[held_out]
    )
    return QualityModel(weights * np.float32(slope), float(bias * slope + intercept))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16_000_000,
    rate: float = 1.0,
    epochs: int = 12,
    seed: int = 0,
) -> QualityModel:
    """Learn ``labels.quality`` from word unigrams and bigrams and character trigrams.

    The sample holds at most ``max_rows`` documents and ``max_bytes`` of text; ``labelled_sample``
    says how odd labels count. Without any labels, every text has the probability 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows, max_bytes, seed)
    return fit_quality(sample, rate, epochs)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``RULE_COUNTS``, ``probability``, ``base_failed``, ``kept`` and ``tier`` to every row.

    The counts are of words, their characters, ``SYMBOLS``, lines with a word that equal an earlier
    line, and words in five-word windows that occur twice or more. A document that fails the rules
    is never kept; the others are kept from ``KEEP_FROM``, that value included. A null text is an
    empty one, and so fails the rules. Repeated rows stay, and columns of these names are replaced.
    Whole texts are read in one pass, without a shuffle.
    """
    # Exactly Bag.FEATURES weights, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    fields = (
        ", ".join(f"{name} long" for name in RULE_COUNT_COLUMNS)
        + ", probability double"
    )
    measures = map_texts(
        "text", lambda texts: QualityModel(**shared.value).measure(texts), fields
    )

    failed = fails_rules(col("n_words"), col("n_repeat_words"))
    kept = ~failed & (col("probability") >= KEEP_THRESHOLD)
    tier = (
        when(~kept, "low")
        .when(col("probability") >= HIGH_QUALITY_THRESHOLD, "high")
        .otherwise("medium")
    )
    verdict = struct(
        failed.alias("base_failed"), kept.alias("kept"), tier.alias("tier")
    )
    return with_struct_fields(with_struct_fields(docs, measures), verdict)
