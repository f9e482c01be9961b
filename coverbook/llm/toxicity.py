"""Toxicity scoring with FTRL-Proximal logistic regression over hashed word n-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Learning rates are
per-coordinate, and L1 regularisation sets all but a few hundred weights to exactly zero, so the
broadcast model is only a few kilobytes.

A text's score is the maximum over its passages. Summing over the whole document instead would let
incidental matches accumulate until any sufficiently long text was classified as toxic.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coverbook.llm.batches import iter_text_blocks, decode_texts, map_texts
from coverbook.llm.tokens import FeatureCounts, Words
from coverbook.llm.training import LabelledSample, labelled_sample, sigmoid

TOXICITY_THRESHOLD = 0.7
PASSAGE_WORDS = 512
# Cap on term frequency: repeated insults are informative, but duplicated lines add no signal.
MAX_FEATURE_COUNT = 3
# Minimum document frequency among toxic texts for a feature to be selected.
MIN_TOXIC_TEXTS = 3
# Bigrams and skip-grams, as offsets from their first word.
NGRAM_OFFSETS = ((0, 1), (0, 2))
# Word prefixes of these lengths are also features, so inflections of an insult share a weight.
STEM_BYTES = (4, 5, 6, 7)
# Smoothing pseudocount per feature, split between the classes in proportion to their totals.
PRIOR_COUNT = 4.0
PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# The distinct features of one text and their capped counts.
SparseCounts = tuple[np.ndarray, np.ndarray]


def toxicity_features(texts: Sequence[bytes]) -> FeatureCounts:
    """Count words, stems, bigrams and skip-grams, ignoring case and ASCII punctuation."""
    normalised = [
        text.lower().encode().translate(PUNCTUATION_TO_SPACE)
        for text in decode_texts(texts)
    ]
    words = Words(normalised)
    unigrams = words.whole()
    bag = FeatureCounts.of(
        [unigrams, *map(unigrams.grams, NGRAM_OFFSETS), *map(words.stems, STEM_BYTES)]
    )
    return FeatureCounts(
        bag.owners,
        bag.features,
        bag.counts.clip(max=MAX_FEATURE_COUNT).astype(np.uint8),
    )


def passages_of(text: bytes) -> list[bytes]:
    """Split text into one or more passages of up to ``PASSAGE_WORDS`` words, with 50% overlap."""
    words, stride = text.split(), PASSAGE_WORDS // 2
    starts = range(0, max(len(words) - stride, 1), stride)
    return [b" ".join(words[start : start + PASSAGE_WORDS]) for start in starts]


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: hashed ``features``, their non-zero ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the maximum toxicity probability over each text's passages."""
        passages = list(map(passages_of, texts))
        blocks = iter_text_blocks(
            pa.array(chain.from_iterable(passages), pa.large_binary())
        )
        margins = np.concatenate([self._margins(block) for block in blocks])
        return sigmoid(
            np.maximum.reduceat(margins, np.cumsum([0, *map(len, passages[:-1])]))
        )

    def _margins(self, passages: Sequence[bytes]) -> np.ndarray:
        bag = toxicity_features(passages)
        in_model = np.isin(bag.features, self.features, kind="table")
        weights = self.weights[np.searchsorted(self.features, bag.features[in_model])]
        contributions = weights * bag.counts[in_model]
        return self.bias + np.bincount(
            bag.owners[in_model], contributions, len(passages)
        )


class Ftrl:
    """Follow-the-regularised-leader optimiser with non-negative weights and an unconstrained bias.

    The bias is the last coordinate and must come last in every ``coordinates`` array.
    """

    def __init__(self, size: int, rate: float):
        self.rate = rate
        self.pulls = np.zeros(size)
        self.squares = np.zeros(size)

    def weights(self, coordinates: np.ndarray, l1: float) -> np.ndarray:
        linear_terms = self.pulls[coordinates]
        linear_terms[:-1] = np.maximum(linear_terms[:-1] - l1, 0)
        return linear_terms * self.rate / (1 + np.sqrt(self.squares[coordinates]))

    def learn(
        self,
        coordinates: np.ndarray,
        values: np.ndarray,
        label: int,
        sample_weight: float,
        l1: float,
    ) -> None:
        weights = self.weights(coordinates, l1)
        gradient = sample_weight * (sigmoid(weights @ values) - label) * values
        old_squares = self.squares[coordinates]
        new_squares = self.squares[coordinates] = old_squares + gradient**2
        sigma = (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.rate
        self.pulls[coordinates] += sigma * weights - gradient


def _select_features(
    rows: Sequence[SparseCounts], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly more frequent in toxic texts, with log-ratio lower bounds.

    Each bound is the log ratio minus two standard errors. Scaling features by it makes the model
    learn rare, spurious correlations more slowly than real insults.
    """
    counts = np.zeros((2, FeatureCounts.FEATURES), np.int32)
    toxic_doc_freq = np.zeros(FeatureCounts.FEATURES, np.int32)
    for (features, occurrences), label in zip(rows, labels):
        counts[label, features] += occurrences
        toxic_doc_freq[features] += label
    totals = counts.sum(axis=1, keepdims=True) + 1.0
    candidates = np.flatnonzero(toxic_doc_freq >= MIN_TOXIC_TEXTS)

    def compute_lower_bound(features: np.ndarray) -> np.ndarray:
        smoothed = counts[:, features] + PRIOR_COUNT * totals / totals.sum()
        clean_log_prob, toxic_log_prob = np.log(smoothed / totals)
        return toxic_log_prob - clean_log_prob - 2 * np.sqrt((1 / smoothed).sum(axis=0))

    # Process in chunks, since the intermediate arrays are many times larger than the counts.
    bounds = np.concatenate(
        [compute_lower_bound(chunk) for chunk in np.array_split(candidates, 32)]
    )
    return candidates[bounds > 0].astype(np.uint32), bounds[bounds > 0]


def fit_toxicity(
    sample: LabelledSample, rate: float, l1: float, epochs: int
) -> ToxicityModel:
    """Fit the model with balanced class weights. ``l1`` is the penalty per epoch."""
    rows = []
    for block in iter_text_blocks(sample.texts):
        bag = toxicity_features(block)
        rows += zip(
            bag.split(bag.features, len(block)), bag.split(bag.counts, len(block))
        )
    features, log_ratio_bounds = _select_features(rows, sample.labels)
    feature_scales = np.append(log_ratio_bounds, 1.0)
    feature_to_coordinate = np.full(FeatureCounts.FEATURES, -1, np.int32)
    feature_to_coordinate[features] = np.arange(len(features))

    def encode_example(
        hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_selected = feature_to_coordinate[hashes] >= 0
        coordinates = np.append(
            feature_to_coordinate[hashes[is_selected]], len(features)
        )
        return coordinates, feature_scales[coordinates] * np.append(
            counts[is_selected], 1
        )

    examples = [encode_example(*row) for row in rows]
    class_sizes = np.bincount(sample.labels, minlength=2).clip(1)
    class_weights = class_sizes.max() / class_sizes
    optimiser = Ftrl(len(feature_scales), rate)
    for epoch in range(1, epochs + 1):
        for (coordinates, values), label in zip(examples, sample.labels):
            optimiser.learn(
                coordinates, values, label, class_weights[label], l1 * epoch
            )
    weights = (
        optimiser.weights(np.arange(len(feature_scales)), l1 * epochs) * feature_scales
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 24_000_000,
    rate: float = 1.0,
    l1: float = 0.2,
    epochs: int = 10,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from document text alone.

    The training sample is limited to ``max_rows`` documents and ``max_bytes`` of text; see
    ``labelled_sample`` for how invalid and duplicate labels are handled. Weights are non-negative,
    so surrounding benign words can't mask a toxic span of up to half a passage. If there are no
    labels, every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, max_bytes, seed)
    return fit_toxicity(sample, rate, l1, epochs)


def _toxicity_column(docs: DataFrame, model: ToxicityModel):
    # Safe to broadcast: at most FeatureCounts.FEATURES weights, regardless of corpus size.
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    return map_texts(
        "text", lambda texts: ToxicityModel(**model_bc.value).scores(texts), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1 per document, without a shuffle.

    Null and empty texts get the baseline score of a text with no toxic features. All rows are
    preserved, including duplicates.
    """
    return docs.withColumn("toxicity", _toxicity_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, leaving their columns unchanged."""
    return docs.filter(_toxicity_column(docs, model) < threshold)
