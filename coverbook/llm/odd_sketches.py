"""Shingle sets, MinHash LSH bands and odd sketches for estimating high Jaccard similarities.

Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
Each MinHash value flips one bit of a bitmap. Values shared by two sets cancel in the XOR of their
bitmaps, so its population count reflects only the few values that differ.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b

import numpy as np

from coverbook.llm.tokens import Words, mix_hash64

NUM_MINHASHES = 256
SKETCH_BITS = 1024
# Maximum LSH false negative rate for a pair exactly at the threshold. It drops sharply above that.
MAX_BAND_MISS_PROBABILITY = 1e-5
# Sketches reject a pair only if its estimate lies this many standard errors below the threshold.
SKETCH_MARGIN_STD_ERRORS = 5

# Takes a tile member's index and candidate indices, and returns a mask of the matching candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between two sketches."""
    parity_bias = np.maximum(1 - 2 * differing_bits / SKETCH_BITS, 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * NUM_MINHASHES) * np.log(parity_bias)


def min_hashes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return ``NUM_MINHASHES`` hashes of (permutation index, minimum) for each non-empty set."""
    elements = (np.concatenate(sets) >> 32).astype(np.uint32)
    offsets = np.cumsum([0, *map(len, sets[:-1])])
    permutation_ids = np.arange(NUM_MINHASHES, dtype=np.uint64)
    minima = np.empty((NUM_MINHASHES, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(
        minima, mix_hash64(permutation_ids).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), offsets, out=row
        )
    return mix_hash64(np.ascontiguousarray(minima.T) | permutation_ids << 32)


def odd_sketches(hashes: np.ndarray) -> np.ndarray:
    """Return a packed bitmap per row of MinHashes, holding the parity of each bucket's count."""
    bits = (hashes % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(hashes)
    )[:, None]
    counts = np.bincount(bits.ravel(), minlength=len(hashes) * SKETCH_BITS)
    return np.packbits(counts.reshape(-1, SKETCH_BITS) & 1, axis=1)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("odd sketches need a threshold from 0.5 to 1")

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``MAX_BAND_MISS_PROBABILITY``."""
        miss_probs = {
            r: (1 - self.threshold**r) ** (NUM_MINHASHES // r)
            for r in range(1, NUM_MINHASHES + 1)
        }
        return max(
            rows
            for rows, prob in miss_probs.items()
            if prob <= MAX_BAND_MISS_PROBABILITY
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = Words([text.lower() for text in texts])
        whole_words = words.whole()
        shingles = whole_words.grams(range(self.shingle_words))
        boundaries = np.searchsorted(shingles.owners, np.arange(1, len(texts)))
        sets = [np.sort(hashes) for hashes in np.split(shingles.hashes, boundaries)]
        for idx in np.flatnonzero(
            (words.per_text > 0) & (words.per_text < self.shingle_words)
        ):
            text_hash = blake2b(b" ".join(texts[idx].lower().split()), digest_size=8)
            sets[idx] = np.frombuffer(text_hash.digest(), np.uint64)
        return [np.concatenate([s[:1], s[1:][s[1:] != s[:-1]]]) for s in sets]

    def signatures(self, texts: Sequence[bytes]) -> list[tuple]:
        """Return each text's shingle count and, if nonzero, its digest, band keys and sketch."""
        sets = self.shingle_sets(texts)
        rows = [(0, None, None, None)] * len(texts)
        if non_empty := [idx for idx, shingles in enumerate(sets) if len(shingles)]:
            hashes = min_hashes([sets[idx] for idx in non_empty])
            band_rows = self.band_rows
            banded = hashes[:, : NUM_MINHASHES - NUM_MINHASHES % band_rows].reshape(
                len(non_empty), -1, band_rows
            )
            bands = banded.sum(axis=2).view(np.int64)
            for idx, band_keys, sketch in zip(non_empty, bands, odd_sketches(hashes)):
                digest = blake2b(sets[idx].tobytes(), digest_size=16).digest()
                rows[idx] = len(sets[idx]), digest, band_keys, sketch.tobytes()
        return rows

    def sketch_test(self, sketches: Sequence[bytes]) -> LinkPredicate:
        """Build a predicate accepting pairs whose sketches suggest they may meet the threshold."""
        bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(sketches), -1
        )
        distance = 1 - self.threshold
        variance = (
            distance * self.threshold / NUM_MINHASHES + 2 * distance**2 / SKETCH_BITS
        )
        lower_bound = (
            self.threshold
            - SKETCH_MARGIN_STD_ERRORS * variance**0.5
            - 2 / NUM_MINHASHES
        )
        max_bits = (
            SKETCH_BITS
            / 2
            * -np.expm1(4 * NUM_MINHASHES * (lower_bound - 1) / SKETCH_BITS)
        )

        def may_be_similar(idx: int, candidates: np.ndarray) -> np.ndarray:
            return (
                np.bitwise_count(bitmaps[candidates] ^ bitmaps[idx]).sum(axis=1)
                <= max_bits
            )

        return may_be_similar

    def exact_test(self, texts: Sequence[bytes]) -> LinkPredicate:
        """Build a predicate accepting pairs whose exact Jaccard similarity meets the threshold.

        The comparison uses integer arithmetic. Shingle sets must be non-empty.
        """
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = np.cumsum(sizes) - sizes
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        numer, denom = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def is_similar(idx: int, candidates: np.ndarray) -> np.ndarray:
            membership = np.zeros(len(vocabulary), np.int32)
            membership[shingle_ids[offsets[idx] : offsets[idx] + sizes[idx]]] = 1
            intersection = np.add.reduceat(membership[shingle_ids], offsets)[candidates]
            return denom * intersection >= numer * (
                sizes[idx] + sizes[candidates] - intersection
            )

        return is_similar
