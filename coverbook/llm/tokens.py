"""Vectorised hashing of words, characters and n-grams over a block of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Words are separated by spaces, tabs, line breaks, vertical tabs and form feeds.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 mixing function."""
    hashes = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length into one array."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Tokens:
    """64-bit token ``hashes`` in text order, with each token's source text index in ``owners``."""

    hashes: np.ndarray
    owners: np.ndarray

    def grams(self, offsets: Sequence[int]) -> Tokens:
        """Hash n-grams within each text: offsets (0, 1) give bigrams and (0, 2) skip-grams."""
        max_offset = offsets[-1]
        count = max(len(self.hashes) - max_offset, 0)
        hashes = np.full(count, sum(1 << offset for offset in offsets), np.uint64)
        for offset in offsets:
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + count]
        text_indices = self.owners[:count]
        in_same_text = text_indices == self.owners[max_offset : max_offset + count]
        return Tokens(mix_hash64(hashes[in_same_text]), text_indices[in_same_text])


def tokenize_characters(texts: Sequence[str]) -> Tokens:
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in texts]
    )
    return Tokens(to_code_points("".join(texts)).astype(np.uint64), text_indices)


class Words:
    """Tokenize UTF-8 texts into words matching ``WORD_PATTERN``.

    A word's hash is the sum of its (position, byte) hashes, so the hash of any word or word prefix
    is the difference of two cumulative sums.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(boundaries[::2], text_ends), prepend=0)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.uint32), self.per_text)
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._starts = np.cumsum(self._lengths) - self._lengths
        position_byte_keys = (
            concat_ranges(self._lengths).view(np.uint64) << 8 | data[in_word]
        )
        self._sums = np.cumulative_sum(
            mix_hash64(position_byte_keys), include_initial=True
        )

    def whole(self) -> Tokens:
        ends = self._starts + self._lengths
        return Tokens(
            mix_hash64(self._sums[ends] - self._sums[self._starts]), self.owners
        )

    def stems(self, length: int) -> Tokens:
        """Hash the first ``length`` bytes of each word, skipping shorter words."""
        has_min_length = self._lengths >= length
        starts = self._starts[has_min_length]
        return Tokens(
            self._sums[starts + length] - self._sums[starts],
            self.owners[has_min_length],
        )


@dataclass(frozen=True)
class FeatureCounts:
    """Sparse counts of hashed features per text, sorted by text and feature."""

    owners: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    FEATURE_BITS = 22
    FEATURES = 1 << FEATURE_BITS

    @classmethod
    def of(cls, token_groups: Iterable[Tokens]) -> FeatureCounts:
        """Count the tokens in one block. Text index and feature must pack into a 32-bit key."""
        bits = cls.FEATURE_BITS
        keys = [
            t.owners << bits | (t.hashes >> (64 - bits)).astype(np.uint32)
            for t in token_groups
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(keys >> bits, keys & (cls.FEATURES - 1), counts)

    def split(self, values: np.ndarray, num_texts: int) -> list[np.ndarray]:
        """Split an array aligned with ``features`` into one array per text."""
        return np.split(values, np.searchsorted(self.owners, np.arange(1, num_texts)))
