"""Find all approximate occurrences of short passages using the q-gram lemma and banded alignment.

A passage of m characters that occurs with at most k edits shares at least m + 1 - q(k + 1) of its
q-grams with the text, and they lie on k + 1 neighbouring diagonals (Jokinen and Ukkonen 1991;
Rasmussen, Stoye and Myers 2006). Diagonal bands overlap by half, so one band contains them all.

A passage may start anywhere in an item. Consecutive passages are indexed as one *segment* of text,
which stores each of their q-grams once, and hits are counted in a sliding window along each band.
Windows with too few hits are pruned with no false negatives, and the rest are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from coverbook.llm.batches import decode_texts
from coverbook.llm.tokens import to_code_points, concat_ranges

SPACE = ord(" ")
# Batch sizes for hits and alignments, to bound memory usage per task.
HITS_AT_ONCE = 1 << 21
ALIGNMENTS_AT_ONCE = 2048
PASSAGES_PER_STRETCH = 512
SLOT_BITS = 22


def build_normalization_table() -> np.ndarray:
    """Map the first three Unicode planes to lower case, and non-alphanumerics to a space."""
    normalized = (
        ord(c.lower()[0]) if c.isalnum() else SPACE for c in map(chr, range(0x30000))
    )
    return np.fromiter(normalized, np.uint32)


def normalize_code_points(
    code_points: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized code points with repeated spaces collapsed, and their original offsets."""
    normalized = table.take(code_points, mode="clip")
    keep_mask = normalized != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = np.flatnonzero(keep_mask)
    return normalized[offsets], offsets


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item, after normalizing case and punctuation.

    Attributes:
        passage_chars: The passage length. Every substring of this length is a passage, and a
            shorter item is a single passage.
        error_rate: The edits allowed per character of a passage.
        gram_chars: The length of a q-gram.
        min_chars: The minimum item length. Shorter items are too common to indicate
            contamination and are skipped.
    """

    passage_chars: int = 100
    error_rate: float = 0.08
    gram_chars: int = 9
    min_chars: int = 30

    def __post_init__(self):
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.needed_grams(lengths).min() < 1:
            raise ValueError(
                "a match must keep a whole q-gram: shorten them or allow fewer edits"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def needed_grams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.gram_chars * (self.budget(lengths) + 1)

    def stretches(self, text: str, table: np.ndarray) -> list[str]:
        """Split the normalized text into overlapping segments, with each passage in exactly one."""
        normalized = (
            normalize_code_points(to_code_points(text), table)[0]
            .tobytes()
            .decode("utf-32-le")
            .strip()
        )
        if len(normalized) < self.min_chars:
            return []
        starts = range(
            0, max(len(normalized) - self.passage_chars, 0) + 1, PASSAGES_PER_STRETCH
        )
        length = PASSAGES_PER_STRETCH + self.passage_chars - 1
        return [normalized[start : start + length] for start in starts]


def _qgram_hashes(code_points: np.ndarray, q: int) -> np.ndarray:
    """Return 32-bit q-gram hashes along the last axis. A collision only adds a spurious hit."""
    count = max(code_points.shape[-1] - q + 1, 0)
    hashes = np.zeros((*code_points.shape[:-1], count), np.uint32)
    for offset in range(q):
        hashes += code_points[..., offset : offset + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


@dataclass(frozen=True)
class PassageIndex:
    """An index of normalized segments and their q-grams, sorted by hash.

    Attributes:
        letters: The concatenated code points of all segments.
        starts: The start offset of each segment in ``letters``.
        width: The length of the longest segment.
        grams: The hash of each q-gram.
        cells: The position of each q-gram, encoded as ``segment_id * width + offset``.
        slots: The start offset of each hash bucket, keyed by the top ``SLOT_BITS`` bits.
        filled: Whether each bucket is non-empty.
    """

    table: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    width: int
    grams: np.ndarray
    cells: np.ndarray
    slots: np.ndarray
    filled: np.ndarray

    @classmethod
    def of(
        cls, segments: Sequence[str], table: np.ndarray, tolerance: MatchTolerance
    ) -> PassageIndex:
        code_points = to_code_points("".join(segments))
        q = tolerance.gram_chars
        lengths = np.array([len(segment) for segment in segments], np.int64)
        starts = np.cumsum(lengths) - lengths
        width = int(lengths.max(initial=1))
        gram_counts = np.maximum(lengths - q + 1, 0)
        rows = np.repeat(np.arange(len(gram_counts)), gram_counts)
        columns = concat_ranges(gram_counts)
        hashes = _qgram_hashes(code_points, q)[starts[rows] + columns]
        order = np.argsort(hashes)
        bucket_sizes = np.bincount(hashes >> (32 - SLOT_BITS), minlength=1 << SLOT_BITS)
        bucket_starts = np.cumulative_sum(
            bucket_sizes, dtype=np.int32, include_initial=True
        )
        positions = (rows * width + columns)[order]
        return cls(
            table,
            code_points,
            starts,
            lengths,
            width,
            hashes[order],
            positions,
            bucket_starts,
            bucket_sizes > 0,
        )


class PassageSearch:
    """Searches one block of texts for indexed passages."""

    def __init__(
        self, index: PassageIndex, tolerance: MatchTolerance, texts: Sequence[bytes]
    ):
        self.index, self.tolerance = index, tolerance
        self.half_band = int(tolerance.budget(np.array(tolerance.passage_chars))) + 1
        normalized = [
            normalize_code_points(to_code_points(text), index.table)
            for text in decode_texts(texts)
        ]
        self.origins = [offsets for _, offsets in normalized]
        # Crossing the padding exceeds any passage's edit budget, so no match spans two texts.
        padding = np.zeros(self.half_band, np.uint32)
        parts = [
            part for code_points, _ in normalized for part in (padding, code_points)
        ]
        self.points = np.concatenate([*parts, padding])
        lengths = np.array([len(offsets) for offsets in self.origins])
        self.text_starts = np.cumsum(lengths + len(padding)) - lengths

    def matches(self) -> list[list[tuple[int, int, int, int]]]:
        """Return each text's matching segments as (segment id, minimum edits, start, end).

        The span covers the best match of each of the segment's passages, with ties broken by
        earliest position.
        """
        best_matches = {}
        for candidates in self._candidates(0, len(self.points)):
            for batch_start in range(0, len(candidates), ALIGNMENTS_AT_ONCE):
                alignments = self._align(
                    *candidates[batch_start : batch_start + ALIGNMENTS_AT_ONCE].T
                )
                for text_id, segment_id, offset, *match in alignments:
                    key = text_id, segment_id, offset
                    best_matches[key] = min(match, best_matches.get(key, match))

        matches_by_text = [[] for _ in self.origins]
        for (text_id, segment_id), keys in groupby(
            sorted(best_matches), lambda key: key[:2]
        ):
            edits, starts, ends = zip(*map(best_matches.get, keys))
            span = np.array([min(starts), max(ends) - 1]) - self.text_starts[text_id]
            first, last = self.origins[text_id].take(span, mode="clip").tolist()
            matches_by_text[text_id].append((segment_id, min(edits), first, last + 1))
        return matches_by_text

    def _candidates(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield batches of (segment id, offset, lowest diagonal) for passages with enough hits."""
        index, width = self.index, self.index.width
        hashes = _qgram_hashes(self.points[start:end], self.tolerance.gram_chars)
        buckets = hashes >> (32 - SLOT_BITS)
        positions = np.flatnonzero(index.filled.take(buckets))
        bucket_starts = index.slots[buckets[positions]]
        bucket_sizes = index.slots[buckets[positions] + 1] - bucket_starts

        max_match_length = self.tolerance.passage_chars + self.half_band
        if bucket_sizes.sum() > HITS_AT_ONCE and end - start > 4 * max_match_length:
            middle = (start + end) // 2
            yield from self._candidates(start, middle + max_match_length)
            yield from self._candidates(middle, end)
            return

        positions = np.repeat(positions, bucket_sizes)
        entries = np.repeat(bucket_starts, bucket_sizes) + concat_ranges(bucket_sizes)
        is_hit = index.grams[entries] == hashes[positions]
        segment_ids, columns = np.divmod(index.cells[entries[is_hit]], width)
        # Pad each segment with an empty half-band so that no band extends into the next segment.
        bands_per_segment = (end - start + width) // self.half_band + 2
        half_bands = (
            segment_ids * bands_per_segment
            + (positions[is_hit] - columns + width) // self.half_band
        )
        hits = np.sort(half_bands * width + columns)
        bands, hit_counts = np.unique(hits // width, return_counts=True)
        # A band is two half-bands. A match lies in one band, within a half-band of any of its hits.
        hit_counts[:-1] += np.where(np.diff(bands) == 1, hit_counts[1:], 0)
        bands = bands[
            hit_counts
            >= self.tolerance.needed_grams(self._lengths(bands // bands_per_segment))
        ]

        for batch_start in range(0, len(bands), ALIGNMENTS_AT_ONCE):
            batch = bands[batch_start : batch_start + ALIGNMENTS_AT_ONCE]
            dense_bands, offsets = self._dense_windows(
                hits, batch, batch // bands_per_segment
            )
            segment_ids, half_bands = np.divmod(dense_bands, bands_per_segment)
            diagonals = start + (half_bands - 1) * self.half_band - width + offsets
            yield np.column_stack([segment_ids, offsets, diagonals])

    def _lengths(self, segment_ids: np.ndarray) -> np.ndarray:
        """Return the passage length for each segment."""
        return np.minimum(self.index.lengths[segment_ids], self.tolerance.passage_chars)

    def _dense_windows(
        self, hits: np.ndarray, bands: np.ndarray, segment_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the band and offset of each passage-length sliding window with enough hits."""
        width = self.index.width
        lengths = self._lengths(segment_ids)
        num_windows = self.index.lengths[segment_ids] - lengths + 1
        bands = bands.repeat(num_windows)
        lengths = lengths.repeat(num_windows)
        offsets = concat_ranges(num_windows)
        lower_bounds = np.stack([bands, bands + 1]) * width + offsets
        upper_bounds = lower_bounds + lengths - self.tolerance.gram_chars
        hit_counts = (
            hits.searchsorted(upper_bounds, "right") - hits.searchsorted(lower_bounds)
        ).sum(axis=0)
        is_dense = hit_counts >= self.tolerance.needed_grams(lengths)
        return bands[is_dense], offsets[is_dense]

    def _align(
        self, segment_ids: np.ndarray, offsets: np.ndarray, diagonals: np.ndarray
    ) -> list[list[int]]:
        """Run a banded alignment for each candidate passage.

        Returns (text id, segment id, offset, edits, start, end) for those within the edit budget.
        Each dynamic programming cell is encoded as ``edits * band_width + starting diagonal``.
        """
        band_width = 3 * self.half_band
        lengths = self._lengths(segment_ids)
        positions = (
            self.index.starts[segment_ids] + offsets + np.arange(lengths.max())[:, None]
        )
        passages = self.index.letters.take(positions, mode="clip")
        text_offsets = np.arange(len(passages) + band_width)[:, None]
        text = self.points.take(diagonals + text_offsets, mode="clip")
        band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.repeat(band_offsets, len(segment_ids), axis=1)
        # Any insertion length is a sum of these powers of two.
        shifts = [1 << power for power in range((band_width - 1).bit_length())]
        for row in range(lengths.max()):
            new_costs = costs + np.int32(band_width) * (
                text[row : row + band_width] != passages[row]
            )
            np.minimum(new_costs[:-1], costs[1:] + band_width, out=new_costs[:-1])
            for shift in shifts:
                np.minimum(
                    new_costs[shift:],
                    new_costs[:-shift] + shift * band_width,
                    out=new_costs[shift:],
                )
            costs = np.where(row < lengths, new_costs, costs)
        edits, start_offsets = np.divmod(costs.min(axis=0), band_width)
        starts = diagonals + start_offsets
        ends = diagonals + costs.argmin(axis=0) + lengths
        within_budget = edits <= self.tolerance.budget(lengths)
        text_ids = np.searchsorted(self.text_starts, (starts + ends) // 2, "right") - 1
        return np.column_stack([text_ids, segment_ids, offsets, edits, starts, ends])[
            within_budget
        ].tolist()
