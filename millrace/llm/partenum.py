"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes and a small Hamming distance. For each size band, shingles are hashed into
partitions, and each partition into cells. Every subset of a partition's cells that omits a fixed number of them
yields one signature: a hash of the shingles in those cells. Two sets share a signature in a partition unless more
cells differ than are omitted, and there are enough partitions that similar sets always share at least one.

Extra partitions allow prefix filtering to drop a set's least selective signatures, such as those of empty cells or
boilerplate. All sets rank signatures in the same order, and each keeps a prefix too long for the allowed differences
to invalidate entirely. The first signature that two similar sets share is therefore in both prefixes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    SLICE_ROWS,
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    split_words,
)

HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()
# Multiplier on the minimum number of partitions that a size band requires.
EXTRA_PARTS = 1.5


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return each text's distinct shingle hashes, for at most `SLICE_ROWS` texts. A short text is one shingle."""
    word_hashes = split_words(texts).hashes()
    shingle_counts = np.maximum(word_hashes.sizes - words + 1, word_hashes.sizes > 0)
    offsets = sizes_to_bounds(word_hashes.sizes + words)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_hashes.sizes)] = word_hashes.values
    weights = mix64(np.arange(1, words + 1, dtype=np.uint64)) | 1
    hashes = sum(padded[i : i - words] * weight for i, weight in enumerate(weights))

    row_tags = np.arange(len(shingle_counts), dtype=np.uint64) << HASH_BITS
    tagged = np.sort(
        np.repeat(row_tags, shingle_counts)
        | hashes[concat_ranges(offsets[:-1], shingle_counts)] >> (64 - HASH_BITS)
    )
    tagged = tagged[run_bounds(tagged)[:-1]]
    return RaggedArray(
        mix64(tagged & (2**HASH_BITS - 1)),
        np.append(np.searchsorted(tagged, row_tags), len(tagged)),
    )


def _size_bands(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, where band b covers (2 ** (b - 1), 2 ** b]."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme: Jaccard threshold, words per shingle, cells per partition and cells omitted per signature."""

    threshold: float = 0.8
    words: int = 5
    cells: int = 3
    left_out: int = 1

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.words > 0
            and 0 <= self.left_out < self.cells
        ):
            raise ValueError(
                "Need a threshold in (0, 1], at least one word, and fewer cells left out than there are"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _extra_differences(self) -> np.ndarray:
        """Return the additional differences needed to invalidate each successive signature of a partition."""
        total = comb(self.cells, self.left_out)
        invalidated = [
            total - comb(self.cells - count, self.left_out - count)
            for count in range(self.left_out + 1)
        ]
        return np.isin(np.arange(total), invalidated).astype(np.int64)

    def signatures(
        self, sets: RaggedArray, is_common: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix signatures and the set index of each. `is_common` flags boilerplate shingles."""
        numer, denom = self.ratio
        # Assign each set to its own size band and to those of all larger sets that it could match.
        rows = np.flatnonzero(sets.sizes)
        own_band = _size_bands(sets.sizes[rows])
        band_counts = _size_bands(sets.sizes[rows] * denom // numer) - own_band + 1
        rows = np.repeat(rows, band_counts)
        band_limits = 1 << concat_ranges(own_band, band_counts)
        sizes = sets.sizes[rows]
        max_distances = (
            (sizes + np.minimum(sizes * denom // numer, band_limits))
            * (denom - numer)
            // (denom + numer)
        )
        band_distances = 2 * band_limits * (denom - numer) // (denom + numer)
        num_parts = np.ceil(
            EXTRA_PARTS * (band_distances + 1) / (self.left_out + 1)
        ).astype(np.int64)

        indices = concat_ranges(sets.bounds[rows], sizes)
        sums, scores = self._enumerate(
            RaggedArray(sets.values[indices], sizes_to_bounds(sizes)),
            is_common[indices],
            num_parts,
        )
        entry, part, subset = self._leading(scores, num_parts, max_distances)
        salts = mix64(
            (band_limits[entry] << 32 | part * len(sums) + subset).view(np.uint64)
        )
        return (
            mix64(salts + sums[subset, sizes_to_bounds(num_parts)[entry] + part]).view(
                np.int64
            ),
            rows[entry],
        )

    def _enumerate(
        self, sets: RaggedArray, is_common: np.ndarray, num_parts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hash sum and selectivity score for each cell subset of each set's partitions."""
        offsets = sizes_to_bounds(num_parts) * self.cells
        local_cells = (sets.values >> 33).view(np.int64) * np.repeat(
            num_parts * self.cells, sets.sizes
        ) >> 31
        cell_indices = np.repeat(offsets[:-1], sets.sizes) + local_cells
        sums = np.zeros(offsets[-1], np.uint64)
        scores = np.zeros(offsets[-1], np.int64)
        np.add.at(sums, cell_indices, sets.values)
        np.add.at(scores, cell_indices, np.where(is_common, 1, 16))

        def sum_by_subset(values: np.ndarray) -> np.ndarray:
            subsets = combinations(range(self.cells), self.cells - self.left_out)
            return np.stack(
                [
                    sum(values[cell :: self.cells] for cell in subset)
                    for subset in subsets
                ]
            )

        return sum_by_subset(sums), sum_by_subset(scores)

    def _leading(
        self, scores: np.ndarray, num_parts: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (set, partition, subset) for enough top signatures that the allowed differences leave one intact."""
        num_subsets = len(scores)
        positions = (
            concat_ranges(0, num_parts) * num_subsets + np.arange(num_subsets)[:, None]
        )
        sort_keys = (
            np.repeat(np.arange(len(num_parts)) << 42, num_parts)
            | (255 - np.minimum(scores, 255)) << 34
            | positions << 1
        )
        rank_in_part = sum((other < sort_keys).view(np.uint8) for other in sort_keys)
        sort_keys = np.sort(
            sort_keys | self._extra_differences()[rank_in_part], axis=None
        )
        cumulative_diffs = sizes_to_bounds(sort_keys & 1)
        starts = sizes_to_bounds(num_parts)[:-1] * num_subsets
        ends = np.searchsorted(
            cumulative_diffs, cumulative_diffs[starts] + max_distances, "right"
        )
        prefix_keys = sort_keys[concat_ranges(starts, ends - starts)]
        return prefix_keys >> 42, *np.divmod(
            prefix_keys >> 1 & (2**33 - 1), num_subsets
        )
