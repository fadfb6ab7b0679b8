"""Minimizer-based partitioning that co-locates equal strings (Roberts et al., "Reducing storage requirements", 2004).

A window is a fixed-length string. Its anchor (minimizer) is the shorter substring with the lowest hash, so equal
windows have equal anchors. Consecutive windows that share an anchor form a segment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import RaggedArray, sliding_uint64, mix64, run_bounds

WINDOWS_PER_BATCH = 2**16
# A segment packs into 64 bits: 32 for its start and 16 each for its window count and anchor offset.
MAX_WINDOW_BYTES = 2**16 - 1
POSITION_BITS = 18
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """The start position, window count and relative anchor offset (`leads`) of each segment."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    def packed(self) -> np.ndarray:
        return self.starts << 32 | self.windows << 16 | self.leads


def unpack_segments(packed: np.ndarray) -> Segments:
    """Decode the output of `Segments.packed`."""
    return Segments(packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF)


def anchor_length(window: int) -> int:
    """Return the anchor length. Longer anchors leave less of each window to sort, but produce more segments."""
    return max(1, window * 16 // 25)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position by repeatedly combining the hashes of two halves."""
    span, hashes = (
        (8, sliding_uint64(data)[:-8].copy())
        if length >= 8
        else (1, data.astype(np.uint64))
    )
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * HASH_MULTIPLIER
        combined ^= combined >> 29
        combined *= HASH_MULTIPLIER + 2 * span
        combined += hashes[step:]
        span, hashes = span + step, combined
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost lowest-ranked hash in each sliding window of `width` hashes."""
    ranked = hashes * HASH_MULTIPLIER >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        span = span + step
        ranked = np.minimum(ranked[:-step], ranked[step:])
    return (ranked & (2**POSITION_BITS - 1)).view(np.int64)


def iter_segments(
    texts: RaggedArray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Segments]]:
    """Yield batches of (anchor hashes, text row indices, segments) that cover every window exactly once."""
    length = anchor_length(window)
    for offset in range(0, len(texts.values) - window + 1, WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            texts.values[offset : offset + WINDOWS_PER_BATCH + window - 1], length
        )
        min_positions = _leftmost_minima(hashes, window - length + 1)
        runs = run_bounds(min_positions)
        anchors = min_positions[runs[:-1]]
        # Keep only the windows that lie entirely within the text containing their anchor.
        rows = np.searchsorted(texts.bounds, offset + anchors, "right") - 1
        starts = np.maximum(offset + runs[:-1], texts.bounds[rows])
        ends = np.minimum(offset + runs[1:], texts.bounds[rows + 1] - window + 1)
        anchors, rows, starts, ends = (
            column[starts < ends] for column in (anchors, rows, starts, ends)
        )
        segments = Segments(
            starts - texts.bounds[rows], ends - starts, offset + anchors - starts
        )
        yield mix64(hashes[anchors]).view(np.int64), rows, segments
