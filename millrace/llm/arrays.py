"""NumPy views of Arrow batches, used to vectorise tasks instead of looping over bytes or words in Python."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text; these limits keep them in the CPU cache.
SLICE_BYTES, SLICE_ROWS = 2**19, 2**12
# For n from 0 to 8, the mask that keeps the first n bytes of a little-endian integer.
BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true flags, splitting runs at `bounds`."""
    is_boundary = np.empty(len(flags) + 1, bool)
    is_boundary[1:-1] = flags[1:] != flags[:-1]
    is_boundary[bounds] = True
    return (
        np.flatnonzero(is_boundary[:-1] & flags),
        np.flatnonzero(is_boundary[1:] & flags) + 1,
    )


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column on row boundaries into slices of about `target_bytes` bytes and at most `SLICE_ROWS` rows."""
    weights = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes // SLICE_ROWS
    )
    bounds = run_bounds(sizes_to_bounds(weights)[:-1] // target_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & BYTE_PREFIX_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks + mix64(offsets.view(np.uint64))))
    return mix64(hashes + sizes.view(np.uint64))


class WordSpans(NamedTuple):
    """Words stored as spans of `data`. Text i contains the words from index `bounds[i]` up to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> RaggedArray:
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.bounds)


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, bounds = text_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


class HashIndex:
    """A vectorised lookup index over distinct hashes, using bucketing by leading bits and a short linear scan."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._shift = 62 - len(hashes).bit_length()
        self._sorted = np.append(hashes[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1)
        prefixes = (hashes >> self._shift).view(np.int64)
        self._first = sizes_to_bounds(
            np.bincount(prefixes, minlength=2 ** (64 - self._shift))
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash in the indexed array, or -1 if it is missing."""
        positions = self._first[(hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._sorted[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._sorted[positions[pending]] < hashes[pending]]
        return np.where(self._sorted[positions] == hashes, self._places[positions], -1)
