"""Exact similarity checks for a bounded number of texts, comparing their words rather than hashes."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
    split_words,
)

SHINGLES_PER_PRODUCT = 2**11
PAIRS_PER_TALLY = 2**18
# Shingles in at most 1 / RARE_SHINGLE_DIVISOR of the texts are cheaper to count pairwise than in a matrix product.
RARE_SHINGLE_DIVISOR = 32


class Overlaps(NamedTuple):
    """Intersection and union sizes, with one row per probe and one column per text."""

    in_both: np.ndarray
    in_either: np.ndarray

    def at_least(self, numerator: int, denominator: int) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity is at least `numerator / denominator`."""
        return self.in_both * denominator >= self.in_either * numerator


def _encode_words(texts: Sequence[bytes]) -> RaggedArray:
    """Dictionary-encode each text's words as collision-free ids starting at 1."""
    data, starts, ends, bounds = split_words(pa.array(texts, pa.large_binary()))
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8)
    words = RaggedArray(word_bytes, sizes_to_bounds(ends - starts)).to_binary()
    return RaggedArray(words.dictionary_encode().indices.to_numpy() + 1, bounds)


def _encode_shingles(texts: Sequence[bytes], words: int) -> RaggedArray:
    """Dictionary-encode each text's shingles as collision-free ids, zero-padding texts shorter than a shingle."""
    word_ids = _encode_words(texts)
    sizes = word_ids.sizes
    counts = np.maximum(sizes - words + 1, sizes > 0)
    offsets = sizes_to_bounds(sizes + words)
    padded = np.zeros(offsets[-1], np.int32)
    padded[concat_ranges(offsets[:-1], sizes)] = word_ids.values
    windows = np.ndarray(
        len(padded) - words + 1,
        f"V{words * padded.itemsize}",
        padded,
        strides=padded.strides,
    )
    valid_windows = windows[concat_ranges(offsets[:-1], counts)]
    shingles = pa.Array.from_buffers(
        pa.binary(valid_windows.itemsize),
        len(valid_windows),
        [None, pa.py_buffer(valid_windows)],
    )
    return RaggedArray(
        shingles.dictionary_encode().indices.to_numpy(), sizes_to_bounds(counts)
    )


def _build_inverted_index(shingles: RaggedArray) -> RaggedArray:
    """Return a posting list of text indices for each distinct shingle."""
    packed_pairs = shingles.values.astype(np.int64) << 32 | shingles.rows
    packed_pairs.sort()
    packed_pairs = packed_pairs[run_bounds(packed_pairs)[:-1]]
    return RaggedArray(packed_pairs & (2**32 - 1), run_bounds(packed_pairs >> 32))


def _filter_postings(postings: RaggedArray, mask: np.ndarray) -> RaggedArray:
    sizes = postings.sizes
    return RaggedArray(
        postings.values[np.repeat(mask, sizes)], sizes_to_bounds(sizes[mask])
    )


def _add_by_product(
    intersections: np.ndarray, postings: RaggedArray, probes: np.ndarray
) -> None:
    for start in range(0, len(postings.bounds) - 1, SHINGLES_PER_PRODUCT):
        bounds = postings.bounds[start : start + SHINGLES_PER_PRODUCT + 1]
        chunk = RaggedArray(postings.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        incidence = np.zeros((len(bounds) - 1, intersections.shape[1]), np.float32)
        incidence[chunk.rows, chunk.values] = 1
        intersections += (incidence.take(probes, axis=1).T @ incidence).astype(np.int64)


def _add_by_pairs(
    intersections: np.ndarray, postings: RaggedArray, probes: np.ndarray
) -> None:
    text_to_row = np.full(intersections.shape[1], -1)
    text_to_row[probes] = np.arange(len(probes))
    rows = text_to_row[postings.values]
    rows, shingles = rows[rows >= 0], postings.rows[rows >= 0]
    offsets = postings.bounds[shingles]
    sizes = postings.sizes[shingles]
    for start, end in pairwise(
        run_bounds(sizes_to_bounds(sizes)[:-1] // PAIRS_PER_TALLY)
    ):
        cols = postings.values[concat_ranges(offsets[start:end], sizes[start:end])]
        np.add.at(
            intersections.ravel(),
            np.repeat(rows[start:end] * len(text_to_row), sizes[start:end]) + cols,
            1,
        )


def compute_overlaps(
    texts: Sequence[bytes], probes: np.ndarray, words: int
) -> Overlaps:
    """Compute shingle overlaps between the texts at indices `probes` and all texts, including themselves."""
    postings = _build_inverted_index(_encode_shingles(texts, words))
    set_sizes = np.bincount(postings.values, minlength=len(texts))
    doc_freqs = postings.sizes
    rare_threshold = max(len(texts) // RARE_SHINGLE_DIVISOR, 1)

    intersections = np.zeros((len(probes), len(texts)), np.int64)
    _add_by_product(
        intersections, _filter_postings(postings, doc_freqs > rare_threshold), probes
    )
    if rare_threshold > 1:
        _add_by_pairs(
            intersections,
            _filter_postings(postings, (doc_freqs > 1) & (doc_freqs <= rare_threshold)),
            probes,
        )
    intersections[np.arange(len(probes)), probes] = set_sizes[probes]
    return Overlaps(intersections, set_sizes[probes, None] + set_sizes - intersections)


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges between `src` and `dst`."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
