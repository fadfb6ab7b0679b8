"""Tests for the array helpers and key collision detection, checked against plain Python."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import SLICE_ROWS, HashIndex, mix64, iter_slices, split_words
from millrace.llm.collisions import report_collisions
from tests.support import column

property_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@property_settings
@given(st.lists(st.none() | st.text("aAÉé\0 \t\x0b\x1c ", max_size=40), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts[1:]]
    hashes = split_words(pa.array(texts, pa.string())[1:]).hashes()
    words = [word for text in expected for word in text]
    assert hashes.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@property_settings
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_exactly_the_indexed_hashes(indexed, probes):
    indexed = list(indexed)
    positions = HashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + probes, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(value) if value in indexed else -1 for value in indexed + probes
    ]


def test_slices_cover_all_rows_and_respect_row_limit():
    texts = pa.array([None] * 10_000 + ["x" * 2**20] + ["y" * 1000] * 2000)
    chunks = [texts[row_slice] for row_slice in iter_slices(texts)]
    assert pa.concat_arrays(chunks).equals(texts)
    assert max(map(len, chunks)) <= SLICE_ROWS


def test_hot_key_is_fully_reported_and_split_across_buckets(spark):
    def make_skewed_keys(ids):
        return np.where(ids % 3 == 0, 0, ids // 2)

    def iter_entries(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield np.column_stack(
                [mix64(make_skewed_keys(ids).view(np.uint64)).view(np.int64), ids]
            )

    def report_bucket_sizes(buckets):
        return pa.table(
            {
                "id": buckets.entries[:, 1],
                "together": np.repeat(buckets.sizes, buckets.sizes),
            }
        )

    collisions_df = report_collisions(
        spark.range(60_000),
        iter_entries,
        2,
        report_bucket_sizes,
        "id bigint, together bigint",
    )
    keys = make_skewed_keys(np.arange(60_000)).tolist()
    key_counts = Counter(keys)
    assert sorted(column(collisions_df, "id")) == [
        row_id for row_id, key in enumerate(keys) if key_counts[key] > 1
    ]
    assert max(column(collisions_df, "together")) < 2000
