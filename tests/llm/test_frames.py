"""Tests for selecting the most frequent keys from a DataFrame of counts."""

import pytest

from millrace.llm.frames import top_count_threshold, most_frequent
from tests.support import table

COUNT_SCHEMA = "word bigint, count bigint"
COUNTS = [(0, 2**62), *[(-rank, 1 + 3000 // rank) for rank in range(1, 5000)]]


@pytest.mark.parametrize(
    ("rows", "limit"),
    [(COUNTS, 1), (COUNTS, 70), (COUNTS, 2000), (COUNTS, 9000), ([], 5)],
)
def test_most_frequent_matches_full_sort_with_limit(spark, rows, limit):
    actual = most_frequent(table(spark, COUNT_SCHEMA, rows), "word", limit).to_pydict()
    assert (
        list(zip(*actual.values()))
        == sorted(rows, key=lambda row: (-row[1], row[0]))[:limit]
    )


def test_top_count_threshold_prunes_long_tail(spark):
    threshold = top_count_threshold(table(spark, COUNT_SCHEMA, COUNTS), 70)
    assert 70 <= sum(count >= threshold for _, count in COUNTS) < 80
