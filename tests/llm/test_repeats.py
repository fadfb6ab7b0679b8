"""Tests for suffix arrays and repeated substring removal, checked against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.repeats import remove_repeats
from millrace.llm.suffix_array import lyndon_groups, suffix_array
from millrace.sources.tables import read_table
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import to_sorted_tuples

property_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
sequences = st.lists(st.integers(0, 2), max_size=40) | st.lists(
    st.integers(0, 300), max_size=6
).map(lambda s: s * 5)


@property_settings
@given(sequences)
def test_suffix_array_matches_sorted_suffixes(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@property_settings
@given(sequences)
def test_groups_are_ordered_by_longest_lyndon_prefix(symbols):
    (groups, previous_smaller), size = lyndon_groups(np.array(symbols)), len(symbols)
    ends = [
        next(
            end for end in range(start + 1, size + 1) if symbols[end:] < symbols[start:]
        )
        for start in range(size)
    ]
    prefixes = [symbols[start:end] for start, end in enumerate(ends)]
    assert groups[:-1] == [
        1 + sum(other < prefix for other in prefixes) for prefix in prefixes
    ]
    for start in range(size):
        assert previous_smaller[start] == max(
            (left for left in range(start) if symbols[left:] < symbols[start:]),
            default=-1,
        )


def brute_force_repeats(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + min_length])
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if window_counts[hash(text[start : start + min_length])] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
        )
        results.append(
            (
                doc_id,
                len(text),
                [run.span() for run in re.finditer(b"x+", repeat_mask)],
                deduplicated,
            )
        )
    return results


def test_remove_repeats_matches_brute_force_on_passages_and_edge_cases(spark):
    at_threshold, below_threshold, split_passage = (
        generate_text(seed, 80, "abcdefgh")[:size]
        for seed, size in ((1, 200), (2, 199), (3, 300))
    )
    texts = [
        *[
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
            split_passage[:150],
            split_passage[150:],
            split_passage,
        ],
        *[
            "z" * 200,
            "y" * 201,
            "ab" * 150 + "!",
            f"é{generate_text(4, 50)}é",
            f"ĩ{generate_text(4, 50)}è",
        ],
        *[
            f"{generate_text(seed, 40)} {generate_text(5, 60)} {generate_text(seed + 100, 40)}"
            for seed in range(10, 60)
        ],
        *[replace_words(generate_text(6, 400), seed, 4) for seed in range(8)],
        generate_text(1111, 120_000)[50_000:70_000],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    assert to_sorted_tuples(
        remove_repeats(make_documents(spark, rows))
    ) == to_sorted_tuples(brute_force_repeats(rows, 200))


@pytest.mark.parametrize("length", [11, 16])
def test_splitting_skewed_anchors_does_not_change_result(
    spark, monkeypatch, without_broadcasts, length
):
    monkeypatch.setattr("millrace.llm.collisions.PILOT_ONE_IN", 1)
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(80))))
        for doc_id in range(150)
    ]
    assert to_sorted_tuples(
        remove_repeats(make_documents(spark, rows), length, most_symbols=40)
    ) == to_sorted_tuples(brute_force_repeats(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []


def test_repeated_passages_match_brute_force_on_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    reference_rows = brute_force_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect(), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, data_dir)
    ) == to_sorted_tuples(expected)
