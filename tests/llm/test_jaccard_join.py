"""Tests for PartEnum signatures and the Jaccard similarity join, checked against brute force."""

import math
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import jaccard_join, queries, queries_sql
from millrace.llm.arrays import RaggedArray, sizes_to_bounds
from millrace.llm.jaccard_join import find_similar_pairs
from millrace.llm.overlaps import compute_overlaps
from millrace.llm.partenum import PartEnum, shingle_sets
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, column


def signature_sets(
    scheme: PartEnum, sets: RaggedArray, is_common: np.ndarray
) -> dict[int, set]:
    signatures_by_row = defaultdict(set)
    for signature, row in zip(
        *(array.tolist() for array in scheme.signatures(sets, is_common))
    ):
        signatures_by_row[row].add(signature)
    return signatures_by_row


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(0.3),
        PartEnum(1.0),
        PartEnum(0.7, cells=4, left_out=2),
        PartEnum(0.9, cells=1, left_out=0),
    ],
    ids=repr,
)
def test_sets_at_similarity_threshold_always_share_a_signature(scheme):
    rng, sets, (numerator, denominator) = np.random.default_rng(0), [], scheme.ratio
    for union_size in [*range(1, 70)] * 20 + [*range(70, 1200, 3)]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        intersection_size = math.ceil(union_size * numerator / denominator)
        left_only_size = rng.choice(
            [0, rng.integers(union_size - intersection_size + 1)]
        )
        sets += [
            elements[: left_only_size + intersection_size],
            elements[left_only_size:],
        ]
    values = np.concatenate(sets)
    signatures = signature_sets(
        scheme,
        RaggedArray(values, sizes_to_bounds(list(map(len, sets)))),
        values % 3 == 0,
    )
    assert all(signatures[row] & signatures[row + 1] for row in range(0, len(sets), 2))


def test_shared_boilerplate_yields_few_candidate_pairs():
    boilerplate = generate_text(0, 100)
    sets = shingle_sets(
        pa.array(
            [f"{generate_text(seed, 100)} {boilerplate}" for seed in range(1, 300)]
        ),
        5,
    )
    signatures = signature_sets(
        PartEnum(),
        sets,
        np.isin(sets.values, shingle_sets(pa.array([boilerplate]), 5).values),
    )
    assert sum(
        bool(left & right) for left, right in combinations(signatures.values(), 2)
    ) < len(signatures)


def make_near_duplicate_clusters() -> list[str]:
    """Build a dense cluster, a sparsely connected cluster, a chain, and pairs at and just below the threshold."""
    words = generate_text(3, 160).split()
    return [
        *[replace_words(generate_text(1, 300), seed, 1) for seed in range(60)],
        *[
            replace_words(generate_text(2, 100), seed, 1 + seed % 3)
            for seed in range(40)
        ],
        *[" ".join(words[start : start + 60]) for start in range(0, 100, 5)],
        *["a b c d e f g h", "A  B\tC d e f g h i", "k l m n o p q", "k l m n o p q r"],
        *["é", "É", "x y", "X Y", "x y z"],
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [
            *enumerate(make_near_duplicate_clusters(), -5),
            *make_edge_case_rows(),
            (8000, "short"),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_components_match_sql_on_clusters_and_edge_cases(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr("millrace.llm.jaccard_join.TILE_MEMBERS", 8)
    monkeypatch.setattr("millrace.llm.collisions.PILOT_ONE_IN", 1)
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.jaccard_components(spark, str(tmp_path)),
        queries_sql.JACCARD_COMPONENTS_SQL,
        str(tmp_path),
    )


def test_texts_quoting_a_cluster_are_matched_without_comparing_to_its_core(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.llm.jaccard_join.TILE_MEMBERS", 8)
    monkeypatch.setattr("millrace.llm.jaccard_join.MOST_COMMON_SHINGLES", 1)
    cluster = [replace_words(generate_text(1, 300), seed, 1) for seed in range(60)]
    quoting_texts = [
        " ".join([*generate_text(1, 300).split()[:200], generate_text(seed, 100)])
        for seed in range(10, 30)
    ]
    texts = [
        *cluster,
        *quoting_texts,
        *[replace_words(text, 0, 1) for text in quoting_texts],
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with patch.object(
        jaccard_join, "_against_all", wraps=jaccard_join._against_all
    ) as against_all_spy:
        components_df = queries.jaccard_components(spark, str(tmp_path))
    assert_matches_sql(components_df, queries_sql.JACCARD_COMPONENTS_SQL, str(tmp_path))
    for side_df in against_all_spy.call_args_list[0].args:
        assert min(column(side_df.filter(f"centre < {len(cluster)}"), "doc_id")) >= len(
            cluster
        )


def test_near_duplicates_with_same_deletions_are_verified_only_within_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.llm.jaccard_join.TILE_MEMBERS", 32)
    rng = np.random.default_rng(0)
    words = np.array(generate_text(1, 150).split())
    texts = [
        " ".join(np.delete(words, rng.choice(len(words), 1 + i % 6)))
        for i in range(300)
    ]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verified_spy:
        components_df = queries.jaccard_components(spark, str(tmp_path))
    assert_matches_sql(components_df, queries_sql.JACCARD_COMPONENTS_SQL, str(tmp_path))
    assert verified_spy.call_args_list[0].args[0].count() < 1.5 * len(texts)


@pytest.mark.parametrize("words", [1, 2, 5])
def test_overlap_counts_are_exact_for_rare_and_frequent_shingles(monkeypatch, words):
    monkeypatch.setattr("millrace.llm.overlaps.SHINGLES_PER_PRODUCT", 50)
    monkeypatch.setattr("millrace.llm.overlaps.PAIRS_PER_TALLY", 10)
    texts = [
        text.encode()
        for text in [
            *make_near_duplicate_clusters(),
            "\vx\fy\r\n",
            "x\0 y",
            "x\xa0y",
            "x x x x x x x",
        ]
    ]
    tokenised = [text.lower().split() for text in texts]
    sets = [
        {
            tuple(tokens[start : start + words])
            for start in range(max(len(tokens) - words + 1, 1))
        }
        for tokens in tokenised
    ]
    probes = np.arange(1, len(texts), 2)
    overlaps = compute_overlaps(texts, probes, words)
    assert overlaps.in_both.tolist() == [
        [len(sets[probe] & other) for other in sets] for probe in probes
    ]
    assert overlaps.in_either.tolist() == [
        [len(sets[probe] | other) for other in sets] for probe in probes
    ]


def test_find_similar_pairs_matches_brute_force(spark, without_broadcasts):
    texts = make_near_duplicate_clusters()[50:]
    sets = [
        set(zip(words, words[1:])) or {tuple(words)}
        for words in (text.encode().lower().split() for text in texts)
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    pairs_df = find_similar_pairs(
        make_documents(spark, enumerate(texts)), PartEnum(0.5, words=2)
    )
    assert_same_rows(pairs_df, [pair for pair in pairs if pair[2] >= 0.5])


def test_components_match_sql_on_sample_documents(spark, sample_tables):
    assert_matches_sql(
        queries.jaccard_components(spark, sample_tables),
        queries_sql.JACCARD_COMPONENTS_SQL,
        sample_tables,
    )
