"""Tests for exact top-k vector search, checked against brute force."""

import math

import numpy as np
import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.top_k import prune_candidates, remaining_norms, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, to_sorted_tuples, get_executed_plan, table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = sorted(
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return to_sorted_tuples(results)


@pytest.mark.parametrize(
    ("largest", "block_rows"),
    [(1, 40), (300, None), (2**28, 100)],
    ids=["ties", "usual", "huge"],
)
def test_top_k_with_blocking_and_pruning_matches_brute_force(
    spark, largest, block_rows
):
    vectors = (
        np.random.default_rng(0).integers(-largest, largest + 1, (200, 37)).tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 100))
    actual_df = top_k(
        table(spark, VECTOR_SCHEMA, rows[::5]),
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows)),
        7,
        block_rows=block_rows,
    )
    assert to_sorted_tuples(actual_df) == brute_force_top_k(rows, rows[::5], 7)
    assert "Cartesian" not in get_executed_plan(actual_df)


def test_skips_remaining_dimensions_of_pruned_candidates():
    columns = np.random.default_rng(0).integers(-1000, 1000, (64, 5000)) // 2.0 ** (
        np.arange(64)[:, None] // 4
    )
    query = columns[:, 0].copy()
    norms = remaining_norms(columns)
    expected = np.argsort(-query @ columns)[:5]
    columns[16:, np.argsort(-query @ columns)[500:]] = np.inf
    with np.errstate(invalid="raise"):
        remaining_candidates, _ = prune_candidates(
            query, columns, norms, np.arange(5000), 5
        )
    assert set(remaining_candidates) == set(expected)


EDGE_CASE_VECTORS = [
    *[
        (0, [0.5, -0.001]),
        (50, []),
        (100, None),
        (150, [math.nan, 1.0]),
        (200, [1.0]),
        (200, [1.0]),
        (None, [9.0]),
    ],
    *[
        (1, [0.5, None]),
        (2, [math.inf, 0.0]),
        (3, [0.0, 0.0]),
        (4, [-1.0, 2.0] * 3000),
        (5, [-0.25, 0.0]),
    ],
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:2], []], ids=["odd", "few", "empty"]
)
def test_nearest_vectors_match_sql_on_edge_cases(spark, tmp_path, rows):
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_sql(
        queries.nearest_vectors(spark, str(tmp_path)),
        queries_sql.NEAREST_VECTORS_SQL,
        str(tmp_path),
    )


def test_excludes_vectors_whose_scores_could_overflow(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [2**31]), (2, [2**31 - 1])])
    assert to_sorted_tuples(top_k(vectors_df, vectors_df, 5, skip_own_id=False)) == [
        (2, 1, 2, (2**31 - 1) ** 2)
    ]


def test_nearest_vectors_match_sql_on_sample_embeddings(spark, sample_tables):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_tables),
        queries_sql.NEAREST_VECTORS_SQL,
        sample_tables,
    )
