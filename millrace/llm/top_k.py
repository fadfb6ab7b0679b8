"""Exact top-k maximum inner product search, using branch and bound over a columnar layout.

Queries and candidates are split into blocks, and each task processes one block of each (a tile). The task stores
its candidates in dimension-major order and accumulates each query's inner products a few dimensions at a time.
The contribution of the remaining dimensions is bounded by the product of the two remaining norms. Candidates
whose upper bound is below the k-th best score are pruned, and the rest are compacted before the next dimensions
are read (de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from millrace.llm.arrays import concat_ranges
from millrace.session import get_target_parallelism, materialize

DIMENSIONS_PER_STEP = 16
# Approximate maximum vector components per block, and the minimum number of queries that justifies a task.
BLOCK_COMPONENTS, FEWEST_QUERIES = 2**20, 256
# Squared-norm limits below which every partial inner product is exact in a double and fits in 64 bits, respectively.
EXACT_IN_DOUBLE, FITS_BIGINT = 2.0**52, 2.0**62
# Relative tolerance for the pruning bounds, well above any floating-point rounding error.
BOUND_TOLERANCE = 1e-9


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component x to floor(`scale` * x), or null if x is null, non-finite, or too large for 64 bits."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < FITS_BIGINT, floor(scaled))

    return transform(vector, quantise_component)


def _to_columnar(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per dimension, zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((dimensions, len(lengths)), np.int64)
    matrix[concat_ranges(0, lengths), np.repeat(np.arange(len(lengths)), lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's norm over the dimensions from each step onwards, followed by a row of zeros."""
    squared_norms = (
        np.square(matrix, dtype=float)
        .reshape(-1, DIMENSIONS_PER_STEP, matrix.shape[1])
        .sum(axis=1)
    )
    return np.sqrt(
        np.cumulative_sum(squared_norms[::-1], axis=0, include_initial=True)[::-1]
    )


def prune_candidates(
    query: np.ndarray,
    candidate_matrix: np.ndarray,
    norms: np.ndarray,
    active: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune the `active` candidates that cannot reach the top k, and return the remaining indices and scores."""
    query_norms = remaining_norms(query[:, None])[:, 0]
    tolerance = BOUND_TOLERANCE * query_norms[0] * norms[0].max()
    scores = np.zeros(len(active), candidate_matrix.dtype)
    threshold = -np.inf
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP), 1):
        end = start + DIMENSIONS_PER_STEP
        weights = query[start:end]
        block = candidate_matrix[start:end]
        # Gathering the active columns is slower than multiplying the whole block until only a few remain.
        scores += (
            weights @ block[:, active]
            if 8 * len(active) < block.shape[1]
            else (weights @ block)[active]
        )
        if len(active) > k:
            # Any k full scores give a lower bound on the k-th best; using the top partial scores keeps it tight.
            top_indices = np.argpartition(scores, -min(8 * k, len(active)))[-8 * k :]
            full_scores = (
                scores[top_indices]
                + query[end:] @ candidate_matrix[end:, active[top_indices]]
            )
            threshold = max(threshold, np.partition(full_scores, -k)[-k])
            retained = np.flatnonzero(
                scores + query_norms[step] * norms[step][active]
                >= threshold - tolerance
            )
            active = active[retained]
            scores = scores[retained]
    return active, scores


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        max_length = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        dimensions = DIMENSIONS_PER_STEP * max(
            1, math.ceil(max_length / DIMENSIONS_PER_STEP)
        )
        query_matrix, candidate_matrix = (
            _to_columnar(table["vector"], dimensions) for table in (queries, candidates)
        )
        ids = candidates["vec_id"].to_numpy()
        norms = remaining_norms(candidate_matrix)
        if norms.max() * remaining_norms(query_matrix).max() < EXACT_IN_DOUBLE:
            query_matrix = query_matrix.astype(float)
            candidate_matrix = candidate_matrix.astype(float)
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), np.ascontiguousarray(query_matrix.T)
        ):
            eligible = (
                np.flatnonzero(ids != query_id) if skip_own_id else np.arange(len(ids))
            )
            active, scores = prune_candidates(
                query, candidate_matrix, norms, eligible, k
            )
            top_indices = np.lexsort((ids[active], -scores))[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_id),
                        ids[active[top_indices]],
                        scores[top_indices].astype(np.int64),
                    ]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows, their count, and the maximum vector length."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    df = materialize(
        df.filter(col("vec_id").isNotNull() & (squared_norm < FITS_BIGINT))
    )
    count, max_length = df.agg(F.count("*"), F.max(size("vector"))).first()
    return df, count, max_length or 0


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to k candidates per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id.
    A row is excluded if its id, its vector or any component is null, or if its squared norm is at least 2 ** 62,
    since scores could overflow. Shorter vectors, including empty ones, are zero-padded. Duplicate candidates are
    ranked separately, and queries with the same id share one ranking over the scores of their distinct vectors.
    `block_rows` overrides the block size and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_count, query_length = _filter_valid_vectors(
        queries.select("vec_id", "vector").distinct()
    )
    candidates, candidate_count, candidate_length = _filter_valid_vectors(candidates)
    block_rows = block_rows or max(
        1, BLOCK_COMPONENTS // max(query_length, candidate_length, DIMENSIONS_PER_STEP)
    )
    candidate_blocks = max(1, math.ceil(candidate_count / block_rows))
    blocks_for_parallelism = min(
        get_target_parallelism(queries.sparkSession) // candidate_blocks,
        query_count // FEWEST_QUERIES,
    )
    query_blocks = max(1, math.ceil(query_count / block_rows), blocks_for_parallelism)

    def group_by_tile(
        df: DataFrame,
        own_blocks: int,
        own_stride: int,
        other_blocks: int,
        other_stride: int,
    ) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        first_tile = own_stride * pmod(
            xxhash64(metadata["file_name"], metadata["row_index"]), lit(own_blocks)
        )
        tile_ids = sequence(
            first_tile,
            first_tile + other_stride * (other_blocks - 1),
            lit(other_stride),
        )
        return df.select("vec_id", "vector", explode(tile_ids).alias("tile")).groupBy(
            "tile"
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k, skip_own_id)

    tiles = group_by_tile(
        queries, query_blocks, candidate_blocks, candidate_blocks, 1
    ).cogroup(
        group_by_tile(candidates, candidate_blocks, 1, query_blocks, candidate_blocks)
    )
    tile_results = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
