"""Compute connected components by iterative graph contraction.

Each iteration merges every node into the minimum-rank node within two hops. With a new
pseudo-random ranking this removes a constant fraction of the nodes for any topology (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018), and a star or clique contracts in one
iteration. A high-degree node's representative is a pre-aggregated minimum, and its edges are relabelled without
a shuffle, so they are never concentrated in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from millrace.operators.lookup import find_hot_keys, skew_aware_join
from millrace.session import CountedDataFrame, materialize_and_count

# A million pairs of numbers take a few tens of megabytes.
BROADCAST_LABELS = 1_000_000


def _normalise_edges(edges: DataFrame) -> CountedDataFrame:
    canonical_edges = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_and_count(canonical_edges.distinct())


def _pick_representatives(edges: DataFrame, seed: int) -> CountedDataFrame:
    """For each node, select the minimum-rank `a` or `b` across the edges that list it in `ends`."""
    rank_a, rank_b = (xxhash64(endpoint, lit(seed)) for endpoint in "ab")
    candidates = edges.select(
        explode("ends").alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("leader"),
        least(rank_a, rank_b).alias("rank"),
    )
    return materialize_and_count(
        candidates.groupBy("node").agg(min_by("leader", "rank").alias("component"))
    )


def relabel(
    df: DataFrame, columns: Sequence[str], components: CountedDataFrame
) -> DataFrame:
    """Replace the node IDs in `columns` with their component IDs, leaving unmatched nodes unchanged."""
    relabelled = df
    for column in columns:
        labels = components.rows.select(
            col("node").alias(column), col("component").alias("_label")
        )
        if components.count <= BROADCAST_LABELS:
            relabelled = relabelled.join(broadcast(labels), column, "left")
        else:
            relabelled = skew_aware_join(
                relabelled, labels, column, "left", find_hot_keys(df, column)
            )
        relabelled = relabelled.withColumn(column, coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled.select(df.columns)


def connected_components(edges: DataFrame) -> CountedDataFrame:
    """Given edges between `a` and `b`, map each linked `node` to its `component`, identified by a member node."""
    remaining_edges = _normalise_edges(edges)
    contractions = []
    while remaining_edges.count or not contractions:
        with_endpoints = remaining_edges.rows.withColumn("ends", array("a", "b"))
        seed = len(contractions)
        contractions.append(
            _pick_representatives(
                relabel(
                    with_endpoints,
                    ["a", "b"],
                    _pick_representatives(with_endpoints, seed),
                ),
                seed,
            )
        )
        remaining_edges = _normalise_edges(
            relabel(remaining_edges.rows, ["a", "b"], contractions[-1])
        )

    components = contractions.pop()
    for contraction in reversed(contractions):
        components = materialize_and_count(
            relabel(contraction.rows, ["component"], components)
        )
    return components
