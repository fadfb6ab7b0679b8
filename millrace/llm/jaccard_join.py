"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents that share a PartEnum signature form a candidate group, and similar documents always share a group.
Exact duplicates are reduced to one representative. A cluster of near duplicates appears in many groups with the same
most central member, so these groups are merged into one block to avoid verifying a pair once per signature. Near
duplicates that differ from the centre in the same place also form groups without it, increasingly so in larger
clusters. These join the block that already holds most of their members. Groups are never split, so no candidate
pair is lost.

Blocks are verified in tiles of bounded size, which emit only enough links to connect their similar documents. The
centre of a large block is replicated to each of its tiles. Members connected to the centre need no further
comparison with each other, so only unconnected members are compared across tiles. Jaccard distance obeys the
triangle inequality, so a member more than twice the distance threshold from the centre cannot link to the core (the
members within the threshold). Texts that merely quote a large cluster are therefore compared only with its fringe
(the members outside the core).

All functions here split words on ASCII whitespace and lowercase A to Z. A text with fewer words than the shingle
size is a single shingle. Texts that are null or have no words, and rows with a null `doc_id`, are never linked.
Rows with the same `doc_id` are treated as one document, which can link through any of its texts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    unhex,
    when,
    xxhash64,
)

from millrace.llm.arrays import (
    HashIndex,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    iter_slices,
)
from millrace.llm.collisions import CollisionGroups, report_collisions
from millrace.llm.frames import (
    broadcast_if_small,
    join_facts,
    limit_arrow_batches,
    most_frequent,
    text_or_empty,
)
from millrace.llm.overlaps import compute_overlaps, label_components
from millrace.llm.partenum import PartEnum, shingle_sets
from millrace.operators.components import connected_components
from millrace.session import materialize

# Shingles found in at least this many texts of a batch count as boilerplate. This only affects signature selection.
COMMON_IN_BATCH, MOST_COMMON_SHINGLES = 3, 2**19
TILE_BYTES, TILE_MEMBERS = 2**20, 512
# In a grid of tiles, each text is replicated across a whole row or column. Larger tiles mean less replication.
GRID_SIDE_IN_TILES = 2
ROWS_PER_BATCH = 10_000
# Rings by distance from the block centre: within the distance threshold, within twice the threshold, or beyond.
CORE, NEAR, FAR = range(3)
PAIR_SCHEMA = {"a": "bigint", "b": "bigint", "similarity": "double"}
LINK_SCHEMA = {"a": "bigint", "b": "bigint"}
BLOCK_LINK_SCHEMA = LINK_SCHEMA | {
    "centre": "bigint",
    "reaches_centre": "boolean",
    "ring": "bigint",
}


def _count_boilerplate_shingles(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].unique()
        hashes = np.concatenate(
            [shingle_sets(texts[chunk], words).values for chunk in iter_slices(texts)]
        )
        shingles, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"shingle": shingles, "texts": counts}).filter(
            counts >= COMMON_IN_BATCH
        )


def _find_common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    batch_counts = texts.mapInArrow(
        partial(_count_boilerplate_shingles, words=words),
        "shingle bigint, texts bigint",
    )
    counts = materialize(
        batch_counts.groupBy("shingle").agg(F.sum("texts").alias("count"))
    )
    return (
        most_frequent(counts, "shingle", MOST_COMMON_SHINGLES)["shingle"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_candidate_groups(shared: CollisionGroups) -> pa.Table:
    """Key groups by a hash of their members, so signatures shared by the same documents collapse into one group."""
    signatures, ids = shared.entries.T
    starts = sizes_to_bounds(shared.sizes)[:-1]
    member_hashes = np.add.reduceat(mix64(mix64(ids.view(np.uint64)) + 1), starts).view(
        np.int64
    )
    group_ids, indices = np.unique(
        np.where(shared.is_crowded, signatures[starts], member_hashes),
        return_index=True,
    )
    sizes = shared.sizes[indices]
    return pa.table(
        {
            "group": np.repeat(group_ids, sizes),
            "doc_id": ids[concat_ranges(starts[indices], sizes)],
        }
    )


def _find_group_members(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return `group` and `doc_id` for documents that share a signature."""
    common_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_common_shingles(texts, scheme.words)
    )

    def generate_signature_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        boilerplate = HashIndex(common_shingles.value)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                shingles = shingle_sets(batch["text"][chunk], scheme.words)
                signatures, rows = scheme.signatures(
                    shingles, boilerplate.find(shingles.values) >= 0
                )
                yield np.column_stack(
                    [signatures, batch["doc_id"][chunk].to_numpy()[rows]]
                )

    return materialize(
        report_collisions(
            texts,
            generate_signature_entries,
            2,
            _build_candidate_groups,
            "group bigint, doc_id bigint",
        ).distinct()
    )


def _assign_primary_blocks(assignments: DataFrame) -> DataFrame:
    """Return each `doc_id` with the centre of its largest block as `home`."""
    blocks = materialize(assignments.select("centre", "doc_id").distinct())
    with_sizes = join_facts(
        blocks, materialize(blocks.groupBy("centre").count()), "centre", "inner", 24
    )
    return materialize(
        with_sizes.groupBy("doc_id").agg(
            max_by("centre", struct("count", "centre")).alias("home")
        )
    )


def _build_blocks(members: DataFrame) -> DataFrame:
    """Merge whole groups into blocks and return `centre` and `doc_id` for each member, including the centre.

    The input `count` column is the number of groups each member belongs to.
    """
    centres = members.groupBy("group").agg(
        max_by("doc_id", struct("count", "doc_id")).alias("centre"),
        count("*").alias("members"),
    )
    centres = materialize(centres.filter(col("members") > 1))
    assignments = materialize(
        join_facts(members.drop("count"), centres, "group", "inner", 32)
    )

    votes = join_facts(
        assignments, _assign_primary_blocks(assignments), "doc_id", "inner", 24
    ).groupBy("group", "centre", "members", "home")
    majority = F.max(when(2 * col("count") > col("members"), col("home")))
    final_centres = materialize(
        votes.count()
        .groupBy("group")
        .agg(coalesce(majority, F.max("centre")).alias("centre"))
    )
    reassigned = join_facts(
        assignments.select("group", "doc_id"), final_centres, "group", "inner", 32
    )
    return materialize(
        reassigned.select(
            "centre", explode(array("doc_id", "centre")).alias("doc_id")
        ).distinct()
    )


def _build_blocks_and_duplicates(
    documents: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame]:
    """Return the block members (`centre`, `doc_id`, `text`) and a mapping of each candidate `doc_id` to its `original`."""
    limit_arrow_batches(documents.sparkSession)
    non_blank = documents.filter(col("text").rlike(r"\S"))
    texts = non_blank.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).dropna()
    members = _find_group_members(texts, scheme)
    candidates = join_facts(
        texts, materialize(members.groupBy("doc_id").count()), "doc_id", "inner", 24
    )
    dedup_columns = {
        "digest": unhex(sha2("text", 256)),
        "row": monotonically_increasing_id(),
    }
    candidates = materialize(candidates.withColumns(dedup_columns))
    originals = materialize(
        candidates.groupBy("digest").agg(
            F.min(struct("doc_id", "count", "row")).alias("first")
        )
    )
    with_originals = join_facts(candidates, originals, "digest", "inner", 96)

    members = join_facts(
        members,
        originals.select("first.doc_id", "first.count").distinct(),
        "doc_id",
        "inner",
        24,
    )
    blocks = broadcast_if_small(_build_blocks(members), 24)
    distinct_texts = with_originals.filter(col("row") == col("first.row")).select(
        "doc_id", "text"
    )
    duplicate_links = with_originals.select(
        "doc_id", col("first.doc_id").alias("original")
    )
    return materialize(distinct_texts.join(blocks, "doc_id")), duplicate_links


def _tile_counts(members: DataFrame, output_column: str, scale: int = 1) -> DataFrame:
    padded_bytes = F.sum(greatest(length("text"), lit(TILE_BYTES // TILE_MEMBERS)))
    return members.groupBy("centre").agg(
        least(ceil(padded_bytes / (scale * TILE_BYTES)), count("*")).alias(
            output_column
        )
    )


def _assign_tile(count_column: str) -> Column:
    return pmod(xxhash64("text"), count_column)


def _all_tile_ids(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


class _Tile:
    """A size-bounded partition of a block, in which every probe is compared with every text."""

    def __init__(self, members: Iterable[tuple], scheme: PartEnum):
        (self._centre, *_), _, ids, is_probe, self._texts = zip(*members)
        self._ids = np.array(ids)
        self._probes = np.flatnonzero(is_probe)
        self._ratio = scheme.ratio
        self._overlaps = compute_overlaps(self._texts, self._probes, scheme.words)
        self._is_similar = self._overlaps.at_least(*self._ratio)

    def pairs(self) -> Iterator[tuple]:
        """Return a `PAIR_SCHEMA` row for every similar (probe, text) pair."""
        rows, cols = np.nonzero(self._is_similar)
        similarity = (
            self._overlaps.in_both[rows, cols] / self._overlaps.in_either[rows, cols]
        )
        return zip(
            self._ids[self._probes[rows]].tolist(),
            self._ids[cols].tolist(),
            similarity.tolist(),
        )

    def links(self) -> Iterator[tuple]:
        """Return `LINK_SCHEMA` rows linking each id to the smallest id in its component, excluding self-links."""
        return ((a, b) for a, b in self._reached().items() if a != b)

    def placed_links(self) -> Iterator[tuple]:
        """Yield a `BLOCK_LINK_SCHEMA` row for each text.

        Every text must be a probe, and the tile must contain all of the centre's texts.
        """
        (numerator, denominator), roots = self._ratio, self._reached()
        # If the centre has several texts, every tile measures distance from the same one.
        pivot = min(
            np.flatnonzero(self._ids == self._centre), key=self._texts.__getitem__
        )
        is_near = self._overlaps.at_least(2 * numerator - denominator, denominator)[
            pivot
        ]
        rings = np.select([self._is_similar[pivot], is_near], [CORE, NEAR], FAR)
        for doc_id, ring in zip(self._ids.tolist(), rings.tolist()):
            yield doc_id, roots[doc_id], self._centre, roots[doc_id] == roots[
                self._centre
            ], ring

    def _reached(self) -> dict[int, int]:
        (ids, nodes), (rows, cols) = np.unique(
            self._ids, return_inverse=True
        ), np.nonzero(self._is_similar)
        roots = ids[label_components(len(ids), nodes[self._probes[rows]], nodes[cols])]
        return dict(zip(ids.tolist(), roots.tolist()))


def _verified(
    tiled: DataFrame,
    scheme: PartEnum,
    report: Callable[[_Tile], Iterator[tuple]],
    columns: dict[str, str],
) -> DataFrame:
    """Verify the candidates in each tile and return the rows that `report` produces."""

    def verify_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            row
            for _, tile in groupby(members, itemgetter(0, 1))
            for row in report(_Tile(tile, scheme))
        )
        for rows in batched(results, ROWS_PER_BATCH):
            yield pa.record_batch(dict(zip(columns, zip(*rows))))

    partitioned = tiled.select(
        "centre", "tile", "doc_id", "is_probe", "text"
    ).repartition("centre", "tile")
    return partitioned.sortWithinPartitions("centre", "tile").mapInArrow(
        verify_tiles, ", ".join(map(" ".join, columns.items()))
    )


def _against_all(probes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build a grid of tiles that pairs each probe with each member of its block once."""
    grid_rows = _tile_counts(probes, "rows", GRID_SIDE_IN_TILES)
    grid_sizes = materialize(
        grid_rows.join(_tile_counts(blocks, "columns", GRID_SIDE_IN_TILES), "centre")
    )

    def replicate_to_grid(
        members: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        replicated = join_facts(members, grid_sizes, "centre", "inner", 32).withColumn(
            replica_axis, explode(_all_tile_ids(replica_axis))
        )
        tiled = replicated.withColumn(hash_axis, _assign_tile(hash_axis)).withColumn(
            "tile", shiftleft("rows", 32) + col("columns")
        )
        return tiled.withColumn("is_probe", lit(hash_axis == "rows"))

    return replicate_to_grid(probes, "rows", "columns").unionByName(
        replicate_to_grid(blocks, "columns", "rows")
    )


def _find_fringe_links(
    blocks: DataFrame, fringe: DataFrame, scheme: PartEnum
) -> Iterator[DataFrame]:
    """Yield links for members not yet connected to their centre. `fringe` holds all members outside the core."""

    def with_texts(members: DataFrame) -> DataFrame:
        return materialize(
            blocks.join(broadcast_if_small(members, 24), ["centre", "doc_id"], "semi")
        )

    unconnected = fringe.filter(~col("reaches_centre"))
    for (ring,) in unconnected.select("ring").distinct().collect():
        probes = with_texts(unconnected.filter(col("ring") == ring))
        candidates = with_texts(fringe) if ring == FAR else blocks
        yield _verified(
            _against_all(probes, candidates), scheme, _Tile.links, LINK_SCHEMA
        )


def cluster_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each `doc_id` that has a near duplicate, with the smallest id in its component as `component_id`."""
    blocks, duplicate_links = _build_blocks_and_duplicates(documents, scheme)
    tile_counts = materialize(_tile_counts(blocks, "tiles"))
    with_counts = join_facts(blocks, tile_counts, "centre", "inner", 24)
    tile_ids = when(col("doc_id") == col("centre"), _all_tile_ids("tiles")).otherwise(
        array(_assign_tile("tiles"))
    )
    tiled = with_counts.withColumn("tile", explode(tile_ids)).withColumn(
        "is_probe", lit(True)
    )
    tile_links = materialize(
        _verified(tiled, scheme, _Tile.placed_links, BLOCK_LINK_SCHEMA)
    )

    fringe = tile_links.filter(col("ring") != CORE).select(
        "centre", col("a").alias("doc_id"), "reaches_centre", "ring"
    )
    fringe = materialize(
        join_facts(fringe, tile_counts.filter(col("tiles") > 1), "centre", "semi", 24)
    )
    links = reduce(
        DataFrame.union,
        _find_fringe_links(blocks, fringe, scheme),
        tile_links.select("a", "b").union(duplicate_links),
    )

    nodes = connected_components(links).rows
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled = join_facts(nodes, component_ids, "component", "inner", 24)
    return materialize(labelled.select(col("node").alias("doc_id"), "component_id"))


def jaccard_components(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest connected id, possibly its own) for each row."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    shingle_sets(texts[chunk], scheme.words).sizes
                    for chunk in iter_slices(texts)
                ]
            )
        )

    shingle_counts = documents.select(
        "doc_id",
        arrow_udf(count_shingles, "bigint")(text_or_empty()).alias("n_shingles"),
    )
    labelled = join_facts(
        shingle_counts, cluster_near_duplicates(documents, scheme), "doc_id", "left", 24
    )
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Keep rows with the smallest id in their component or a null id, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(documents, scheme)
        .filter(col("doc_id") != col("component_id"))
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, 16)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def find_similar_pairs(
    documents: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return every similar pair of distinct texts as ids `a` < `b` with their `similarity`.

    Each set of exact duplicates is represented by its smallest id, which is paired with each of the others. Unlike
    the components, this output grows quadratically with the size of a near-duplicate cluster.
    """
    blocks, duplicate_links = _build_blocks_and_duplicates(documents, scheme)
    pairs = _verified(_against_all(blocks, blocks), scheme, _Tile.pairs, PAIR_SCHEMA)
    return (
        pairs.union(duplicate_links.select("original", "doc_id", lit(1.0)))
        .filter(col("a") < col("b"))
        .distinct()
    )
