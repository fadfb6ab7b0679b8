"""Tests for jump consistent hashing against a reference implementation, and for slot numbering within shards."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from millrace.llm import queries
from millrace.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from millrace.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import to_sorted_tuples, column, settings, table


def compute_expected_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def slots_by_shard(rows) -> dict[int, list]:
    rows_by_shard = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        rows_by_shard[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return rows_by_shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = [1, 2, 16, 17, 1000, 2**31 - 1]
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
    ]
    actual_df = table(spark, "key bigint", list(zip(keys))).select(
        "key", *[jump_hash(col("key"), n) for n in shard_counts]
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(key, *[compute_expected_shard(key, n) for n in shard_counts]) for key in keys]
    )


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    moved_df = find_moved_rows(spark.range(20_000), 16, 20, key="id")
    counts_by_shard = Counter(column(moved_df, "new_shard"))
    assert set(counts_by_shard) == {16, 17, 18, 19}
    assert all(900 < count < 1100 for count in counts_by_shard.values())


@pytest.mark.parametrize(
    "rows",
    [
        [
            *make_edge_case_rows(),
            *[(7, "hot")] * 300,
            *[(doc_id, "a") for doc_id in range(600)],
        ],
        [],
    ],
    ids=len,
)
def test_slots_are_contiguous_when_shards_span_partitions(spark, rows):
    docs_df = make_documents(spark, rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(
            docs_df.withColumns({"Shard": lit("old"), "slot": lit("old")}), 3
        )
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(
        docs_df
    )
    assert sharded_df.filter(
        col("shard") != shard_for_key(col("doc_id").cast("int"), 3)
    ).isEmpty()
    for shard_rows in slots_by_shard(
        sharded_df.select("doc_id", "shard", "slot").collect()
    ).values():
        ids = [row.doc_id for row in shard_rows if row.doc_id is not None]
        assert ids == sorted(ids)


def test_rows_are_written_to_their_assigned_shard(spark, work):
    write_shards(spark.range(100), work, 4, key="id")
    assert to_sorted_tuples(spark.read.parquet(work)) == to_sorted_tuples(
        spark.range(100).withColumn("shard", shard_for_key(col("id"), 4))
    )


def test_shards_and_reshards_sample_documents(spark, sample_tables, without_python):
    rows = queries.jump_hash_shards(spark, sample_tables).collect()
    texts_by_id = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample_tables, "documents").collect()
    }
    assert sorted(row[:4] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts_by_id.items()
    )
    assert sorted(slots_by_shard(rows)) == list(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
