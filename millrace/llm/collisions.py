"""Duplicate key detection for documents that have hundreds of keys each, few of which are shared.

One Spark row per key would cost far more than the key itself. Entries are therefore packed into binary blocks by
hash bucket for the shuffle, and each bucket is sorted as one array. The bucket count scales with the entry count.

A hot key would skew its bucket. It is already known to be a duplicate, so its entries need not be co-located and
are salted across all buckets. A sampling pass detects hot keys. It only affects partitioning, never which entries
are reported.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from millrace.llm.arrays import HashIndex, RaggedArray, mix64, run_bounds, text_bytes
from millrace.session import get_shuffle_partitions, materialize

# The number of entries a task buffers before packing them, and the target number of entries per bucket.
BUCKET_ENTRIES = 2**19
PILOT_ONE_IN = 128
CROWDED_IN_PILOT = 16
MOST_CROWDED_KEYS = 2**19


class CollisionGroups(NamedTuple):
    """Entries grouped by key. The group for a hot key (`is_crowded`) contains only some of that key's entries."""

    entries: np.ndarray
    sizes: np.ndarray
    is_crowded: np.ndarray


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch)
        if count >= BUCKET_ENTRIES:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _pack_by_bucket(
    entries: np.ndarray, hot_key_index: HashIndex, num_buckets: int
) -> pa.RecordBatch:
    partition_keys = entries[:, 0].astype(np.uint64)
    is_hot = hot_key_index.find(partition_keys) >= 0
    partition_keys[is_hot] = entries[is_hot].sum(axis=1).view(np.uint64)
    bucket_ids = (mix64(partition_keys) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    packed = RaggedArray(
        entries.take(order, axis=0).view(np.uint8).ravel(), bounds * entries[0].nbytes
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "entries": packed.to_binary(),
        }
    )


def _group_collisions(entries: np.ndarray, hot_keys: np.ndarray) -> CollisionGroups:
    entries = entries.take(np.argsort(entries[:, 0]), axis=0)
    bounds = run_bounds(entries[:, 0])
    sizes = np.diff(bounds)
    is_hot = HashIndex(hot_keys).find(entries[bounds[:-1], 0].view(np.uint64)) >= 0
    is_duplicate = is_hot | (sizes > 1)
    return CollisionGroups(
        entries[np.repeat(is_duplicate, sizes)],
        sizes[is_duplicate],
        is_hot[is_duplicate],
    )


def report_collisions(
    documents: DataFrame,
    extract_entries: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    entry_width: int,
    report: Callable[[CollisionGroups], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `report` to the entries with duplicate keys in each bucket and return the resulting rows.

    `extract_entries` maps documents to entries: rows of `entry_width` 64-bit integers, starting with a hashed key.
    """

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"key": entries[:, 0]})
            for entries in extract_entries(batches)
        )

    spark = documents.sparkSession
    sample_counts = materialize(
        documents.sample(1 / PILOT_ONE_IN, 0)
        .mapInArrow(extract_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    estimated_entries = PILOT_ONE_IN * (
        sample_counts.agg(F.sum("count")).first()[0] or 0
    )
    num_buckets = max(
        2 * get_shuffle_partitions(spark), estimated_entries // BUCKET_ENTRIES
    )
    hot_key_counts = (
        sample_counts.filter(col("count") >= CROWDED_IN_PILOT)
        .orderBy(desc("count"))
        .limit(MOST_CROWDED_KEYS)
    )
    hot_keys = spark.sparkContext.broadcast(
        hot_key_counts.toArrow()["key"].to_numpy().view(np.uint64)
    )

    def pack_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = HashIndex(hot_keys.value)
        return (
            _pack_by_bucket(entries, index, num_buckets)
            for entries in _coalesce_batches(extract_entries(batches))
        )

    def report_bucket(packed: pa.Table) -> pa.Table:
        entries = (
            text_bytes(packed["entries"].combine_chunks())
            .values.view(np.int64)
            .reshape(-1, entry_width)
        )
        return report(_group_collisions(entries, hot_keys.value))

    return (
        documents.mapInArrow(pack_entries, "bucket bigint, entries binary")
        .groupBy("bucket")
        .applyInArrow(report_bucket, schema)
    )
