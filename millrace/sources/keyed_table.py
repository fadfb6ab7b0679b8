"""A key-value table on plain Parquet, partitioned by a hash of the key."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from millrace.functions.columns import named
from millrace.operators.keyed import last_per_key
from millrace.operators.reuse import cached
from millrace.operators.shape import conform_to_schema
from millrace.schemas import INT, build_schema
from millrace.session import get_shuffle_partitions
from millrace.sources.zone import Zone

PART = "key_part"
RECENT = -1
PARTS_FILE = "_parts"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the record with the greatest `order` per key, regardless of write order or duplicates.

    A merge rewrites only the hash partitions that contain its keys. The partition count, `parts`, is fixed by the
    first write and defaults to the number of shuffle partitions; aim for 1 GB each. Streaming micro-batches would
    still touch every partition, so `put` appends them to a pending partition, which `read` includes. They are
    merged once the number of pending puts exceeds both the partition count and `max_recent_puts`. Files are sorted
    by `cluster_by`, so that filters on those columns skip most row groups.
    """

    spark: SparkSession
    location: str
    schema: StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    parts: int | None = None
    max_recent_puts: int = 30

    @cached_property
    def _zone(self) -> Zone:
        schema = build_schema(self.schema, **{PART: INT})
        return Zone(
            self.spark, self.location, schema, partition_by=(PART,), rebalance=False
        ).create()

    @cached_property
    def _parts(self) -> int:
        if not self._zone.folder.exists(PARTS_FILE):
            self._zone.folder.write_text(
                PARTS_FILE, str(self.parts or get_shuffle_partitions(self.spark))
            )
        return int(self._zone.folder.read_text(PARTS_FILE))

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest record for each key.

        `prefilter` is applied to the stored records before deduplication. If it keeps a record, it
        must also keep all newer records with the same key.
        """
        stored_df = self._zone.read().drop(PART)
        filtered_df = prefilter(stored_df) if prefilter else stored_df
        is_merged = not self._changes_in({RECENT}) and self._zone.is_settled()
        return filtered_df if is_merged else self._newest(filtered_df)

    def restore(self, snapshot_df: DataFrame) -> None:
        """Populate an empty table from a snapshot with one record per key. Missing columns are set to null."""
        if self._zone.recover().changes():
            raise ValueError(f"The table at {self.location} is not empty")
        self._zone.append(self._in_parts(conform_to_schema(snapshot_df, self.schema)))

    def put(self, df: DataFrame, token: str) -> None:
        """Append records for a deferred merge, at a cost proportional to the batch size rather than the table size."""
        latest_df = self._newest(conform_to_schema(df, self.schema)).withColumn(
            PART, lit(RECENT)
        )
        self._zone.append(latest_df.sortWithinPartitions(PART, *self.cluster_by), token)
        if len(self._changes_in({RECENT})) > max(self.max_recent_puts, self._parts):
            self.merge(df.limit(0), f"{token}-merge")

    def merge(self, df: DataFrame, token: str) -> None:
        """Upsert `df` and all pending puts, leaving one record per key. Only the affected keys are deduplicated."""
        self._refuse_to_drop_columns()
        pending_changes = self._changes_in({RECENT})
        with cached(
            self._newest(
                conform_to_schema(df, self.schema).union(
                    self._zone.read(pending_changes).drop(PART)
                )
            )
        ) as updates_df:
            affected_changes = self._changes_in(
                {
                    part
                    for (part,) in updates_df.select(self._part()).distinct().collect()
                }
            )
            # The updates are cached by now, so Spark uses their actual size to decide whether to broadcast their keys.
            stored_df = self._zone.read(affected_changes).drop(PART)
            join_key = struct(*map(named, self.keys))
            update_keys_df = updates_df.select(join_key.alias("_put"))
            join_condition = join_key == col("_put")
            latest_df = self._newest(
                stored_df.join(update_keys_df, join_condition, "semi").union(updates_df)
            )
            merged_df = stored_df.join(update_keys_df, join_condition, "anti").union(
                latest_df
            )
            self._zone.replace(
                self._in_parts(merged_df), token, pending_changes + affected_changes
            )

    def _refuse_to_drop_columns(self) -> None:
        for change in self._zone.recover().changes()[:1]:
            if dropped_columns := set(
                self.spark.read.parquet(f"{self.location}/{change}").columns
            ) - set(self.schema.names):
                raise ValueError(
                    f"Merging would drop the stored columns {', '.join(sorted(dropped_columns))}"
                )

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.order)

    def _part(self) -> Column:
        return pmod(xxhash64(*map(named, self.keys)), lit(self._parts)).cast("int")

    def _in_parts(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn(PART, self._part()).hint("rebalance", PART)
        return partitioned_df.sortWithinPartitions(PART, *self.cluster_by)

    def _changes_in(self, partition_ids: set[int]) -> list[str]:
        return [
            name
            for name in self._zone.changes()
            if int(dirname(name).removeprefix(f"{PART}=")) in partition_ids
        ]
