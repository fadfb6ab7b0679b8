"""Incremental exact deduplication of documents, using Spark expressions only.

One stream records each incoming row's digest and locator (its file path and row index). A second tracks, for every
digest ever seen, the id and locator of the canonical row and the number of copies. That state is stored in RocksDB
with no watermark, so it never expires and need not fit in memory. Duplicates are pre-aggregated before reaching it.
Texts are not stored in state. When a digest repeats, they are fetched by locator and compared byte for byte.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.llm.frames import (
    WHITESPACE,
    broadcast_if_small,
    join_facts,
    unique_column_name,
    text_or_empty,
)
from millrace.session import new_scratch_dir, materialize
from millrace.sources.folder import Folder
from millrace.streaming.runner import StreamRunner

STATE_STORE_CONFIG = {
    f"spark.sql.streaming.stateStore.{name}": value
    for name, value in {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": "256",
        # Otherwise each state partition preallocates megabytes of disk, however little data it holds.
        "rocksdb.allowFAllocate": "false",
    }.items()
}
# Duplicates of a text are salted into groups of about this many characters for comparison.
PORTION_CHARS = 2**20


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from the text."""
    return regexp_replace(text, f"{WHITESPACE}+", "")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def _estimate_entry_bytes(locator_col: str) -> Column:
    return 200 + length(f"{locator_col}.file")


def _dedup_aggregates() -> tuple[Column, Column]:
    """Return aggregates for the canonical row and the row count. The fields of `row` are ordered by precedence."""
    return F.min("row").alias("keeper"), count("*").alias("copies")


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates the Parquet files at `source`, which must be immutable, and persists its state at `state`.

    Texts are duplicates if `normalise` maps them to the same bytes; null text is treated as empty. The row with the
    most characters is kept, with ties broken by smallest `doc_id` (nulls last) and then by locator. Exactly one row
    per group is kept, and a higher-precedence row that arrives later replaces it. Other columns are ignored.
    """

    spark: SparkSession
    source: str
    schema: StructType
    state: str
    normalise: Callable[[Column], Column] = without_white_space
    digest: Callable[[Column], Column] = sha256
    max_files_per_batch: int | None = None

    def catch_up(self) -> "Deduplicator":
        """Ingest the files that have arrived since the last call. Safe to retry after a failure."""
        runner = StreamRunner(
            f"{self.state}/tally", max_files_per_batch=self.max_files_per_batch
        )
        # A glob pattern lets the streaming source read a single file as well as a directory.
        pattern = re.sub(r"([^/]+)/*\Z", r"{\1}", self.source)
        digest_writer = self._noted(
            runner.follow(self.spark, pattern, self.schema)
        ).writeStream.trigger(availableNow=True)
        digest_writer.start(
            f"{self.state}/arrivals",
            "parquet",
            checkpointLocation=f"{self.state}/noting",
        ).awaitTermination()

        def write_duplicate_groups(batch_df: DataFrame, _: object) -> None:
            batch_df.filter(col("copies") > 1).write.parquet(
                f"{self.state}/hits", mode="append"
            )

        Folder(self.spark, f"{self.state}/hits").create()
        ingested = runner.follow(
            self.spark, f"{self.state}/arrivals", self._noted(self._files()).schema
        )
        with _with_default_config(self.spark, STATE_STORE_CONFIG):
            runner.run(
                ingested.groupBy("digest").agg(*_dedup_aggregates()),
                write_duplicate_groups,
                "update",
            )
        return self

    def decisions(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, the `kept` flag, `digest` and `locator` for each ingested row."""
        ingested = self.spark.read.schema(self._noted(self._files()).schema).parquet(
            f"{self.state}/arrivals"
        )
        group_schema = ingested.groupBy("digest").agg(*_dedup_aggregates()).schema
        # State updates are monotonic, so stale and replayed versions of an entry do not affect the result.
        versions = (
            self.spark.read.schema(group_schema)
            .parquet(f"{self.state}/hits")
            .groupBy("digest")
        )
        duplicate_groups = materialize(
            versions.agg(
                F.min("keeper").alias("keeper"), F.max("copies").alias("copies")
            )
        )
        df = join_facts(
            ingested,
            duplicate_groups,
            "digest",
            "left",
            _estimate_entry_bytes("keeper.locator"),
        )
        df = df.withColumns(
            {"keeper": coalesce("keeper", "row"), "locator": col("row.locator")}
        )
        df = df.fillna({"copies": 1})

        collisions = self._strangers(materialize(df.filter(col("copies") > 1)))
        return (df if collisions.isEmpty() else self._regrouped(df, collisions)).select(
            "row.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all columns, excluding known duplicates."""
        source_df = self._files()
        locator_col = unique_column_name(source_df, "locator")
        duplicates = materialize(
            self.decisions()
            .filter(~col("kept"))
            .select(col("locator").alias(locator_col))
        )
        duplicates = broadcast_if_small(duplicates, _estimate_entry_bytes(locator_col))
        return (
            source_df.withColumn(locator_col, _row_locator(source_df))
            .join(duplicates, locator_col, "anti")
            .drop(locator_col)
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _noted(self, source_df: DataFrame) -> DataFrame:
        precedence = (-length(text_or_empty())).alias("minus_chars"), col(
            "doc_id"
        ).isNull().alias("lacks_id")
        return source_df.select(
            self.digest(self.normalise(text_or_empty())).alias("digest"),
            struct(
                *precedence, "doc_id", _row_locator(source_df).alias("locator")
            ).alias("row"),
        )

    def _strangers(self, candidates: DataFrame) -> DataFrame:
        """Find hash collisions: rows that share their canonical row's digest but not its normalised `content`."""
        source_df = self._files()
        texts = source_df.select(_row_locator(source_df).alias("locator"), "text")
        fetched = texts.join(
            broadcast_if_small(candidates, 3 * _estimate_entry_bytes("locator")),
            "locator",
        )
        fetched = materialize(
            fetched.withColumn(
                "content", self.normalise(text_or_empty()).cast("binary")
            ).drop("text")
        )
        if fetched.count() != candidates.count():
            raise FileNotFoundError(
                f"Rows that were taken in are no longer at {self.source}"
            )

        num_salts = least(
            "copies",
            floor(col("copies") * -col("keeper.minus_chars") / PORTION_CHARS) + 1,
        )
        is_canonical = col("locator") == col("keeper.locator")
        all_salts = explode(sequence(lit(0), num_salts - 1)).alias("portion")
        canonical = fetched.filter(is_canonical).select(
            "digest", all_salts, col("content").alias("expected")
        )
        non_canonical = fetched.filter(~is_canonical).withColumn(
            "portion", pmod(xxhash64("locator"), num_salts)
        )
        collisions = non_canonical.join(canonical, ["digest", "portion"]).filter(
            col("content") != col("expected")
        )
        return materialize(collisions.select("digest", "row", "locator", "content"))

    @staticmethod
    def _regrouped(df: DataFrame, collisions: DataFrame) -> DataFrame:
        """Remove hash collisions from their digest groups and regroup them by content."""
        collision_counts = materialize(
            collisions.groupBy("digest").agg(count("*").alias("leaving"))
        )
        remaining = join_facts(
            df.join(collisions, "locator", "anti"),
            collision_counts,
            "digest",
            "left",
            100,
        )
        remaining = remaining.withColumn(
            "copies", col("copies") - coalesce("leaving", lit(0))
        ).drop("leaving")
        regrouped = collisions.join(
            collisions.groupBy("content").agg(*_dedup_aggregates()), "content"
        )
        return remaining.unionByName(regrouped.drop("content"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping all columns. The input is first staged as files for the stream."""
    spark = documents.sparkSession
    scratch_dir = new_scratch_dir(spark)
    documents.write.parquet(f"{scratch_dir}/landed")
    return (
        Deduplicator(
            spark, f"{scratch_dir}/landed", documents.schema, f"{scratch_dir}/state"
        )
        .catch_up()
        .survivors()
    )
