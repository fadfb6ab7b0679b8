"""Spark session setup and helpers for checkpointing to shared scratch storage."""

import re
import sys
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A small append can touch hundreds of partitions, so spread the cost of opening files over several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Unlike the legacy default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Running totals keep state for every key ever seen, which may not fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Streams rebuild their plans every micro-batch; capturing each expression's Python call site slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, so per-session class loaders only slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams and loops repeat their plans. Cached generated code is compiled and warmed up only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Without its native library, Hadoop runs `chmod` for every local file and directory. VFORK avoids a helper process per call.
LOCAL_LINUX_SPARK_CONF = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}


def _is_local(master: str | None) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", master or ""))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit `master` when using spark-submit."""
    local_conf = (
        LOCAL_LINUX_SPARK_CONF if _is_local(master) and sys.platform == "linux" else {}
    )
    builder = SparkSession.builder.appName("millrace").config(
        map={**DEFAULT_SPARK_CONF, **local_conf, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    limit_listing_parallelism(spark)
    return spark


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core unless already configured. Spark defaults to one task per path."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, get_target_parallelism(spark))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster. Core count alone is too low while executors are starting."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count so that the number of sketches to merge does not grow with the data."""
    return df.coalesce(4 * get_target_parallelism(df.sparkSession))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that outlives any executor: `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/millrace-{spark.sparkContext.applicationId}/{uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class CountedDataFrame:
    """A DataFrame with a precomputed, optionally weighted, row count."""

    rows: DataFrame
    count: int


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet under the checkpoint directory and read it back.

    Spark then plans with the actual size. A checkpoint inherits a size estimate, which every join in a loop multiplies.
    """
    location = new_scratch_dir(df.sparkSession)
    df.write.parquet(location, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_and_count(df: DataFrame, weight: Column | int = 1) -> CountedDataFrame:
    """Materialize `df` and sum `weight` over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(lit(weight)).alias("rows"))
    )
    return CountedDataFrame(materialized_df, observation.get["rows"] or 0)
