"""Helpers for Parquet tables stored under a common directory."""

from pyspark.sql import DataFrame, SparkSession


def table_location(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table."""
    return spark.read.parquet(table_location(folder, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition for compute-heavy processing, but only if there are fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table and apply `ensure_min_partitions`."""
    return ensure_min_partitions(read_table(spark, folder, name))
