"""Skew-aware joins against lookup tables with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from millrace.session import (
    CountedDataFrame,
    limit_sketch_partitions,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 1000
SAMPLE_FRACTION = 0.01
# This many narrow rows take a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Find up to `MAX_HOT_KEYS` frequent keys by sampling, including those that would fill a shuffle partition."""
    max_keys = min(2 * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS)
    sample = df.select(key).sample(SAMPLE_FRACTION, seed=0).dropna()
    (hot_keys,) = limit_sketch_partitions(sample).freqItems([key], 1 / max_keys).first()
    return hot_keys


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join against a `lookup` with unique join keys.

    Rows with a hot or null key avoid the shuffle by joining to a broadcast subset of the lookup, with at most
    one row per hot key. The choice of hot keys affects load balancing, never the result.
    """
    is_hot = col(join_key).isin(
        find_hot_keys(df, join_key) if hot_keys is None else hot_keys
    )
    is_hot_or_null = is_hot | col(join_key).isNull()
    broadcast_joined = df.filter(is_hot_or_null).join(
        broadcast(lookup.filter(is_hot)), join_key, how
    )
    return (
        df.filter(~is_hot_or_null)
        .join(lookup, join_key, how)
        .unionByName(broadcast_joined)
    )


def broadcast_or_skew_join(
    df: DataFrame, lookup: CountedDataFrame, join_key: str, how: str
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise fall back to `skew_aware_join`."""
    if lookup.count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup.rows), join_key, how)
    return skew_aware_join(df, lookup.rows, join_key, how)
