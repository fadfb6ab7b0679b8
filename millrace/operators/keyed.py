"""Deduplicate rows by key using aggregations, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from millrace.functions.columns import named
from millrace.schemas import AUDIT_SCHEMA


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = struct(*[named(name) for name in df.columns if name not in keys])
    aggregated = df.groupBy(*map(named, keys)).agg(
        agg_func(non_key_struct, struct(*map(named, order_by))).alias("_chosen")
    )
    return aggregated.select("*", "_chosen.*").select(*map(named, df.columns))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key; nulls sort lowest."""
    return _one_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order_by` values for each key; nulls sort lowest."""
    return _one_per_key(df, keys, order_by, min_by)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on all non-audit columns, keeping the earliest processed row and the number of `copies`."""
    data_columns = [
        named(name) for name in events.columns if name not in AUDIT_SCHEMA.names
    ]
    deduplicated = events.groupBy(*data_columns).agg(
        F.min(struct("processed_at", "processing_id")).alias("_first"),
        count("*").alias("copies"),
    )
    return deduplicated.select("*", "_first.*").select(
        *map(named, events.columns), "copies"
    )
