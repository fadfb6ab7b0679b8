"""Exact percentiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, floor, struct, when

from millrace.operators.ordered import SLICE, compute_slice_boundaries, with_slices


def summarize_distribution(
    df: DataFrame, key: str, value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute the count, minimum, maximum, mean and named `percentiles` (0 to 1) of a finite `value` per key.

    Percentiles are interpolated linearly. Spark's built-in exact aggregate holds a group's values in one
    task's memory; here slice sizes identify the few slices containing the target ranks, and only those are sorted.
    """
    value_col = col(value)
    frequency = col("copies")
    count = col("value_count")
    offset = col("before")
    # Wrap the key in a struct to make the join null-safe.
    value_counts = (
        df.groupBy(key, value)
        .agg(F.count("*").alias("copies"))
        .withColumn(key, struct(key))
    )
    sliced = with_slices(
        value_counts, value_col, compute_slice_boundaries(df, value_col)
    )

    key_window = Window.partitionBy(key)
    slice_stats = sliced.groupBy(key, SLICE).agg(
        F.sum(frequency).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(value_col * frequency).alias("sum"),
    )
    slice_offsets = slice_stats.select(
        key,
        SLICE,
        "size",
        (F.sum("size").over(key_window.orderBy(SLICE)) - col("size")).alias("before"),
        F.sum("size").over(key_window).alias("value_count"),
        F.min("low").over(key_window).alias("min_value"),
        F.max("high").over(key_window).alias("max_value"),
        (F.sum("sum").over(key_window) / F.sum("size").over(key_window)).alias(
            "mean_value"
        ),
    )

    ranks = {name: (count - 1) * fraction for name, fraction in percentiles.items()}
    bounding_ranks = array(
        *[round_fn(rank) for rank in ranks.values() for round_fn in (floor, ceil)]
    )
    target_slices = slice_offsets.filter(
        exists(
            bounding_ranks,
            lambda rank: (rank >= offset) & (rank < offset + col("size")),
        )
    )
    running_window = Window.partitionBy(key, SLICE).orderBy(value)
    ranked = sliced.join(target_slices, [key, SLICE]).withColumn(
        "reach", offset + F.sum(frequency).over(running_window)
    )

    def interpolate(rank: Column) -> Column:
        low, high = (
            F.min(when(col("reach") > round_fn(rank), value_col))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (rank - floor(rank))

    grouped = ranked.groupBy(key, count, "min_value", "max_value", "mean_value")
    return grouped.agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    ).withColumn(key, col(key)[key])
