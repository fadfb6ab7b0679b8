"""Per-key window calculations that stay parallel when keys are skewed.

A plain window sends all rows of a key to one task. Here the sort range is first split into slices of
roughly equal size. Windows are partitioned by key and slice, and only per-slice summaries are combined
across a key. The slice boundaries affect load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from millrace.session import limit_sketch_partitions, get_shuffle_partitions

SLICE = "slice"
SLICES_PER_TASK = 4
MAX_SLICES = 4096
EXACT_DOUBLES = 2**53

Aggregate = Callable[[Column], Column]

# Functions that merge two partial results of an aggregate, either of which may be null.
AGGREGATE_COMBINERS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def _approx_quantiles(df: DataFrame, position: Column) -> list[float]:
    num_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    positions = limit_sketch_partitions(
        df.select(position.cast("double").alias("position"))
    )
    return positions.approxQuantile(
        "position", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
    )


def compute_slice_boundaries(df: DataFrame, position: Column) -> list[float]:
    """Return boundaries on a numeric `position` that split the rows into a few slices per shuffle partition."""
    return sorted(set(_approx_quantiles(df, position)))


def with_slices(
    df: DataFrame, position: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add a `slice` index that increases with `position`. Equal positions share a slice, and nulls come first."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *(boundaries or [0.0]), math.inf],
        inputCol="_position",
        outputCol=SLICE,
    )
    sliced = bucketizer.transform(
        df.withColumn("_position", coalesce(position.cast("double"), lit(-math.inf)))
    )
    # The slice is never null. Marking it non-nullable avoids a null check in joins, which would compute it twice.
    return sliced.withColumn(SLICE, coalesce(col(SLICE).cast("int"), lit(0))).drop(
        "_position"
    )


def with_skew_aware_slices(
    df: DataFrame, reference_df: DataFrame, position: Column, tiebreaker: Column
) -> DataFrame:
    """Apply `with_slices` to an integer `position`, using boundaries from a similarly distributed `reference_df`.

    A hot position, whose rows would fill several slices, is split further by a numeric `tiebreaker`, nulls last.
    """
    quantiles = Counter(_approx_quantiles(reference_df, position))
    sliced = with_slices(df, position, sorted(quantiles))
    hot_positions = [
        int(boundary)
        for boundary, count in quantiles.items()
        if count > 1 and abs(boundary) < EXACT_DOUBLES
    ]
    if not hot_positions:
        return sliced
    is_hot, tiebreaker = position.isin(hot_positions), coalesce(
        tiebreaker.cast("double"), lit(math.inf)
    )
    boundaries = [
        value
        for value in compute_slice_boundaries(reference_df.filter(is_hot), tiebreaker)
        if value < math.inf
    ]
    sliced = with_slices(
        sliced.withColumnRenamed(SLICE, "_coarse"), tiebreaker, boundaries
    )
    # A hot position is the lower boundary of its slice, so all other rows in that slice sort after it.
    sub_slice = when(is_hot, col(SLICE)).otherwise(MAX_SLICES)
    return sliced.withColumn(SLICE, col("_coarse") * (MAX_SLICES + 1) + sub_slice).drop(
        "_coarse"
    )


def with_previous_value(
    sliced: DataFrame, key: str, order_by: Sequence[Column], value: Column
) -> DataFrame:
    """Add `previous`: the `value` of the preceding row with the same key, or null for the key's first row."""
    slice_window = Window.partitionBy(key, SLICE).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    is_first = col("_is_first")
    is_last = col("_is_last")
    flagged = sliced.withColumns(
        {
            "previous": lag(value).over(slice_window),
            "_is_first": lag(SLICE).over(slice_window).isNull(),
            "_is_last": lead(SLICE).over(slice_window).isNull(),
        }
    )
    first_rows = (
        flagged.filter(is_first | is_last)
        .withColumn("previous", lag(value).over(key_window))
        .filter(is_first)
    )
    return (
        flagged.filter(~is_first).unionByName(first_rows).drop("_is_first", "_is_last")
    )


def with_running_aggregates(
    sliced: DataFrame, key: str, order_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Replace columns with their running `F.sum`, `F.min` or `F.max` per non-null key, including ties in `order_by`."""
    running_window = Window.partitionBy(key, SLICE).orderBy(order_by)
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    per_slice = sliced.groupBy(key, SLICE).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )
    prefix_aggs = struct(
        *[
            agg_fn(name).over(preceding_slices).alias(name)
            for name, agg_fn in aggregates.items()
        ]
    )
    partial_df = sliced.withColumns(
        {name: agg_fn(name).over(running_window) for name, agg_fn in aggregates.items()}
    )
    joined = partial_df.join(
        per_slice.select(key, SLICE, prefix_aggs.alias("_carried")), [key, SLICE]
    )
    combined = {
        name: AGGREGATE_COMBINERS[agg_fn](col(name), col("_carried")[name])
        for name, agg_fn in aggregates.items()
    }
    return joined.withColumns(combined).drop("_carried")
