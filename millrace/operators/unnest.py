"""Explode arrays in skewed inputs, where a single row, such as one batch or upload, may hold much of the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    transform,
)

# The number of default-size input splits in 2 GB, the maximum size of a row.
SPLITS_PER_LARGEST_ROW = 16
ELEMENTS_PER_CHUNK = 2000


def _has_skew_risk(df: DataFrame) -> bool:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        not df.isStreaming
        and df.rdd.getNumPartitions() < SPLITS_PER_LARGEST_ROW * num_cores
    )


def unnest(
    df: DataFrame,
    id_col: str,
    array_col: str,
    position_col: str,
    element_col: str,
    *,
    outer: bool = False
) -> DataFrame:
    """Explode `array_col` into one row per element, with the value in `element_col` and a zero-based `position_col`.

    With `outer`, a null or empty array produces one row in which both are null. For batch input, arrays are first
    chunked and repartitioned across all cores, unless every core has more input than the maximum row size.
    """
    explode = posexplode_outer if outer else posexplode
    if not _has_skew_risk(df):
        return df.select("*", explode(array_col).alias(position_col, element_col)).drop(
            array_col
        )

    chunk_starts = sequence(
        lit(1), greatest(size(array_col), lit(1)), lit(ELEMENTS_PER_CHUNK)
    )
    chunks = posexplode(
        transform(
            chunk_starts, lambda start: F.slice(array_col, start, ELEMENTS_PER_CHUNK)
        )
    )
    chunked = df.select("*", chunks.alias("_chunk", "_elements")).drop(array_col)
    repartitioned = chunked.repartition(
        df.sparkSession.sparkContext.defaultParallelism, id_col, "_chunk"
    )
    exploded = repartitioned.select(
        "*", explode("_elements").alias(position_col, element_col)
    )
    array_index = col("_chunk") * ELEMENTS_PER_CHUNK + col(position_col)
    return exploded.withColumn(position_col, array_index).drop("_chunk", "_elements")
