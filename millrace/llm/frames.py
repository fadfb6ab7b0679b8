"""DataFrame helpers that let operators work on compact document metadata without shuffling the text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    floor,
    lit,
    log2,
    xxhash64,
)

from millrace.operators.lookup import skew_aware_join

WHITESPACE = r"[\x20\x09-\x0D]"
BROADCAST_BYTES = 32 * 2**20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
ROW_KEY = ["row_id", "row_check"]
# Histogram bins per power of two for counts, which gives at most about 500 bins.
BINS_PER_DOUBLING = 8


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> list[Column]:
    """Return a composite key of two non-null integers that identifies rows by `doc_id` and `text`."""
    row_id = coalesce(col("doc_id").cast("bigint"), xxhash64(text_or_empty()))
    return [
        row_id.alias("row_id"),
        crc32(text_or_empty().cast("binary")).alias("row_check"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its measured size allows. Larger ones use a shuffle join."""
    return broadcast(df) if _is_broadcastable(df, row_bytes) else df


def join_facts(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    row_bytes: Column | int,
) -> DataFrame:
    """Join to a materialised lookup table with unique keys, avoiding hot-key skew regardless of the table's size."""
    if _is_broadcastable(lookup_df, row_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    return skew_aware_join(df, lookup_df, join_key, how)


def top_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return a lower bound on the top `limit` counts, within 10% of the smallest of them. Counts must be positive."""
    count_bin = floor(BINS_PER_DOUBLING * log2("count"))
    for _, min_count, num_rows in sorted(
        counts.groupBy(count_bin).agg(F.min("count"), count("*")).collect(),
        reverse=True,
    ):
        limit -= num_rows
        if limit <= 0:
            return min_count
    return 0


def most_frequent(counts: DataFrame, key: str, limit: int) -> pa.Table:
    """Return the top `limit` rows of a materialised table, ordered by descending `count` and then by `key`.

    Sorting alone would send `limit` rows from every partition to one task, so low counts are filtered out first.
    """
    candidates = counts.filter(col("count") >= top_count_threshold(counts, limit))
    return candidates.orderBy(desc("count"), key).limit(limit).toArrow()


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` labelled ids, sampled by hash. Null ids and labels are ignored."""
    valid_labels = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        max_rows
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured. Spark's default is suited to short rows."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
