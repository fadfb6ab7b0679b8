"""Change feed and version history for puts to a key-value table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from millrace.operators.ordered import SLICE, compute_slice_boundaries, with_slices
from millrace.session import checkpoint_dataframe


def change_feed(
    existing: DataFrame, puts: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Classify each key in `puts` as `insert`, `update` or `unchanged`, with its put count and old and new values."""
    old, new = col("old"), col("new")
    distinct_puts = (
        puts.filter(col(key).isNotNull())
        .select(key, "put_seq", *value_columns)
        .distinct()
    )
    latest_puts = distinct_puts.groupBy(key).agg(
        F.count("*").alias("puts"),
        max_by(struct(*value_columns), "put_seq").alias("new"),
    )
    change_type = (
        when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    return latest_puts.join(
        existing.select(key, struct(*value_columns).alias("old")), key, "left"
    ).select(
        key,
        change_type.alias("change"),
        "puts",
        *[
            col(side)[name].alias(f"{side}_{name}")
            for name in value_columns
            for side in ("old", "new")
        ],
    )


def _changes_in_slices(entries: DataFrame, key: str) -> DataFrame:
    """Drop consecutive duplicate records within each key and slice, then add `number` and `valid_to`."""
    record = col("record")
    slice_window = Window.partitionBy(key, SLICE).orderBy("put_seq")
    changes = entries.withColumn(
        "differs", ~record.eqNullSafe(lag(record).over(slice_window))
    ).filter("differs")
    return changes.withColumns(
        {
            "number": F.row_number().over(slice_window),
            "valid_to": lead("valid_from").over(slice_window),
        }
    )


def _resolve_slice_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Return each slice's version `offset`, `next_change` time and whether it `continues` the previous version."""
    first = col("first")
    count = col("changes")
    continues = col("continues")
    summaries = changes.groupBy(key, SLICE).agg(
        F.count("*").alias("changes"),
        min_by(struct("record", "valid_from", "valid_to"), "number").alias("first"),
        max_by("record", "number").alias("last"),
    )
    key_window = Window.partitionBy(key).orderBy(SLICE)
    later_slices_window = (
        Window.partitionBy(key)
        .orderBy(desc(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_change = when(continues, first["valid_to"]).otherwise(first["valid_from"])
    return summaries.withColumn(
        "continues", first["record"].eqNullSafe(lag("last").over(key_window))
    ).select(
        key,
        SLICE,
        continues,
        (F.sum(count - continues.cast("int")).over(key_window) - count).alias("offset"),
        last(first_change, ignorenulls=True)
        .over(later_slices_window)
        .alias("next_change"),
    )


def build_version_history(
    existing: DataFrame, puts: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build each record's SCD Type 2 history: versions numbered from 1, with `valid_from` and `valid_to`.

    A key's entries are compared slice by slice, so a hot key is spread across all tasks.
    """
    record = struct(*value_columns).alias("record")
    row_number = col("number")
    distinct_puts = (
        puts.filter(col(key).isNotNull())
        .select(key, "put_seq", "put_at", *value_columns)
        .distinct()
    )
    entries = distinct_puts.select(
        key, "put_seq", record, col("put_at").alias("valid_from")
    ).unionByName(
        existing.select(key, record, col("processed_at").alias("valid_from")),
        allowMissingColumns=True,
    )
    sliced = with_slices(
        entries, col("put_seq"), compute_slice_boundaries(puts, col("put_seq"))
    )
    changes = checkpoint_dataframe(_changes_in_slices(sliced, key))
    versions = changes.join(
        _resolve_slice_boundaries(changes, key), [key, SLICE]
    ).filter(~(col("continues") & (row_number == 1)))
    valid_to = coalesce("valid_to", "next_change").alias("valid_to")
    return versions.select(
        key,
        (row_number + col("offset")).alias("version"),
        "record.*",
        "valid_from",
        valid_to,
    )
