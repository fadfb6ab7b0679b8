"""Schema-driven reshaping and validation of typed tables."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.columns import any_of, named
from millrace.functions.times import parse_iso_time


def _check_name_collisions(names: Iterable[str]) -> None:
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names collide: {', '.join(duplicates)}")


def _expand_struct(column: StructField) -> Iterator[tuple[str, Column]]:
    if not isinstance(column.dataType, StructType):
        yield column.name, named(column.name)
        return
    for child in column.dataType.names:
        yield f"{column.name}_{child}", named(column.name).getField(child)


def flatten_structs(rows: DataFrame) -> DataFrame:
    """Flatten top-level structs into `parent_child` columns, preserving order. Name collisions raise `ValueError`."""
    columns = [pair for column in rows.schema for pair in _expand_struct(column)]
    _check_name_collisions(name for name, _ in columns)
    return rows.select(*[value.alias(name) for name, value in columns])


def normalize_names(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing remaining spaces with `_`. Name collisions raise `ValueError`."""
    names = [name.strip().lower().replace(" ", "_") for name in rows.columns]
    _check_name_collisions(names)
    return rows.toDF(*names)


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    value = named(source_field.name)
    if source_field.dataType == target_type:
        return value
    if not isinstance(target_type, TimestampType):
        return value.try_cast(target_type)
    # Timestamps without a time zone are treated as UTC. Numbers have no known epoch unit, so they become null.
    is_parseable = isinstance(
        source_field.dataType, (StringType, DateType, TimestampNTZType)
    )
    return (
        parse_iso_time(value.cast("string"))
        if is_parseable
        else lit(None).cast(target_type)
    )


def match_columns(
    source_schema: StructType, target_schema: StructType
) -> dict[str, StructField]:
    """Map target column names to source fields case-insensitively, omitting unmatched columns."""
    target_names = {name.lower(): name for name in target_schema.names}
    matches = [
        column for column in source_schema if column.name.lower() in target_names
    ]
    _check_name_collisions(column.name for column in matches)
    return {target_names[column.name.lower()]: column for column in matches}


def conformed_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Return an expression for each target column, which is null if the source column is missing or the cast fails."""
    matches = match_columns(source_schema, target_schema)

    def conform_column(column: StructField) -> Column:
        if column.name in matches:
            return _cast_column(matches[column.name], column.dataType)
        return lit(None).cast(column.dataType)

    return [conform_column(column).alias(column.name) for column in target_schema]


def conform_to_schema(rows: DataFrame, target_schema: StructType) -> DataFrame:
    """Match the target schema's columns, order and types. Missing columns become null and extra ones are dropped."""
    return rows.select(*conformed_columns(rows.schema, target_schema))


def split_by_required_columns(
    rows: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with no null required columns, and the rest with those null columns listed in `missing`.

    The filters are complementary, so every row, including duplicates, is in exactly one output, with no shuffle.
    """
    is_incomplete = any_of(named(name).isNull() for name in required)
    missing = concat_ws(",", *[when(named(name).isNull(), name) for name in required])
    return rows.filter(~is_incomplete), rows.filter(is_incomplete).withColumn(
        "missing", missing
    )
