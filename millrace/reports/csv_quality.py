"""Profiling and data quality reports on CSV uploads and the effects of cleaning."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    get,
    lit,
    posexplode,
    struct,
    transform,
    try_sum,
    when,
)
from pyspark.sql.types import NumericType, StructType, TimestampType

from millrace.functions.columns import named, quoted
from millrace.functions.csv_text import (
    clean_name,
    is_missing,
    narrowest_type,
    split_cells,
    split_records,
)
from millrace.operators import cleaning
from millrace.operators.cleaning import ROW_INDEX_COLUMN
from millrace.schemas import PURCHASE_SCHEMA


def extract_headers(files: DataFrame) -> DataFrame:
    """Extract each file's header cells with their normalized column names."""
    header = explode(split_cells(get(split_records(col("body")), 0))).alias("header")
    return files.select("file_id", header).withColumn(
        "column_name", clean_name(col("header"))
    )


def _explode_cells(files: DataFrame) -> DataFrame:
    rows = cleaning.parse_csv_rows(
        files.select("file_id", "body"), names=transform("header", clean_name)
    )
    exploded = rows.select(
        "file_id",
        ROW_INDEX_COLUMN,
        "cells",
        "names",
        posexplode("header").alias("position", "header"),
    )
    return exploded.withColumns(
        {"cell": get("cells", "position"), "column_name": get("names", "position")}
    )


def infer_csv_types(files: DataFrame) -> DataFrame:
    """Return the header, normalized name, inferred type, and missing and populated cell counts per file and column."""
    cell = col("cell")
    populated_count = count_if(~is_missing(cell))
    cells_by_column = _explode_cells(files).groupBy(
        "file_id", "position", "header", "column_name"
    )
    return cells_by_column.agg(
        narrowest_type(cell).alias("inferred_type"),
        (F.count(ROW_INDEX_COLUMN) - populated_count).alias("missing"),
        populated_count.alias("filled"),
    )


def infer_columns(files: DataFrame) -> StructType:
    """Infer a schema with normalized names and the narrowest types that fit all values. `date` is always a timestamp."""
    column_name = col("column_name")
    inferred_type = when(column_name == "date", "timestamp").otherwise(
        narrowest_type(col("cell"))
    )
    column_types = (
        _explode_cells(files)
        .groupBy(column_name)
        .agg(inferred_type.alias("kind"), F.min("position").alias("first"))
    )
    ordered_columns = column_types.orderBy("first", column_name).collect()
    return StructType.fromDDL(
        ", ".join(
            f"{quoted(column.column_name)} {column.kind}" for column in ordered_columns
        )
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def csv_quality(files: DataFrame, schema: StructType = PURCHASE_SCHEMA) -> DataFrame:
    """Count rows read and kept per file, plus the missing cells and invalid numbers and dates that cleaning would mask."""
    is_data_row = col(ROW_INDEX_COLUMN).isNotNull()
    cleaned_row = col("_cleaned")
    cleaned_cells = [
        cleaning.clean_cell(named(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    rows = cleaning.select_csv_columns(files, schema.names).withColumn(
        "_cleaned", when(is_data_row, struct(*cleaned_cells))
    )

    def count_parse_failures(data_type: type) -> Column:
        column_names = [
            field.name for field in schema if isinstance(field.dataType, data_type)
        ]
        return _count_true(
            (named(name) != "") & cleaned_row[name].isNull() for name in column_names
        )

    row_metrics = {
        "rows_read": lit(1),
        "missing_cells": _count_true(named(name) == "" for name in schema.names),
        "junk_numbers": count_parse_failures(NumericType),
        "bad_dates": count_parse_failures(TimestampType),
    }
    metrics_by_distinct_row = rows.groupBy("file_id", cleaned_row).agg(
        *[
            F.sum(when(is_data_row, count).otherwise(0)).alias(name)
            for name, count in row_metrics.items()
        ]
    )
    totals = [F.sum(name).alias(name) for name in row_metrics]
    return metrics_by_distinct_row.groupBy("file_id").agg(
        *totals, F.count(cleaned_row).alias("rows_kept")
    )


def monthly_totals(files: DataFrame) -> DataFrame:
    """Aggregate purchase row count, quantity and amount by month after deduplicating within each file."""
    purchases = cleaning.with_derived_columns(
        cleaning.clean_and_deduplicate_rows(files, PURCHASE_SCHEMA), current_timestamp()
    )
    return purchases.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        try_sum("quantity").alias("quantity"),
        F.sum("total").alias("total"),
    )
