"""Parse raw CSV uploads into clean, typed rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    format_string,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType, TimestampType

from millrace.functions.columns import named
from millrace.functions.csv_text import (
    clean_name,
    is_missing,
    split_cells,
    split_records,
)
from millrace.functions.numbers import parse_number
from millrace.functions.times import date_parts, parse_iso_time
from millrace.operators.reuse import with_column_evaluated_once
from millrace.operators.shape import conform_to_schema, normalize_names
from millrace.operators.unnest import unnest
from millrace.schemas import INSTANT, build_schema

FILE_COLUMNS = ("file_id", "object_key", "uploaded_at")
ROW_INDEX_COLUMN = "row_in_file"


def parse_csv_rows(files: DataFrame, **header_columns: Column) -> DataFrame:
    """Return one row per CSV record, with file columns, a zero-based `row_in_file`, and `header` and `cells` arrays.

    A file with no data rows yields one row with a null `row_in_file`. `header_columns` are additional columns
    that depend only on `header` and are computed once per file.
    """
    records = col("records")
    with_records = with_column_evaluated_once(
        files, "records", split_records(col("body"))
    ).drop("body")
    with_header = with_records.withColumn(
        "header", split_cells(get(records, 0))
    ).withColumns(header_columns)
    data_records = with_header.withColumn("records", F.slice(records, 2, size(records)))
    rows = unnest(
        data_records, "file_id", "records", ROW_INDEX_COLUMN, "record", outer=True
    )
    return with_column_evaluated_once(rows, "cells", split_cells(col("record"))).drop(
        "record"
    )


def select_csv_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select CSV columns as strings by cleaned name: empty for a missing cell, null if the file lacks the column."""
    cleaned_header = transform("header", clean_name)
    rows = parse_csv_rows(
        files,
        places=array(
            *[array_position(cleaned_header, name).cast("int") for name in column_names]
        ),
    )

    def get_cell_text(position: Column) -> Column:
        cell = get("cells", position - 1)
        return when(position > 0, when(is_missing(cell), "").otherwise(cell))

    cells = [
        get_cell_text(col("places")[index]).alias(name)
        for index, name in enumerate(column_names)
    ]
    return rows.select(*FILE_COLUMNS, ROW_INDEX_COLUMN, *cells)


def clean_cell(text: Column, data_type: DataType) -> Column:
    """Cast a cell to `data_type`. Missing numbers become 0, missing text stays empty and invalid values become null."""
    if isinstance(data_type, TimestampType):
        return parse_iso_time(text)
    if isinstance(data_type, NumericType):
        return when(text == "", lit(0).cast(data_type)).otherwise(
            parse_number(text, data_type)
        )
    return text.try_cast(data_type)


def clean_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each file using its own header and cast its rows to the schema."""
    rows = select_csv_columns(files, schema.names).filter(
        col(ROW_INDEX_COLUMN).isNotNull()
    )
    return rows.withColumns(
        {field.name: clean_cell(named(field.name), field.dataType) for field in schema}
    )


def clean_and_deduplicate_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Apply `clean_rows`, then deduplicate within each file, keeping the first occurrence."""
    return (
        clean_rows(files, schema)
        .groupBy(*FILE_COLUMNS, *map(named, schema.names))
        .agg(F.min(ROW_INDEX_COLUMN).alias(ROW_INDEX_COLUMN))
    )


def with_derived_columns(df: DataFrame, processed_at: datetime | Column) -> DataFrame:
    """Add `processed_at`, plus the `date` parts and line `total` if their source columns exist."""
    derived_columns = date_parts(col("date")) if "date" in df.columns else {}
    if "quantity" in df.columns and "price" in df.columns:
        derived_columns["total"] = col("quantity").try_cast("double") * col(
            "price"
        ).try_cast("double")
    return df.withColumns({**derived_columns, "processed_at": lit(processed_at)})


def clean_table(df: DataFrame, processed_at: datetime) -> DataFrame:
    """Clean an already typed table: normalize names, fill nulls, then deduplicate and add derived columns."""
    filled = normalize_names(df).fillna(0).fillna("")
    if "date" in filled.columns:
        filled = conform_to_schema(filled, build_schema(filled.schema, date=INSTANT))
    return with_derived_columns(filled.distinct(), processed_at)


def build_audit_records(files: DataFrame, target_key: Column) -> DataFrame:
    """Build one audit record per file with its row count and output location, `target_key`."""
    source_key = col("object_key")
    return files.select(
        source_key,
        target_key.alias("parquet_key"),
        format_string("File %s processed", source_key).alias("subject"),
        format_string(
            "CSV file %s processed and stored as %s.", source_key, target_key
        ).alias("message"),
        greatest(size(split_records(col("body"))) - 1, lit(0))
        .cast("bigint")
        .alias("rows_read"),
        "uploaded_at",
    )
