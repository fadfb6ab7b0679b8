"""Clean CSV files using the column types inferred for each file.

Schemas differ between files, so each row is an array of cells. A cell is a struct with one field per type, and the
file's layout determines which field is used.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from millrace.functions.csv_text import is_missing
from millrace.functions.numbers import parse_decimal
from millrace.functions.paths import parquet_sibling
from millrace.functions.times import date_parts, parse_iso_time, format_utc
from millrace.operators.cleaning import (
    FILE_COLUMNS,
    ROW_INDEX_COLUMN,
    clean_cell,
    parse_csv_rows,
)
from millrace.operators.lookup import broadcast_or_skew_join
from millrace.operators.reuse import with_column_evaluated_once
from millrace.schemas import BIGINT, DOUBLE
from millrace.session import CountedDataFrame


def build_file_layouts(files: DataFrame, inferred_types: DataFrame) -> DataFrame:
    """Return the output `parquet_key` and the `columns` (`position`, `name` and `type`) for each `file_id`.

    Duplicate column names are suffixed with their position. Derived columns come last, have no position, and replace
    source columns of the same name. Output keys that would collide are made unique with the file ID.
    """
    name = col("column_name")
    source_cols = col("read")
    base_key = col("sibling")
    data_type = when(name == "date", "timestamp").otherwise(col("inferred_type"))
    sorted_cols = sort_array(
        collect_list(struct("position", name.alias("name"), data_type.alias("type")))
    )
    keys = files.select("file_id", parquet_sibling(col("object_key")).alias("sibling"))
    layouts = keys.join(keys.groupBy(base_key).count(), "sibling")
    layouts = layouts.join(
        inferred_types.groupBy("file_id").agg(sorted_cols.alias("read")),
        "file_id",
        "left",
    )

    def build_derived_column(name: str, data_type: str, *inputs: str) -> Column:
        column = struct(*map(lit, (None, name, data_type))).cast(
            "struct<position: int, name: string, type: string>"
        )
        return when(
            size(array_except(lit(list(inputs)), source_cols["name"])) == 0, column
        )

    def disambiguate_name(column: Column) -> Column:
        is_first = (
            array_position(source_cols["name"], column["name"])
            == column["position"] + 1
        )
        return column.withField(
            "name", concat_ws(".", column["name"], when(~is_first, column["position"]))
        )

    date_cols = [
        build_derived_column(part, "int", "date") for part in ("year", "month", "day")
    ]
    derived_cols = array(
        *date_cols,
        build_derived_column("total", "double", "quantity", "price"),
        build_derived_column("processed_at", "timestamp")
    )
    retained_cols = F.filter(
        transform(source_cols, disambiguate_name),
        lambda column: ~array_contains("added.name", column["name"]),
    )
    key_with_id = regexp_replace(
        base_key, r"parquet\z", format_string("%d.parquet", "file_id")
    )
    layouts = layouts.withColumn("read", coalesce(source_cols, array())).withColumn(
        "added", array_compact(derived_cols)
    )
    parquet_key = when(col("count") == 1, base_key).otherwise(key_with_id)
    return layouts.select(
        "file_id",
        parquet_key.alias("parquet_key"),
        concat(retained_cols, "added").alias("columns"),
    )


def _cell_text(column: Column) -> Column:
    cell = get("texts", column["position"])
    return when(is_missing(cell), "").otherwise(cell)


def _column_index(name: str) -> Column:
    return array_position("columns.name", name).cast("int") - 1


def _numeric_cell(name: str) -> Column:
    column = get("columns", _column_index(name))
    return when(
        column["type"] == "string", parse_decimal(_cell_text(column))
    ).otherwise(clean_cell(_cell_text(column), DOUBLE))


def _cell_to_variant(cell: Column) -> Column:
    iso_timestamp = concat(format_utc(cell["time_value"]), lit("Z"))
    values = (
        cell["integer_value"],
        cell["double_value"],
        cell["text_value"],
        iso_timestamp,
    )
    return coalesce(*[value.cast("variant") for value in values])


def _cell_to_key(cell: Column) -> Column:
    """Normalize a cell to a string key that is the same for integer, double and string columns."""
    integral_value = when(
        cell["double_value"] % 1 == 0, cell["double_value"].try_cast("decimal(38, 0)")
    )
    return nullif(
        coalesce(integral_value.cast("string"), _cell_to_variant(cell).cast("string")),
        lit(""),
    )


def deduplicate_file_rows(
    files: DataFrame, layouts: CountedDataFrame, key: str, processed_at: datetime
) -> DataFrame:
    """Clean and deduplicate each file's rows, returning the first occurrence's `cells`, JSON `record` and `key`."""
    date = col("derived.date")
    total = col("derived.total")
    date_part_map = create_map(
        *[
            entry
            for name, part in date_parts(date).items()
            for entry in (lit(name), part)
        ]
    )

    def build_cell(column: Column) -> Column:
        data_type = column["type"]
        is_source = column["position"].isNotNull()
        text = _cell_text(column)
        date_part = when(data_type == "int", date_part_map[column["name"]])
        values = {
            "integer_value": date_part.when(
                data_type == "bigint", clean_cell(text, BIGINT)
            ),
            # Adding 0.0 normalizes -0.0 to 0.0.
            "double_value": when(
                data_type == "double",
                when(is_source, clean_cell(text, DOUBLE)).otherwise(total) + 0.0,
            ),
            "text_value": when(data_type == "string", text),
            "time_value": when(
                data_type == "timestamp",
                when(is_source, parse_iso_time(text)).otherwise(processed_at),
            ),
        }
        return struct(*[value.alias(name) for name, value in values.items()])

    df = broadcast_or_skew_join(
        parse_csv_rows(files).filter(col(ROW_INDEX_COLUMN).isNotNull()),
        layouts,
        "file_id",
        "inner",
    )
    derived = struct(
        parse_iso_time(_cell_text(get("columns", _column_index("date")))).alias("date"),
        (_numeric_cell("quantity") * _numeric_cell("price")).alias("total"),
    )
    df = with_column_evaluated_once(
        df.withColumnRenamed("cells", "texts"), "derived", derived
    )
    df = with_column_evaluated_once(df, "cells", transform("columns", build_cell))
    record = to_json(
        map_from_arrays("columns.name", transform("cells", _cell_to_variant))
    ).alias("record")
    dedup_cols = (
        "parquet_key",
        "cells",
        record,
        _cell_to_key(get("cells", _column_index(key))).alias("key"),
    )
    return df.groupBy(*FILE_COLUMNS, *dedup_cols).agg(
        F.min(ROW_INDEX_COLUMN).alias(ROW_INDEX_COLUMN)
    )
