"""Explode schemaless JSON records into one row per field, for profiling what producers actually send."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    lit,
    map_entries,
    posexplode,
    struct,
    transform,
    when,
)

from millrace.functions import open_json
from millrace.operators.reuse import with_column_evaluated_once


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Parse each line into `record`, keeping only JSON objects."""
    parsed = with_column_evaluated_once(
        lines, "record", open_json.parse_object(col("line"))
    )
    return parsed.filter(col("record").isNotNull())


def explode_array_elements(documents: DataFrame) -> DataFrame:
    """Explode each JSON array `body` into one row per element, with its zero-based `position`, `text` and `record`."""
    elements = posexplode(open_json.parse_elements(col("body"))).alias(
        "position", "element"
    )
    return documents.select("object_key", elements).select(
        "object_key", "position", "element.*"
    )


def explode_top_level_fields(objects: DataFrame) -> DataFrame:
    """Explode each `record` into `name` and `value` rows. For object values, `children` holds the nested fields."""
    fields = objects.select(
        "*", explode(open_json.members(col("record"))).alias("name", "value")
    )
    return fields.drop("record").withColumn("children", open_json.members(col("value")))


def flattened_names(record: Column) -> Column:
    """Return the names of an object's non-null fields after flattening one level."""

    def get_member_names(member: Column) -> Column:
        leaf_entries = array(
            struct(
                lit(None).cast("string").alias("key"), member["value"].alias("value")
            )
        )
        children = coalesce(
            map_entries(open_json.members(member["value"])), leaf_entries
        )
        non_null_children = F.filter(
            children, lambda child: open_json.is_present(child["value"])
        )
        return transform(
            non_null_children, lambda child: concat_ws("_", member["key"], child["key"])
        )

    return flatten(transform(map_entries(open_json.members(record)), get_member_names))


def explode_flattened_fields(objects: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Flatten `record` one level into `column_name` and non-null `value` rows, excluding top-level fields in `skip`."""
    fields = explode_top_level_fields(objects).filter(~col("name").isin(list(skip)))
    fields = fields.select("*", explode_outer("children").alias("child", "child_value"))
    flattened = fields.select(
        *[name for name in objects.columns if name != "record"],
        concat_ws("_", "name", "child").alias("column_name"),
        when(col("children").isNull(), col("value"))
        .otherwise(col("child_value"))
        .alias("value"),
    )
    return flattened.filter(open_json.is_present(col("value")))
