"""Raw zone reports: validation outcomes, schema inference and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    lower,
    map_entries,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions import open_json
from millrace.functions.times import utc_date
from millrace.operators.json_fields import (
    flattened_names,
    parse_json_objects,
    explode_top_level_fields,
)
from millrace.operators.screening import validate_lines
from millrace.schemas import EVENT_SCHEMA
from millrace.session import checkpoint_dataframe

# Column types, narrowest first, mapped to the JSON types they can hold. Any other mix falls back to string.
JSON_KINDS_BY_TYPE = {
    "bigint": ["integer"],
    "double": ["integer", "number"],
    "boolean": ["boolean"],
    "struct": ["object"],
    "array": ["array"],
}


def file_outcomes(
    lines: DataFrame, target_schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Count non-blank lines, accepted lines and rejections by reason for each raw file."""
    reason = col("reason")
    reasons = ("corrupt", "missing_field", "bad_timestamp", "bad_cast")
    return (
        validate_lines(lines, target_schema)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("lines"),
            count_if(reason.isNull()).alias("accepted"),
            *[count_if(reason == name).alias(name) for name in reasons],
        )
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the type and frequency of each top-level field and its direct children, without sampling."""
    top_level_field = struct(
        lit(None).cast("string").alias("parent"),
        "name",
        open_json.json_type(col("value")).alias("kind"),
    )
    nested_fields = transform(
        map_entries("children"),
        lambda child: struct(
            col("name").alias("parent"),
            child["key"].alias("name"),
            open_json.json_type(child["value"]).alias("kind"),
        ),
    )
    fields = explode_top_level_fields(parse_json_objects(lines.select("line"))).select(
        inline(array_append(coalesce(nested_fields, array()), top_level_field))
    )

    kind, count = col("kind"), col("count")
    summary = (
        fields.groupBy("parent", "name", kind)
        .count()
        .groupBy("parent", "name")
        .agg(
            collect_set(nullif(kind, lit("null"))).alias("kinds"),
            F.sum(count).alias("present"),
            F.sum(when(kind == "null", count).otherwise(0)).alias("nulls"),
        )
    )
    inferred_type = when(size("kinds") == 0, "string")
    for type_name, kinds in JSON_KINDS_BY_TYPE.items():
        inferred_type = inferred_type.when(
            size(array_except("kinds", lit(kinds))) == 0, type_name
        )
    return summary.select(
        "parent",
        "name",
        inferred_type.otherwise("string").alias("inferred_type"),
        "present",
        "nulls",
    )


def schema_drift(lines: DataFrame, target_schema: StructType) -> DataFrame:
    """Report each flattened field's frequency per landing date, whether it is in `target_schema` and whether it is new."""
    date = col("landed_date")
    name = col("column_name")
    objects = parse_json_objects(
        lines.select(utc_date(col("landed_at")).alias("landed_date"), "line")
    )
    # Append a null sentinel name to every line to get each date's total line count in the same pass.
    names = explode(
        array_append(flattened_names(col("record")), lit(None).cast("string"))
    ).alias("column_name")
    field_counts = checkpoint_dataframe(
        objects.select(date, names).groupBy(date, name).agg(F.count("*").alias("lines"))
    )
    per_date = field_counts.filter(name.isNull()).select(
        date, col("lines").alias("count")
    )
    return (
        field_counts.filter(name.isNotNull())
        .join(per_date, "landed_date")
        .select(
            date,
            name,
            "lines",
            (col("lines") / col("count")).alias("share"),
            lower(name)
            .isin([column.lower() for column in target_schema.names])
            .alias("in_catalog"),
            (date == F.min(date).over(Window.partitionBy(name))).alias("is_new"),
        )
    )
