"""Detect raw fields that correspond to lake columns with different names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    parse_json,
    regexp_like,
    regexp_replace,
    rint,
    shiftright,
    signum,
    struct,
    to_json,
    when,
    year,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions import open_json
from millrace.functions.columns import named
from millrace.functions.times import utc_date
from millrace.operators.json_fields import explode_flattened_fields, parse_json_objects
from millrace.operators.keyed import last_per_key
from millrace.operators.screening import flattened_field, get_producer_schema

ABBREVIATION_SIMILARITY = 0.7


def name_similarity(field: Column, column: Column) -> Column:
    """Score names from 0 to 1 by edit distance, ignoring case and punctuation. Abbreviations like `ts` score well."""
    field_name, column_name = (
        regexp_replace(lower(name), r"[^\p{L}\p{N}]", "") for name in (field, column)
    )
    edit_similarity = 1 - levenshtein(field_name, column_name) / greatest(
        length(field_name), length(column_name), lit(1)
    )
    subsequence_regex = concat(
        lit("(?:^|_)"), regexp_replace(field_name, "(?<=.)(.)", "[^$1]*+$1")
    )
    is_abbreviation = when(
        length(field_name).between(2, length(column_name)),
        regexp_like(lower(column), subsequence_regex),
    )
    return greatest(edit_similarity, when(is_abbreviation, ABBREVIATION_SIMILARITY))


def _value_bucket(column: StructField, value: Column, *extra_columns: Column) -> Column:
    """Bucket a value by ID range, magnitude, year or exact text, depending on the column's type."""
    if isinstance(column.dataType, IntegralType):
        value = shiftright(value, 10)
    elif isinstance(column.dataType, FractionalType):
        value = signum(value) * rint(log1p(F.abs(value)))
    elif isinstance(column.dataType, TimestampType):
        value = year(utc_date(value))
    return struct(
        lit(column.name).alias("catalog_column"),
        value.cast("string").alias("vicinity"),
        *extra_columns
    )


def _profile_candidate_mappings(
    lines: DataFrame, target_schema: StructType
) -> DataFrame:
    """Cast each dropped field to each column's type; count `lines` and fillable missing values (`gaps`) per bucket."""
    producer_schema = get_producer_schema(target_schema)
    count = col("count")
    presence_checks = {
        name: open_json.is_present(flattened_field(col("record"), name))
        for name in producer_schema.names
    }
    missing_flags = struct(
        *[(~is_present).alias(name) for name, is_present in presence_checks.items()]
    )
    fields = explode_flattened_fields(
        parse_json_objects(lines.select("line")).withColumn("lacks", missing_flags)
    )
    # Values repeat often, so cast each distinct value only once.
    grouped_values = fields.filter(
        ~col("column_name").isin(target_schema.names)
    ).groupBy(
        col("column_name").alias("raw_field"), "lacks", to_json("value").alias("json")
    )
    value_counts = grouped_values.count().withColumn("value", parse_json("json"))

    def cast_and_bucket(column: StructField) -> Column:
        is_missing = col("lacks")[column.name].alias("is_gap")
        return _value_bucket(
            column, open_json.cast_to_type(col("value"), column.dataType), is_missing
        )

    bucketed = value_counts.select(
        "raw_field", count, inline(array(*map(cast_and_bucket, producer_schema)))
    )
    return bucketed.groupBy("raw_field", "catalog_column", "vicinity").agg(
        F.sum(count).alias("lines"),
        F.sum(when(col("is_gap"), count).otherwise(0)).alias("gaps"),
    )


def suggest_mappings(
    lines: DataFrame, lake: DataFrame, min_score: float = 0.6
) -> DataFrame:
    """Return the best-matching lake column for each field dropped by curation, if it scores at least `min_score`.

    The score combines name similarity with three fractions of the field's lines: those where the value casts to
    the column's type (`type_fit`), where it shares a bucket with stored values (`value_overlap`), and where the
    column itself is missing (`fills_gap`).
    """
    buckets = array(
        *[
            _value_bucket(column, named(column.name))
            for column in get_producer_schema(lake.schema)
        ]
    )
    lake_buckets = (
        lake.select(inline(buckets)).distinct().withColumn("is_stored", lit(True))
    )
    candidates = _profile_candidate_mappings(lines, lake.schema).join(
        lake_buckets, ["catalog_column", "vicinity"], "left"
    )

    def line_fraction(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0)) / F.sum("lines")

    mapping_metrics = candidates.groupBy("raw_field", "catalog_column").agg(
        F.sum("lines").alias("lines"),
        name_similarity(col("raw_field"), col("catalog_column")).alias(
            "name_similarity"
        ),
        line_fraction(col("vicinity").isNotNull()).alias("type_fit"),
        line_fraction(col("is_stored")).alias("value_overlap"),
        (F.sum("gaps") / F.sum("lines")).alias("fills_gap"),
    )
    score = (
        col("type_fit")
        * (col("name_similarity") + col("value_overlap") + col("fills_gap"))
        / 3
    )
    best_matches = last_per_key(
        mapping_metrics.withColumn("score", score),
        ["raw_field"],
        ["score", "catalog_column"],
    )
    return best_matches.filter(col("score") >= min_score)
