"""Enrich records with new fields while preserving existing fields, including unknown ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    exists,
    lit,
    size,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)

from millrace.functions import json_text, open_json
from millrace.functions.columns import first_true_name
from millrace.functions.numbers import finite_or_null
from millrace.functions.payloads import decode_utf8
from millrace.functions.times import format_utc
from millrace.operators.lookup import broadcast_or_skew_join
from millrace.operators.reuse import with_column_evaluated_once
from millrace.session import CountedDataFrame


def mark_enriched(df: DataFrame) -> DataFrame:
    """Set `enriched` to true, overwriting any existing value."""
    return df.withColumn("enriched", lit(True))


def enrich_arrays(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Set `enriched` to true in every object of each JSON array `body`, and count the `records`.

    Validation is all-or-nothing: a rejected file has a `reason` and a null body. `passthrough_columns` are preserved.
    """
    body, elements = col("body"), col("elements")

    def enrich_element(element: Column) -> Column:
        return open_json.with_fields(
            element["text"], element["record"], {"enriched": lit("true")}
        )

    rejection_reason = first_true_name(
        not_array=~json_text.first_non_whitespace(body).eqNullSafe("["),
        json=elements.isNull(),
        not_object=exists(elements, lambda element: ~element["text"].startswith("{")),
    )
    is_valid = col("reason").isNull()
    objects_json = array_join(transform(elements, enrich_element), ",")
    return with_column_evaluated_once(
        documents.withColumn("elements", open_json.parse_elements(body)),
        "reason",
        rejection_reason,
    ).select(
        "object_key",
        "reason",
        when(is_valid, size(elements)).alias("records"),
        when(is_valid, concat(lit("["), objects_json, lit("]"))).alias("body"),
        *passthrough_columns,
    )


def squared(value: Column) -> Column:
    """Square a JSON number or boolean as a double. Return null for other values, including quoted numbers."""
    return when(
        open_json.type_name(value) != "STRING",
        F.pow(try_variant_get(value, "$", "double"), 2),
    )


def _parse_payloads(messages: DataFrame) -> DataFrame:
    text, record = col("text"), col("record")
    decoded = messages.withColumn("text", decode_utf8(col("payload")))
    rejection_reason = first_true_name(
        utf8=text.isNull(),
        json=record.isNull(),
        not_object=json_text.first_non_whitespace(text) != "{",
    )
    return with_column_evaluated_once(
        decoded.withColumn("record", open_json.parse_column("text")),
        "reason",
        rejection_reason,
    )


def _with_json_lines(parsed: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    is_valid = col("reason").isNull()
    output_columns = {
        "line": when(
            is_valid, open_json.with_fields(col("text"), col("record"), fields)
        ),
        "payload": when(~is_valid, col("payload")),
    }
    return parsed.withColumns(output_columns).drop("text", "record")


def _json_number(number: Column) -> Column:
    """Serialize a number as JSON text, using `null` for non-finite values such as overflows."""
    return coalesce(finite_or_null(number).cast("string"), lit("null"))


def enrich_messages(messages: DataFrame, processed_at: Column) -> DataFrame:
    """Add `line`: the payload as one JSON line with `processed_at` and, for a numeric value, `value_squared`.

    A payload that is not a UTF-8 JSON object gets a `reason` instead. Only rejected messages keep their `payload`.
    """
    square = col("square")
    parsed = _parse_payloads(messages).withColumn(
        "square", squared(open_json.field(col("record"), "value"))
    )
    fields = {
        "processed_at": concat(lit('"'), format_utc(processed_at), lit('"')),
        "value_squared": when(square.isNotNull(), _json_number(square)),
    }
    return _with_json_lines(parsed, fields).drop("square")


def build_purchase_profiles(records: DataFrame) -> DataFrame:
    """Aggregate `purchases`, `total_spent` (finite totals only) and `last_purchase` per `user_id`."""
    return (
        records.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            F.sum(finite_or_null(col("total"))).alias("total_spent"),
            F.max("date").alias("last_purchase"),
        )
    )


def with_profiles(messages: DataFrame, profiles: CountedDataFrame) -> DataFrame:
    """Like `enrich_messages`, but add the three purchase profile fields to `line` via a left join on `user.id`."""
    user_id = open_json.as_integer(
        open_json.field(col("record"), "user", "id"), quoted=True
    )
    joined = broadcast_or_skew_join(
        with_column_evaluated_once(_parse_payloads(messages), "user_id", user_id),
        profiles,
        "user_id",
        "left",
    )
    fields = {
        "purchases": zeroifnull("purchases").cast("string"),
        "total_spent": _json_number(col("total_spent")),
        "last_purchase": coalesce(
            concat(lit('"'), format_utc(col("last_purchase")), lit('Z"')), lit("null")
        ),
    }
    return _with_json_lines(joined, fields).drop("user_id", *fields)
