"""Encode rows as outgoing messages and read sharded streams in order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions import json_text, open_json
from millrace.functions.columns import first_true_name
from millrace.functions.payloads import encode_json, routing_key
from millrace.operators.reuse import with_column_evaluated_once
from millrace.operators.unnest import unnest
from millrace.schemas import REQUEST_POSITION_SCHEMA, STREAM_POSITION_SCHEMA


def explode_publish_requests(requests: DataFrame) -> DataFrame:
    """Explode publish requests into one row per non-null record."""
    records = unnest(
        requests.select("request_id", "records"),
        "request_id",
        "records",
        "position",
        "record",
    )
    return records.filter(col("record").isNotNull()).select("record.*")


def get_rejection_reason(key: Column, body: Column, max_bytes: int | None) -> Column:
    """Return `empty_key` or `too_large` if a message cannot be sent, otherwise null."""
    is_too_large = lit(False) if max_bytes is None else octet_length(body) > max_bytes
    return first_true_name(empty_key=key == "", too_large=is_too_large)


def encode_messages(
    records: DataFrame, key: Column, max_bytes: int | None = None
) -> DataFrame:
    """Encode each record as a routing `key` and a JSON `body` of all its columns, with a `reason` if rejected."""
    messages = records.select(
        routing_key(key).alias("key"), encode_json(struct("*")).alias("body")
    )
    return messages.withColumn(
        "reason", get_rejection_reason(col("key"), col("body"), max_bytes)
    )


def encode_document_messages(
    requests: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Like `encode_messages`, for the schemaless `records` in each JSON `body`, with `object_key` and `position`.

    Positions are zero-based. Non-object elements get the reason `not_object`. A document that is not an object,
    or whose `records` is neither an array nor null, yields one row with the reason `request`.
    """
    body = col("body")
    request = col("request")
    record = col("record")
    is_malformed = col("is_damaged")
    records_type = coalesce(
        open_json.json_type(open_json.field(request, "records")), lit("null")
    )
    records_json = when(
        records_type == "array",
        json_text.get_member_value(json_text.members(body), "records"),
    )
    parsed = with_column_evaluated_once(
        requests, "request", open_json.parse_object(body)
    )
    parsed = with_column_evaluated_once(parsed, "listed", records_json)
    parsed = parsed.withColumn(
        "is_damaged", request.isNull() | ~records_type.isin("array", "null")
    )
    record_texts = when(is_malformed, array(body)).otherwise(
        json_text.parts(col("listed"))
    )
    record_arrays = with_column_evaluated_once(parsed, "texts", record_texts).select(
        "object_key", is_malformed, "texts"
    )
    elements = unnest(record_arrays, "object_key", "texts", "position", "body")

    key = routing_key(open_json.field_as_raw_text(body, record, "event_type"))
    keyed = with_column_evaluated_once(
        elements.withColumn("record", open_json.parse_object(body)), "key", key
    )
    parse_error = first_true_name(request=is_malformed, not_object=record.isNull())
    reason = coalesce(parse_error, get_rejection_reason(col("key"), body, max_bytes))
    return keyed.select("object_key", "position", "key", body, reason.alias("reason"))


def to_outgoing_messages(df: DataFrame, key: Column, body: Column) -> DataFrame:
    """Build messages with a key, a binary value and any source position: `origin` (stream) or `request`."""

    def build_position(schema: StructType) -> Column:
        return (
            struct(*schema.names)
            if set(schema.names) <= set(df.columns)
            else lit(None).cast(schema)
        )

    positions = build_position(STREAM_POSITION_SCHEMA).alias("origin"), build_position(
        REQUEST_POSITION_SCHEMA
    ).alias("request")
    return df.select(key.alias("key"), body.cast("binary").alias("value"), *positions)


def take_oldest(messages: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` messages overall, ordered by shard then sequence number, with a one-based `position`."""
    order_by = ("shard", "sequence_no")
    return (
        messages.orderBy(*order_by)
        .limit(limit)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
