"""Ingestion routing: split pushed batches into messages and assign each message exactly one route."""

import json
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    coalesce,
    col,
    concat,
    exists,
    lit,
    transform,
    when,
)

from millrace.functions import json_text, open_json
from millrace.functions.columns import any_of, bind_once, first_true_name
from millrace.functions.paths import HASHED_VALUE_PREFIX, safe_partition_value
from millrace.functions.payloads import decode_base64, decode_utf8
from millrace.operators.reuse import with_column_evaluated_once
from millrace.operators.unnest import unnest
from millrace.schemas import DEAD_LETTER_SCHEMA, REQUIRED_FIELDS

# (legacy name, current name) pairs for fields sent by older producers. Earlier pairs take precedence.
LEGACY_FIELD_RENAMES = (
    ("type", "event_type"),
    ("Event_Type", "event_type"),
    ("ts", "timestamp"),
)


def unnest_batches(batches: DataFrame) -> DataFrame:
    """Return one row per message with its `position` in the batch and its base64 `data`."""
    message_arrays = batches.select(
        "batch_id", "received_at", col("records.kinesis.data").alias("messages")
    )
    return unnest(message_arrays, "batch_id", "messages", "position", "data")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode `data` into bytes (`content`), `text` and JSON (`record`); each is null if its step fails."""
    return (
        messages.withColumn("content", decode_base64(col("data")))
        .withColumn("text", decode_utf8(col("content")))
        .withColumn("record", open_json.parse_column("text"))
    )


def is_missing_required_field(
    record: Column, required: Sequence[str] = REQUIRED_FIELDS
) -> Column:
    """Check whether a required field is absent. Values are not validated yet, so null and malformed ones pass."""
    return any_of(open_json.field(record, name).isNull() for name in required)


def _extract_raw_type(text: Column, record: Column) -> Column:
    return coalesce(
        open_json.field_as_raw_text(text, record, "event_type"), lit("unknown")
    )


@cache
def _decoded_raw_type() -> Column:
    return _extract_raw_type(col("text"), col("record"))


def route_messages(
    messages: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Replace `data` with the message's `route`, `reason`, `raw_type` and `payload`.

    Objects with all required fields are routed to `raw`; other objects, arrays and strings to `invalid`;
    and everything else to `error`. `payload` is the decoded text, or the original `data` if decoding fails.
    """
    content = col("content")
    text = col("text")
    record = col("record")
    reason = col("reason")
    rejection_reason = first_true_name(
        base64=content.isNull(),
        utf8=text.isNull(),
        json=record.isNull(),
        not_object=~json_text.first_non_whitespace(text).isin("{", "[", '"'),
        schema=is_missing_required_field(record, required),
    )
    routing_cols = {
        "route": when(reason.isNull(), "raw")
        .when(reason == "schema", "invalid")
        .otherwise("error"),
        "raw_type": when(reason.isNull(), _decoded_raw_type()),
        "payload": coalesce(text, "data"),
    }
    validated = with_column_evaluated_once(
        decode_messages(messages), "reason", rejection_reason
    )
    return validated.withColumns(routing_cols).drop("data", "content", "text", "record")


def route_batches(
    batches: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Unnest the batches and route each message."""
    return route_messages(unnest_batches(batches), required)


def route_requests(
    documents: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Route each message in request documents of the form `{"Records": [{"kinesis": {"data": ...}}]}`.

    Each document is one batch, identified by its `file_id`. If it is not a JSON object, or its `Records` is neither
    an array nor null, the whole document is routed to `error` with the reason `request`.
    """
    request = col("request")
    messages = col("messages")
    malformed_body = col("damaged")
    records = open_json.field(request, "Records")
    data = transform(
        records.try_cast("array<variant>"),
        lambda record: open_json.as_text(record, "kinesis", "data"),
    )
    is_malformed = request.isNull() | (
        messages.isNull() & open_json.is_present(records)
    )
    parsed = with_column_evaluated_once(
        documents, "request", open_json.parse_object(col("body"))
    )
    message_arrays = with_column_evaluated_once(parsed, "messages", data).select(
        col("file_id").alias("batch_id"),
        col("uploaded_at").alias("received_at"),
        when(is_malformed, coalesce("body", lit(""))).alias("damaged"),
        when(is_malformed, array(lit(None))).otherwise(messages).alias("messages"),
    )
    routed = route_messages(
        unnest(message_arrays, "batch_id", "messages", "position", "data"), required
    )
    reason = when(malformed_body.isNotNull(), "request").otherwise(col("reason"))
    return routed.withColumns(
        {"reason": reason, "payload": coalesce(malformed_body, "payload")}
    ).drop("damaged")


def raw_events(routed: DataFrame) -> DataFrame:
    """Return the accepted messages in raw zone format: the original payload on a single line."""
    return routed.filter(col("route") == "raw").select(
        json_text.to_single_line(col("payload")).alias("line"),
        safe_partition_value(col("raw_type")).alias("raw_type"),
    )


def restore_raw_types(raw_df: DataFrame) -> DataFrame:
    """Restore the original `raw_type` of stored raw events, including values hashed to form a safe partition path."""
    line = col("line")
    partition_value = coalesce("raw_type", lit(""))
    parsed_type = bind_once(
        open_json.parse(line), lambda record: _extract_raw_type(line, record)
    )
    return raw_df.withColumn(
        "raw_type",
        when(partition_value.startswith(HASHED_VALUE_PREFIX), parsed_type).otherwise(
            partition_value
        ),
    )


def select_dead_letters(routed: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns needed to inspect and replay them."""
    return routed.filter(col("route") != "raw").select(*DEAD_LETTER_SCHEMA.names)


def reroute_with_renames(
    dead_letters: DataFrame, renames: Sequence[tuple[str, str]] = LEGACY_FIELD_RENAMES
) -> DataFrame:
    """Reroute objects rejected for a missing field, after applying each rename whose new name is absent."""
    members = col("members")

    def apply_rename(old_name: str, new_name: str) -> Column:
        def rename_member(member: Column) -> Column:
            renamed = concat(
                lit(json.dumps(new_name) + ":"), json_text.member_value(member)
            )
            return when(json_text.member_name(member) == old_name, renamed).otherwise(
                member
            )

        has_new_name = exists(
            members, lambda member: json_text.member_name(member) == new_name
        )
        return when(has_new_name, members).otherwise(transform(members, rename_member))

    objects = dead_letters.filter(
        (col("reason") == "schema")
        & (json_text.first_non_whitespace(col("payload")) == "{")
    )
    objects = with_column_evaluated_once(
        objects, "members", json_text.parts(col("payload"))
    )
    for old_name, new_name in renames:
        objects = objects.withColumn("members", apply_rename(old_name, new_name))
    encoded_payload = base64(
        concat(lit("{"), array_join(members, ","), lit("}")).cast("binary")
    )
    return route_messages(objects.withColumn("data", encoded_payload).drop("members"))
