"""Validate events before they are written to the lake.

Validation adds two columns to its input. `event` is the row cast to the lake schema. `reason` is null
for a valid event, and otherwise the first of `corrupt`, `missing_field`, `bad_timestamp` and `bad_cast`
that applies. It runs in a single pass without a shuffle or schema inference, and also works on streams.
"""

from collections.abc import Callable
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import DataType, StructType

from millrace.functions import json_text, open_json
from millrace.functions.columns import any_of, bind_once, first_true_name, named
from millrace.functions.payloads import encode_json, decode_utf8
from millrace.functions.times import date_parts, from_epoch_millis, parse_iso_time
from millrace.operators.reuse import with_column_evaluated_once
from millrace.operators.shape import conformed_columns, flatten_structs, match_columns
from millrace.run import Run
from millrace.schemas import (
    DATE_PARTS_SCHEMA,
    EVENT_SCHEMA,
    RAW_LINE_SCHEMA,
    REQUIRED_FIELDS,
    AUDIT_SCHEMA,
    TEXT,
)

TimestampParser = Callable[[Column], Column]


def iso_time(value: Column) -> Column:
    """Parse an event's timestamp field as an ISO 8601 string."""
    return parse_iso_time(open_json.as_text(value))


def epoch_millis_time(value: Column) -> Column:
    """Parse an event's timestamp field as unquoted epoch milliseconds."""
    return from_epoch_millis(open_json.as_integer(value))


def get_producer_schema(target_schema: StructType) -> StructType:
    """Return the lake columns supplied by producers, excluding the audit and date columns added by curation."""
    return StructType(
        [
            field
            for field in target_schema
            if field.name not in AUDIT_SCHEMA.names + DATE_PARTS_SCHEMA.names
        ]
    )


def flattened_field(record: Column, name: str) -> Column:
    """Look up a field as if the record were flattened one level: `user_id` matches `user_id` or `user.id`.

    Standard event columns are case-sensitive. Catalogs often lowercase the other columns, so those fall back
    to a case-insensitive match if the exact name is absent.
    """
    paths = [
        (name,),
        *[(name[:i], name[i + 1 :]) for i in range(1, len(name) - 1) if name[i] == "_"],
    ]
    candidates = [open_json.field(record, *path) for path in paths]
    if name not in EVENT_SCHEMA.names:
        candidates += [
            reduce(open_json.field_in_any_case, path, record) for path in paths
        ]
    return coalesce(*candidates)


def _extract_raw_fields(line: Column, fields: Column, names: list[str]) -> Column:
    """Return a struct of the fields as raw text. The line is only tokenized if a field has a non-string value."""

    def extract_from_members(members: Column) -> Column:
        def get_raw_value(name: str) -> Column:
            return coalesce(
                *[
                    json_text.get_member_value(members, name, any_case=ignore_case)
                    for ignore_case in (False, True)
                ]
            )

        return struct(
            *[
                open_json.as_raw_text(fields[name], get_raw_value(name)).alias(name)
                for name in names
            ]
        )

    has_non_string = any_of(
        ~open_json.type_name(fields[name]).isin("STRING", "VOID") for name in names
    )
    strings = struct(*[open_json.as_text(fields[name]).alias(name) for name in names])
    return when(
        has_non_string,
        bind_once(json_text.flattened_members(line), extract_from_members),
    ).otherwise(strings)


def _first_rejection_reason(
    is_corrupt: Column, presence_checks: dict[str, Column]
) -> Column:
    event = col("event")
    return first_true_name(
        corrupt=is_corrupt,
        missing_field=any_of(~presence_checks[name] for name in REQUIRED_FIELDS),
        bad_timestamp=event["timestamp"].isNull(),
        bad_cast=any_of(
            event[name].isNull() & is_present
            for name, is_present in presence_checks.items()
        ),
    )


class _ValidationExpressions(NamedTuple):
    """Column expressions that parse and validate a `line`. Each references the preceding ones by name."""

    record: Column
    given: Column
    texts: Column
    event: Column
    reason: Column


@lru_cache
def _build_validation_expressions(
    columns: tuple[tuple[str, DataType], ...], read_time: TimestampParser
) -> _ValidationExpressions:
    """Build the validation expressions. Cached to avoid repeating thousands of JVM calls for every micro-batch."""
    line = col("line")
    record = col("record")
    fields = col("given")
    raw_fields = col("texts")
    names = [name for name, _ in columns]
    text_names = [name for name, data_type in columns if data_type == TEXT]

    def cast_field(name: str, data_type: DataType) -> Column:
        if name == "timestamp":
            return read_time(fields[name])
        return (
            raw_fields[name]
            if data_type == TEXT
            else open_json.cast_to_type(fields[name], data_type)
        )

    return _ValidationExpressions(
        record=open_json.parse_object(line),
        given=struct(*[flattened_field(record, name).alias(name) for name in names]),
        texts=_extract_raw_fields(
            line, fields, sorted({*text_names, *REQUIRED_FIELDS})
        ),
        event=struct(
            *[cast_field(name, data_type).alias(name) for name, data_type in columns]
        ),
        reason=_first_rejection_reason(
            record.isNull(),
            {name: open_json.is_present(fields[name]) for name in names},
        ),
    )


def validate_lines(
    lines: DataFrame,
    target_schema: StructType = EVENT_SCHEMA,
    read_time: TimestampParser = iso_time,
) -> DataFrame:
    """Validate the JSON text in `line`. Null and blank lines are dropped."""
    exprs = _build_validation_expressions(
        tuple(
            (field.name, field.dataType) for field in get_producer_schema(target_schema)
        ),
        read_time,
    )
    validated = lines.filter(col("line").rlike(r"\S")).withColumn(
        "record", exprs.record
    )
    validated = with_column_evaluated_once(validated, "given", exprs.given).withColumn(
        "texts", exprs.texts
    )
    validated = with_column_evaluated_once(validated, "event", exprs.event)
    raw_cols = {name: col("texts")[name] for name in REQUIRED_FIELDS}
    return (
        with_column_evaluated_once(validated, "reason", exprs.reason)
        .withColumns(raw_cols)
        .drop("record", "given", "texts")
    )


def validate_table(
    df: DataFrame, target_schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Flatten a typed table one level and validate it. Rows are serialized to `line` so rejected rows lose no data."""
    flattened = flatten_structs(df)
    producer_schema = get_producer_schema(target_schema)
    matches = match_columns(flattened.schema, producer_schema)
    source_cols = [
        (named(matches[name].name) if name in matches else lit(None)).alias(name)
        for name in producer_schema.names
    ]
    validated = flattened.select(
        *[
            lit(None).cast(field.dataType).alias(field.name)
            for field in RAW_LINE_SCHEMA
            if field.name != "line"
        ],
        struct("*").alias("row"),
        struct(*source_cols).alias("given"),
        struct(*conformed_columns(flattened.schema, producer_schema)).alias("event"),
    )
    fields = col("given")
    rejection_reason = _first_rejection_reason(
        lit(False), {name: fields[name].isNotNull() for name in producer_schema.names}
    )
    raw_cols = {
        "line": encode_json(col("row")),
        **{name: fields[name].cast("string") for name in REQUIRED_FIELDS},
    }
    return (
        with_column_evaluated_once(validated, "reason", rejection_reason)
        .withColumns(raw_cols)
        .drop("row", "given")
    )


def require_event_id(validated: DataFrame) -> DataFrame:
    """Reject otherwise valid events with no `event_id` as `missing_id`, since they cannot be matched with the lake."""
    return validated.withColumn(
        "reason",
        coalesce("reason", first_true_name(missing_id=col("event.event_id").isNull())),
    )


def clear_valid_event_text(validated: DataFrame) -> DataFrame:
    """Null out the raw text of valid events. Only rejected rows need it, and it would dominate the cache size."""
    is_rejected = col("reason").isNotNull()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in ("line", *REQUIRED_FIELDS)}
    )


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("reason").isNull())


def to_lake_rows(
    events: DataFrame, target_schema: StructType, run: Run, *extra_cols: str
) -> DataFrame:
    """Project valid events to the target schema plus `extra_cols`, adding audit columns and event-time date parts."""
    event = col("event")
    derived_cols = run.stamps() | date_parts(event["timestamp"])
    values = {
        field: derived_cols.get(field.name, event[field.name])
        for field in target_schema
    }
    return events.select(
        *[
            value.cast(field.dataType).alias(field.name)
            for field, value in values.items()
        ],
        *extra_cols,
    )


def to_quarantine_rows(validated: DataFrame, run: Run) -> DataFrame:
    """Return the rejected lines as received, with audit columns added."""
    rejected = validated.filter(col("reason").isNotNull()).withColumns(run.stamps())
    return rejected.select(
        *RAW_LINE_SCHEMA.names, *AUDIT_SCHEMA.names, "reason", *REQUIRED_FIELDS
    )


def parse_message_events(messages: DataFrame) -> DataFrame:
    """Replace each stream message's payload with its event columns, dropping messages that fail validation."""
    envelope_cols = [name for name in messages.columns if name != "payload"]
    validated = validate_lines(
        messages.select(*envelope_cols, decode_utf8(col("payload")).alias("line"))
    )
    return filter_valid_events(validated).select(*envelope_cols, "event.*")
