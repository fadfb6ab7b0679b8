"""Helpers for schemaless JSON, represented as Spark's VARIANT type.

Unlike a parsed struct, a VARIANT preserves unknown fields and distinguishes a missing field (SQL null)
from an explicit JSON null. It does not preserve number formatting, so it is only used to inspect
records. Output is extracted from the raw JSON text.
"""

import json
from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    forall,
    get,
    is_variant_null,
    isnotnull,
    lit,
    lower,
    map_filter,
    map_values,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampType,
)

from millrace.functions import json_text
from millrace.functions.columns import any_of, bind_once
from millrace.functions.json_text import first_non_whitespace
from millrace.functions.numbers import parse_decimal, parse_integer, parse_number
from millrace.functions.times import parse_iso_time

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON escape sequences for UTF-16 high and low surrogates.
HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
LOW_HALF = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
ANY_SURROGATE = f"(?:{HIGH_HALF}|{LOW_HALF})"
UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{HIGH_HALF}{LOW_HALF}|(?!{ANY_SURROGATE})\\.)*+){ANY_SURROGATE}"
)


def _parse_shallow(text: Column) -> Column:
    # Spark replaces lone surrogates with `?` only after its duplicate-key check, then fails on resulting duplicates.
    may_have_surrogates = text.contains(r"\ud") | text.contains(r"\uD")
    return try_parse_json(
        when(
            may_have_surrogates, regexp_replace(text, UP_TO_LONE_SURROGATE, "$1?")
        ).otherwise(text)
    )


def parse(text: Column) -> Column:
    """Parse JSON text of any depth as a VARIANT, returning null unless it is exactly one valid value.

    Spark's parser is recursive and ignores text after the first value, so anything other than a single shallow
    value is split into layers that must all parse. Only the top layer is returned, with deeper containers left empty.
    """
    layers = transform(
        json_text.split_into_layers(text),
        lambda layer: when(json_text.is_within_depth(layer), _parse_shallow(layer)),
    )
    top_layer = bind_once(
        layers, lambda parsed: when(forall(parsed, isnotnull), parsed[0])
    )
    return when(json_text.is_within_depth(text), _parse_shallow(text)).otherwise(
        top_layer
    )


@lru_cache
def parse_column(name: str) -> Column:
    """Apply `parse` to the named column. Cached to avoid rebuilding the large expression for every batch."""
    return parse(col(name))


def parse_object(text: Column) -> Column:
    """Parse a JSON object as a VARIANT, returning null for any other input."""
    return when(first_non_whitespace(text) == "{", parse(text))


def parse_elements(text: Column) -> Column:
    """Parse a JSON array of any size into structs of raw `text` and parsed `record`; null if not a valid array."""
    raw_elements = json_text.parts(text)
    elements = transform(
        raw_elements,
        lambda element: struct(element.alias("text"), parse(element).alias("record")),
    )
    valid_elements = bind_once(
        elements, lambda parsed: when(forall(parsed["record"], isnotnull), parsed)
    )
    return when(
        (first_non_whitespace(text) == "[") & json_text.trimmed(text).endswith("]"),
        valid_elements,
    )


def _path(field_names: tuple[str, ...]) -> str:
    return "$" + "".join(f'["{name}"]' for name in field_names)


def field(record: Column, *field_names: str) -> Column:
    """Return the value at a case-sensitive field path. The result is SQL null only if the field is missing."""
    return try_variant_get(record, _path(field_names), "variant")


def as_text(value: Column, *field_names: str) -> Column:
    """Return strings unquoted and other values as JSON text, or null if the value is missing or JSON null."""
    return try_variant_get(value, _path(field_names), "string")


def members(value: Column) -> Column:
    """Convert an object to a map of field names to values, returning null for non-objects."""
    return try_variant_get(value, "$", "map<string, variant>")


def field_in_any_case(record: Column, name: str) -> Column:
    """Return the value of the first field that matches `name` case-insensitively."""
    return get(
        map_values(
            map_filter(members(record), lambda key, _: lower(key) == name.lower())
        ),
        0,
    )


def is_present(value: Column) -> Column:
    """Check whether the value is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def type_name(value: Column) -> Column:
    """Return the value's Spark type name, omitting nested schemas to avoid a stack overflow on deep containers."""
    return (
        when(try_variant_get(value, "$", "struct<>").isNotNull(), "OBJECT")
        .when(try_variant_get(value, "$", "array<struct<>>").isNotNull(), "ARRAY")
        .otherwise(schema_of_variant(value))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: integer (64-bit, no fraction or exponent), number, string, boolean, object, array or null."""
    json_types = {
        "BIG": "integer",
        "DEC": "number",
        "DOU": "number",
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
        "VOI": "null",
    }
    type_by_prefix = create_map(
        *[lit(text) for pair in json_types.items() for text in pair]
    )
    return type_by_prefix[substring(type_name(value), 1, 3)]


def as_integer(value: Column, *, quoted: bool = False) -> Column:
    """Return a 64-bit JSON integer, or null for other values. With `quoted`, also parse integer strings."""
    integer = when(type_name(value) == "BIGINT", try_variant_get(value, "$", "bigint"))
    return (
        integer.when(type_name(value) == "STRING", parse_integer(as_text(value)))
        if quoted
        else integer
    )


def as_number(value: Column, *, quoted: bool = False) -> Column:
    """Return a JSON number as a double, or null for other values. With `quoted`, also parse numeric strings."""
    is_string_or_boolean = type_name(value).isin("STRING", "BOOLEAN")
    number = when(~is_string_or_boolean, try_variant_get(value, "$", "double"))
    return number.otherwise(parse_decimal(as_text(value))) if quoted else number


def cast_to_type(value: Column, data_type: DataType) -> Column:
    """Cast the value to `data_type`, returning null on failure. Numeric strings cast to numbers; booleans do not."""
    if isinstance(data_type, IntegralType):
        return as_integer(value, quoted=True).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return parse_number(as_text(value), data_type)
    if isinstance(data_type, FractionalType):
        return as_number(value, quoted=True).cast(data_type)
    if isinstance(data_type, TimestampType):
        return parse_iso_time(as_text(value))
    return value.try_cast(data_type)


def as_raw_text(value: Column, raw_text: Column) -> Column:
    """Like `as_text`, but return `raw_text` for non-string values to preserve their original formatting."""
    return when(type_name(value) == "STRING", as_text(value)).when(
        is_present(value), raw_text
    )


def field_as_raw_text(text: Column, record: Column, name: str) -> Column:
    """Apply `as_raw_text` to a top-level field of an object. `record` is the parsed form of `text`."""
    return as_raw_text(
        field(record, name), json_text.get_member_value(json_text.members(text), name)
    )


def with_fields(text: Column, record: Column, fields: Mapping[str, Column]) -> Column:
    """Set top-level `fields` on an object and return it as a single line of JSON.

    Each value is JSON text, or null to leave that field unchanged. `record` is the parsed form of `text`.
    Other members keep their raw text, and the object is only split if an existing field must be replaced.
    """

    def should_keep(member: Column) -> Column:
        return ~any_of(
            (json_text.member_name(member) == name) & value.isNotNull()
            for name, value in fields.items()
        )

    has_conflict = any_of(
        field(record, name).isNotNull() & value.isNotNull()
        for name, value in fields.items()
    )
    # The existing members span from the first quote to the last brace; an empty object has none.
    all_members = regexp_extract_all(text, lit(r'(?s)(".*)\}'), 1)
    retained_members = when(
        has_conflict, F.filter(json_text.parts(text), should_keep)
    ).otherwise(all_members)
    new_members = [
        concat(lit(json.dumps(name) + ":"), value) for name, value in fields.items()
    ]
    return json_text.to_single_line(
        concat(lit("{"), concat_ws(",", retained_members, *new_members), lit("}"))
    )
