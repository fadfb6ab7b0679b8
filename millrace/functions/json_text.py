"""Split JSON text of any size and depth without parsing its values, preserving their raw text.

Shallow JSON is split with a regex. Deeply nested JSON is split at its brackets, and nesting depth is computed
with array functions to avoid recursion.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_parse_json,
    when,
)

from millrace.functions.columns import bind_once

WHITESPACE = " \t\r\n"
LAYER_DEPTH = 16
# This character cannot appear unescaped in valid JSON, so it is safe to use as a delimiter.
SPLIT_MARKER = "\x01"

# All quantifiers are possessive to avoid a regex stack overflow on long input.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
SCALAR = rf"{STRING}|[-+.\deE]++|true|false|null"
UP_TO_BRACKET = rf'(?s)(?:[^"{{}}\[\]]++|{STRING})*+(?:[{{}}\[\]]|.*+)'


def _container_pattern(max_depth: int) -> str:
    """Build a regex that matches an array or object nested at most `max_depth` levels deep."""
    nested_pattern = f"|{_container_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return rf'[{{\[](?:[^"{{}}\[\]]++|{STRING}{nested_pattern})*+[}}\]]'


def trimmed(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace."""
    return btrim(text, lit(WHITESPACE))


def first_non_whitespace(text: Column) -> Column:
    """Return the first non-whitespace character, which identifies the value's type in valid JSON."""
    return regexp_extract(text, f"[^{WHITESPACE}]", 0)


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. Valid JSON only has raw line breaks between tokens, so values are unchanged."""
    return replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def is_within_depth(text: Column, max_depth: int = LAYER_DEPTH + 1) -> Column:
    """Check whether the text looks like a single JSON value nested at most `max_depth` levels deep."""
    return text.rlike(
        rf"\A[ \t\r\n]*+(?:{_container_pattern(max_depth)}|{SCALAR})[ \t\r\n]*+\z"
    )


def _opens_container(segment: Column) -> Column:
    return segment.endswith("{") | segment.endswith("[")


def _transform_with_depth(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Split the text after each bracket and call `func` with each segment, its index and its nesting depth."""

    def add_depths(segments: Column) -> Column:
        # Depth is preceding opens minus preceding closes. Of the earlier segments, n are the same kind as this one.
        opening = F.filter(segments, lambda segment: _opens_container(segment["text"]))
        closing = F.filter(segments, lambda segment: ~_opens_container(segment["text"]))
        return concat(
            transform(
                opening,
                lambda segment, n: segment.withField("depth", 2 * n - segment["place"]),
            ),
            transform(
                closing,
                lambda segment, n: segment.withField("depth", segment["place"] - 2 * n),
            ),
        )

    raw_segments = regexp_extract_all(text, lit(UP_TO_BRACKET), 0)
    indexed_segments = transform(
        raw_segments,
        lambda segment, index: struct(index.alias("place"), segment.alias("text")),
    )
    sorted_segments = sort_array(bind_once(indexed_segments, add_depths))
    return transform(
        sorted_segments,
        lambda segment: func(segment["text"], segment["place"], segment["depth"]),
    )


def split_into_layers(text: Column) -> Column:
    """Split the text into shallow layers that are all valid JSON if and only if the input is.

    Containers moved to a deeper layer are replaced with empty containers in the parent layer.
    """

    def assign_to_layers(segment: Column, index: Column, depth: Column) -> Column:
        layer = ((depth - 1) / LAYER_DEPTH).cast("int")
        bracket = substring(segment, -1, 1)
        starts_layer = (
            _opens_container(segment) & (depth > 0) & (depth % LAYER_DEPTH == 0)
        )
        parent_text = concat_ws(
            "", segment, when(starts_layer, translate(bracket, "{[", "}]"))
        )
        child_text = when(starts_layer, concat(lit(SPLIT_MARKER), bracket))
        return array(
            *[
                struct(layer + offset, index, part.alias("text"))
                for offset, part in enumerate([parent_text, child_text])
            ]
        )

    segments_by_layer = sort_array(
        flatten(_transform_with_depth(text, assign_to_layers))
    )["text"]
    return when(
        ~text.contains(SPLIT_MARKER),
        split(array_join(segments_by_layer, ""), SPLIT_MARKER),
    )


def parts(text: Column) -> Column:
    """Split a JSON container on its top-level commas into array elements or object members."""

    def mark_top_level_commas(segment: Column, _: Column, depth: Column) -> Column:
        return when(
            depth == 0,
            regexp_replace(
                segment, rf'\G((?:[^",]++|{STRING})*+),', f"$1{SPLIT_MARKER}"
            ),
        ).otherwise(segment)

    def split_content(content: Column) -> Column:
        part_pattern = (
            rf'((?:[^",{{}}\[\]]++|{STRING}|{_container_pattern(LAYER_DEPTH)})*+),'
        )
        shallow_parts = regexp_extract_all(concat(content, lit(",")), lit(part_pattern))
        deep_parts = split(
            array_join(_transform_with_depth(content, mark_top_level_commas), ""),
            SPLIT_MARKER,
        )
        case_expr = when(first_non_whitespace(content) == "", array()).when(
            is_within_depth(text), shallow_parts
        )
        return case_expr.when(~content.contains(SPLIT_MARKER), deep_parts)

    return transform(
        bind_once(regexp_extract(text, r"(?s)[{\[](.*)[}\]]|[{\[]", 1), split_content),
        trimmed,
    )


def member_name(member: Column) -> Column:
    """Extract the name of an object member."""
    return try_parse_json(regexp_extract(member, STRING, 0)).cast("string")


def member_value(member: Column) -> Column:
    """Extract the value of an object member as raw JSON text."""
    return regexp_replace(member, rf"\A{STRING}\s*+:\s*+", "")


def members(text: Column) -> Column:
    """Return an object's members as structs of `name` and raw JSON `value`, or null for non-objects."""
    pairs = transform(
        parts(text),
        lambda part: struct(
            member_name(part).alias("name"), member_value(part).alias("value")
        ),
    )
    return when(first_non_whitespace(text) == "{", pairs)


def flattened_members(text: Column) -> Column:
    """Return an object's `members`, followed by those of its direct child objects, named `parent_child`."""

    def get_child_members(parent: Column) -> Column:
        def add_parent_prefix(child: Column) -> Column:
            return child.withField(
                "name", concat_ws("_", parent["name"], child["name"])
            )

        return coalesce(transform(members(parent["value"]), add_parent_prefix), array())

    return bind_once(
        members(text),
        lambda top_level: concat(
            top_level, flatten(transform(top_level, get_child_members))
        ),
    )


def get_member_value(pairs: Column, name: str, *, any_case: bool = False) -> Column:
    """Look up `name` in the output of `members` and return the first matching value."""
    matches = F.filter(
        pairs,
        lambda pair: (
            lower(pair["name"]) == name.lower() if any_case else pair["name"] == name
        ),
    )
    return get(matches, 0)["value"]
