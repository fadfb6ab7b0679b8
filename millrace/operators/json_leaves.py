"""Flatten nested JSON into one row per leaf, without a shuffle.

Spark expands shallow records level by level in a single pass. Spark expressions cannot loop, so
the rare deeper records are parsed token by token in Python, using a stack instead of recursion.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode_outer,
    lit,
    posexplode_outer,
    replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.functions import json_text, open_json
from millrace.operators.json_fields import parse_json_objects
from millrace.operators.reuse import with_column_evaluated_once
from millrace.session import materialize_and_count

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SCHEMA = pa.schema(
    {
        "line_id": pa.int64(),
        "path": pa.string(),
        "depth": pa.int32(),
        "kind": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
    }
)
MAX_SHALLOW_DEPTH = 5
LEAVES_PER_BATCH = 2_000
TOKEN = re.compile(
    rf"{json_text.STRING}\s*:?|{{\s*}}|\[\s*\]|[{{}}\[\],]|[^\s{{}}\[\],]+"
)


def _expand_one_level(nodes: DataFrame) -> DataFrame:
    """Replace each non-empty object or array with its children. Leaves pass through unchanged."""
    value = col("value")
    name = col("name")
    position = col("position")
    children = nodes.select(
        "*", explode_outer(open_json.members(value)).alias("name", "member")
    )
    children = children.select(
        "*",
        posexplode_outer(value.try_cast("array<variant>")).alias("position", "element"),
    )
    escaped_name = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return children.select(
        "line_id",
        concat_ws("/", "path", escaped_name, position).alias("path"),
        (col("depth") + (name.isNotNull() | position.isNotNull()).cast("int")).alias(
            "depth"
        ),
        coalesce("member", "element", value).alias("value"),
    )


def _extract_shallow_leaves(objects: DataFrame) -> DataFrame:
    value, json_type = col("value"), col("kind")
    nodes = objects.select(
        "line_id",
        lit("").alias("path"),
        lit(0).alias("depth"),
        col("record").alias("value"),
    )
    for _ in range(MAX_SHALLOW_DEPTH):
        nodes = _expand_one_level(nodes)
    leaves = with_column_evaluated_once(
        nodes.where(col("depth") > 0), "kind", open_json.json_type(value)
    )
    value_columns = {
        "text_value": when(
            json_type.isin("string", "boolean"), open_json.as_text(value)
        ),
        "number_value": when(json_type.isin("integer", "number"), value.cast("double")),
    }
    return (
        leaves.withColumns(value_columns)
        .replace("integer", "number", "kind")
        .select(LEAF_SCHEMA.names)
    )


def _content(token: str) -> str:
    """Decode a JSON string token. Unpaired surrogates become `?`, matching Spark."""
    return json.loads(token).encode(errors="replace").decode()


def _parse_leaf_token(token: str) -> tuple[str, str | None, float | None]:
    if token.startswith('"'):
        return "string", _content(token), None
    if token in ("true", "false"):
        return "boolean", token, None
    json_type = {"{": "object", "[": "array", "n": "null"}.get(token[0])
    return (json_type, None, None) if json_type else ("number", None, float(token))


def _iter_leaves(line_id: int, text: str) -> Iterator[tuple]:
    path_stack: list[str | int] = []
    for token in TOKEN.findall(text):
        if token in ("{", "["):
            path_stack.append(0)
        elif token in ("}", "]"):
            path_stack.pop()
        elif token.endswith(":"):
            path_stack[-1] = _content(token[:-1]).replace("~", "~0").replace("/", "~1")
        elif token != ",":
            yield line_id, "/" + "/".join(map(str, path_stack)), len(
                path_stack
            ), *_parse_leaf_token(token)
        elif isinstance(path_stack[-1], int):
            path_stack[-1] += 1


def _extract_leaf_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
    for rows in batched(
        (leaf for line in lines for leaf in _iter_leaves(*line)), LEAVES_PER_BATCH
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(LEAF_SCHEMA)))


def extract_json_leaves(lines: DataFrame) -> DataFrame:
    """Extract the scalars, empty objects and empty arrays from each JSON object line, with their JSON Pointer paths."""
    is_shallow = json_text.is_within_depth(col("line"), MAX_SHALLOW_DEPTH)
    shallow_leaves = _extract_shallow_leaves(
        parse_json_objects(lines.where(is_shallow))
    )
    deep_lines = materialize_and_count(
        parse_json_objects(lines.where(~is_shallow)).select("line_id", "line")
    )
    return (
        shallow_leaves.union(
            deep_lines.rows.mapInArrow(
                _extract_leaf_batches, from_arrow_schema(LEAF_SCHEMA)
            )
        )
        if deep_lines.count
        else shallow_leaves
    )
