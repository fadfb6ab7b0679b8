"""Tests for flattening, conforming and splitting typed tables."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from millrace.operators import screening, shape
from millrace.schemas import EVENT_SCHEMA, build_schema
from tests.samples import event, make_raw_lines
from tests.support import timestamp_at, to_sorted_tuples, column, table


def test_flattens_one_struct_level_with_special_characters_in_names(spark):
    schema = "`a.b` struct<`c d`: int, e: struct<f: int>>, g array<struct<h: int>>"
    flattened_df = shape.flatten_structs(
        table(spark, schema, [((1, (2,)), [(3,)]), (None, None)])
    )
    assert flattened_df.columns == ["a.b_c d", "a.b_e", "g"]
    assert to_sorted_tuples(flattened_df) == [(1, (2,), ((3,),)), (None, None, None)]


@pytest.mark.parametrize(
    ("reshape", "schema"),
    [
        (shape.flatten_structs, "user struct<id: int>, USER_ID int"),
        (shape.normalize_names, "`User ID` int, user_id int"),
        (
            lambda df: shape.conform_to_schema(df, EVENT_SCHEMA),
            "user_id int, USER_ID int",
        ),
    ],
)
def test_rejects_column_name_collisions(spark, reshape, schema):
    with pytest.raises(ValueError, match="user_id"):
        reshape(table(spark, schema, []))


def test_conform_to_schema_is_case_insensitive_and_idempotent(spark):
    df = table(
        spark,
        "extra int, Timestamp string, USER_ID int, value string",
        [(1, "2024-01-01", 2, "free")],
    )
    conformed_df = shape.conform_to_schema(df, EVENT_SCHEMA)
    assert conformed_df.dtypes == table(spark, EVENT_SCHEMA, []).dtypes
    assert (
        to_sorted_tuples(conformed_df)
        == to_sorted_tuples(shape.conform_to_schema(conformed_df, EVENT_SCHEMA))
        == [(None, timestamp_at(), 2, *[None] * 9)]
    )


def test_split_by_required_columns_preserves_all_rows_including_duplicates(spark):
    df = table(
        spark,
        "a int, b string",
        [(1, ""), (1, ""), (None, "x"), (None, "x"), (None, None)],
    )
    complete_df, incomplete_df = shape.split_by_required_columns(df, ["a", "b"])
    assert to_sorted_tuples(incomplete_df.drop("missing")) == to_sorted_tuples(
        df.exceptAll(complete_df)
    )
    assert column(incomplete_df, "missing") == ["a", "a", "a,b"]


def test_first_failed_check_determines_rejection_reason(spark):
    # The malformed lines are synthetic.
    expected = {
        "[]": "corrupt",
        event(event_type=None, timestamp="junk"): "missing_field",
        event(timestamp="junk", value="free"): "bad_timestamp",
        event(value=True): "bad_cast",
        event(event_id=1.0): "bad_cast",
        event(event_id="1", event_type="", value="1e2", user="name"): None,
    }
    validated_df = screening.validate_lines(
        make_raw_lines(spark, *expected, None, " \t")
    )
    assert dict(validated_df.select("line", "reason").collect()) == expected


def test_validate_lines_casts_to_arbitrary_catalog_types(spark):
    extra_schema = StructType.fromDDL(
        "props_k tinyint, price decimal(5, 2), tags array<string>, is_new boolean"
    )
    valid_line = event(props={"k": "7"}, price=1.25, tags=["a"], is_new=True)
    validated_df = screening.validate_lines(
        make_raw_lines(spark, valid_line, event(props={"k": 300})),
        build_schema(EVENT_SCHEMA, extra_schema),
    )
    assert to_sorted_tuples(
        validated_df.select("reason", *[f"event.{name}" for name in extra_schema.names])
    ) == [
        ("bad_cast", None, None, None, None),
        (None, 7, Decimal("1.25"), ("a",), True),
    ]


def test_rejects_all_rows_when_timestamp_column_is_missing(spark):
    validated_df = screening.validate_table(
        table(spark, "event_type string, other int", [("view", None)])
    )
    assert to_sorted_tuples(validated_df.select("reason", "line")) == [
        ("missing_field", '{"event_type":"view","other":null}')
    ]
