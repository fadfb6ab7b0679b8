"""Tests that cached expressions resolve against the catalog schema and DataFrame they are used with."""

from pyspark.sql.types import ArrayType

from millrace.operators.screening import validate_lines
from millrace.schemas import BIGINT, EVENT_SCHEMA, TEXT, build_schema
from tests.samples import make_raw_lines
from tests.support import to_sorted_tuples

LINE_TEMPLATE = '{"event_type": "view", "timestamp": "2024-01-01", "event_id": %d, "extra": [{"qty": 2}]}'


def test_validation_picks_up_changed_column_type(spark):
    def parse_extra_as(data_type) -> list[tuple]:
        return to_sorted_tuples(
            validate_lines(
                make_raw_lines(spark, LINE_TEMPLATE % 1),
                build_schema(EVENT_SCHEMA, extra=data_type),
            ).select("event.extra", "reason")
        )

    assert parse_extra_as(TEXT) == [('[{"qty": 2}]', None)]
    assert parse_extra_as(ArrayType(build_schema(qty=BIGINT))) == [(((2,),), None)]


def test_two_validations_in_one_plan_resolve_independently(spark):
    left_df, right_df = (
        validate_lines(make_raw_lines(spark, LINE_TEMPLATE % event_id))
        for event_id in (1, 2)
    )
    assert to_sorted_tuples(
        left_df.join(right_df, "event_type").select(
            left_df["event.event_id"], right_df["event.event_id"]
        )
    ) == [(1, 2)]
