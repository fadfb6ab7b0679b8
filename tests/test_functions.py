"""Example-based and property-based tests for column expressions. All malformed input is synthetic."""

import csv
import io
import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, lit, parse_json, transform

from millrace.functions import csv_text, numbers, open_json, paths, times
from tests.support import timestamp_at, table

property_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, texts) -> dict:
    result_df = table(spark, "text string", [(text,) for text in texts]).select(
        "text", expression(col("text"))
    )
    return {
        text: value.astimezone(UTC) if isinstance(value, datetime) else value
        for text, value in result_df.collect()
    }


def test_parse_iso_time_accepts_only_valid_timestamps(spark):
    expected = {
        "2024-01-01": timestamp_at(),
        "2024-01-01 00:30:00": timestamp_at(30),
        "2024-01-01T00:00:00.000001Z": timestamp_at(microseconds=1),
        "2024-01-31T23:30:00-05:00": timestamp_at(30, days=31, hours=4),
    } | dict.fromkeys(
        [
            "",
            "now",
            "2024",
            "2023-02-29",
            "2024-01-01T00:00:60",
            "2024-01-01Z",
            " 2024-01-01",
            None,
        ]
    )
    assert evaluate(spark, times.parse_iso_time, expected) == expected


def test_format_utc_always_uses_microsecond_precision(spark):
    expected = {
        "2024-01-01": "2024-01-01T00:00:00.000000",
        "1969-12-31T23:59:59.12Z": "1969-12-31T23:59:59.120000",
    }
    assert (
        evaluate(
            spark, lambda text: times.format_utc(times.parse_iso_time(text)), expected
        )
        == expected
    )


def test_numbers_are_parsed_strictly(spark):
    integers = {"+7": 7, "-9223372036854775808": -(2**63)} | dict.fromkeys(
        ["9223372036854775808", "1.0", " 1", "1\n"]
    )
    decimals = {"1.": 1.0, ".5": 0.5, "-1e2": -100.0} | dict.fromkeys(
        ["NaN", "inf", "1d", "0x1p3", "1e999", ".", ""]
    )
    assert evaluate(spark, numbers.parse_integer, integers) == integers
    assert evaluate(spark, numbers.parse_decimal, decimals) == decimals


def test_parquet_sibling_replaces_only_file_extension(spark):
    expected = {
        "a/b.csv": "a/b.parquet",
        "a.v2/b": "a.v2/b.parquet",
        "A b.c.CSV": "A b.c.parquet",
    }
    assert evaluate(spark, paths.parquet_sibling, expected) == expected


def test_clean_name_replaces_each_inner_space_with_underscore(spark):
    expected = {
        " Event ID ": "event_id",
        "Promo  Code": "promo__code",
        "\tÉtat": "état",
    }
    assert evaluate(spark, csv_text.clean_name, expected) == expected


def split_csv(body):
    return transform(csv_text.split_records(body), csv_text.split_cells)


@property_settings
@given(
    rows=st.lists(
        st.lists(st.text('a ,"\n\r\\é', max_size=6), min_size=1, max_size=4),
        min_size=10,
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_csv_round_trips_csv_writer_output(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert evaluate(spark, split_csv, [buffer.getvalue()]) == {buffer.getvalue(): rows}


def test_split_csv_handles_unescaped_quotes_and_large_fields(spark):
    expected = {
        '5" disk,a\nb,c': [['5" disk', "a"], ["b", "c"]],
        '"' + 'x""\n' * 200_000 + '"': [['x"\n' * 200_000]],
    }
    assert evaluate(spark, split_csv, expected) == expected


def test_json_arrays_are_parsed_strictly(spark):
    expected = {"[{}, null]": 2, " []": 0} | dict.fromkeys(
        ["[{},]", '[{"a": 1,}]', "[NaN]", "[01]", "{}", "[] x"]
    )
    assert (
        evaluate(
            spark, lambda text: array_size(open_json.parse_elements(text)), expected
        )
        == expected
    )


json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.text('a"{}\\\né', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("sx"), children, max_size=2),
    max_leaves=4,
)


@property_settings
@given(
    records=st.lists(
        st.dictionaries(st.sampled_from(["s", "k", "S", "}", ""]), json_values),
        min_size=8,
        max_size=20,
    ),
    indent=st.sampled_from([None, 1]),
)
def test_with_fields_preserves_other_fields(spark, records, indent):
    def with_fields(text):
        return open_json.with_fields(
            text, parse_json(text), {"s": lit("1"), "k": lit(None).cast("string")}
        )

    for text, line in evaluate(
        spark, with_fields, [json.dumps(record, indent=indent) for record in records]
    ).items():
        assert "\n" not in line
        assert json.loads(line) == json.loads(text) | {"s": 1}
        assert len(json.loads(line, object_pairs_hook=list)) == len(json.loads(line))
