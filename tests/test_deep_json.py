"""Tests for how jobs handle deeply nested JSON, large documents and number formats. All input is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from millrace.functions import json_text, open_json
from millrace.operators.enrichment import enrich_arrays
from millrace.operators.json_leaves import extract_json_leaves
from millrace.plans import recover
from millrace.plans.curate import CurateCounts, curate_lines
from millrace.plans.ingest import IngestCounts, ingest
from millrace.plans.relay import relay
from millrace.schemas import EVENT_SCHEMA, STREAM_MESSAGE_SCHEMA, TEXT, build_schema
from millrace.sources import zones
from millrace.sources.lake import Lake
from millrace.sources.lines import read_lines
from millrace.sources.scans import scan_json
from tests.samples import RUN, make_batch, make_raw_lines, make_message
from tests.support import to_sorted_tuples, column, get_executed_plan, table

DEPTHS = (600, 5000)


def make_nested_json(depth: int, inner_json: str = "1.50") -> str:
    return '{"]":[' * (depth // 2) + inner_json + "]}" * (depth // 2)


def make_deep_event(
    depth: int, inner_json: str = "1.50", time_name: str = "timestamp"
) -> str:
    return f'{{"deep":{make_nested_json(depth, inner_json)},"event_type":"view","{time_name}":"2024-01-01","user":{{"id":{depth}}}}}'


def test_deeply_nested_events_are_ingested_replayed_and_curated_intact(spark, work):
    valid_events = [make_deep_event(depth) for depth in DEPTHS]
    legacy_event = make_deep_event(2000, time_name="ts")
    malformed_events = [
        make_deep_event(5000, "1,"),
        make_deep_event(5000)[:-1],
        make_deep_event(5000) + "}",
    ]
    assert ingest(
        make_batch(spark, *valid_events, legacy_event, *malformed_events),
        f"{work}/raw",
        f"{work}/bad",
        RUN.id,
    ) == IngestCounts(2, 4)
    recover.replay_dead_letters(spark, f"{work}/bad", f"{work}/raw")
    assert (
        to_sorted_tuples(scan_json(spark, f"{work}/raw", build_schema(event_type=TEXT)))
        == [("view", None)] * 3
    )

    lake = Lake(spark, f"{work}/lake", build_schema(EVENT_SCHEMA, deep=TEXT))
    assert curate_lines(
        read_lines(spark, f"{work}/raw"), lake, f"{work}/quarantine", RUN
    ) == CurateCounts(3, 0)
    assert to_sorted_tuples(lake.read().select("user_id", "deep")) == to_sorted_tuples(
        [(depth, make_nested_json(depth)) for depth in (*DEPTHS, 2000)]
    )


def test_deeply_nested_messages_are_relayed_intact(spark, work):
    rows = [
        make_message(depth, f'{{"processed_at":1,"deep":{make_nested_json(depth)}}}')
        for depth in DEPTHS
    ]
    outbox = zones.outbox(spark, f"{work}/out")
    relay(
        table(spark, STREAM_MESSAGE_SCHEMA, rows),
        outbox,
        f"{work}/archive",
        f"{work}/dead",
        RUN,
    )
    expected = {
        f'{{"deep":{make_nested_json(depth)},"processed_at":"2024-02-01T00:00:00.000000"}}'.encode()
        for depth in DEPTHS
    }
    assert set(column(outbox.read(), "value")) == expected


def test_leaf_extraction_is_consistent_across_depths(spark):
    inner_json = r'{"a/~": "x:\ud800", "": [ ], "n" : -1e3}, null, { }, false'
    depths = (2, 4, *DEPTHS)
    leaves = [
        *[
            ("/0/a~1~0", "string", "x:?", None),
            ("/0/", "array", None, None),
            ("/0/n", "number", None, -1000.0),
        ],
        *[
            ("/1", "null", None, None),
            ("/2", "object", None, None),
            ("/3", "boolean", "false", None),
        ],
    ]
    expected = [
        (
            line_id,
            ("/]/0" * (depth // 2))[:-2] + path,
            depth - 1 + path.count("/"),
            *leaf_fields,
        )
        for line_id, depth in enumerate(depths)
        for path, *leaf_fields in leaves
    ]
    assert to_sorted_tuples(
        extract_json_leaves(
            make_raw_lines(
                spark, *[make_nested_json(depth, inner_json) for depth in depths]
            )
        )
    ) == to_sorted_tuples(expected)
    assert "Arrow" not in get_executed_plan(
        extract_json_leaves(
            make_raw_lines(spark, make_nested_json(2, inner_json), "[" * 99)
        )
    )


def is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_syntax_errors_are_detected_at_any_position(spark):
    rng = random.Random(1)
    texts = [
        '{"a":1}}] junk',
        "true-",
        "1 2",
        '"a"b',
        "\x01",
        "[1\x012]",
        "[1] [2]",
        "[,]",
    ]
    for _ in range(1500):
        text = (
            "[0, "
            + make_nested_json(rng.choice([0, 14, 16, 18, 32, 40]), r'"[,\"", {}')
            + ', "}"]'
        )
        position = rng.randrange(len(text))
        texts.append(
            text[:position]
            + rng.choice(["", " ", *'[]{},"\\'])
            + text[position + rng.randrange(2) :]
        )
    df = table(spark, "text string", list(zip(texts)))
    text = col("text")
    parsed_df = df.select(
        text, open_json.parse(text).isNotNull(), open_json.parse_elements(text)["text"]
    )
    for text, is_parsed, elements in parsed_df.collect():
        assert is_parsed == (elements is not None) == is_json(text), text
        assert not is_parsed or list(map(json.loads, elements)) == json.loads(text)


@pytest.mark.parametrize("padding", [1000, 17 * 2**20])
def test_array_validation_is_independent_of_size(spark, padding):
    expected_reasons = {
        '{"a":1}]} junk': "json",
        f"{make_nested_json(600)}]": None,
        f"{make_nested_json(600, '01')}]": "json",
        "1]": "not_object",
    }
    filler = repeat(lit('{"filler":"' + "x" * 986 + '"},'), padding // 1000)
    files_df = table(spark, "object_key string", list(zip(expected_reasons)))
    padded_df = files_df.withColumn("body", concat(lit("["), filler, "object_key"))
    assert (
        dict(enrich_arrays(padded_df).select("object_key", "reason").collect())
        == expected_reasons
    )


def test_enrichment_preserves_number_formatting(spark):
    preserved_fields = f'"event_id":7.00,"big":{"9" * 42},"inner":{{"enriched":1e3}}'
    files_df = table(
        spark,
        "object_key string, body string",
        [
            (
                "a",
                f'[{{{preserved_fields}}}, {{"enr\\u0069ched" : 0, {preserved_fields}}}]',
            )
        ],
    )
    enriched_record = f'{{{preserved_fields},"enriched":true}}'
    assert column(enrich_arrays(files_df), "body") == [
        f"[{enriched_record},{enriched_record}]"
    ]


def test_quarantine_preserves_number_formatting(spark, work):
    raw_df = make_raw_lines(
        spark,
        '{"event_type": 1.50, "timestamp": 1.7e12}',
        '{"event_type": true, "timestamp": [1.0]}',
    )
    curate_lines(raw_df, Lake(spark, f"{work}/lake"), f"{work}/bad", RUN)
    quarantined_df = zones.quarantine_zone(spark, f"{work}/bad").read()
    assert to_sorted_tuples(quarantined_df.select("event_type", "timestamp")) == [
        ("1.50", "1.7e12"),
        ("true", "[1.0]"),
    ]


def test_flattened_members_decodes_escaped_keys(spark):
    members = json_text.flattened_members(
        lit(r'{ "\u0061" : {"B" : "x,y" } , "c":null }')
    )
    assert spark.range(1).select(members).first()[0] == [
        ("a", '{"B" : "x,y" }'),
        ("c", "null"),
        ("a_B", '"x,y"'),
    ]
