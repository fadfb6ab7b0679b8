"""Tests for the stored output of ingestion, curation, delivery and recovery. All malformed input is synthetic."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error

from millrace.operators.routing import restore_raw_types
from millrace.plans import maintain, recover
from millrace.plans.curate import (
    CurateCounts,
    backfill,
    curate,
    curate_lines,
    curate_table,
)
from millrace.plans.deliver import DeliveryCounts, deliver_lines
from millrace.plans.ingest import IngestCounts, ingest, ingest_requests
from millrace.plans.publish import (
    PublishConfig,
    PublishCounts,
    publish,
    publish_documents,
)
from millrace.reports.raw_zone import file_outcomes
from millrace.reports.summaries import daily_totals
from millrace.schemas import BIGINT, EVENT_SCHEMA, TEXT, build_schema
from millrace.sources import zones
from millrace.sources.broker import Broker
from millrace.sources.documents import Documents
from millrace.sources.lake import Lake
from millrace.sources.lines import read_lines
from tests.samples import (
    NEXT_RUN,
    RUN,
    make_batch,
    event,
    make_lake_rows,
    make_raw_lines,
    write_file,
)
from tests.support import (
    timestamp_at,
    to_sorted_tuples,
    column,
    list_data_files,
    partition_of,
    settings,
    table,
)


def read_stored_lines(location: str) -> dict[str, list[str]]:
    lines_by_partition = {}
    for name in sorted(list_data_files(location)):
        lines_by_partition.setdefault(partition_of(name), []).extend(
            Path(location, name).read_text().splitlines()
        )
    return lines_by_partition


def test_ingestion_partitions_raw_events_by_type_and_dead_letters_by_route(spark, work):
    multiline_event = '{"event_type": null,\n"timestamp": 1.10, "more": [{}]}'
    messages = make_batch(
        spark, event(), event(), multiline_event, '{"event_type": "view"}', "5", b"\xff"
    )
    assert ingest(messages, f"{work}/raw", f"{work}/errors", RUN.id) == IngestCounts(
        processed=3, failed=3
    )
    assert read_stored_lines(f"{work}/raw") == {
        "raw_type=view": [event(), event()],
        "raw_type=unknown": [multiline_event.replace("\n", " ")],
    }
    dead_letters = read_stored_lines(f"{work}/errors")
    reasons = {
        partition: sorted(json.loads(line)["reason"] for line in lines)
        for partition, lines in dead_letters.items()
    }
    assert reasons == {
        "route=invalid": ["schema"],
        "route=error": ["not_object", "utf8"],
    }


def test_ingestion_raises_on_write_failure(spark, work):
    write_file(f"{work}/raw", "a file where the zone should be")
    with pytest.raises(Exception, match="raw"):
        ingest(make_batch(spark, event()), f"{work}/raw", f"{work}/errors", RUN.id)


def test_event_types_unsafe_for_partition_paths_round_trip(spark, work):
    types = sorted(
        [
            "x" * 240,
            "x" * 300,
            "/" * 100,
            "a\0",
            "__HIVE_DEFAULT_PARTITION__",
            "sha256~0",
        ]
    )
    ingest(
        make_batch(spark, *[event(event_type=name) for name in types]),
        f"{work}/raw",
        f"{work}/errors",
        RUN.id,
    )
    assert (
        column(
            restore_raw_types(zones.raw_zone(spark, f"{work}/raw").read()), "raw_type"
        )
        == types
    )

    lake = Lake(spark, f"{work}/lake").register(f"events_{uuid4().hex}")
    raw = read_lines(spark, f"{work}/raw")
    for run in (RUN, NEXT_RUN):
        assert curate_lines(raw, lake, f"{work}/bad", run) == CurateCounts(6, 0)
    assert sum(column(file_outcomes(raw), "accepted")) == 6
    maintain.compact(lake, RUN.id)
    assert to_sorted_tuples(
        daily_totals(lake.events()).select("event_type", "events")
    ) == [(name, 2) for name in types]
    assert (
        column(lake.scan(["x" * 300], date(2024, 1, 1), date(2024, 1, 1)), "event_type")
        == ["x" * 300] * 2
    )


def test_ingest_requests_handles_varied_document_layouts(spark, work):
    message = {
        "more": 1,
        "kinesis": {"data": make_batch(spark, event()).first().records[0].kinesis.data},
    }
    records = [message, None, {"kinesis": {}}, message]
    bodies = {
        "_a": json.dumps({"Records": records}, indent=1),
        "b": '{"records": [1]}',
        "c": '{"Records": 1}',
        "d": "",
    }
    for name, body in bodies.items():
        write_file(f"{work}/in/{name}", body)
    counts = ingest_requests(
        Documents(f"{work}/in").read(spark), f"{work}/raw", f"{work}/errors", RUN.id
    )
    assert to_sorted_tuples(counts.drop("file_id")) == [
        ("_a", 2, 2),
        ("b", 0, 0),
        ("c", 0, 1),
        ("d", 0, 1),
    ]
    assert read_stored_lines(f"{work}/raw") == {"raw_type=view": [event(), event()]}
    dead_letters = (
        zones.dead_letter_zone(spark, f"{work}/errors")
        .read()
        .select("reason", "payload")
    )
    assert to_sorted_tuples(dead_letters) == [
        ("base64", None),
        ("base64", None),
        ("request", ""),
        ("request", bodies["c"]),
    ]


def test_schemaless_records_are_published_unchanged(spark, work):
    records = [
        '{"event_type": 1.50, "x": {"y": null}}',
        "{}",
        '{"event_type": ""}',
        "7",
    ]
    bodies = [
        f'{{"other": [1], "records": [{", ".join(records)}]}}',
        "{}",
        '{"records": null}',
        '{"records": {}}',
        "[",
    ]
    requests = table(
        spark, "object_key string, body string", list(zip("abcde", bodies))
    )
    outbox = f"{work}/out"
    publish_config = PublishConfig(zones.outbox(spark, outbox), f"{work}/unsent")
    assert publish_documents(requests, publish_config, RUN.id) == PublishCounts(
        published=2, failed_record_count=4
    )
    published = publish_config.stream.read().select("key", "value", "request")
    assert to_sorted_tuples(published) == [
        ("1.50", records[0].encode(), ("a", 0)),
        ("default", b"{}", ("a", 1)),
    ]
    unsent = zones.unsent_zone(spark, f"{work}/unsent").read()
    assert column(unsent, "reason") == ["empty_key", "not_object", "request", "request"]


def test_only_added_catalog_columns_match_case_insensitively(spark, work):
    lake = Lake(
        spark,
        f"{work}/lake",
        build_schema(EVENT_SCHEMA, sessionid=TEXT, props_pageno=BIGINT),
    )
    raw = make_raw_lines(
        spark,
        event(sessionId=1.5, Props={"pageNo": 2}, Campaign="x"),
        event(SessionID="a", sessionid="b"),
    )
    curate_lines(raw, lake, f"{work}/bad", RUN)
    assert to_sorted_tuples(
        lake.read().select("sessionid", "props_pageno", "campaign")
    ) == [("1.5", 2, None), ("b", None, None)]


def test_lake_without_audit_columns_publishes_only_new_rows(spark, work):
    lake = Lake(
        spark,
        f"{work}/lake",
        make_lake_rows(spark).drop("processing_id", "processed_at").schema,
    )
    publish_config = PublishConfig(zones.outbox(spark, f"{work}/out"), f"{work}/unsent")
    for run in (RUN, NEXT_RUN):
        assert (
            deliver_lines(
                make_raw_lines(spark, event()), lake, f"{work}/bad", publish_config, run
            ).published
            == 1
        )


def test_line_ids_increase_monotonically_across_file_splits(spark, work):
    for name in "ab":
        write_file(f"{work}/{name}", "".join(f"{number}\n" for number in range(500)))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = read_lines(spark, work).orderBy("object_key", "line_id").collect()
    assert [int(row.line) for row in rows] == [*range(500), *range(500)]


def test_curation_uses_catalog_schema_and_adds_audit_columns_to_both_outputs(
    spark, work
):
    lake = Lake(
        spark, f"{work}/lake", build_schema(build_schema(props_k=BIGINT), EVENT_SCHEMA)
    ).register(f"events_{uuid4().hex}")
    month_end_event = event(
        timestamp="2024-01-31T23:30:00-05:00",
        props={"k": 4, "other": 1},
        processed_at="earlier",
    )
    write_file(
        f"{work}/raw/a/b.json", f"{month_end_event}\r\n\nnot json\n{month_end_event}"
    )

    assert curate(
        spark, f"{work}/raw", lake.location, f"{work}/bad", lake.table, RUN
    ) == CurateCounts(2, 1)
    assert {str(Path(name).parent) for name in list_data_files(lake.location)} == {
        "event_type=view/year=2024/month=2/day=1"
    }
    assert (
        to_sorted_tuples(
            lake.events().select("props_k", "processing_id", "processed_at")
        )
        == [(4, RUN.id, RUN.clock)] * 2
    )
    quarantine = zones.quarantine_zone(spark, f"{work}/bad").read()
    assert to_sorted_tuples(
        quarantine.select("line", "processing_id", "processed_at")
    ) == [("not json", RUN.id, RUN.clock)]
    assert quarantine.first().object_key.endswith("/raw/a/b.json")


def test_backfill_overwrites_only_affected_partitions(spark, work):
    lake = Lake(spark, f"{work}/lake")
    lake.append(make_lake_rows(spark, {"event_id": 1}, {"event_id": 2, "day": 2}))
    events = table(
        spark,
        "event_id int, event_type string, timestamp timestamp",
        [(3, "view", timestamp_at()), (4, None, timestamp_at())],
    )
    for run in (RUN, NEXT_RUN):
        assert backfill(events, lake, f"{work}/bad", run) == CurateCounts(1, 1)
        assert column(lake.read(), "event_id") == [2, 3]


def test_schema_evolution_preserves_existing_files(spark, work):
    lake = Lake(spark, f"{work}/lake")
    lake.append(make_lake_rows(spark, {}))
    files_before = list_data_files(lake.location)
    new_columns = build_schema(device_os=TEXT)
    lake = (
        lake.register(f"events_{uuid4().hex}")
        .with_columns(new_columns)
        .with_columns(new_columns)
    )
    schema = "event_type string, timestamp string, device struct<os: string>"
    curate_table(
        table(spark, schema, [("view", "2024-01-01", ("x",))]), lake, f"{work}/bad", RUN
    )
    assert files_before < list_data_files(lake.location)
    assert column(spark.table(lake.table), "device_os") == ["x", None]


def test_publishing_can_be_retried_without_curating_again(spark, work):
    lake = Lake(spark, f"{work}/lake")
    outbox = zones.outbox(spark, f"{work}/out")
    failing_config = PublishConfig(
        Mock(append=Mock(side_effect=ConnectionError)), f"{work}/unsent"
    )
    raw = make_raw_lines(spark, event(), event(event_type=""), "junk")
    with pytest.raises(ConnectionError):
        deliver_lines(raw, lake, f"{work}/bad", failing_config, RUN)

    unreadable_raw = raw.withColumn("line", raise_error("read again").cast("string"))
    counts = deliver_lines(
        unreadable_raw,
        lake,
        f"{work}/bad",
        PublishConfig(outbox, f"{work}/unsent"),
        RUN,
    )
    assert counts == DeliveryCounts(
        quarantined=1, enriched=2, published=1, failed_record_count=1
    )
    assert (lake.read().count(), column(outbox.read(), "key")) == (2, ["view"])


def test_nothing_is_published_after_failed_curation(spark, work):
    write_file(f"{work}/bad", "a file where the quarantine should be")
    publish_config = PublishConfig(Mock(), f"{work}/unsent")
    with pytest.raises(Exception, match="bad"):
        deliver_lines(
            make_raw_lines(spark, event()),
            Lake(spark, f"{work}/lake"),
            f"{work}/bad",
            publish_config,
            RUN,
        )
    publish_config.stream.append.assert_not_called()


def test_publish_sends_keyed_payloads_to_broker_and_stores_rejects(spark, work):
    records = table(
        spark, "kind string, note string", [(None, None), ("", "a"), ("big", "é" * 10)]
    )
    publish_config = PublishConfig(
        Broker("orc", {"path": f"{work}/topic"}), f"{work}/unsent", max_bytes=40
    )
    assert publish(records, col("kind"), publish_config, RUN.id) == PublishCounts(
        published=1, failed_record_count=2
    )
    assert to_sorted_tuples(spark.read.orc(f"{work}/topic")) == [
        ("default", b'{"kind":null,"note":null}')
    ]
    assert column(zones.unsent_zone(spark, f"{work}/unsent").read(), "reason") == [
        "empty_key",
        "too_large",
    ]


def test_dead_letter_replay_is_idempotent(spark, work):
    aliased_event = '{"type": "view", "ts": "2024-01-01", "more": {"a": null}}'
    ingest(
        make_batch(spark, aliased_event, aliased_event, '{"ts": 1}', "[]"),
        f"{work}/raw",
        f"{work}/errors",
        RUN.id,
    )
    for expected_count in (2, 0):
        assert (
            recover.replay_dead_letters(spark, f"{work}/errors", f"{work}/raw").count()
            == expected_count
        )
    recovered = [
        json.loads(line) for line in read_stored_lines(f"{work}/raw")["raw_type=view"]
    ]
    assert (
        recovered
        == [{"event_type": "view", "timestamp": "2024-01-01", "more": {"a": None}}] * 2
    )
    unrecovered = recover.get_unrecovered_rejects(
        zones.dead_letter_zone(spark, f"{work}/errors")
    )
    assert column(unrecovered, "payload") == ["[]", '{"ts": 1}']


def test_replay_does_not_rely_on_old_commit_markers_in_target(spark, work):
    ingest(
        make_batch(spark, '{"type": "view", "ts": "2024-01-01"}'),
        f"{work}/raw",
        f"{work}/errors",
        RUN.id,
    )
    recover.replay_dead_letters(spark, f"{work}/errors", f"{work}/raw")
    recover.replay_dead_letters(spark, f"{work}/errors", f"{work}/without receipts")
    assert list_data_files(f"{work}/raw")
    assert not list_data_files(f"{work}/without receipts")


def test_reprocessing_resumes_after_failure_and_is_idempotent(spark, work):
    lake = Lake(spark, f"{work}/lake")
    epoch_event = event(timestamp=1704067200000)
    curate_lines(
        make_raw_lines(
            spark, epoch_event, epoch_event, event(timestamp="1704067200000"), "junk"
        ),
        lake,
        f"{work}/bad",
        RUN,
    )

    write_file(f"{work}/blocked", "a file where the lake should be")
    with pytest.raises(Exception, match="blocked"):
        recover.reprocess_quarantine(
            f"{work}/bad", Lake(spark, f"{work}/blocked"), NEXT_RUN
        )
    for _ in range(2):
        recover.reprocess_quarantine(f"{work}/bad", lake, NEXT_RUN)
        assert column(lake.read(), "timestamp") == [timestamp_at(), timestamp_at()]
    unrecovered = recover.get_unrecovered_rejects(
        zones.quarantine_zone(spark, f"{work}/bad")
    )
    assert column(unrecovered, "reason") == ["bad_timestamp", "corrupt"]


def test_adversarial_json_does_not_crash_jobs(spark, work):
    # Each payload is crafted to break Spark's JSON parsing: deep nesting, colliding keys, or concatenated events.
    def make_aliased_event(value: str) -> str:
        return '{"event_type": "view", "ts": "2024-01-01", "value": ' + value + "}"

    nested, malformed_nested = (
        '{"a":' * 990 + leaf + "}" * 990 for leaf in ("1", "1,")
    )
    malformed = [
        make_aliased_event(malformed_nested),
        make_aliased_event('{"\\udc00": 1, "\\udc01": 2}'),
        make_aliased_event("1") + make_aliased_event("2"),
    ]
    well_formed = [
        make_aliased_event(nested),
        make_aliased_event('"\\ud83d\\ude42 \\\\ud800"'),
    ]
    ingest(
        make_batch(spark, *malformed, *well_formed),
        f"{work}/raw",
        f"{work}/errors",
        RUN.id,
    )
    assert (
        column(zones.dead_letter_zone(spark, f"{work}/errors").read(), "reason")
        == ["json"] * 3 + ["schema"] * 2
    )
    assert (
        recover.replay_dead_letters(spark, f"{work}/errors", f"{work}/raw").count() == 2
    )

    curate_lines(
        read_lines(spark, f"{work}/raw"),
        Lake(spark, f"{work}/lake"),
        f"{work}/bad",
        RUN,
    )
    assert (
        column(zones.quarantine_zone(spark, f"{work}/bad").read(), "reason")
        == ["bad_cast"] * 2
    )
