"""Streaming tests for restarts, failures between writes and micro-batch boundaries. All input is synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from millrace.plans import recover
from millrace.plans.load import LoadTargets
from millrace.plans.publish import PublishConfig
from millrace.queries import streams_sql
from millrace.schemas import (
    BIGINT,
    PURCHASE_SCHEMA,
    STREAM_MESSAGE_SCHEMA,
    build_schema,
)
from millrace.sources import zones
from millrace.sources.broker import Broker
from millrace.sources.documents import Documents
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import Lake
from millrace.sources.tables import read_table
from millrace.streaming import flows, lookback, sessions, totals
from millrace.streaming.runner import StreamRunner
from tests.samples import make_batch, event, make_message, write_file
from tests.support import (
    assert_matches_sql,
    timestamp_at,
    to_sorted_tuples,
    column,
    failing_move,
    table,
)


@pytest.fixture
def runner(work) -> StreamRunner:
    return StreamRunner(f"{work}/checkpoint")


@pytest.fixture
def arrive(spark, work, runner):
    """Return a function that appends a DataFrame or message tuples to a file source and returns its stream."""

    def append_to_source(*data) -> DataFrame:
        input_df = (
            data[0]
            if isinstance(data[0], DataFrame)
            else table(spark, STREAM_MESSAGE_SCHEMA, data)
        )
        input_df.write.parquet(f"{work}/inbox", mode="append")
        return runner.follow(spark, f"{work}/inbox", input_df.schema)

    return append_to_source


def make_timestamped_message(sequence_no: int, minute: float, **fields) -> tuple:
    return make_message(
        sequence_no, event(timestamp=timestamp_at(minute).isoformat(), **fields)
    )


def test_ingestion_recovers_from_failure_between_writes(
    spark, work, runner, arrive, caplog
):
    batches = arrive(make_batch(spark, event(), "junk"))
    raw_path = f"{work}/raw"
    errors_path = f"{work}/errors"
    with failing_move(errors_path):
        flows.stream_ingest(batches, raw_path, errors_path, runner)
    with caplog.at_level("INFO", "millrace"):
        flows.stream_ingest(batches, raw_path, errors_path, runner)
        flows.stream_ingest(batches, raw_path, errors_path, runner)
    assert (
        zones.raw_zone(spark, raw_path).read().count()
        == zones.dead_letter_zone(spark, errors_path).read().count()
        == 1
    )
    assert caplog.text.count("processed=1, failed=1") == 1


def test_curation_processes_each_file_exactly_once_regardless_of_age(
    spark, work, runner
):
    lake = Lake(spark, f"{work}/lake")
    quarantine = zones.quarantine_zone(spark, f"{work}/bad")
    write_file(f"{work}/raw/a.json", f"{event(1)}\njunk")
    with failing_move(quarantine.location):
        flows.stream_curate(f"{work}/raw", lake, quarantine.location, runner)
    flows.stream_curate(f"{work}/raw", lake, quarantine.location, runner)
    audit_columns = ["processing_id", "processed_at"]
    assert to_sorted_tuples(lake.read().select(audit_columns)) == to_sorted_tuples(
        quarantine.read().select(audit_columns)
    )

    write_file(
        f"{work}/raw/b.json",
        event(2, timestamp="2001-01-01"),
        modified=timestamp_at(days=-999),
    )
    for _ in range(2):
        flows.stream_curate(f"{work}/raw", lake, quarantine.location, runner)
        assert to_sorted_tuples(lake.read().select("event_id", "year")) == [
            (1, 2024),
            (2, 2001),
        ]


def event_path(spark, work, batches, runner) -> None:
    publish_config = PublishConfig(zones.outbox(spark, f"{work}/out"), f"{work}/unsent")
    lake = Lake(spark, f"{work}/lake")
    flows.ingest_to_downstream(
        batches,
        f"{work}/raw",
        f"{work}/errors",
        lake,
        f"{work}/bad",
        publish_config,
        runner,
    )


def test_event_pipeline_recovers_from_failure_and_processes_replayed_dead_letters(
    spark, work, runner, arrive
):
    batches = arrive(
        make_batch(spark, event(), '{"type": "renamed", "ts": "2024-01-01"}')
    )
    with failing_move(f"{work}/out"):
        event_path(spark, work, batches, runner)
    recover.replay_dead_letters(spark, f"{work}/errors", f"{work}/raw")
    event_path(spark, work, batches, runner)
    assert column(zones.outbox(spark, f"{work}/out").read(), "key") == [
        "renamed",
        "view",
    ]
    assert column(Lake(spark, f"{work}/lake").read(), "event_type") == [
        "renamed",
        "view",
    ]


def test_stages_with_trigger_interval_run_until_one_is_stopped(
    spark, work, runner, arrive
):
    batches = arrive(make_batch(spark, event()))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            event_path,
            spark,
            work,
            batches,
            replace(runner, interval="200 milliseconds"),
        )
        deadline = time.monotonic() + 60
        outbox = zones.outbox(spark, f"{work}/out").create()
        while (
            not outbox.changes() and not future.done() and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        future.result(60)
    assert (outbox.read().count(), spark.streams.active) == (1, [])


def test_archive_and_outbox_match_after_failure_between_writes(
    spark, work, runner, arrive
):
    messages = arrive(make_message(1, '{"value": 3}'), make_message(2, "{}", key=None))
    outbox = zones.outbox(spark, f"{work}/out")
    with failing_move(outbox.location):
        flows.stream_relay(messages, outbox, f"{work}/archive", f"{work}/dead", runner)
    flows.stream_relay(messages, outbox, f"{work}/archive", f"{work}/dead", runner)
    archived_lines = column(
        zones.dated_archive(spark, f"{work}/archive").read(), "line"
    )
    assert [line.encode() for line in archived_lines] == column(outbox.read(), "value")
    assert column(outbox.read(), "key") == ["a", "default"]


def test_relays_records_from_broker(spark, work, runner):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    table(
        spark,
        schema,
        [(b"k", b"{}", 3, 7, timestamp_at()), (None, None, 3, 8, timestamp_at())],
    ).write.orc(f"{work}/topic")
    messages = Broker("orc", {"path": f"{work}/topic"}).follow(
        spark.readStream.schema(schema)
    )
    outbox = zones.outbox(spark, f"{work}/out")
    flows.stream_relay(messages, outbox, f"{work}/archive", f"{work}/dead", runner)
    assert to_sorted_tuples(outbox.read().select("key", "origin")) == [
        ("k", (3, 7, timestamp_at()))
    ]
    assert column(
        zones.undecodable_zone(spark, f"{work}/dead").read(), "sequence_no"
    ) == [8]


def test_late_upload_does_not_overwrite_newer_records_and_each_upload_is_audited_once(
    spark, work, runner
):
    targets = LoadTargets(
        f"{work}/table",
        f"{work}/uploads",
        f"{work}/rejects",
        f"{work}/notices",
        PURCHASE_SCHEMA,
    )
    write_file(f"{work}/uploads/new.csv", "event_id,note\n1,new\n")
    with failing_move(targets.notices):
        flows.stream_load_csv(spark, Documents(targets.copies), targets, runner)
    write_file(
        f"{work}/uploads/_old.csv",
        "event_id,note\n1,old\n2,old\n",
        modified=timestamp_at(),
    )
    for _ in range(2):
        flows.stream_load_csv(spark, Documents(targets.copies), targets, runner)
    assert to_sorted_tuples(
        targets.records(spark).read().select("event_id", "source_key")
    ) == [(1, "new.csv"), (2, "_old.csv")]
    assert column(
        zones.load_audit_table(spark, targets.notices).read(), "object_key"
    ) == ["_old.csv", "new.csv"]
    assert set(os.listdir(targets.copies)) == {
        "new.csv",
        "new.parquet",
        "_old.csv",
        "_old.parquet",
    }


def test_late_upsert_does_not_overwrite_newer_record_and_rejects_are_written_once(
    spark, work, runner, arrive
):
    put_schema = build_schema(event_id=BIGINT, put_seq=BIGINT)
    target_table = KeyedTable(
        spark, f"{work}/table", put_schema, keys=("event_id",), order=("put_seq",)
    )
    with failing_move(target_table.location):
        flows.stream_upsert(
            arrive(table(spark, put_schema, [(1, 5), (None, 6)])),
            target_table,
            f"{work}/rejects",
            runner,
        )
    flows.stream_upsert(
        arrive(table(spark, put_schema, [(1, 4)])),
        target_table,
        f"{work}/rejects",
        runner,
    )
    assert to_sorted_tuples(target_table.read()) == [(1, 5)]
    assert column(spark.read.json(f"{work}/rejects"), "put_seq") == [6]


def test_totals_count_replayed_batch_once(work, runner, arrive):
    with failing_move(f"{work}/state"):
        totals.key_state(
            arrive(make_timestamped_message(1, 60, value=1)), f"{work}/state", runner
        )
    state = totals.key_state(
        arrive(make_timestamped_message(2, -9999, value=2)), f"{work}/state", runner
    )
    assert to_sorted_tuples(state.read()) == [
        ("a", 2, 3.0, timestamp_at(60), "view", 1.0)
    ]


def test_late_event_merges_two_sessions(spark, work, runner, arrive):
    location = f"{work}/sessions"
    sessions.stream_sessions(
        arrive(
            make_timestamped_message(1, 10),
            make_timestamped_message(2, 70),
            make_timestamped_message(3, 100.5),
        ),
        location,
        runner,
    )
    assert sessions.read_sessions(spark, location).count() == 3

    with failing_move(location):
        sessions.stream_sessions(
            arrive(make_timestamped_message(4, 40)), location, runner
        )
    sessions.stream_sessions(arrive(make_timestamped_message(5, 0)), location, runner)
    assert to_sorted_tuples(sessions.read_sessions(spark, location)) == [
        ("a", timestamp_at(0), timestamp_at(70), 4),
        ("a", timestamp_at(100.5), timestamp_at(100.5), 1),
    ]


def test_dropped_duplicate_extends_dedup_window_across_restarts(
    spark, work, runner, arrive
):
    outbox = zones.outbox(spark, f"{work}/out")
    with failing_move(outbox.location):
        lookback.stream_dedup(arrive(make_message(0, "same", None)), outbox, runner)
    for minute in (60, 120, 181):
        lookback.stream_dedup(
            arrive(make_message(minute, "same", None, minute)), outbox, runner
        )
    assert to_sorted_tuples(
        outbox.read().select("origin.sequence_no", "key", "value")
    ) == [(0, None, b"same"), (181, None, b"same")]


def test_click_in_later_batch_is_attributed_to_purchase(work, runner, arrive):
    click = event(event_type="click")
    purchase = event(event_type="purchase")
    lookback.click_to_purchase(
        arrive(make_message(1, click), make_message(2, purchase, minute=30)),
        f"{work}/table",
        runner,
    )
    late_clicks = arrive(
        make_message(3, click, minute=30), make_message(4, click, minute=31)
    )
    purchases = lookback.click_to_purchase(
        late_clicks, f"{work}/table", replace(runner, max_files_per_batch=1)
    )
    assert to_sorted_tuples(
        purchases.read().select("sequence_no", "recent_clicks", "last_click_at")
    ) == [(2, 2, timestamp_at(30))]


def stored_sessions(
    messages: DataFrame, location: str, runner: StreamRunner
) -> DataFrame:
    sessions.stream_sessions(messages, location, runner)
    return sessions.read_sessions(messages.sparkSession, location)


def forwarded(messages: DataFrame, location: str, runner: StreamRunner) -> DataFrame:
    outbox = zones.outbox(messages.sparkSession, location)
    lookback.stream_dedup(messages, outbox, runner)
    partition_key = col("key").alias("partition_key")
    payload_bytes = octet_length("value").alias("payload_bytes")
    return outbox.read().select(
        "origin.shard",
        "origin.sequence_no",
        partition_key,
        "origin.arrived_at",
        payload_bytes,
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (stored_sessions, streams_sql.SENDER_SESSIONS),
        (forwarded, streams_sql.FORWARDED_MESSAGES),
        (
            lambda *args: lookback.click_to_purchase(*args).read(),
            streams_sql.PURCHASES_WITH_CLICKS,
        ),
        (lambda *args: totals.window_totals(*args).read(), streams_sql.HOURLY_TOTALS),
    ],
    ids=["sessions", "dedup", "clicks", "totals"],
)
def test_splitting_tied_arrivals_across_batches_does_not_change_results(
    spark, work, runner, arrive, awkward, job, statement
):
    source_df = read_table(spark, awkward, "stream_messages").select(
        STREAM_MESSAGE_SCHEMA.names
    )
    messages = source_df.orderBy("arrived_at", "shard", "sequence_no").collect()
    for start, end in pairwise([0, 1, 130, 137, 420, 555, len(messages)]):
        result_df = job(arrive(*messages[start:end]), f"{work}/result", runner)
    assert_matches_sql(result_df, statement, awkward)
