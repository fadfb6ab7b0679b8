"""End-to-end tests that chain CLI commands as an operator would run them. All input is synthetic."""

import json

import pytest
from pyspark.sql.functions import lit

from millrace.cli import main
from millrace.commands import LAKE_REPORTS
from millrace.schemas import STREAM_MESSAGE_SCHEMA
from millrace.sources.lake import Lake
from tests.samples import make_batch, event, make_lake_rows, make_message, write_file
from tests.support import timestamp_at, to_sorted_tuples, column, list_data_files, table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to a temporary directory and returns the counts the command printed."""

    def run_command(command: str) -> dict | None:
        main(command.replace("@", f"{tmp_path}/").split())
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_pipeline_from_pushed_batches_to_enriched_array_files(spark, tmp_path, run):
    payloads = (
        event(1),
        event(1),
        event(2, timestamp=0),
        '{"type": "view", "ts": "2024-01-01"}',
    )
    make_batch(spark, *payloads).write.parquet(f"{tmp_path}/batches")
    assert run("ingest-batches @batches @raw @errors") == {"processed": 3, "failed": 1}
    assert run("replay-dead-letters @errors @raw") == {"recovered": 1}
    for _ in range(2):
        counts = run(
            "curate-and-publish @raw @lake @bad @out @unsent --run-id night --clock 2024-01-01"
        )
        assert counts == {
            "quarantined": 1,
            "enriched": 3,
            "published": 3,
            "failed_record_count": 0,
        }
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/lake").select(
                "processing_id", "processed_at"
            )
        )
        == [("night", timestamp_at())] * 3
    )

    assert run("reprocess-quarantine @bad @lake") == {"recovered": 1}
    assert run("dedup-lake @lake") == {"rows": 3}
    write_file(f"{tmp_path}/more/a.json", f"{event(1, value=5)}\n{event(3)}")
    assert run("append-new-events @more @lake @bad")["written"] == 1
    assert run("compact-lake @lake") == {"partitions_rewritten": 1}
    run("merge-corrections @more @lake @bad")
    assert run("backfill @lake @copy @bad") == {"written": 4, "quarantined": 0}
    assert (
        run("publish-table @copy @all @unsent --key event_id --max-bytes 999")[
            "published"
        ]
        == 4
    )
    assert run("export-arrays @lake @export --max-records 1") == {"files": 4}
    assert run("enrich-files @export @enriched") == {
        "processed": 4,
        "rejected_files": 0,
    }


def test_compaction_preserves_added_columns(spark, tmp_path, run):
    evolved_df = make_lake_rows(spark, {}).withColumn("added", lit("kept"))
    Lake(spark, f"{tmp_path}/lake").append(make_lake_rows(spark, {}))
    Lake(spark, f"{tmp_path}/lake", evolved_df.schema).append(evolved_df)
    assert run("compact-lake @lake") == {"partitions_rewritten": 1}
    assert column(spark.read.parquet(f"{tmp_path}/lake"), "added") == ["kept", None]


def test_checkpoint_enables_incremental_processing(spark, tmp_path, run):
    for event_id in (1, 2):
        write_file(f"{tmp_path}/raw/{event_id}.json", event(event_id))
        run("curate-events @raw @lake @bad --checkpoint @progress")
    assert column(spark.read.parquet(f"{tmp_path}/lake"), "event_id") == [1, 2]


def test_ingest_to_downstream_requires_checkpoint(spark, tmp_path, run):
    make_batch(spark, event()).write.parquet(f"{tmp_path}/batches")
    command = "ingest-to-downstream @batches @raw @errors @lake @bad @out @unsent"
    with pytest.raises(SystemExit):
        run(command)
    run(f"{command} --checkpoint @progress")
    assert column(spark.read.parquet(f"{tmp_path}/out"), "key") == ["view"]


def test_publish_requests_and_apply_puts(spark, tmp_path, run):
    requests = table(
        spark,
        "request_id long, records array<struct<event_type: string>>",
        [(1, [("a",), ("",)])],
    )
    requests.write.parquet(f"{tmp_path}/asked")
    assert run("publish-requests @asked @out @unsent") == {
        "published": 1,
        "failed_record_count": 1,
    }
    table(
        spark, "sku string, version int", [("a", 2), ("a", 1), (None, 3)]
    ).write.parquet(f"{tmp_path}/puts")
    assert run("apply-puts @puts @table @rejects --key sku --order version") == {
        "rejected_rows": 1
    }
    assert column(spark.read.parquet(f"{tmp_path}/table"), "version") == [2]


def test_json_documents_are_ingested_delivered_and_erased(spark, tmp_path, run):
    records = (
        make_batch(spark, event(user={"id": 1}), event(uid=2))
        .first()
        .asDict(recursive=True)["records"]
    )
    write_file(
        f"{tmp_path}/asked/a.json", json.dumps({"Records": records, "records": [{}]})
    )
    run("ingest-documents @asked @raw @errors --output @counts")
    assert column(spark.read.parquet(f"{tmp_path}/counts"), "processed") == [2]
    assert run("publish-documents @asked @out @unsent") == {
        "published": 1,
        "failed_record_count": 0,
    }
    write_file(f"{tmp_path}/arrays/a.json", "[{}]")
    assert (
        run(
            "deliver-files @arrays @enriched @out @unsent --target-key upper(object_key)"
        )["published"]
        == 1
    )
    assert list_data_files(tmp_path / "enriched") == {"A.JSON"}

    write_file(f"{tmp_path}/uploads/a.csv", "event_id,user_id\n1,1\n2,2\n")
    run("load-csv @uploads @table @rejects @notices --columns purchases")
    table(
        spark, STREAM_MESSAGE_SCHEMA, [make_message(1, '{"user": {"id": "1"}}')]
    ).write.parquet(f"{tmp_path}/in")
    run("enrich-profiles @in @table @profiled @dead --checkpoint @progress")
    assert (
        json.loads(spark.read.parquet(f"{tmp_path}/profiled").first().value)[
            "purchases"
        ]
        == 1
    )
    run("curate-events @raw @lake @bad")
    table(spark, "user_id bigint", [(1,)]).write.parquet(f"{tmp_path}/users")
    assert run("erase-users @users @lake @raw @table") == {
        "lake": 1,
        "raw": 1,
        "records": 1,
    }


def test_relay_messages_and_rebuild_archive(spark, tmp_path, run):
    table(
        spark, STREAM_MESSAGE_SCHEMA, [make_message(1, "{}"), make_message(2, "")]
    ).write.parquet(f"{tmp_path}/in")
    assert run("relay-messages @in @out @archive @dead") == {
        "archived": 1,
        "undecodable": 1,
    }
    assert run("rebuild-archive @in @rebuilt @dead") == {
        "archived": 1,
        "undecodable": 1,
    }


def test_stateful_streams(spark, tmp_path, run):
    table(
        spark,
        STREAM_MESSAGE_SCHEMA,
        [make_message(1, event()), make_message(2, event())],
    ).write.parquet(f"{tmp_path}/in")
    run("dedup-messages @in @out --checkpoint @dedup")
    run("keep-table key-state @in @state --checkpoint @keys")
    assert column(spark.read.parquet(f"{tmp_path}/out"), "origin.sequence_no") == [1]
    assert column(spark.read.parquet(f"{tmp_path}/state"), "events") == [2]


@pytest.mark.parametrize("name", LAKE_REPORTS)
def test_reports_run_on_partitioned_lake(spark, tmp_path, run, name):
    purchases = [
        {
            "event_type": "purchase",
            "user_id": 1,
            "timestamp": timestamp_at(minute),
            "value": 1.0,
        }
        for minute in (0, 1, 99)
    ]
    Lake(spark, f"{tmp_path}/lake").append(
        make_lake_rows(spark, *purchases, {"day": 2, "user_id": 2})
    )
    run(f"report {name} @lake --where day=1 --output @report")
    assert (
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/report"))
        == to_sorted_tuples(LAKE_REPORTS[name](make_lake_rows(spark, *purchases)))
        != []
    )


def test_csv_commands(tmp_path, run):
    write_file(f"{tmp_path}/uploads/a.csv", "SKU,Price\nx,1\nx,1\n")
    assert run("convert-csv @uploads @converted") == {"rows": 1}
    counts = run("load-csv @uploads @table @rejects @notices --columns infer --key sku")
    assert counts == {"files": 1, "rejected_rows": 0}
    assert list_data_files(tmp_path / "uploads") == {"a.csv", "a.parquet"}


def test_load_csv_accepts_single_file(tmp_path, run):
    for name in "ab":
        write_file(f"{tmp_path}/uploads/{name}.csv", "event_id\n1\n")
    assert run("load-csv @uploads/a.csv @table @rejects @notices") == {
        "files": 1,
        "rejected_rows": 0,
    }
    assert list_data_files(tmp_path / "uploads") == {"a.csv", "a.parquet", "b.csv"}


def test_batch_run_rejects_streaming_options(run):
    with pytest.raises(SystemExit):
        run("curate-events @raw @lake @bad --max-files-per-batch 1")


def test_queries_are_resolved_by_name(spark, tmp_path, sample_tables, run):
    main(
        ["query", "conversion_funnel", sample_tables, "--output", f"{tmp_path}/funnel"]
    )
    assert column(spark.read.parquet(f"{tmp_path}/funnel"), "step") == [1, 2, 3, 4]
    with pytest.raises(SystemExit, match="conversion_funnel"):
        run("query unknown @")
