"""Tests for the file-based jobs: JSON array files, the dated archive and CSV uploads. All input is synthetic."""

import json
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import col, format_string, lit

from millrace.plans import arrays, load
from millrace.plans.publish import PublishConfig
from millrace.plans.relay import RelayCounts, rebuild_archive, relay
from millrace.reports.csv_quality import infer_columns
from millrace.schemas import PURCHASE_SCHEMA, STREAM_MESSAGE_SCHEMA
from millrace.sources import zones
from millrace.sources.documents import Documents
from millrace.sources.named_files import write_text_files
from millrace.sources.scans import scan_json
from millrace.sources.task_files import UnreachableLocationError, resolve_task_folder
from tests.samples import NEXT_RUN, RUN, make_lake_rows, make_message, write_file
from tests.support import (
    timestamp_at,
    to_sorted_tuples,
    column,
    list_data_files,
    partition_of,
    table,
)


def read_json_files(location: str) -> dict:
    return {
        name: json.loads(Path(location, name).read_text())
        for name in list_data_files(location)
    }


def test_enrich_files_preserves_file_names(spark, work):
    write_file(f"{work}/in/a b/one.json", '[\n{"enriched": false, "x": null},\n{}\n]')
    write_file(f"{work}/in/empty.json", "\N{BYTE ORDER MARK}[]")
    write_file(f"{work}/in/cut.json", '[{"x":')
    write_file(f"{work}/out/empty.json", "an earlier target")
    expected = {
        "a b/one.json": [{"x": None, "enriched": True}, {"enriched": True}],
        "empty.json": [],
    }

    assert arrays.enrich_files(
        spark, Documents(f"{work}/in"), f"{work}/out", RUN.id
    ) == arrays.EnrichCounts(2, 1)
    assert read_json_files(f"{work}/out") == expected
    rejected = (
        arrays.enrichment_manifest_zone(spark, f"{work}/out")
        .read()
        .dropna(subset="reason")
    )
    assert to_sorted_tuples(rejected) == [("cut.json", "json", None, "cut.json")]

    arrays.enrich_files(spark, Documents(f"{work}/out"), f"{work}/again", NEXT_RUN.id)
    assert read_json_files(f"{work}/again") == expected


def test_enriched_files_use_custom_target_keys(spark, work):
    for name in "ab":
        write_file(
            f"{work}/in/{name}", f'[{{"event_type": "{name}"}}, {{"event_type": ""}}]'
        )
    source = Documents(f"{work}/in")
    target = f"viewfs://store/mounted/{uuid4().hex}"
    publish_config = PublishConfig(zones.outbox(spark, f"{work}/out"), f"{work}/unsent")
    with pytest.raises(ValueError, match="2 have 'same'"):
        arrays.enrich_files(spark, source, target, RUN.id, lit("same"))
    counts = arrays.deliver_files(
        spark,
        source,
        target,
        publish_config,
        RUN.id,
        format_string("x/%s.json", "object_key"),
    )
    assert counts == arrays.ArrayDeliveryCounts(
        processed=4, rejected_files=0, published=2, failed_record_count=2
    )
    assert to_sorted_tuples(publish_config.stream.read().select("key", "request")) == [
        ("a", ("x/a.json", 0)),
        ("b", ("x/b.json", 0)),
    ]
    assert spark.read.json(f"{target}/x").filter("enriched").count() == 4


def test_custom_filesystem_is_used_and_validated_before_tasks_run(spark, work):
    write_file(f"{work}/in/a", "[]")
    custom_fs = SubTreeFileSystem(f"{work}/elsewhere", LocalFileSystem())
    with pytest.raises(UnreachableLocationError):
        arrays.enrich_files(
            spark, Documents(f"{work}/in"), f"{work}/out", RUN.id, filesystem=custom_fs
        )
    Path(work, "elsewhere").mkdir()
    arrays.enrich_files(
        spark, Documents(f"{work}/in"), f"{work}/out", RUN.id, filesystem=custom_fs
    )
    assert read_json_files(f"{work}/elsewhere") == {"a": []}


def test_write_text_files_prevents_path_traversal(spark, work):
    keys_df = table(spark, "key string", [("../outside",), ("/outside",), ("outside",)])
    write_text_files(
        keys_df, resolve_task_folder(spark, f"{work}/target"), col("key"), col("key")
    )
    assert len(list_data_files(f"{work}/target")) == len(list_data_files(work)) == 3


def test_export_overwrites_previous_export(spark, work):
    arrays.export_arrays(make_lake_rows(spark, {"event_id": -1}), work, RUN.id)
    events = make_lake_rows(
        spark,
        *[{"event_id": n, "event_type": ["view", "", None][n % 3]} for n in range(40)],
    )
    file_count = arrays.export_arrays(events, work, NEXT_RUN.id, max_records=4)
    files = list(read_json_files(work).values())
    assert file_count == len(files)
    assert max(map(len, files)) == 4
    assert all(
        len({record["event_type"] for record in records}) == 1 for records in files
    )
    assert sorted(
        record["event_id"] for records in files for record in records
    ) == list(range(40))
    assert list(files[0][0]) == events.columns


def test_relay_squares_only_numbers_and_booleans(spark, work):
    cases = [
        ({"value": -1.5, "processed_at": 1}, {"value_squared": 2.25}),
        ({"value": True, "value_squared": "x"}, {"value_squared": 1}),
        ({"value": 1e200}, {"value_squared": None}),
        ({"value": "3", "value_squared": 7}, {}),
        ({"value": None}, {}),
        ({}, {}),
    ]
    rows = [
        make_message(index, json.dumps(payload))
        for index, (payload, _) in enumerate(cases)
    ] + [make_message(9, "[]")]
    outbox = zones.outbox(spark, f"{work}/out")
    counts = relay(
        table(spark, STREAM_MESSAGE_SCHEMA, rows),
        outbox,
        f"{work}/archive",
        f"{work}/dead",
        RUN,
    )

    assert counts == RelayCounts(archived=6, undecodable=1)
    published = [
        json.loads(row.value) for row in outbox.read().orderBy("origin").collect()
    ]
    assert published == [
        payload | added_fields | {"processed_at": "2024-02-01T00:00:00.000000"}
        for payload, added_fields in cases
    ]
    assert set(map(partition_of, list_data_files(f"{work}/archive"))) == {
        "year=2024/month=02/day=01"
    }
    undecodable = zones.undecodable_zone(spark, f"{work}/dead").read()
    assert to_sorted_tuples(undecodable.select("payload", "reason")) == [
        (b"[]", "not_object")
    ]


def test_archive_rebuild_overwrites_only_affected_partitions(spark, work):
    first_day = [make_message(1, "{}"), make_message(2, "junk")]
    second_day = [make_message(3, "{}", minute=24 * 60)]
    for run, rows in ((RUN, first_day + second_day), (NEXT_RUN, first_day)):
        rebuild_archive(
            table(spark, STREAM_MESSAGE_SCHEMA, rows),
            f"{work}/archive",
            f"{work}/dead",
            run.id,
        )
        assert column(zones.dated_archive(spark, f"{work}/archive").read(), "day") == [
            "01",
            "02",
        ]
        assert zones.undecodable_zone(spark, f"{work}/dead").read().count() == 1


@pytest.fixture
def targets(work) -> load.LoadTargets:
    return load.LoadTargets(
        f"{work}/table",
        f"{work}/uploads",
        f"{work}/rejects",
        f"{work}/notices",
        PURCHASE_SCHEMA,
    )


def test_load_writes_parquet_copies_records_rejects_and_audit_rows(
    spark, work, targets
):
    write_file(
        f"{work}/uploads/v1.2/Old Orders",
        "Event ID,Note\n1,old\n2,old\npending,x\n",
        modified=timestamp_at(0),
    )
    write_file(
        f"{work}/uploads/new.csv",
        "Price,Quantity,event_id\r\n2,NA,1\r\n2,3,1\r\n2,0,1\r\n",
        modified=timestamp_at(1),
    )
    write_file(f"{work}/uploads/none.csv", "event_id\n")
    write_file(f"{work}/uploads/none.parquet", "an earlier copy")

    for run, expected in (
        (RUN, load.LoadCounts(files=3, rejected_rows=1)),
        (NEXT_RUN, load.LoadCounts(0, 0)),
    ):
        assert load.load_csv(spark, Documents(targets.copies), targets, run) == expected
        records = targets.records(spark).read()
        assert to_sorted_tuples(records.select("event_id", "total", "note")) == [
            (1, 6.0, None),
            (2, None, "old"),
        ]

    parquet_files = [
        name for name in list_data_files(targets.copies) if name.endswith(".parquet")
    ]
    row_counts = {
        name: pq.read_metadata(f"{targets.copies}/{name}").num_rows
        for name in parquet_files
    }
    assert row_counts == {
        "v1.2/Old Orders.parquet": 3,
        "new.parquet": 2,
        "none.parquet": 0,
    }
    assert (
        column(spark.read.parquet(f"{targets.copies}/new.parquet"), "processed_at")
        == [NEXT_RUN.clock] * 2
    )
    assert column(spark.read.json(targets.rejects), "note") == ["x"]
    assert zones.load_audit_table(spark, targets.notices).read().count() == 3


def test_load_includes_hidden_and_empty_uploads(spark, work, targets):
    names = [".c.csv", "_b.csv", "_d/e/f/.g", "a.csv", "empty.csv"]
    for event_id, name in enumerate([*names, "_SUCCESS", ".a.csv.crc"]):
        write_file(
            f"{work}/uploads/{name}",
            "" if name == "empty.csv" else f"event_id\n{event_id}\n",
        )
    load.load_csv(spark, Documents(targets.copies), targets, RUN)
    assert (
        column(zones.load_audit_table(spark, targets.notices).read(), "object_key")
        == names
    )
    assert column(targets.records(spark).read(), "event_id") == [0, 1, 2, 3]


def test_load_infers_schema_per_file_when_none_is_declared(spark, work, targets):
    write_file(
        f"{work}/uploads/a.csv",
        "Event ID,Region,Total,region\n1,north,x,\n1,north,x,0\n2,NA,y,1\n",
        timestamp_at(0),
    )
    write_file(
        f"{work}/uploads/a.txt",
        "event_id,quantity,price,total\n2.0,3,.5,old\n3.5,two,1,old\n",
        timestamp_at(1),
    )
    write_file(f"{work}/uploads/keyless", "Date\n2024-01-31T23:30:00-05:00\n")
    targets = replace(targets, columns=None)
    assert load.load_csv(
        spark, Documents(targets.copies), targets, RUN
    ) == load.LoadCounts(files=3, rejected_rows=1)

    audit_rows = (
        zones.load_audit_table(spark, targets.notices)
        .read()
        .orderBy("object_key")
        .collect()
    )
    assert [
        spark.read.parquet(f"{targets.copies}/{row.parquet_key}").schema.simpleString()
        for row in audit_rows
    ] == [
        "struct<event_id:bigint,region:string,total:string,region.3:bigint,processed_at:timestamp>",
        "struct<event_id:double,quantity:string,price:double,total:double,processed_at:timestamp>",
        "struct<date:timestamp,year:int,month:int,day:int,processed_at:timestamp>",
    ]
    audit_fields = {"processed_at": "2024-02-01T00:00:00.000000Z"}
    assert {
        row.key: json.loads(row.record)
        for row in targets.records(spark).read().collect()
    } == {
        "1": {
            "event_id": 1,
            "region": "north",
            "total": "x",
            "region.3": 0,
            **audit_fields,
        },
        "2": {
            "event_id": 2.0,
            "quantity": "3",
            "price": 0.5,
            "total": 1.5,
            **audit_fields,
        },
        "3.5": {
            "event_id": 3.5,
            "quantity": "two",
            "price": 1.0,
            "total": None,
            **audit_fields,
        },
    }


def test_failed_load_writes_no_audit_rows(spark, work, targets):
    write_file(f"{work}/uploads/a.csv", "event_id\n1\n")
    write_file(targets.table, "a file where the table should be")
    with pytest.raises(Exception, match="table"):
        load.load_csv(spark, Documents(targets.copies), targets, RUN)
    assert not Path(targets.notices).exists()


def test_load_supports_arbitrary_columns(spark, work, targets):
    write_file(f"{work}/uploads/a.csv", "Item.No,Size,Date,cells\n1,2,2024-01-01,\n")
    write_file(f"{work}/uploads/b.csv", "item.no,size\nb2,2.5\n")
    uploads = Documents(targets.copies)
    schema = infer_columns(uploads.read(spark))
    assert (
        schema.simpleString()
        == "struct<item.no:string,size:double,date:timestamp,cells:double>"
    )

    targets = replace(targets, columns=schema, keys=("item.no",))
    load.load_csv(spark, uploads, targets, RUN)
    records = targets.records(spark).read().select("`item.no`", "size", "year", "cells")
    assert to_sorted_tuples(records) == [("1", 2.0, 2024, 0.0), ("b2", 2.5, None, None)]


def test_convert_csv_applies_same_cleaning_as_load(spark, work):
    body = ' Date,Quantity,Price,My Note,Unused\n2024-01-02,2,1.5,"a""b\nc",\njunk,NA,1,,\nworse,0,1,N/A,\n'
    write_file(f"{work}/in/a.csv", body)
    assert load.convert_csv(spark, f"{work}/in", f"{work}/out", RUN) == 2
    assert to_sorted_tuples(
        spark.read.parquet(f"{work}/out").select(
            "quantity", "my_note", "unused", "day", "total"
        )
    ) == [
        (0, "", 0.0, None, 0.0),
        (2, 'a"b\nc', 0.0, 2, 3.0),
    ]


def test_scan_json_infers_schema(spark, work):
    write_file(f"{work}/a.json", '{"user": {"id": 1}}\n{\'user\': 2}\n')
    assert to_sorted_tuples(
        scan_json(spark, work).select("user.id", "corrupt_record")
    ) == [(1, None), (None, "{'user': 2}")]
