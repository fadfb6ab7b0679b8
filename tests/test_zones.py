"""Tests for zones, the lake and keyed tables under retries and failures."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, raise_error, when

from millrace.run import idempotency_token
from millrace.schemas import BIGINT, EVENT_SCHEMA, TEXT, build_schema
from millrace.session import materialize_and_count
from millrace.sources.folder import Folder
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import FILE, Lake
from millrace.sources.zone import Zone
from tests.samples import make_lake_rows, write_file
from tests.support import to_sorted_tuples, column, list_data_files, failing_move, table

PAIR_SCHEMA = build_schema(number=BIGINT, kind=TEXT)
EDGE_CASE_KINDS = ["a", "A", " a", "a/b=c", "100%", "é}", "it's ${x}", "007", None]


@pytest.fixture
def zone(spark, work) -> Zone:
    return Zone(spark, work, PAIR_SCHEMA, partition_by=("kind",))


@pytest.fixture
def rows(spark):
    return table(spark, PAIR_SCHEMA, list(enumerate(EDGE_CASE_KINDS)))


def with_failing_column(df):
    return df.withColumn(
        "number",
        when(col("number") > 0, raise_error("bad row")).otherwise(0).cast("bigint"),
    )


def test_append_is_idempotent_per_token(zone, rows):
    assert (
        zone.append(rows, "run/1")
        == zone.append(with_failing_column(rows), "run/1")
        == len(EDGE_CASE_KINDS)
    )
    assert to_sorted_tuples(zone.read()) == to_sorted_tuples(rows)
    zone.append(rows, "run/2")
    assert to_sorted_tuples(zone.read()) == to_sorted_tuples(rows.union(rows))


def test_failed_write_leaves_no_files(zone, rows):
    with pytest.raises(Exception, match="bad row"):
        zone.append(with_failing_column(rows), "run")
    assert not [path for path in Path(zone.location).rglob("*") if path.is_file()]


def test_interrupted_append_resumes_without_recomputation(zone, rows):
    with failing_move(zone.location, after=3):
        zone.append(rows, "run")
    assert not zone.is_settled()
    zone.append(with_failing_column(rows), "run")
    assert zone.is_settled()
    assert to_sorted_tuples(zone.read()) == to_sorted_tuples(rows)


@pytest.mark.parametrize("towards", ["kind=", "_replaced"])
def test_interrupted_replace_keeps_all_rows_readable(zone, rows, towards):
    zone.append(rows)
    with failing_move(zone.location, after=3, towards=towards):
        zone.replace(zone.read(), "rewrite")
    assert to_sorted_tuples(zone.read().distinct()) == to_sorted_tuples(rows)
    assert to_sorted_tuples(zone.recover().read()) == to_sorted_tuples(rows)


def test_replaced_files_are_backed_up(spark, zone, rows):
    zone.append(rows)
    files_before = list_data_files(zone.location)
    zone.replace_partitions(table(spark, PAIR_SCHEMA, [(99, "a")]), "run")
    assert column(zone.read(), "number") == [*range(1, 9), 99]
    (backup_dir,) = Path(zone.location, "_replaced").iterdir()
    assert (
        list_data_files(backup_dir)
        == files_before - list_data_files(zone.location)
        != set()
    )


def test_replace_preserves_unmanaged_files(spark, work, rows):
    write_file(f"{work}/notes.txt", "not part of the zone")
    Zone(spark, work, PAIR_SCHEMA).replace(rows, "run")
    assert "notes.txt" in list_data_files(work)


def test_replace_uses_bounded_number_of_moves_regardless_of_file_count(spark, work):
    lake = Lake(spark, f"{work}/lake", rows_per_file=1)
    zone = Zone(spark, f"{work}/zone", EVENT_SCHEMA, rows_per_file=1)
    for store in (lake, zone):
        store.append(make_lake_rows(spark, *[{}] * 40), "first")
        with patch.object(
            Folder, "move", autospec=True, side_effect=Folder.move
        ) as mock_move:
            assert (
                store.replace(store.read(), "second")
                == len(list_data_files(store.location))
                == 40
            )
        assert mock_move.call_count <= 4
        assert all(
            commit_marker.stat().st_size < 200
            for commit_marker in Path(store.location, "_receipts/done").iterdir()
        )


@pytest.mark.parametrize("place", ["local", "mounted", "unreachable"])
def test_lake_replaces_individual_files_with_special_characters_in_paths(
    spark, work, monkeypatch, place
):
    if place == "unreachable":
        monkeypatch.setattr(Folder, "resolved", "unknown://store")
    lake = Lake(
        spark, f"viewfs://store/mounted/{uuid4().hex}" if place == "mounted" else work
    )
    events_df = make_lake_rows(
        spark,
        *[
            {"event_id": event_id, "event_type": event_type}
            for event_id, event_type in enumerate(EDGE_CASE_KINDS)
        ],
    )
    lake.append(events_df, "first")
    files = materialize_and_count(
        lake.read().filter("event_id > 0").select(lake.file_name())
    )
    assert (
        lake.replace_files(files, lake.read_files(files), "second")
        == len(EDGE_CASE_KINDS) - 1
    )
    assert lake.files().join(files.rows, FILE).isEmpty()
    assert to_sorted_tuples(lake.read()) == to_sorted_tuples(events_df)


def test_interrupted_lake_append_completes_on_retry(spark, work):
    lake = Lake(spark, work)
    events_df = make_lake_rows(
        spark, *[{"event_type": event_type} for event_type in EDGE_CASE_KINDS]
    )
    with failing_move(work, after=3):
        lake.append(events_df, idempotency_token("job", "run"))
    lake.append(events_df.limit(0), idempotency_token("job", "run"))
    assert (
        to_sorted_tuples(lake.written_by("job", "run"))
        == to_sorted_tuples(lake.read())
        == to_sorted_tuples(events_df)
    )


def test_zone_supports_filesystem_uri_with_hostname(spark, rows):
    zone = Zone(
        spark,
        f"viewfs://store/mounted/{uuid4().hex}",
        PAIR_SCHEMA,
        partition_by=("kind",),
    )
    zone.append(rows, "first")
    changes_before = zone.changes()
    zone.replace(zone.read(changes_before[1:]), "second", changes_before[1:])
    assert set(changes_before) & set(zone.changes()) == {changes_before[0]}
    assert to_sorted_tuples(zone.read()) == to_sorted_tuples(rows)


def test_append_registers_new_partitions_in_catalog(spark, work):
    lake = Lake(spark, work).register(f"events_{uuid4().hex}")
    assert lake.events().count() == 0
    events_df = make_lake_rows(
        spark,
        *[{"event_type": event_type} for event_type in EDGE_CASE_KINDS],
        {"day": None},
    )
    lake.append(events_df)
    assert to_sorted_tuples(lake.events()) == to_sorted_tuples(events_df)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_scan_prunes_partitions(spark, work, in_catalog):
    lake = Lake(spark, work)
    lake.append(
        make_lake_rows(
            spark,
            {"event_id": 1, "day": 2},
            {"day": 3},
            {"event_type": "View", "day": 2},
        )
    )
    lake = lake.register(f"events_{uuid4().hex}") if in_catalog else lake
    for name in list_data_files(work):
        if not name.startswith("event_type=view/year=2024/month=1/day=2/"):
            Path(work, name).write_text("made-up damage that would fail any read")
    assert column(
        lake.scan(["view"], date(2023, 12, 30), date(2024, 1, 2)), "event_id"
    ) == [1]


@pytest.fixture
def keyed(spark, work) -> KeyedTable:
    return KeyedTable(
        spark,
        work,
        PAIR_SCHEMA,
        keys=("kind",),
        order=("number",),
        parts=1,
        max_recent_puts=3,
    )


def test_puts_append_files_until_compaction(spark, keyed):
    file_counts = []
    for number in (2, 4, 1, 3, 0):
        keyed.put(
            table(spark, PAIR_SCHEMA, [(number, "a"), (number, f"only {number}")]),
            f"put {number}",
        )
        file_counts.append(len(list_data_files(keyed.location)))
    assert file_counts == [1, 2, 3, 1, 2]
    assert to_sorted_tuples(keyed.read()) == to_sorted_tuples(
        [(4, "a"), *[(number, f"only {number}") for number in range(5)]]
    )


def test_single_row_merge_rewrites_only_one_partition(spark, keyed):
    replace(keyed, parts=10).restore(
        table(
            spark,
            PAIR_SCHEMA,
            [(0, str(number)) for number in range(300)] + [(0, None)],
        )
    )
    files_before = list_data_files(keyed.location)
    keyed.merge(table(spark, PAIR_SCHEMA, [(1, None)]), "run")
    assert (len(files_before), len(files_before & list_data_files(keyed.location))) == (
        10,
        9,
    )
    assert (
        keyed.read().count(),
        to_sorted_tuples(keyed.read().filter("number > 0")),
    ) == (301, [(1, None)])


def test_failed_merge_leaves_table_readable(spark, keyed):
    keyed.restore(table(spark, PAIR_SCHEMA, [(0, "a"), (0, "b")]))
    updates_df = table(spark, PAIR_SCHEMA, [(1, "a")])
    with pytest.raises(Exception, match="bad row"):
        keyed.merge(with_failing_column(updates_df), "run")
    assert to_sorted_tuples(keyed.read()) == [(0, "a"), (0, "b")]

    with failing_move(keyed.location, towards="_replaced"):
        keyed.merge(updates_df, "run")
    assert to_sorted_tuples(keyed.read()) == [(0, "b"), (1, "a")]


def test_merge_rejects_schema_that_drops_existing_columns(spark, keyed):
    records_df = table(spark, PAIR_SCHEMA, [(0, "a")])
    replace(keyed, schema=build_schema(PAIR_SCHEMA, note=TEXT)).restore(records_df)
    with pytest.raises(ValueError, match="note"):
        keyed.merge(records_df, "run")


def test_restore_requires_empty_table(spark, keyed):
    keyed.restore(table(spark, PAIR_SCHEMA, [(0, "a")]))
    with pytest.raises(ValueError, match="not empty"):
        keyed.restore(table(spark, PAIR_SCHEMA, [(0, "a")]))


def test_files_are_sorted_by_clustering_columns(spark, keyed):
    records_df = table(
        spark, PAIR_SCHEMA, [(number * 37 % 100, str(number)) for number in range(100)]
    )
    replace(keyed, cluster_by=("number",)).merge(records_df, "run")
    assert [row.number for row in keyed.read().collect()] == list(range(100))
