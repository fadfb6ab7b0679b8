"""Tests for erasing users from every version of every data store. All users and raw lines are synthetic."""

import gzip
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from millrace.plans import maintain
from millrace.plans.erase import EraseCounts, erase_users
from millrace.schemas import BIGINT, build_schema
from millrace.session import checkpoint_dataframe
from millrace.sources import rewriting
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.lake import Lake
from millrace.sources.task_files import resolve_task_folder
from tests.samples import RUN, make_lake_rows, write_file
from tests.support import timestamp_at, to_sorted_tuples, table

RECORD_SCHEMA = build_schema(event_id=BIGINT, user_id=BIGINT, version=BIGINT)
RETAINED_LINES = '{"user": {"id": 2}, "uid": 1}\r\n\n{"uid": 1.0}\n{"uid": 1\n'


def stamps(location: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(location).rglob("*")
        if file.is_file()
    }


def test_erases_only_requested_users_from_all_versions(spark, work):
    lake = Lake(spark, f"{work}/lake").register(f"events_{uuid4().hex}")
    for user_ids in ((1, 2), (1, None)):
        lake.append(
            make_lake_rows(
                spark,
                *[
                    {"user_id": user_id, "timestamp": timestamp_at(microseconds=1)}
                    for user_id in user_ids
                ],
            )
        )
    lake.append(
        make_lake_rows(spark, {"user_id": 1, "day": 2}, {"user_id": 3, "day": 3})
    )
    maintain.compact(lake, RUN.id)
    records = KeyedTable(
        spark, f"{work}/records", RECORD_SCHEMA, ("event_id",), ("version",), parts=1
    )
    records.restore(table(spark, RECORD_SCHEMA, [(7, 1, 0), (8, 2, 0)]))
    records.merge(table(spark, RECORD_SCHEMA, [(7, 1, 1)]), RUN.id)
    write_file(
        f"{work}/raw/_a/.b",
        '{"uid": "1"}\n' + RETAINED_LINES + '{"user": {"id": "guest"}, "uid": 1}',
    )
    write_file(f"{work}/raw/untouched", RETAINED_LINES)
    Path(work, "raw/c.gz").write_bytes(
        gzip.compress(f'{RETAINED_LINES}{{"user": {{"id": 1}}}}\n'.encode())
    )
    retained_events = to_sorted_tuples(lake.events().filter("NOT user_id <=> 1"))
    mtimes_before = stamps(work)

    requests = table(spark, "user_id int", [(1,), (1,), (None,), (99,)])
    assert erase_users(requests, lake, f"{work}/raw", records.location) == EraseCounts(
        lake=5, raw=3, records=2
    )
    assert (to_sorted_tuples(lake.events()), to_sorted_tuples(records.read())) == (
        retained_events,
        [(8, 2, 0)],
    )
    assert all(
        1 not in pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in mtimes_before
        if has_user_id_column(file)
    )
    assert Path(work, "raw/_a/.b").read_bytes() == gzip.decompress(
        Path(work, "raw/c.gz").read_bytes()
    )
    assert Path(work, "raw/_a/.b").read_bytes() == RETAINED_LINES.encode()

    mtimes_after = stamps(work)
    assert mtimes_after.keys() == mtimes_before.keys()
    assert all(
        mtimes_after[file] == mtimes_before[file]
        for file in mtimes_before
        if "day=3" in str(file) or file.name == "untouched"
    )
    assert erase_users(requests, lake, f"{work}/raw", records.location) == EraseCounts(
        0, 0, 0
    )
    assert stamps(work) == mtimes_after


def has_user_id_column(file: Path) -> bool:
    return file.suffix == ".parquet" and "user_id" in pq.read_schema(file).names


def test_drop_rows_is_idempotent_on_task_retry(spark, work):
    write_file(f"{work}/a", "0\n1\n2\n")
    folder = resolve_task_folder(spark, work)
    row_positions = checkpoint_dataframe(
        rewriting.read_lines_with_positions(
            table(spark, "key string", [("a",)]), folder
        ).filter("row = 0")
    )
    for _ in range(2):
        rewriting.drop_rows(row_positions, folder, rewriting.copy_lines)
        assert Path(work, "a").read_text() == "1\n2\n"


def test_failed_rewrite_leaves_file_unchanged(spark, work):
    write_file(f"{work}/a", "0\n1\n")
    folder = resolve_task_folder(spark, work)
    mtimes_before = stamps(work)
    row_positions = rewriting.read_lines_with_positions(
        table(spark, "key string", [("a",)]), folder
    )
    with pytest.raises(Exception, match="Parquet"):
        rewriting.drop_rows(row_positions, folder, rewriting.copy_parquet)
    assert stamps(work) == mtimes_before


def test_missing_store_raises_file_not_found(spark, work):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        erase_users(
            table(spark, "user_id int", []),
            Lake(spark, work).create(),
            f"{work}/nowhere",
            work,
        )
