"""Tests that lake maintenance jobs modify only the expected files and are idempotent."""

from collections import Counter
from pathlib import Path

import pytest

from millrace.plans import maintain
from millrace.plans.curate import CurateCounts, curate_lines
from millrace.sources import zones
from millrace.sources.lake import Lake
from tests.samples import NEXT_RUN, RUN, event, make_lake_rows, make_raw_lines
from tests.support import (
    timestamp_at,
    to_sorted_tuples,
    column,
    list_data_files,
    failing_move,
)


@pytest.fixture
def lake(spark, work) -> Lake:
    lake = Lake(spark, f"{work}/lake")
    ids_and_days = [(1, 1), (1, 2), (None, 2), (2, 2), (3, 3)]
    lake.append(
        make_lake_rows(
            spark,
            *[{"event_id": event_id, "day": day} for event_id, day in ids_and_days],
        )
    )
    return lake


def files_per_day(paths) -> Counter:
    return Counter(int(Path(path).parent.name.removeprefix("day=")) for path in paths)


def test_only_new_event_ids_are_appended(spark, work, lake):
    files_before = list_data_files(lake.location)
    raw = make_raw_lines(
        spark, event("1"), event(4, value=1), event(4, value=2), event(None)
    )
    assert maintain.append_new_events(raw, lake, f"{work}/bad", RUN) == CurateCounts(
        1, 1
    )
    assert maintain.append_new_events(raw, lake, f"{work}/bad", NEXT_RUN).written == 0
    assert files_before < list_data_files(lake.location)
    for _ in ("before compaction", "after it"):
        assert to_sorted_tuples(
            lake.written_by(maintain.APPEND_NEW_JOB_NAME, RUN.id).select(
                "event_id", "value"
            )
        ) == [(4, 1.0)]
        maintain.compact(lake, RUN.id)
    assert set(
        column(zones.quarantine_zone(spark, f"{work}/bad").read(), "reason")
    ) == {"missing_id"}


def test_correction_moves_event_to_new_partition_and_removes_stale_rows(
    spark, work, lake
):
    files_before = list_data_files(lake.location)
    for run in (RUN, RUN, NEXT_RUN):
        maintain.merge_corrections(
            make_raw_lines(spark, event(1, timestamp="2024-01-04")),
            lake,
            f"{work}/bad",
            run,
        )
        assert to_sorted_tuples(lake.read().select("event_id", "day")) == [
            (1, 4),
            (2, 2),
            (3, 3),
            (None, 2),
        ]
    assert files_per_day(list_data_files(lake.location)) == {2: 1, 3: 1, 4: 1}
    assert files_per_day(list_data_files(lake.location) & files_before) == {3: 1}


def test_workflow_jobs_can_share_run_id(spark, work):
    lake = Lake(spark, f"{work}/lake")
    curate_lines(
        make_raw_lines(spark, event(value=1), "junk"), lake, f"{work}/bad", RUN
    )
    maintain.merge_corrections(
        make_raw_lines(spark, event(value=2), "more junk"), lake, f"{work}/bad", RUN
    )
    assert column(lake.read(), "value") == [2.0]
    assert column(zones.quarantine_zone(spark, f"{work}/bad").read(), "line") == [
        "junk",
        "more junk",
    ]


def test_deduplication_keeps_earliest_record(spark, lake):
    original_rows = to_sorted_tuples(lake.read())
    duplicate = {
        "event_id": 1,
        "processing_id": "a retry",
        "processed_at": timestamp_at(1),
    }
    lake.append(make_lake_rows(spark, duplicate, duplicate))
    for run in (RUN, NEXT_RUN):
        assert maintain.deduplicate(lake, run.id).rows == len(original_rows)
        assert to_sorted_tuples(lake.read()) == original_rows


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    for _ in range(6):
        lake.append(make_lake_rows(spark, *[{}] * 50, {"day": 2}))
    files_before = list_data_files(lake.location)
    rows = to_sorted_tuples(lake.read())
    maintain.compact(lake, RUN.id, rows_per_file=100)
    files_after = list_data_files(lake.location)
    assert to_sorted_tuples(lake.read()) == rows
    assert 1 < files_per_day(files_after)[1] <= 4
    assert files_per_day(files_after)[2] == 1
    assert files_per_day(files_after & files_before) == {3: 1}

    maintain.compact(lake, NEXT_RUN.id, rows_per_file=100)
    assert list_data_files(lake.location) == files_after


def test_interrupted_compaction_loses_no_rows(spark, lake):
    lake.append(make_lake_rows(spark, {"event_id": 8}, {"event_id": 9, "day": 2}))
    rows = to_sorted_tuples(lake.read())
    with failing_move(lake.location, after=1, towards="_replaced"):
        maintain.compact(lake, RUN.id)
    assert to_sorted_tuples(lake.read().distinct()) == rows
    maintain.compact(lake, NEXT_RUN.id)
    assert to_sorted_tuples(lake.read()) == rows


@pytest.mark.parametrize("rewrite", [maintain.compact, maintain.deduplicate])
def test_filtered_rewrite_prunes_other_partitions(spark, lake, rewrite):
    lake.append(make_lake_rows(spark, {"day": 1}, {"day": 2}))
    for name in list_data_files(lake.location):
        if "day=2" not in name:
            Path(lake.location, name).write_text(
                "made-up damage that would fail any read"
            )
    rewrite(lake, RUN.id, where="day = 2")
    assert files_per_day(list_data_files(lake.location)) == {1: 2, 2: 1, 3: 1}
