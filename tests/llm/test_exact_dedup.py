"""Tests for streaming exact deduplication under restarts, failures and hash collisions."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from millrace.llm import queries, queries_sql
from millrace.llm.exact_dedup import Deduplicator
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, make_edge_case_rows
from tests.support import assert_matches_sql, to_sorted_tuples, table


@pytest.fixture
def arrive(spark, work):
    """Return a function that appends rows to the source and creates a deduplicator with only persisted state."""

    def append_and_create_deduplicator(*rows, **options) -> Deduplicator:
        table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{work}/in", mode="append")
        return Deduplicator(
            spark,
            f"{work}/in",
            StructType.fromDDL(DOCUMENT_SCHEMA),
            f"{work}/state",
            **options,
        )

    return append_and_create_deduplicator


def collect_decisions(deduplicator: Deduplicator) -> list[tuple]:
    return to_sorted_tuples(
        deduplicator.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
    )


def test_state_survives_restart_and_batch_replay_is_idempotent(work, arrive):
    arrive((1, "a b"), (2, "ab"), (3, "c")).catch_up()
    # Clear the checkpoint's commit log to simulate a stream failure just after the batch wrote its output.
    for commit_file in Path(work, "state/tally/main/query/commits").iterdir():
        commit_file.unlink()
    assert collect_decisions(arrive((4, "a  b"), (5, "c"))) == [
        (1, 4, 3, False),
        (2, 4, 3, False),
        (3, 3, 2, True),
        (4, 4, 3, True),
        (5, 3, 2, False),
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(work, "state/tally/main/query/offsets/0").read_text()
    )


def test_hash_collisions_are_not_treated_as_duplicates(arrive):
    deduplicator = arrive(
        (1, "a a"), (2, "aa"), (3, "bb"), (4, "b b"), (5, "cc"), digest=length
    )
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]
    assert collect_decisions(deduplicator) == expected


def test_hash_match_raises_when_source_file_is_missing(work, arrive):
    arrive((1, "a")).catch_up()
    for file in Path(work, "in").iterdir():
        file.unlink()
    with pytest.raises(FileNotFoundError):
        collect_decisions(arrive((2, "a")))


EDGE_CASE_ROWS = [
    *make_edge_case_rows(),
    *[(doc_id, "hot" + " " * (doc_id % 7)) for doc_id in range(300)],
    (None, "O ne"),
    (1, "O ne"),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_exact_duplicates_match_sql_on_edge_cases(
    spark, tmp_path, monkeypatch, without_broadcasts, rows
):
    monkeypatch.setattr("millrace.llm.exact_dedup.PORTION_CHARS", 100)
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.exact_duplicates(spark, str(tmp_path)),
        queries_sql.EXACT_DUPLICATES_SQL,
        str(tmp_path),
    )


def test_exact_duplicates_match_sql_on_sample_documents(
    spark, sample_tables, without_python
):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_tables),
        queries_sql.EXACT_DUPLICATES_SQL,
        sample_tables,
    )
