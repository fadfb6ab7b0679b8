"""Test helpers for building small DataFrames and comparing results."""

import io
import itertools
import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.folder import Folder
from millrace.sources.task_files import move_files
from millrace.sources.zone import CHANGE_COLUMN

START = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def table(spark: SparkSession, schema: StructType | str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return bytes(value) if isinstance(value, bytearray) else value


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as normalized tuples in a deterministic order, preserving duplicates."""
    normalized_rows = map(
        _normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(
        normalized_rows,
        key=lambda row: [
            f"{cell:.7g}" if isinstance(cell, float) else repr(cell) for cell in row
        ],
    )


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column in a deterministic order."""
    return [value for (value,) in to_sorted_tuples(df.select(name))]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a float tolerance for differences in summation order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
                for cell in expected_row
            )
    assert len(actual) == len(expected)


def canonical_json(text: str) -> str:
    """Return JSON in canonical form. Integers keep full precision and remain distinct from floats."""
    return json.dumps(json.loads(text), sort_keys=True)


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            parquet_glob = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{parquet_glob}')"
            )
        relation = connection.sql(statement)
        return list(relation.columns), relation.fetchall()


def assert_matches_sql(
    result: DataFrame, statement: str, folder: str, json_column: str | None = None
) -> None:
    """Assert that `result` matches the query's columns and rows. `json_column` is compared as canonical JSON."""
    column_names, expected = run_sql(statement, folder)
    assert result.columns == column_names

    def canonicalize_row(row) -> list:
        return [
            canonical_json(cell) if name == json_column else cell
            for name, cell in zip(column_names, row)
        ]

    assert_same_rows(
        map(canonicalize_row, result.collect()), map(canonicalize_row, expected)
    )


def list_data_files(location) -> set[str]:
    """Return the relative paths of files under `location`, skipping hidden (`_` or `.`) files and directories."""
    relative_paths = (
        file.relative_to(location)
        for file in Path(location).rglob("*")
        if file.is_file()
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def partition_of(name: str) -> str:
    """Return the partition path of a data file, excluding its `CHANGE_COLUMN` directory."""
    return "/".join(
        part for part in Path(name).parent.parts if not part.startswith(CHANGE_COLUMN)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def failing_move(location, after: int = 0, towards: str = "") -> Iterator[None]:
    """Allow `after` data moves within `location`, then inject a failure and assert that the wrapped job raises."""
    original_move = Folder.move
    move_counter = itertools.count()

    def move_or_fail(folder: Folder, source: str, target: str) -> None:
        is_matching_move = (
            folder.location == str(location)
            and CHANGE_COLUMN in target
            and target.startswith(towards)
        )
        if is_matching_move and next(move_counter) >= after:
            raise OSError("the store went away")
        original_move(folder, source, target)

    def move_files_or_fail(
        files_df: DataFrame, lake: str, source: str, target: str
    ) -> None:
        is_matching_move = lake == str(location) and target.startswith(towards)
        move_files(
            files_df.limit(after) if is_matching_move else files_df,
            lake,
            source,
            target,
        )
        if is_matching_move:
            raise OSError("the store went away")

    with (
        patch.object(Folder, "move", move_or_fail),
        patch("millrace.sources.lake.move_files", move_files_or_fail),
        pytest.raises(Exception, match="the store went away"),
    ):
        yield


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
