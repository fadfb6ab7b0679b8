"""Erase user data from the lake, the raw zone and the key-value table, including previous versions.

This is the only job that retains no copy of the data it replaces. It rewrites only the files that contain a
requested user, including those under `_replaced/` and `_staging/`. Each file is replaced atomically, so an
interrupted run loses no data and can be rerun. No other job may write to the stores concurrently.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, ltrim, make_valid_utf8

from millrace.functions import open_json
from millrace.operators.lookup import broadcast_or_skew_join
from millrace.operators.reuse import with_column_evaluated_once
from millrace.session import CountedDataFrame, materialize_and_count
from millrace.sources import rewriting
from millrace.sources.folder import Folder
from millrace.sources.lake import Lake
from millrace.sources.task_files import TaskFolder, list_files, resolve_task_folder

log = logging.getLogger(__name__)

USER_ID_COLUMN = "user_id"
PARQUET_FILES = r"\.parquet\z"
ALL_BUT_CHECKSUMS = r"\A(?!(?s:.*/)?\.[^/]+\.crc\z)"


@dataclass(frozen=True)
class EraseCounts:
    """Number of rows or lines deleted from each store, including previous versions."""

    lake: int
    raw: int
    records: int


def line_owners(keys: DataFrame, folder: TaskFolder) -> DataFrame:
    """Return the non-blank lines of raw files with a `user_id`: `user.id` if it is an integer, otherwise `uid`."""
    text, record = col("text"), col("record")
    decoded = ltrim(
        make_valid_utf8(col("line").cast("string")), lit("\N{BYTE ORDER MARK}")
    )
    lines = (
        rewriting.read_lines_with_positions(keys, folder)
        .withColumn("text", decoded)
        .filter(text.rlike(r"\S"))
    )
    candidate_ids = [
        open_json.as_integer(open_json.field(record, *field_path), quoted=True)
        for field_path in (("user", "id"), ("uid",))
    ]
    return with_column_evaluated_once(
        lines.withColumn("record", open_json.parse_object(text)),
        USER_ID_COLUMN,
        coalesce(*candidate_ids),
    )


def _erase_user_data(
    location: str,
    file_pattern: str,
    read_user_ids: Callable[[DataFrame, TaskFolder], DataFrame],
    copier: rewriting.Copier,
    users: CountedDataFrame,
) -> int:
    """Delete the users' rows from matching files, rescanning the rewritten files until no matches remain."""
    spark, match_counts = users.rows.sparkSession, []
    folder = resolve_task_folder(spark, location)
    keys = (
        list_files(spark, folder).filter(col("key").rlike(file_pattern)).select("key")
    )
    while True:
        user_rows = broadcast_or_skew_join(
            read_user_ids(keys, folder), users, USER_ID_COLUMN, "semi"
        )
        matches = materialize_and_count(user_rows.select(rewriting.PLACE))
        match_counts.append(matches.count)
        if not matches.count:
            return match_counts[0]
        rewriting.drop_rows(matches.rows, folder, copier)
        keys = matches.rows.select("key").distinct()


def erase_users(
    requests: DataFrame, lake: Lake, raw_path: str, records_path: str
) -> EraseCounts:
    """Delete all data for each `user_id` in `requests`. Supports any number of requests."""
    for location in (lake.location, raw_path, records_path):
        if not Folder(lake.spark, location).exists():
            raise FileNotFoundError(f"There is no store at {location}")
    users = materialize_and_count(
        requests.select(col(USER_ID_COLUMN).cast("bigint")).dropna().distinct()
    )
    parquet_args = (
        PARQUET_FILES,
        partial(rewriting.numbered_ids, column=USER_ID_COLUMN),
        rewriting.copy_parquet,
    )
    counts = EraseCounts(
        lake=_erase_user_data(lake.location, *parquet_args, users),
        raw=_erase_user_data(
            raw_path, ALL_BUT_CHECKSUMS, line_owners, rewriting.copy_lines, users
        ),
        records=_erase_user_data(records_path, *parquet_args, users),
    )
    lake.refresh()
    log.info("Erased %d users: %s", users.count, counts)
    return counts
