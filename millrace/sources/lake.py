"""The data lake: curated events stored as Parquet, partitioned by event type and event date.

Catalogs expect a partition's files directly in its directory, so unlike other zones, the lake is updated file by
file. File paths are tracked in DataFrames and executors move the files, so the driver only handles partitions.

An event type that is not a valid directory name, such as a very long one, is partitioned by its hash. The original
value is stored in the `event_type_in_full` column and restored on read.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import batched
from typing import Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    nullif,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.columns import quoted
from millrace.functions.paths import (
    NULL_PARTITION,
    HASHED_VALUE_PREFIX,
    safe_partition_value,
    hashed_partition_value,
)
from millrace.run import idempotency_token
from millrace.schemas import EVENT_SCHEMA, LAKE_PARTITION_COLUMNS, TEXT, build_schema
from millrace.session import CountedDataFrame
from millrace.sources.task_files import move_files
from millrace.sources.zone import REPLACED, STAGING, CommitRecord, Zone

TYPE = "event_type"
FULL_TYPE = "event_type_in_full"
FILE = "_file"
FILE_MANIFESTS_DIR = "_receipts/files"
PARTITIONS_PER_STATEMENT = 500
# This many file paths take up a few tens of megabytes.
MAX_BROADCAST_FILES = 100_000


def _quote_identifier(table: str) -> str:
    return ".".join(quoted(part) for part in table.split("."))


def _quote_literal(value: str) -> str:
    # Escape dollar signs to prevent Spark's `${...}` variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    specs = (
        f"{quoted(name)} = {'NULL' if value == NULL_PARTITION else _quote_literal(unquote(value))}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(specs)})"


@dataclass(frozen=True)
class Lake(Zone):
    """The zone of curated events. If `table` is set, every change is synced to the catalog.

    An empty event type is read back as null unless `keep_empty_type` is set, which hashes it like a long one.
    """

    schema: StructType = field(default_factory=lambda: EVENT_SCHEMA)
    partition_by: tuple[str, ...] = LAKE_PARTITION_COLUMNS
    table: str | None = None
    keep_empty_type: bool = False

    @classmethod
    def from_catalog(cls, spark: SparkSession, location: str, table: str) -> Self:
        """Return a lake that takes its column names, order and types from a catalog table."""
        return cls(
            spark,
            location,
            spark.table(_quote_identifier(table)).drop(FULL_TYPE).schema,
            table=table,
        )

    def register(self, table: str) -> Self:
        """Return the lake registered as an external catalog table, creating the table if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(table)} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))}) LOCATION {_quote_literal(self.folder.qualified)}"
        )
        self.create().spark.catalog.recoverPartitions(_quote_identifier(table))
        return replace(
            self,
            schema=self.from_catalog(self.spark, self.location, table).schema,
            table=table,
        )

    def with_columns(self, columns: StructType) -> Self:
        """Return the lake with any missing `columns` added. Existing files are not rewritten and return null for them."""
        existing_names = {name.lower() for name in (*self.schema.names, FULL_TYPE)}
        new_columns = StructType(
            [column for column in columns if column.name.lower() not in existing_names]
        )
        if self.table and new_columns.names:
            self.spark.sql(
                f"ALTER TABLE {_quote_identifier(self.table)} ADD COLUMNS ({new_columns.toDDL()})"
            )
        return replace(self, schema=StructType([*self.schema, *new_columns]))

    def with_stored_columns(self) -> Self:
        """Return the lake with the schemas of all its files merged in. This reads every Parquet footer."""
        if not self.create().read().inputFiles():
            return self
        return self.with_columns(
            self.spark.read.parquet(self.location, mergeSchema=True).schema
        )

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append rows. With neither a token nor a table, this is a plain Spark append and must be the only writer."""
        return (
            super().append(df, token)
            if token or self.table
            else self._write(df, self.location, uuid4().hex)
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, or only those in the given partition `folders`."""
        return self._restored(self._filed(folders))

    def events(self, condition: Column | str = "true") -> DataFrame:
        """Return the events matching `condition`, in which the event type refers to the stored partition value.

        A catalog table avoids listing the other partitions, but it cannot restore hashed event types.
        """
        if self.table and not self._has_stand_ins():
            return (
                self.spark.table(_quote_identifier(self.table))
                .filter(condition)
                .drop(FULL_TYPE)
            )
        return self._restored(self._filed().filter(condition))

    def scan(self, event_types: Sequence[str], start: date, end: date) -> DataFrame:
        """Return events of the given types from `start` to `end` inclusive, pruning all other partitions."""
        year = col("year")
        month = col("month")
        day = col("day")
        # Plain comparisons can be pushed down to the catalog, unlike a computed date.
        start_filter = (
            (year > start.year)
            | (month > start.month)
            | ((month == start.month) & (day >= start.day))
        )
        end_filter = (
            (year < end.year)
            | (month < end.month)
            | ((month == end.month) & (day <= end.day))
        )
        date_filter = (
            year.between(start.year, end.year) & month.isNotNull() & day.isNotNull()
        )
        type_filter = col(TYPE).isin(
            [self._folder_value(lit(event_type)) for event_type in event_types]
        )
        return self.events(type_filter & date_filter & start_filter & end_filter)

    def written_by(self, job: str, run_id: str) -> DataFrame:
        """Return the rows added by a completed job run, matched by file name or, once rewritten, by `processing_id`."""
        commit = self.receipt(idempotency_token(job, run_id))
        df = self.read(commit.folders)
        file_prefix = f"part-{commit.change}"
        run_df = (
            df.filter(col("_metadata.file_name").startswith(file_prefix))
            if commit.folders
            else df
        )
        if not self.folder.exists(REPLACED) or run_df.count() == commit.rows:
            return run_df
        if "processing_id" not in df.columns:
            raise LookupError(
                f"The files of run {run_id} have been rewritten, and the lake has no processing_id"
            )
        return df.filter(col("processing_id") == run_id)

    def files(self, condition: str | None = None) -> DataFrame:
        """List each file's partition values, path (`_file`) and row `count`. `condition` filters files, not rows."""
        files_df = self._filed().groupBy(*self.partition_by, self.file_name()).count()
        return files_df.filter(condition) if condition else files_df

    def file_name(self) -> Column:
        """Return a `_file` column with each row's source file path, relative to the lake root."""
        encoded_path = substring_index(
            "_metadata.file_path", "/", -1 - len(self.partition_by)
        )
        return url_decode(F.replace(encoded_path, lit("+"), lit("%2B"))).alias(FILE)

    def read_files(self, files: CountedDataFrame) -> DataFrame:
        """Read the listed files, joining each row to its entry in `files` and adding its index in the file as `_row`."""
        folders = (
            files.rows.select(substring_index(FILE, "/", len(self.partition_by)))
            .distinct()
            .collect()
        )
        df = self.read([name for (name,) in folders] or None)
        indexed_df = df.select(
            "*", self.file_name(), col("_metadata.row_index").alias("_row")
        )
        return indexed_df.join(
            broadcast(files.rows) if files.count <= MAX_BROADCAST_FILES else files.rows,
            FILE,
        )

    def replace_files(self, files: CountedDataFrame, df: DataFrame, token: str) -> int:
        """Replace the listed files with the rows of `df`, which may itself read from the lake."""
        return self._commit(
            df, token, lambda _: [self._noted(files.rows)] if files.count else []
        )

    def refresh(self) -> None:
        """Invalidate the catalog table's cached file listing."""
        if self.table:
            self.spark.catalog.refreshTable(_quote_identifier(self.table))

    def _folder_value(self, value: Column) -> Column:
        return when(
            (value == "") & self.keep_empty_type, hashed_partition_value(value)
        ).otherwise(safe_partition_value(value))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        stored_df = (
            super()
            ._as_stored(df)
            .withColumns({FULL_TYPE: col(TYPE), TYPE: self._folder_value(col(TYPE))})
        )
        return stored_df.withColumn(FULL_TYPE, nullif(FULL_TYPE, TYPE))

    def _filed(self, folders: Sequence[str] | None = None) -> DataFrame:
        return Zone(
            self.spark, self.location, build_schema(self.schema, **{FULL_TYPE: TEXT})
        ).read(folders)

    def _has_stand_ins(self) -> bool:
        return bool(self.folder.matches(f"{TYPE}={HASHED_VALUE_PREFIX}*"))

    def _restored(self, stored_df: DataFrame) -> DataFrame:
        # Filters on the event type only prune partitions while it is the unmodified partition column.
        restored_df = (
            stored_df.withColumn(TYPE, coalesce(FULL_TYPE, TYPE))
            if self._has_stand_ins()
            else stored_df
        )
        return restored_df.drop(FULL_TYPE)

    def _names_under(self, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.location}/{name}" for name in folders]
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup="true"
        ).select(self.file_name())

    def _noted(self, files_df: DataFrame) -> str:
        manifest_path = f"{FILE_MANIFESTS_DIR}/{uuid4().hex}"
        files_df.select(FILE).write.parquet(f"{self.location}/{manifest_path}")
        return manifest_path

    def _content(self, folders: list[str] | None) -> list[str]:
        existing_folders = (
            [""] if folders is None else list(filter(self.folder.exists, folders))
        )
        return (
            [self._noted(self._names_under(existing_folders))]
            if existing_folders
            else []
        )

    def _publish(self, commit: CommitRecord) -> None:
        if commit.folders:
            staging_dir = f"{STAGING}/{commit.change}"
            move_files(self._names_under([staging_dir]), self.location, staging_dir, "")
        for manifest_path in commit.replaced:
            files_df = self.spark.read.schema(build_schema(**{FILE: TEXT})).parquet(
                f"{self.location}/{manifest_path}"
            )
            move_files(files_df, self.location, "", f"{REPLACED}/{commit.change}")
        for partition_batch in batched(
            commit.folders if self.table else (), PARTITIONS_PER_STATEMENT
        ):
            clauses = " ".join(map(_partition_clause, partition_batch))
            self.spark.sql(
                f"ALTER TABLE {_quote_identifier(self.table)} ADD IF NOT EXISTS {clauses}"
            )
        self.refresh()
