"""A file-based dataset with idempotent writes, so jobs can retry without duplicating or losing rows.

A zone is a plain Spark dataset that any tool can read. Each partition contains one directory per commit that
wrote to it. Spark writes to a hidden staging directory, a commit record is saved, and only then are the staged
directories renamed into place, so no step operates on individual files. A retry with the same idempotency token
finds the commit record and just completes the renames. Replaced data is never deleted: it is moved to
`_replaced/`, and only after its replacement is in place.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from posixpath import basename, dirname, join
from typing import Self
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.functions.columns import named
from millrace.functions.payloads import LOSSLESS_JSON_OPTIONS
from millrace.operators.shape import conform_to_schema
from millrace.sources.folder import Folder

STAGING = "_staging"
OPEN = "_receipts/open"
DONE = "_receipts/done"
REPLACED = "_replaced"
CHANGE_COLUMN = "zone_change"
FORMAT_OPTIONS = {
    "parquet": {},
    "json": LOSSLESS_JSON_OPTIONS,
    "text": {"lineSep": "\n"},
}


@dataclass(frozen=True)
class CommitRecord:
    """Metadata for one commit: its ID, row count, target partitions, and the directories it replaces."""

    change: str
    rows: int
    folders: list[str]
    replaced: list[str]


@dataclass(frozen=True)
class Zone:
    """A dataset that supports concurrent appends, but only one overwrite at a time."""

    spark: SparkSession
    location: str
    schema: StructType
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True
    rows_per_file: int | None = None

    @cached_property
    def folder(self) -> Folder:
        """The zone's root directory."""
        return Folder(self.spark, self.location)

    def create(self) -> Self:
        """Create the root directory if needed, so a new zone reads as an empty table."""
        self.folder.create()
        return self

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the whole zone, or only the given `folders` to avoid listing the rest."""
        paths = (
            [self.location]
            if folders is None
            else [f"{self.location}/{name}" for name in folders]
        )
        # Without partition directories to discover, the text reader would treat partition columns as data columns.
        if not paths or (self.format == "text" and not self.folder.matches("*=*")):
            return conform_to_schema(self.spark.range(0), self.schema)
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.location, **FORMAT_OPTIONS[self.format]
        )
        return reader.load(paths, self.format).select(*map(named, self.schema.names))

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Read an unpartitioned zone as a stream."""
        options = {"recursiveFileLookup": "true", **FORMAT_OPTIONS[self.format]}
        return reader.load(self.create().location, self.format, self.schema, **options)

    def changes(self) -> list[str]:
        """List the commit directories across all partitions."""
        return self.folder.matches(join(self._any_partition, f"{CHANGE_COLUMN}=*"))

    def append(self, df: DataFrame, token: str | None = None) -> int:
        """Append `df` and return its row count. Passing a token makes the write idempotent."""
        return self._commit(df, token or uuid4().hex, lambda _: [])

    def replace_partitions(self, df: DataFrame, token: str) -> int:
        """Overwrite only the partitions present in `df`."""
        return self.recover()._commit(df, token, self._content)

    def replace(
        self, df: DataFrame, token: str, commit_dirs: list[str] | None = None
    ) -> int:
        """Overwrite the whole zone, or only `commit_dirs`, with `df`, which may itself be read from this zone."""
        return self.recover()._commit(
            df,
            token,
            lambda _: self._content(None) if commit_dirs is None else commit_dirs,
        )

    def has(self, token: str) -> bool:
        """Return whether the commit for this token has completed."""
        return self.folder.exists(f"{DONE}/{_commit_file_name(token)}")

    def receipt(self, token: str) -> CommitRecord:
        """Return the record of the completed commit for this token."""
        return self._read_receipt(f"{DONE}/{_commit_file_name(token)}")

    def is_settled(self) -> bool:
        """Return whether the zone has no pending commits."""
        return not self.folder.children(OPEN)

    def recover(self) -> Self:
        """Complete interrupted commits. Jobs whose logic depends on the zone's contents call this before reading."""
        for file_name in self.folder.children(OPEN):
            self._finish(file_name)
        return self

    @property
    def _any_partition(self) -> str:
        return "/".join(["*=*"] * len(self.partition_by))

    def _read_receipt(self, path: str) -> CommitRecord:
        return CommitRecord(**json.loads(self.folder.read_text(path)))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*map(named, self.schema.names))

    def _write(self, df: DataFrame, location: str, commit_id: str) -> int:
        df = self._as_stored(df)
        if self.rebalance:
            # Adaptive query execution coalesces small partitions and splits skewed ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        metrics = Observation()
        writer = df.observe(metrics, count("*").alias("rows")).write.options(
            **FORMAT_OPTIONS[self.format]
        )
        if self.rows_per_file:
            writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.option("mapreduce.output.basename", f"part-{commit_id}")
        writer.partitionBy(*self.partition_by).save(location, self.format, "append")
        return metrics.get["rows"]

    def _commit(
        self,
        df: DataFrame,
        token: str,
        get_replaced_dirs: Callable[[list[str]], list[str]],
    ) -> int:
        file_name = _commit_file_name(token)
        if self.folder.exists(f"{OPEN}/{file_name}"):
            self._finish(file_name)
        if self.has(token):
            return self.receipt(token).rows

        staging = self.folder.scratch(STAGING)
        try:
            row_count = self._write(df, staging.location, basename(staging.name))
            partitions = (
                Folder(self.spark, staging.location).matches(self._any_partition)
                if row_count
                else []
            )
            commit = CommitRecord(
                basename(staging.name),
                row_count,
                partitions,
                get_replaced_dirs(partitions),
            )
        except Exception:
            staging.remove()
            raise
        self.folder.write_text(f"{OPEN}/{file_name}", json.dumps(asdict(commit)))
        self._finish(file_name)
        staging.remove()
        return row_count

    def _finish(self, file_name: str) -> None:
        self._publish(self._read_receipt(f"{OPEN}/{file_name}"))
        self.folder.move(f"{OPEN}/{file_name}", f"{DONE}/{file_name}")

    def _content(self, partitions: list[str] | None) -> list[str]:
        """List the commit directories to replace when overwriting `partitions`, or the whole zone if None."""
        partition_set = set(partitions or ())
        return [
            path
            for path in self.changes()
            if partitions is None or dirname(path) in partition_set
        ]

    def _publish(self, commit: CommitRecord) -> None:
        for folder in commit.folders:
            self.folder.move(
                join(STAGING, commit.change, folder),
                join(folder, f"{CHANGE_COLUMN}={commit.change}"),
            )
        for path in commit.replaced:
            self.folder.move(path, join(REPLACED, commit.change, path))


def _commit_file_name(token: str) -> str:
    return quote(token, safe="") + ".json"
