"""List, open and move files on the executors, so that large file counts never bottleneck a single process.

Python tasks cannot use Hadoop's file systems, so they use PyArrow's. A location is first resolved through the
session's Hadoop configuration, including mounts, and access is checked once before any task starts.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from posixpath import dirname, join
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import (
    FileInfo,
    FileSelector,
    FileSystem,
    FileType,
    LocalFileSystem,
    SubTreeFileSystem,
)
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.session import checkpoint_dataframe
from millrace.sources.folder import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

Batches = Iterable[pa.RecordBatch]

# These segments are valid in an object key but would resolve elsewhere in a path, allowing path traversal.
PATH_SEGMENT_ESCAPES = {"": "%", ".": "%2E", "..": "%2E%2E"}
ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
ENTRIES_PER_BATCH = 10_000


class UnreachableLocationError(OSError):
    """Raised when a location is accessible to Spark but not to PyArrow."""


@dataclass(frozen=True)
class TaskFolder:
    """Executor-side access to a directory. File keys are relative to this directory."""

    system: FileSystem

    @staticmethod
    def path(key: str) -> str:
        """Return the relative path for a key, escaping unsafe segments."""
        return "/".join(
            PATH_SEGMENT_ESCAPES.get(segment, segment) for segment in key.split("/")
        )

    def exists(self, key: str) -> bool:
        """Return whether a file exists at this key."""
        return self.system.get_file_info(self.path(key)).is_file

    def open(self, key: str) -> pa.NativeFile:
        """Open a file for reading."""
        return self.system.open_input_file(self.path(key))

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Open a file for an atomic write that replaces any existing file."""
        temp_path = join(self._parent_made(key), f".draft-{uuid4().hex}")
        try:
            with self.system.open_output_stream(temp_path, compression=None) as stream:
                yield stream
        except Exception:
            self.system.delete_file(temp_path)
            raise
        self.system.move(temp_path, self.path(key))

    def move(self, source: str, target: str) -> None:
        """Move a file idempotently, succeeding if it has already been moved."""
        self._parent_made(target)
        try:
            self.system.move(self.path(source), self.path(target))
        except OSError:
            if self.exists(source) or not self.exists(target):
                raise

    def _parent_made(self, key: str) -> str:
        if parent := dirname(self.path(key)):
            self.system.create_dir(parent)
        return parent


def _get_default_filesystem(uri: str) -> FileSystem:
    if uri.startswith("file:"):
        return SubTreeFileSystem(uri.removeprefix("file:"), LocalFileSystem())
    filesystem, root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(root, filesystem)


def resolve_task_folder(
    spark: SparkSession, location: str, filesystem: FileSystem | None = None
) -> TaskFolder:
    """Return the folder at `location`, creating it if needed. A `filesystem` rooted there overrides the default."""
    folder = Folder(spark, location)
    folder.create()
    try:
        filesystem = filesystem or _get_default_filesystem(folder.resolved)
        if filesystem.get_file_info("").type != FileType.Directory:
            raise FileNotFoundError(location)
    except (OSError, pa.ArrowException) as error:
        raise UnreachableLocationError(
            f"Tasks cannot reach {location}; pass a PyArrow file system that is rooted there"
        ) from error
    return TaskFolder(filesystem)


def run_tasks(df: DataFrame, task: Callable[[Batches], None]) -> None:
    """Run `task` on each partition's Arrow batches for its side effects."""

    def process_partition(batches: Batches) -> Batches:
        task(batches)
        return iter(())

    df.mapInArrow(process_partition, "key string").write.format("noop").save(
        mode="append"
    )


def repartition_by_key(keys_df: DataFrame) -> DataFrame:
    """Repartition by the first column across all cores, since Spark underestimates the work from the keys' small size."""
    return keys_df.repartition(
        keys_df.sparkSession.sparkContext.defaultParallelism, keys_df.columns[0]
    )


def move_files(
    paths_df: DataFrame, location: str, source_dir: str, target_dir: str
) -> None:
    """Move the files listed in a single-column DataFrame between directories under `location`, keeping relative paths."""

    def move_partition_files(batches: Batches) -> None:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            folder.move(join(source_dir, path), join(target_dir, path))

    try:
        folder = resolve_task_folder(paths_df.sparkSession, location)
    except UnreachableLocationError:
        log.warning(
            "Tasks cannot reach %s, so its files are moved one by one", location
        )
        hadoop_folder = Folder(paths_df.sparkSession, location)
        for (path,) in paths_df.toLocalIterator():
            hadoop_folder.move(join(source_dir, path), join(target_dir, path))
    else:
        run_tasks(repartition_by_key(paths_df), move_partition_files)


def _to_entry_batches(file_infos: Iterable[FileInfo]) -> Iterator[pa.RecordBatch]:
    rows = (
        (entry.path, entry.type == FileType.Directory, entry.mtime)
        for entry in file_infos
    )
    return (
        pa.record_batch(list(zip(*chunk)), ENTRY_SCHEMA)
        for chunk in batched(rows, ENTRIES_PER_BATCH)
    )


def _expand_folders(batches: Batches, folder: TaskFolder, recursive: bool) -> Batches:
    """Replace each directory entry with the entries it contains."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(ENTRY_SCHEMA)
        for key in batch.filter(batch["is_folder"])["key"].to_pylist():
            yield from _to_entry_batches(
                folder.system.get_file_info(FileSelector(key, True, recursive))
            )


def list_files(spark: SparkSession, folder: TaskFolder, key: str = "") -> DataFrame:
    """List the `key` and `modified_at` of every file at or under a key, including hidden and empty files.

    Directories in the top two levels are distributed across tasks, which list the remaining levels recursively.
    """
    schema = from_arrow_schema(ENTRY_SCHEMA)
    entries_df = spark.createDataFrame(
        pa.Table.from_batches(_to_entry_batches([folder.system.get_file_info(key)])),
        schema,
    )
    entries_df = entries_df.mapInArrow(
        partial(_expand_folders, folder=folder, recursive=False), schema
    )
    for recursive in (False, True):
        entries_df = repartition_by_key(entries_df).mapInArrow(
            partial(_expand_folders, folder=folder, recursive=recursive), schema
        )
    return checkpoint_dataframe(entries_df.where(~col("is_folder")).drop("is_folder"))
