"""In-place, row-level deletes from stored files.

Tasks read files along with each row's position, so that Spark can select the rows to delete with any join. Each
affected file is then rewritten without those rows and replaced atomically. No previous version is retained.
"""

import io
import struct
import sys
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, repeat
from posixpath import basename, dirname, join, splitext

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millrace.sources.named_files import group_adjacent_by_key
from millrace.sources.task_files import (
    Batches,
    TaskFolder,
    run_tasks,
    repartition_by_key,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Copier = Callable[[str, pa.NativeFile, pa.NativeFile, Iterator[bool]], None]

# Compression codecs for text files, by file extension.
CODECS = {".bz2": "bz2", ".gz": "gzip", ".zst": "zstd"}
# Hadoop's checksum file format: this header, followed by the CRC-32 of each fixed-size chunk.
CHECKSUM_MAGIC, BYTES_PER_CHECKSUM = b"crc\0", 512
LINES_PER_BATCH = 2_000
# A row's position: the file key, the file version that was read, and the zero-based row index.
PLACE = ["key", "version", "row"]
PLACE_TYPES = "key string, version string, row bigint"


def _get_file_version(folder: TaskFolder, key: str) -> str:
    file_info = folder.system.get_file_info(folder.path(key))
    return f"{file_info.size} {file_info.mtime_ns}"


def _read_with_positions(
    keys: DataFrame,
    folder: TaskFolder,
    value_col: str,
    value_type: str,
    read_values: Callable[[str, pa.NativeFile], Iterator[pa.Array]],
) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for key, _ in group_adjacent_by_key(batches):
            version = _get_file_version(folder, key)
            offset = 0
            with folder.open(key) as file:
                for values in read_values(key, file):
                    row_indices = np.arange(offset, offset := offset + len(values))
                    positions = [
                        pa.repeat(key, len(row_indices)),
                        pa.repeat(version, len(row_indices)),
                        row_indices,
                    ]
                    yield pa.record_batch([*positions, values], [*PLACE, value_col])

    return repartition_by_key(keys).mapInArrow(
        read_partition, f"{PLACE_TYPES}, {value_col} {value_type}"
    )


def _open_lines(key: str, file: pa.NativeFile) -> Iterator[bytes]:
    return io.BufferedReader(pa.input_stream(file, CODECS.get(splitext(key)[1])))


def read_lines_with_positions(keys: DataFrame, folder: TaskFolder) -> DataFrame:
    """Read the position and raw bytes of each `line` in the text files listed in a single-column DataFrame."""

    def read_line_batches(key: str, file: pa.NativeFile) -> Iterator[pa.Array]:
        return map(pa.array, batched(_open_lines(key, file), LINES_PER_BATCH))

    return _read_with_positions(keys, folder, "line", "binary", read_line_batches)


def numbered_ids(keys: DataFrame, folder: TaskFolder, column: str) -> DataFrame:
    """Read each row's position and integer `column` from the listed Parquet files, skipping files without the column."""

    def read_id_batches(_: str, file: pa.NativeFile) -> Iterator[pa.Array]:
        parquet_file = pq.ParquetFile(file)
        if column in parquet_file.schema_arrow.names:
            yield from (
                batch[column].cast(pa.int64())
                for batch in parquet_file.iter_batches(columns=[column])
            )

    return _read_with_positions(keys, folder, column, "bigint", read_id_batches)


def copy_lines(
    key: str, source: pa.NativeFile, target: pa.NativeFile, stays: Iterator[bool]
) -> None:
    """Copy the lines selected by the `stays` mask, byte for byte."""
    with pa.output_stream(
        target, CODECS.get(splitext(key)[1]), io.DEFAULT_BUFFER_SIZE
    ) as stream:
        stream.writelines(line for line in _open_lines(key, source) if next(stays))


def copy_parquet(
    key: str, source: pa.NativeFile, target: pa.NativeFile, stays: Iterator[bool]
) -> None:
    """Copy the rows selected by the `stays` mask, preserving row groups and timestamp encoding."""
    parquet_file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    has_int96 = any(column.physical_type == "INT96" for column in parquet_file.schema)
    with pq.ParquetWriter(
        target, parquet_file.schema_arrow, use_deprecated_int96_timestamps=has_int96
    ) as writer:
        for row_group in map(
            parquet_file.read_row_group, range(parquet_file.num_row_groups)
        ):
            writer.write_table(
                row_group.filter(np.fromiter(stays, bool, len(row_group)))
            )


def _iter_keep_mask(delete_batches: Batches) -> Iterator[bool]:
    """Yield whether to keep each row, from index 0 onward. The indices to delete must be in ascending order."""
    next_index = 0
    for row_index in (
        row_index for batch in delete_batches for row_index in batch["row"].to_pylist()
    ):
        yield from repeat(True, row_index - next_index)
        yield False
        next_index = row_index + 1
    yield from repeat(True)


@contextmanager
def _refresh_checksums(folder: TaskFolder, key: str) -> Iterator[None]:
    """Clear any checksum file before a rewrite and regenerate it after. Hadoop accepts empty checksums but not stale ones."""
    checksum_key = join(dirname(key), f".{basename(key)}.crc")
    if has_checksums := folder.exists(checksum_key):
        with folder.create(checksum_key) as stream:
            stream.write(b"")
    yield
    if has_checksums:
        with folder.create(checksum_key) as stream, io.BufferedReader(
            folder.open(key)
        ) as file:
            crc_fields = [
                BYTES_PER_CHECKSUM,
                *map(zlib.crc32, iter(partial(file.read, BYTES_PER_CHECKSUM), b"")),
            ]
            stream.write(
                CHECKSUM_MAGIC + struct.pack(f">{len(crc_fields)}I", *crc_fields)
            )


def drop_rows(positions_df: DataFrame, folder: TaskFolder, copier: Copier) -> None:
    """Rewrite files without the rows at the given positions.

    Files whose version has changed since they were read are skipped, so a retried task cannot delete other rows.
    """

    def rewrite_partition(batches: Batches) -> None:
        for key, file_batches in group_adjacent_by_key(batches):
            first_batch = next(file_batches)
            with folder.open(key) as source:
                if _get_file_version(folder, key) == first_batch["version"][0].as_py():
                    with _refresh_checksums(folder, key), folder.create(key) as target:
                        copier(
                            key,
                            source,
                            target,
                            _iter_keep_mask(chain([first_batch], file_batches)),
                        )

    run_tasks(
        repartition_by_key(positions_df.select(PLACE)).sortWithinPartitions(
            "key", "row"
        ),
        rewrite_partition,
    )
