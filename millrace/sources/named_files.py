"""Executor-side reads and writes of files whose names come from the data.

Spark's writers choose their own file names, and its readers skip empty files and names that start with `_` or
`.`. Here each task opens its files directly. Writes are atomic, and a retried task overwrites the same
file.
"""

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, ltrim, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import named
from millrace.schemas import TEXT, build_schema
from millrace.sources.task_files import (
    Batches,
    TaskFolder,
    run_tasks,
    repartition_by_key,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_adjacent_by_key(
    batches: Batches,
) -> Iterator[tuple[str | None, Iterator[pa.RecordBatch]]]:
    """Group adjacent rows by their first column, holding at most one batch in memory."""

    def iter_slices() -> Iterator[tuple[str | None, pa.RecordBatch]]:
        for batch in batches:
            encoded_keys = pc.run_end_encode(batch.column(0))
            run_ends = encoded_keys.run_ends.to_pylist()
            for key, start, end in zip(
                encoded_keys.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield key, batch.slice(start, end - start)

    for key, pairs in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), pairs)


def write_text_files(
    df: DataFrame, folder: TaskFolder, key: Column, text: Column
) -> None:
    """Write or overwrite one file per key with its concatenated text. Rows with the same key must be adjacent."""

    def write_partition(batches: Batches) -> None:
        for file_key, file_batches in group_adjacent_by_key(batches):
            with folder.create(file_key) as stream:
                for batch in file_batches:
                    stream.write(b"".join(batch["content"].to_pylist()))

    run_tasks(
        df.select(key.alias("key"), text.cast("binary").alias("content")),
        write_partition,
    )


def write_parquet_files(
    df: DataFrame, folder: TaskFolder, key_col: str, all_keys_df: DataFrame
) -> None:
    """Write or overwrite one Parquet file per `key_col` value. Keys in `all_keys_df` with no rows get an empty file."""
    data_schema = df.drop(key_col).schema
    arrow_schema = to_arrow_schema(build_schema(data_schema))

    def write_partition(batches: Batches) -> None:
        for file_key, file_batches in group_adjacent_by_key(batches):
            with folder.create(file_key) as stream, pq.ParquetWriter(
                stream, arrow_schema
            ) as writer:
                for batch in file_batches:
                    writer.write_batch(
                        pa.RecordBatch.from_struct_array(batch["row"].drop_null()).cast(
                            arrow_schema
                        )
                    )

    keyed_df = df.select(key_col, struct(*map(named, data_schema.names)).alias("row"))
    run_tasks(
        keyed_df.unionByName(all_keys_df, allowMissingColumns=True)
        .repartition(key_col)
        .sortWithinPartitions(key_col),
        write_partition,
    )


def read_text_files(keys_df: DataFrame, folder: TaskFolder) -> DataFrame:
    """Add a `body` column with the contents of the file named in the first column."""

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for file_key in (
            file_key for file_keys in batches for file_key in file_keys.to_pylist()
        ):
            with folder.open(file_key) as file:
                yield pa.array([file.read()], pa.binary())

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, which would reread each file.
    content = (
        arrow_udf(read_contents, "binary")
        .asNondeterministic()(keys_df.columns[0])
        .cast("string")
    )
    return repartition_by_key(keys_df).withColumn(
        "body", ltrim(content, lit("\N{BYTE ORDER MARK}"))
    )


def read_parquet_files(
    keys_df: DataFrame, folder: TaskFolder, schema: StructType
) -> DataFrame:
    """Read the Parquet files listed in a single-column DataFrame, appending that column to their rows."""
    (key_col,) = keys_df.columns

    def read_partition(batches: Batches) -> Batches:
        for file_key, _ in group_adjacent_by_key(batches):
            with folder.open(file_key) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    columns=schema.names, use_threads=False
                ):
                    yield batch.append_column(
                        key_col, pa.repeat(file_key, batch.num_rows)
                    )

    return (
        repartition_by_key(keys_df)
        .distinct()
        .mapInArrow(read_partition, build_schema(schema, **{key_col: TEXT}))
    )
