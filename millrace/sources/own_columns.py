"""Read and write Parquet files that each have their own schema, using a single DataFrame of cells."""

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.sources.named_files import group_adjacent_by_key
from millrace.sources.task_files import (
    Batches,
    TaskFolder,
    run_tasks,
    repartition_by_key,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each column type to its Arrow type and the cell field that stores its values. Wider types come later.
TYPES = {
    "int": (pa.int32(), "integer_value"),
    "bigint": (pa.int64(), "integer_value"),
    "double": (pa.float64(), "double_value"),
    "string": (pa.string(), "text_value"),
    "timestamp": (pa.timestamp("us", "UTC"), "time_value"),
}
CELL_METADATA_FIELDS = {
    "file_id": pa.int64(),
    "position": pa.int64(),
    "column_name": pa.string(),
    "column_type": pa.string(),
}
CELL_SCHEMA = pa.schema(
    CELL_METADATA_FIELDS
    | {value_field: arrow_type for arrow_type, value_field in TYPES.values()}
)
ROWS_PER_BATCH = 2**13


def write_dynamic_schema_files(
    schemas_df: DataFrame, rows_df: DataFrame, folder: TaskFolder, order_col: str
) -> None:
    """Write one file per `parquet_key`, with its `columns` from `schemas_df` and its `cells` from `rows_df`."""

    def write_partition(batches: Batches) -> None:
        for key, file_batches in group_adjacent_by_key(batches):
            first_batch = next(file_batches)
            columns = first_batch["columns"][0].as_py()
            schema = pa.schema(
                [(column["name"], TYPES[column["type"]][0]) for column in columns]
            )
            value_fields = [TYPES[column["type"]][1] for column in columns]
            with folder.create(key) as stream, pq.ParquetWriter(
                stream, schema
            ) as writer:
                for cells in (
                    batch["cells"].flatten()
                    for batch in chain([first_batch], file_batches)
                ):
                    values = [
                        cells.field(name)[index :: len(value_fields)]
                        for index, name in enumerate(value_fields)
                    ]
                    writer.write_batch(
                        pa.record_batch(values, schema.names).cast(schema)
                    )

    # A schema row has a null sort key, so it sorts just before its file's data rows.
    combined_df = schemas_df.select("parquet_key", "columns").unionByName(
        rows_df["parquet_key", order_col, "cells"], True
    )
    run_tasks(
        combined_df.repartition("parquet_key").sortWithinPartitions(
            "parquet_key", order_col
        ),
        write_partition,
    )


def _unpivot_batch(batch: pa.RecordBatch, file_id: int, offset: int) -> Batches:
    type_lookup = {
        arrow_type: (type_name, value_field)
        for type_name, (arrow_type, value_field) in TYPES.items()
    }
    for column_name, values in zip(batch.column_names, batch.columns):
        type_name, value_field = type_lookup[values.type]
        metadata = {
            "file_id": file_id,
            "column_name": column_name,
            "column_type": type_name,
        }
        cells = {
            field.name: pa.repeat(
                pa.scalar(metadata.get(field.name), field.type), len(batch)
            )
            for field in CELL_SCHEMA
        }
        row_values = {
            "position": np.arange(offset, offset + len(batch)),
            value_field: values.cast(cells[value_field].type),
        }
        yield pa.record_batch(cells | row_values)


def read_dynamic_schema_files(files_df: DataFrame, folder: TaskFolder) -> DataFrame:
    """Read the file at each `parquet_key` and unpivot it to one row per cell, conforming to `CELL_SCHEMA`."""

    def read_partition(batches: Batches) -> Batches:
        for key, file_batches in group_adjacent_by_key(batches):
            file_id = next(file_batches)["file_id"][0].as_py()
            offset = 0
            with folder.open(key) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    ROWS_PER_BATCH, use_threads=False
                ):
                    yield pa.concat_batches(_unpivot_batch(batch, file_id, offset))
                    offset += len(batch)

    return repartition_by_key(files_df.select("parquet_key", "file_id")).mapInArrow(
        read_partition, from_arrow_schema(CELL_SCHEMA)
    )
