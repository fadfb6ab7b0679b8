"""Load CSV uploads and individual records into key-value tables."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, size
from pyspark.sql.types import StructType

from millrace.functions.columns import named
from millrace.functions.paths import parquet_sibling
from millrace.operators import cleaning, own_types
from millrace.operators.reuse import cached
from millrace.operators.shape import conform_to_schema, split_by_required_columns
from millrace.reports.csv_quality import infer_csv_types
from millrace.run import Run, idempotency_token
from millrace.schemas import BIGINT, INSTANT, INT, PURCHASE_SCHEMA, TEXT, build_schema
from millrace.session import materialize_and_count
from millrace.sources import zones
from millrace.sources.documents import Documents
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.named_files import read_parquet_files, write_parquet_files
from millrace.sources.own_columns import write_dynamic_schema_files
from millrace.sources.scans import scan_csv
from millrace.sources.task_files import TaskFolder, resolve_task_folder
from millrace.sources.zone import Zone

log = logging.getLogger(__name__)

# Source position of a loaded record. Stored so that a late-arriving file cannot overwrite newer data.
UPLOAD_POSITION_SCHEMA = build_schema(
    uploaded_at=INSTANT, file_id=BIGINT, row_in_file=INT
)
JSON_RECORD_SCHEMA = build_schema(key=TEXT, record=TEXT, processed_at=INSTANT)


@dataclass(frozen=True)
class LoadTargets:
    """Output locations for a load, and the cleaned names of the primary key columns (`keys`).

    If `columns` is set, the table and all Parquet copies use that schema. Otherwise, each copy uses the schema
    inferred from its source file, and the table stores each row as a JSON `record` under a single string `key`.

    To write the Parquet copies next to their source files, set `copies` to the upload folder. If `filesystem` is
    set, it must be rooted at `copies`, and tasks use it to write the files.
    """

    table: str
    copies: str
    rejects: str
    notices: str
    columns: StructType | None = None
    keys: tuple[str, ...] = ("event_id",)
    filesystem: FileSystem | None = None

    def records(self, spark: SparkSession) -> KeyedTable:
        """Return the target key-value table."""
        return get_target_table(spark, self.table, self.columns, self.keys)


@dataclass(frozen=True)
class LoadCounts:
    """Number of newly loaded files, and of their rows rejected for a missing key."""

    files: int
    rejected_rows: int


def _cleaned_schema(spark: SparkSession, schema: StructType) -> StructType:
    return cleaning.with_derived_columns(
        conform_to_schema(spark.range(0), schema), current_timestamp()
    ).schema


def get_target_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = PURCHASE_SCHEMA,
    keys: tuple[str, ...] = ("event_id",),
) -> KeyedTable:
    """Return the target table for `schema`, which keeps the last row of the latest upload for each key."""
    record_schema, keys = (
        (_cleaned_schema(spark, schema), keys)
        if schema
        else (JSON_RECORD_SCHEMA, ("key",))
    )
    table_schema = build_schema(record_schema, UPLOAD_POSITION_SCHEMA, source_key=TEXT)
    return KeyedTable(
        spark,
        location,
        table_schema,
        keys,
        order=(*UPLOAD_POSITION_SCHEMA.names, "processed_at"),
    )


def _with_parquet_key(df: DataFrame) -> DataFrame:
    return df.withColumn("parquet_key", parquet_sibling(col("object_key")))


def upsert_records(
    records: DataFrame,
    table: KeyedTable,
    rejects_path: str,
    run_id: str,
    *,
    merge: bool = True
) -> int:
    """Upsert full records, write those missing a key to `rejects_path` as JSON, and return the rejected count.

    Streaming jobs disable `merge` so that small batches do not rewrite existing files.
    """
    (valid_rows, rejected_rows), token = split_by_required_columns(
        records, table.keys
    ), idempotency_token("puts", run_id)
    rejected_count = Zone(
        records.sparkSession, rejects_path, rejected_rows.schema, "json"
    ).append(rejected_rows, token)
    (table.merge if merge else table.put)(valid_rows, token)
    return rejected_count


def clean_files(
    files: DataFrame, processed_at: datetime, schema: StructType = PURCHASE_SCHEMA
) -> DataFrame:
    """Clean and deduplicate the rows of each file, and add the derived columns."""
    return cleaning.with_derived_columns(
        cleaning.clean_and_deduplicate_rows(files, schema), processed_at
    )


def write_parquet_copies(
    files: DataFrame, cleaned: DataFrame, folder: TaskFolder
) -> None:
    """Write each file's cleaned rows to the Parquet sibling of its key, replacing an earlier copy.

    Rows name their source in `object_key`, since `a.csv` and `a.txt` share the copy `a.parquet`.
    """
    rows = _with_parquet_key(cleaned.drop(*UPLOAD_POSITION_SCHEMA.names))
    write_parquet_files(
        rows, folder, "parquet_key", _with_parquet_key(files).select("parquet_key")
    )


def read_parquet_copies(
    files: DataFrame, folder: TaskFolder, schema: StructType = PURCHASE_SCHEMA
) -> DataFrame:
    """Read the Parquet copies of `files`, including each row's `object_key` and `parquet_key`."""
    record_schema = _cleaned_schema(files.sparkSession, schema)
    rows = read_parquet_files(
        _with_parquet_key(files).select("parquet_key"),
        folder,
        build_schema(record_schema, object_key=TEXT),
    )
    return rows.select("object_key", "parquet_key", *map(named, record_schema.names))


def _append_for_new_uploads(
    zone: Zone, df: DataFrame, source_column: str, token: str
) -> int:
    """Append rows only for uploads not already in the zone, matching on `source_column` and `uploaded_at`."""
    existing_uploads = (
        zone.create().recover().read().select(source_column, "uploaded_at").distinct()
    )
    return zone.append(
        df.join(existing_uploads, existing_uploads.columns, "anti"), token
    )


def _upsert_uploads(
    cleaned: DataFrame,
    files: DataFrame,
    table: KeyedTable,
    targets: LoadTargets,
    token: str,
    merge: bool,
) -> LoadCounts:
    """Upsert the cleaned rows, and only then write audit records for `files`, which must have a `parquet_key`."""
    valid_rows, rejected_rows = split_by_required_columns(
        cleaned.withColumnRenamed("object_key", "source_key"), table.keys
    )
    rejects_zone = Zone(table.spark, targets.rejects, rejected_rows.schema, "json")
    rejected_count = _append_for_new_uploads(
        rejects_zone, rejected_rows, "source_key", token
    )
    (table.merge if merge else table.put)(valid_rows, token)
    audit_records = cleaning.build_audit_records(files, col("parquet_key"))
    new_file_count = _append_for_new_uploads(
        zones.load_audit_table(table.spark, targets.notices),
        audit_records,
        "object_key",
        token,
    )
    counts = LoadCounts(new_file_count, rejected_count)
    log.info("Run %s: %s", token, counts)
    return counts


def infer_file_layouts(files: DataFrame) -> DataFrame:
    """Return the inferred `columns` and the output `parquet_key` for each `file_id`."""
    return own_types.build_file_layouts(files, infer_csv_types(files))


def load_files(
    files: DataFrame, targets: LoadTargets, run: Run, *, merge: bool = True
) -> LoadCounts:
    """Clean the files, write their Parquet copies, upsert their rows, and only then write their audit records."""
    spark = files.sparkSession
    token = idempotency_token("load", run.id)
    parquet_folder = resolve_task_folder(spark, targets.copies, targets.filesystem)
    table = targets.records(spark)
    if targets.columns:
        with cached(clean_files(files, run.clock, targets.columns)) as cleaned:
            write_parquet_copies(files, cleaned, parquet_folder)
            return _upsert_uploads(
                cleaned, _with_parquet_key(files), table, targets, token, merge
            )

    (key,), layouts = targets.keys, materialize_and_count(
        infer_file_layouts(files), weight=size("columns")
    )
    with cached(
        own_types.deduplicate_file_rows(files, layouts, key, run.clock)
    ) as cleaned:
        write_dynamic_schema_files(
            layouts.rows, cleaned, parquet_folder, cleaning.ROW_INDEX_COLUMN
        )
        records = cleaned.drop("parquet_key", "cells").withColumn(
            "processed_at", lit(run.clock)
        )
        files_with_layouts = files.join(layouts.rows, "file_id")
        return _upsert_uploads(
            records, files_with_layouts, table, targets, token, merge
        )


def load_csv(
    spark: SparkSession, uploads: Documents, targets: LoadTargets, run: Run
) -> LoadCounts:
    """Load all uploads at a location. Reloading them adds no rows and only updates `processed_at`."""
    return load_files(uploads.read(spark), targets, run)


def convert_csv(
    spark: SparkSession, source_path: str, target_path: str, run: Run
) -> int:
    """Clean CSV files of any size that share a header, and overwrite the Parquet dataset at `target_path`."""
    cleaned = cleaning.clean_table(scan_csv(spark, source_path), run.clock)
    return Zone(spark, target_path, cleaned.schema, rebalance=False).replace(
        cleaned, idempotency_token("convert", run.id)
    )
