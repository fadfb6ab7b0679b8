"""Load jobs and reports over `csv_files`, `record_puts` and the key-value table `stored_records`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.paths import parquet_sibling
from millrace.operators.cleaning import build_audit_records
from millrace.plans import load
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports import csv_quality, record_changes
from millrace.schemas import PURCHASE_SCHEMA
from millrace.session import new_scratch_dir
from millrace.sources import zones
from millrace.sources.documents import Documents
from millrace.sources.keyed_table import KeyedTable
from millrace.sources.own_columns import read_dynamic_schema_files
from millrace.sources.tables import read_table, table_location
from millrace.sources.task_files import resolve_task_folder
from millrace.streaming import flows
from millrace.streaming.runner import StreamRunner

KEY_COLUMN = "event_id"
VALUE_COLUMNS = ("user_id", "quantity", "price", "note")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_files")


def _read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_records")


def _read_record_puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "record_puts")


def _output_paths(work_dir: str) -> list[str]:
    return [
        f"{work_dir}/{name}" for name in ("records", "copies", "rejects", "notices")
    ]


def _build_load_targets(stored_records: DataFrame, work_dir: str) -> load.LoadTargets:
    targets = load.LoadTargets(*_output_paths(work_dir), columns=PURCHASE_SCHEMA)
    targets.records(stored_records.sparkSession).restore(stored_records)
    return targets


def _build_upserted_table(
    stored_records: DataFrame, puts: DataFrame, work_dir: str
) -> KeyedTable:
    schema = puts.select(KEY_COLUMN, *VALUE_COLUMNS, "put_seq").schema
    table = KeyedTable(
        stored_records.sparkSession,
        f"{work_dir}/records",
        schema,
        keys=(KEY_COLUMN,),
        order=("put_seq",),
    )
    table.restore(stored_records)
    return table


def load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the CSV rows into the stored records and return the resulting table."""
    stored_records = _read_stored_records(spark, folder)
    targets = _build_load_targets(stored_records, new_scratch_dir(spark))
    load.load_csv(
        spark, Documents(table_location(folder, "csv_files"), packed=True), targets, RUN
    )
    return targets.records(spark).read().select(*stored_records.columns)


def load_any_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files with per-file schema inference and return every cell of their Parquet copies."""
    targets = load.LoadTargets(*_output_paths(new_scratch_dir(spark)))
    load.load_csv(
        spark, Documents(table_location(folder, "csv_files"), packed=True), targets, RUN
    )
    loaded_files = (
        zones.load_audit_table(spark, targets.notices)
        .read()
        .join(_files(spark, folder), "object_key")
    )
    return read_dynamic_schema_files(
        loaded_files, resolve_task_folder(spark, targets.copies)
    )


def stream_load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files as an out-of-order stream, with a restart, and return the resulting table."""
    work_dir = new_scratch_dir(spark)
    targets = _build_load_targets(_read_stored_records(spark, folder), work_dir)
    uploads = Documents(f"{work_dir}/uploads", packed=True)
    for file_batch in replay.split_deliveries(
        _files(spark, folder), replay.is_in_first_split("file_id")
    ):
        file_batch.write.parquet(uploads.location, mode="append")
        flows.stream_load_csv(
            spark, uploads, targets, replay.create_stream_runner(work_dir)
        )
    return (
        targets.records(spark)
        .read()
        .select(KEY_COLUMN, *VALUE_COLUMNS, "total", "source_key")
    )


def csv_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write a cleaned Parquet copy of each CSV file, and read the copies back."""
    files = _files(spark, folder)
    parquet_dir = resolve_task_folder(spark, new_scratch_dir(spark))
    load.write_parquet_copies(files, load.clean_files(files, RUN.clock), parquet_dir)
    rows = load.read_parquet_copies(files, parquet_dir)
    return rows.select(
        "object_key", "parquet_key", *rows.drop("object_key", "parquet_key").columns
    )


def load_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Append a completion record for each file to an audit table and return the table."""
    audit_table = zones.load_audit_table(spark, new_scratch_dir(spark))
    audit_table.append(
        build_audit_records(_files(spark, folder), parquet_sibling(col("object_key"))),
        RUN.id,
    )
    return audit_table.read().drop("uploaded_at")


def infer_csv_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and data types of each CSV file."""
    return csv_quality.infer_csv_types(_files(spark, folder))


def csv_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the data quality issues that cleaning would mask in each CSV file."""
    return csv_quality.csv_quality(_files(spark, folder))


def csv_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum quantity and amount by month directly from the CSV files."""
    return csv_quality.monthly_totals(_files(spark, folder))


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert `record_puts` into the stored records and return the resulting table."""
    puts = _read_record_puts(spark, folder)
    work_dir = new_scratch_dir(spark)
    table = _build_upserted_table(_read_stored_records(spark, folder), puts, work_dir)
    load.upsert_records(puts, table, f"{work_dir}/rejects", RUN.id)
    return table.read()


def stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert `record_puts` as an out-of-order stream, with a restart, and return the resulting table."""
    puts = _read_record_puts(spark, folder)
    work_dir = new_scratch_dir(spark)
    table = _build_upserted_table(_read_stored_records(spark, folder), puts, work_dir)

    def run_stream(stream: DataFrame, runner: StreamRunner) -> None:
        flows.stream_upsert(stream, table, f"{work_dir}/rejects", runner)

    replay.run_with_restart(
        puts, replay.is_in_first_split("put_seq"), work_dir, run_stream
    )
    return table.read()


def upsert_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change feed for `record_puts`, with old and new values."""
    return record_changes.change_feed(
        _read_stored_records(spark, folder),
        _read_record_puts(spark, folder),
        KEY_COLUMN,
        VALUE_COLUMNS,
    )


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each record with its validity interval (SCD Type 2)."""
    return record_changes.build_version_history(
        _read_stored_records(spark, folder),
        _read_record_puts(spark, folder),
        KEY_COLUMN,
        VALUE_COLUMNS,
    )
