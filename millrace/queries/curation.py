"""Jobs and reports over `raw_lines` and `nested_events`, which hold events not yet loaded into the lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.models.event_types import predict_types
from millrace.models.field_mappings import suggest_mappings
from millrace.operators import shape
from millrace.operators.json_leaves import extract_json_leaves
from millrace.plans import recover
from millrace.plans.curate import curate, curate_lines
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports import lake_health, raw_zone, summaries
from millrace.schemas import REQUIRED_FIELDS
from millrace.session import new_scratch_dir
from millrace.sources import zones
from millrace.sources.lake import Lake
from millrace.sources.tables import read_for_parsing, read_table
from millrace.sources.zone import Zone
from millrace.streaming import flows

CORE_EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "value",
    "event_type",
    "timestamp",
    "year",
    "month",
    "day",
)


def _read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_for_parsing(spark, folder, "raw_lines")


def _run_curation(spark: SparkSession, folder: str) -> tuple[Lake, Zone]:
    """Curate all raw lines and return the lake and the quarantine zone."""
    work_dir = new_scratch_dir(spark)
    lake = Lake(spark, f"{work_dir}/lake")
    quarantine = zones.quarantine_zone(spark, f"{work_dir}/quarantine")
    curate_lines(_read_raw_lines(spark, folder), lake, quarantine.location, RUN)
    return lake, quarantine


def curate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw files into an empty lake and return its events."""
    work_dir = new_scratch_dir(spark)
    lake = replay.in_catalog(replay.create_empty_lake(spark, folder, work_dir))
    curate(
        spark,
        replay.write_raw_files(spark, folder, work_dir),
        lake.location,
        f"{work_dir}/quarantine",
        lake.table,
        RUN,
    )
    return lake.events()


def stream_curate(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw files as a stream, with a restart, and return the lake's events."""
    work_dir = new_scratch_dir(spark)
    lake = replay.create_empty_lake(spark, folder, work_dir)
    for raw_path in replay.simulate_raw_file_arrivals(spark, folder, work_dir):
        flows.stream_curate(
            raw_path,
            lake,
            f"{work_dir}/quarantine",
            replay.create_stream_runner(work_dir),
        )
    return lake.read().select(*CORE_EVENT_COLUMNS)


def curate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw lines and return those that were quarantined."""
    _, quarantine = _run_curation(spark, folder)
    return quarantine.read().select(
        "object_key", "reason", *REQUIRED_FIELDS, "line", "processing_id"
    )


def reprocess_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess quarantined events with epoch-millisecond timestamps into the lake and return them."""
    lake, quarantine = _run_curation(spark, folder)
    recovered = recover.reprocess_quarantine(quarantine.location, lake, RUN)
    return recovered.replace("", None, "event_type").select(
        "line_id", *CORE_EVENT_COLUMNS
    )


def daily_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the raw lines and aggregate the lake by event type and day."""
    lake, _ = _run_curation(spark, folder)
    return summaries.daily_totals(lake.read())


def raw_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines in each raw file by expected curation outcome."""
    return raw_zone.file_outcomes(_read_raw_lines(spark, folder))


def infer_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the JSON fields and their types from the raw zone."""
    return raw_zone.infer_json_schema(_read_raw_lines(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields received each day, flagging new fields and those the lake would drop."""
    return raw_zone.schema_drift(
        _read_raw_lines(spark, folder), read_table(spark, folder, "lake_events").schema
    )


def reconcile_raw_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the raw events against the lake by event ID."""
    return lake_health.reconcile(
        _read_raw_lines(spark, folder), read_table(spark, folder, "lake_events")
    )


def flatten_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each raw event into one row per JSON leaf."""
    return extract_json_leaves(_read_raw_lines(spark, folder))


def predict_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the event type of each line that landed on or after 31 January 2024."""
    return predict_types(
        _read_raw_lines(spark, folder), datetime(2024, 1, 31, tzinfo=UTC)
    )


def suggest_field_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest mappings for dropped raw fields that look like renamed lake columns."""
    return suggest_mappings(
        _read_raw_lines(spark, folder), read_table(spark, folder, "lake_events")
    )


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the top-level struct columns of the nested events."""
    return shape.flatten_structs(read_table(spark, folder, "nested_events"))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the nested events to the schema of the lake's catalog table."""
    lake = replay.in_catalog(
        replay.create_empty_lake(spark, folder, new_scratch_dir(spark))
    )
    return shape.conform_to_schema(flatten_structs(spark, folder), lake.schema)


def invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nested events that are missing an event type or a timestamp."""
    _, invalid = shape.split_by_required_columns(
        flatten_structs(spark, folder), REQUIRED_FIELDS
    )
    return invalid.select(
        "event_id", "event_type", "timestamp", "value", "user_id", "missing"
    )
