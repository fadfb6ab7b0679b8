"""The schema, format and partitioning of each zone, shared by its writers and readers."""

from pyspark.sql import SparkSession

from millrace import schemas
from millrace.schemas import TEXT, build_schema
from millrace.sources.zone import Zone

DATE_PARTITION_SCHEMA = build_schema(year=TEXT, month=TEXT, day=TEXT)


def raw_zone(spark: SparkSession, location: str) -> Zone:
    """Accepted events as JSON Lines, partitioned by `raw_type`. An empty type reads back as null."""
    return Zone(spark, location, schemas.RAW_EVENT_SCHEMA, "text", ("raw_type",))


def landing_journal(spark: SparkSession, location: str) -> Zone:
    """A log of the messages written to the raw zone, with their batch and type."""
    return Zone(spark, location, schemas.LANDING_SCHEMA, rebalance=False)


def dead_letter_zone(spark: SparkSession, location: str) -> Zone:
    """Messages rejected during ingestion, as JSON partitioned by route."""
    return Zone(spark, location, schemas.DEAD_LETTER_SCHEMA, "json", ("route",))


def quarantine_zone(spark: SparkSession, location: str) -> Zone:
    """Lines rejected during curation, as JSON."""
    return Zone(spark, location, schemas.QUARANTINED_LINE_SCHEMA, "json")


def dated_archive(spark: SparkSession, location: str) -> Zone:
    """Relayed payloads as JSON Lines, partitioned by processing date. Tasks see few dates, so no shuffle is needed."""
    schema = build_schema(build_schema(line=TEXT), DATE_PARTITION_SCHEMA)
    return Zone(
        spark,
        location,
        schema,
        "text",
        tuple(DATE_PARTITION_SCHEMA.names),
        rebalance=False,
    )


def undecodable_zone(spark: SparkSession, location: str) -> Zone:
    """Stream messages that are not JSON objects, partitioned by arrival date, with base64-encoded payloads."""
    return Zone(
        spark,
        location,
        build_schema(schemas.UNDECODABLE_MESSAGE_SCHEMA, DATE_PARTITION_SCHEMA),
        "json",
        tuple(DATE_PARTITION_SCHEMA.names),
    )


def outbox(spark: SparkSession, location: str) -> Zone:
    """A file-backed output stream of `key` and `value` records, which consumers can read with `follow`."""
    return Zone(spark, location, schemas.OUTGOING_MESSAGE_SCHEMA, rebalance=False)


def unsent_zone(spark: SparkSession, location: str) -> Zone:
    """Records that could not be published, as JSON."""
    return Zone(spark, location, schemas.UNSENT_MESSAGE_SCHEMA, "json")


def load_audit_table(spark: SparkSession, location: str) -> Zone:
    """The audit table of loaded CSV files."""
    return Zone(spark, location, schemas.NOTICE_SCHEMA)
