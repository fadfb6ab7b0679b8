"""Reprocess rejected records once the cause of the rejection is known.

Rejected records are immutable. Recovered records are tracked in a ledger alongside them, under
`_recovered/`, so that later runs do not write them again.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct
from pyspark.sql.types import StructType

from millrace.functions.payloads import encode_json
from millrace.operators import routing, screening
from millrace.run import Run
from millrace.schemas import RAW_LINE_SCHEMA, TEXT, build_schema
from millrace.sources import zones
from millrace.sources.lake import Lake
from millrace.sources.zone import Zone

COMMITTED_MARKER = "_landed"


def _recovery_ledger(rejects_zone: Zone, *record_schemas: StructType) -> Zone:
    schema = build_schema(*record_schemas, fingerprint=TEXT, entry=TEXT)
    return Zone(
        rejects_zone.spark,
        f"{rejects_zone.location}/_recovered/entries",
        schema,
        partition_by=("entry",),
    ).create()


def get_unrecovered_rejects(rejects_zone: Zone) -> DataFrame:
    """Return the dead letters or quarantined lines that have not been recovered, each with a `fingerprint`."""
    rejects = rejects_zone.read().withColumn(
        "fingerprint", sha2(encode_json(struct("*")), 256)
    )
    return rejects.join(
        _recovery_ledger(rejects_zone).recover().read().select("fingerprint"),
        "fingerprint",
        "left_anti",
    )


def _write_recovered_once(
    recovered: DataFrame,
    rejects_zone: Zone,
    target: Zone,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Record rows in the ledger, then write all uncommitted entries to `target`, including those of interrupted runs."""
    ledger = _recovery_ledger(rejects_zone, recovered.schema)
    entry_id = uuid4().hex
    ledger.append(recovered.withColumn("entry", lit(entry_id)), entry_id)
    partitions = {
        name for name in ledger.folder.children() if name.startswith("entry=")
    }
    for partition in sorted(partitions - set(ledger.folder.children(COMMITTED_MARKER))):
        target.append(transform(ledger.read([partition])), partition)
        ledger.folder.write_text(f"{COMMITTED_MARKER}/{partition}", target.location)
    return ledger.read().filter(col("entry") == entry_id).drop("entry", "fingerprint")


def replay_dead_letters(
    spark: SparkSession,
    dead_letter_path: str,
    raw_path: str,
    renames: Sequence[tuple[str, str]] = routing.LEGACY_FIELD_RENAMES,
) -> DataFrame:
    """Replay into the raw zone the dead letters that are valid after renaming legacy fields, and return them."""
    dead_letter_zone = zones.dead_letter_zone(spark, dead_letter_path)
    recovered = routing.reroute_with_renames(
        get_unrecovered_rejects(dead_letter_zone), renames
    ).filter(col("route") == "raw")
    return _write_recovered_once(
        recovered, dead_letter_zone, zones.raw_zone(spark, raw_path), routing.raw_events
    )


def reprocess_quarantine(quarantine_path: str, lake: Lake, run: Run) -> DataFrame:
    """Append to the lake the events quarantined only for an epoch-millisecond timestamp, and return them."""
    rejects_zone = zones.quarantine_zone(lake.spark, quarantine_path)
    lines = (
        get_unrecovered_rejects(rejects_zone)
        .filter(col("reason") == "bad_timestamp")
        .select(*RAW_LINE_SCHEMA.names, "fingerprint")
    )
    validated = screening.validate_lines(
        lines, lake.schema, screening.epoch_millis_time
    )
    events = screening.to_lake_rows(
        screening.filter_valid_events(validated),
        lake.schema,
        run,
        "object_key",
        "line_id",
        "fingerprint",
    )
    return _write_recovered_once(events, rejects_zone, lake, lambda df: df)
