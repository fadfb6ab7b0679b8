"""End-to-end pipeline from raw files to downstream consumers: curate, enrich, publish."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.enrichment import mark_enriched
from millrace.plans.curate import curate_lines
from millrace.plans.publish import PublishConfig, publish
from millrace.run import Run, idempotency_token
from millrace.sources.lake import Lake
from millrace.sources.lines import read_lines

JOB_NAME = "deliver"
ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class DeliveryCounts:
    """Row counts by outcome. Every enriched row is in the lake, and is either published or counted as failed."""

    quarantined: int
    enriched: int
    published: int
    failed_record_count: int


def deliver_lines(
    lines: DataFrame,
    lake: Lake,
    quarantine_path: str,
    publish_config: PublishConfig,
    run: Run,
) -> DeliveryCounts:
    """Curate the lines, then enrich and publish the rows this run appended to the lake, keyed by event type.

    Publishing reads from the lake rather than the input lines, so a failed stage blocks later stages, and a
    retry with the same run id does not repeat completed ones.
    """
    curate_counts = curate_lines(lines, lake, quarantine_path, run, JOB_NAME)
    appended = lake.written_by(JOB_NAME, run.id)
    num_cores = lake.spark.sparkContext.defaultParallelism
    if curate_counts.written < num_cores * ROWS_PER_CORE:
        # Avoid skew: a small run writes few files, so a single task would process the most frequent event type.
        appended = appended.repartition(num_cores)
    # Curated events always have a type, so a null partition value was originally an empty string.
    enriched = mark_enriched(appended.fillna({"event_type": ""}))
    publish_counts = publish(
        enriched, col("event_type"), publish_config, idempotency_token(JOB_NAME, run.id)
    )
    return DeliveryCounts(
        curate_counts.quarantined,
        curate_counts.written,
        publish_counts.published,
        publish_counts.failed_record_count,
    )


def curate_and_publish(
    spark: SparkSession,
    raw_path: str,
    lake_path: str,
    quarantine_path: str,
    table_name: str,
    publish_config: PublishConfig,
    run: Run,
) -> DeliveryCounts:
    """Curate and publish the JSON Lines files under `raw_path`, using the catalog schema of `table_name`."""
    lake = Lake.from_catalog(spark, lake_path, table_name)
    return deliver_lines(
        read_lines(spark, raw_path), lake, quarantine_path, publish_config, run
    )
