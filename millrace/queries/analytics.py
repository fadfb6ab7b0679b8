"""Reports and models over `lake_events`."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.models import propensity, segments, volume
from millrace.reports import audience, journeys, lake_health, summaries
from millrace.session import new_scratch_dir
from millrace.sources.tables import read_table
from millrace.sources.zone import Zone

# Models are trained on data before this timestamp and compared with actuals for the following week.
CUTOFF_TIME = datetime(2024, 1, 22, tzinfo=UTC)


def _read_lake_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_events")


def _write_and_read_back(rows: DataFrame) -> DataFrame:
    table = Zone(rows.sparkSession, new_scratch_dir(rows.sparkSession), rows.schema)
    table.append(rows)
    return table.read()


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows appended by each curation run, and flag runs that were only retries."""
    return lake_health.run_audit(_read_lake_events(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay in days between event date and arrival in the lake."""
    return lake_health.late_arrivals(_read_lake_events(spark, folder))


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than an hour between consecutive events of each type."""
    return lake_health.delivery_gaps(_read_lake_events(spark, folder))


def lake_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, distinct count and skew of every column."""
    return lake_health.column_profile(_read_lake_events(spark, folder))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hourly volume anomalies per event type in the six weeks starting 18 December 2023."""
    return lake_health.volume_anomalies(
        _read_lake_events(spark, folder), date(2023, 12, 18), days=42
    )


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of ingestion delay per event type."""
    return lake_health.delay_quantiles(_read_lake_events(spark, folder))


def event_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up event count, distinct users and total value by event type and date."""
    return summaries.event_rollup(_read_lake_events(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by event count for each event type."""
    return summaries.top_users(_read_lake_events(spark, folder))


def value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact value percentiles per event type."""
    return summaries.value_percentiles(_read_lake_events(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active, trailing seven-day active and new users."""
    return audience.active_users(_read_lake_events(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    return audience.cohort_retention(_read_lake_events(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily user sketches, and use them to estimate daily, weekly and all-time distinct users."""
    return audience.estimate_distinct_users(
        _write_and_read_back(
            audience.daily_user_sketches(_read_lake_events(spark, folder))
        )
    )


def sample_lake_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the events of a deterministic 10% sample of users, and summarize each sampled user."""
    sampled_events = _write_and_read_back(
        audience.sample_users(_read_lake_events(spark, folder), share=0.1)
    )
    return sampled_events.groupBy("user_id").agg(
        count("*").alias("events"), F.max("timestamp").alias("last_timestamp")
    )


def stitch_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Group users and devices into connected components based on shared usage."""
    return audience.stitch_identities(_read_lake_events(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events."""
    return journeys.user_sessions(_read_lake_events(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who reach each funnel step: view, click, cart, purchase."""
    return journeys.conversion_funnel(_read_lake_events(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per campaign using last-click attribution with a seven-day lookback window."""
    return journeys.campaign_attribution(_read_lake_events(spark, folder))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between event types within sessions."""
    return journeys.event_transitions(_read_lake_events(spark, folder))


def forecast_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly volume for the week starting at the cutoff."""
    return volume.forecast_week(_read_lake_events(spark, folder), CUTOFF_TIME)


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each known user's purchase probability for the week starting at the cutoff."""
    return propensity.purchase_propensity(_read_lake_events(spark, folder), CUTOFF_TIME)


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into four segments by their event type distribution."""
    return segments.segment_users(_read_lake_events(spark, folder))
