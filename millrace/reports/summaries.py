"""Dashboard aggregates over the lake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    row_number,
)

from millrace.functions.numbers import finite_or_null
from millrace.operators.percentiles import summarize_distribution
from millrace.schemas import LAKE_PARTITION_COLUMNS


def _aggregate_event_totals(lake: DataFrame, *keys: str) -> DataFrame:
    return lake.groupBy(*keys).agg(
        count("*").alias("events"),
        F.sum(finite_or_null(col("value"))).alias("total_value"),
    )


def daily_totals(lake: DataFrame) -> DataFrame:
    """Return the event count and total value per event type and day."""
    return _aggregate_event_totals(lake, *LAKE_PARTITION_COLUMNS)


def event_rollup(lake: DataFrame) -> DataFrame:
    """Roll up events, exact distinct users and value at every `level`, from type and day (4) to grand total (0)."""
    # Pre-aggregate to one row per user and partition to keep the rollup's five-fold expansion small.
    levels = (
        _aggregate_event_totals(lake, *LAKE_PARTITION_COLUMNS, "user_id")
        .rollup(*LAKE_PARTITION_COLUMNS)
        .agg(
            (len(LAKE_PARTITION_COLUMNS) - bit_count(grouping_id())).alias("level"),
            F.sum("events").alias("events"),
            count_distinct("user_id").alias("users"),
            F.sum("total_value").alias("total_value"),
        )
    )
    return levels.select(
        "level", *LAKE_PARTITION_COLUMNS, "events", "users", "total_value"
    )


def top_users(lake: DataFrame, per_type: int = 10) -> DataFrame:
    """Return the top users by event count for each type. Each task sends only its local top N to the final ranking."""
    counts = _aggregate_event_totals(
        lake.filter(col("user_id").isNotNull()), "event_type", "user_id"
    )
    position = row_number().over(
        Window.partitionBy("event_type").orderBy(desc("events"), "user_id")
    )
    top_n = counts.withColumn("position", position).filter(col("position") <= per_type)
    totals = lake.groupBy(col("event_type").alias("type")).count()
    return top_n.join(totals, col("event_type").eqNullSafe(col("type"))).select(
        "event_type",
        "position",
        "user_id",
        "events",
        (col("events") / col("count")).alias("share"),
        "total_value",
    )


def value_percentiles(
    lake: DataFrame, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute the exact distribution of finite values for each event type."""
    finite_events = lake.filter(finite_or_null(col("value")).isNotNull())
    return summarize_distribution(
        finite_events,
        "event_type",
        "value",
        {f"p{percent}": percent / 100 for percent in percents},
    )
