"""Forecast hourly event volume."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    median,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from millrace.functions.times import HOUR, add_hours, periods_since

HOURS_PER_WEEK = 168


def forecast_week(
    lake: DataFrame, start: datetime, history_weeks: int = 5
) -> DataFrame:
    """Return `forecast` and `actual` counts for the 168 hours from `start`, forecasting only from earlier data.

    Each forecast is the weekday's median total times the hour's mean share of daily volume. The median is robust
    to outages and spikes, and using shares weights all days equally. Days before the first event are excluded
    from the history. Only the initial aggregation scans the lake; later steps process one row per hour.
    """
    first_hour = -history_weeks * HOURS_PER_WEEK
    hour = col("hour")
    event_count = col("events")
    daily_total = col("total")
    timestamp = col("timestamp")
    events_in_range = lake.filter(
        (timestamp >= start + first_hour * HOUR)
        & (timestamp < start + HOURS_PER_WEEK * HOUR)
    )
    event_hours = events_in_range.select(
        periods_since(start, timestamp, HOUR).alias("hour"), lit(1).alias("events")
    )
    hour_spine = lake.sparkSession.range(
        first_hour, HOURS_PER_WEEK, numPartitions=1
    ).withColumn("events", lit(0))
    hourly_counts = (
        event_hours.union(hour_spine)
        .groupBy(hour)
        .agg(F.sum(event_count).alias("events"))
    )

    day = floor(hour / 24)
    with_daily_totals = hourly_counts.withColumns(
        {
            "total": F.sum(event_count).over(Window.partitionBy(day)),
            "is_history": (hour < 0)
            & (F.sum(event_count).over(Window.partitionBy(hour < 0).orderBy(day)) > 0),
        }
    )
    historical_total = when(col("is_history"), daily_total)
    median_total = coalesce(
        *[
            median(historical_total).over(Window.partitionBy(group))
            for group in (pmod(day, 7), lit(0))
        ]
    )
    hourly_share = avg(
        try_divide(event_count, historical_total).cast("decimal(13, 12)")
    ).over(Window.partitionBy(pmod(hour, 24)))
    forecasts = with_daily_totals.withColumn(
        "forecast", zeroifnull(median_total * hourly_share)
    ).filter(hour >= 0)
    return forecasts.select(
        add_hours(start, hour).alias("hour_start"),
        event_count.alias("actual"),
        "forecast",
    )
