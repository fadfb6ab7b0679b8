"""Data quality reports on the lake's completeness, timeliness and anomalies."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    median,
    percentile_approx,
    posexplode,
    rank,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from millrace.functions.columns import named
from millrace.functions.times import (
    DAY,
    HOUR,
    add_hours,
    to_micros,
    micros_between,
    periods_since,
    utc_date,
)
from millrace.operators import screening
from millrace.operators.sessions import aggregate_activity_spans, with_inactivity_gap
from millrace.schemas import LAKE_PARTITION_COLUMNS
from millrace.session import limit_sketch_partitions


def reconcile(lines: DataFrame, lake: DataFrame) -> DataFrame:
    """Return raw and lake row counts for each raw event id, with a status of `missing`, `same` or `differs`."""
    compare_columns = ["event_id", "timestamp", "user_id", "value"]
    raw_rows = col("raw_rows")
    lake_rows = col("lake_rows")
    raw = screening.filter_valid_events(
        screening.validate_lines(lines, lake.schema)
    ).select("event.*")
    combined = raw.select(*compare_columns, lit(True).alias("is_raw")).union(
        lake.select(*compare_columns, lit(False))
    )
    per_content = (
        combined.filter(col("event_id").isNotNull())
        .groupBy(*compare_columns)
        .agg(
            count_if("is_raw").alias("raw_rows"),
            count_if(~col("is_raw")).alias("lake_rows"),
        )
    )
    per_id = per_content.groupBy("event_id").agg(
        F.sum(raw_rows).alias("raw_rows"),
        F.sum(lake_rows).alias("lake_rows"),
        bool_and((raw_rows > 0) & (lake_rows > 0)).alias("agrees"),
    )
    status = (
        when(lake_rows == 0, "missing").when(col("agrees"), "same").otherwise("differs")
    )
    return per_id.filter(raw_rows > 0).select(
        "event_id", raw_rows, lake_rows, status.alias("status")
    )


def _count_new_rows_per_run(lake: DataFrame) -> DataFrame:
    """Count each run's rows whose event id has no earlier write, as `fresh`."""
    writes = (
        lake.filter(col("event_id").isNotNull())
        .groupBy("event_id", "processed_at", "processing_id")
        .count()
    )
    ranked = writes.withColumn(
        "rank", rank().over(Window.partitionBy("event_id").orderBy("processed_at"))
    )
    return (
        ranked.filter(col("rank") == 1)
        .groupBy("processing_id")
        .agg(F.sum("count").alias("fresh"))
    )


def run_audit(lake: DataFrame) -> DataFrame:
    """Summarize each run's appends and count rows with previously written ids. Flag a retry if all its ids repeat."""
    per_partition = lake.groupBy("processing_id", *LAKE_PARTITION_COLUMNS).agg(
        F.min("processed_at").alias("started_at"),
        F.count("*").alias("rows"),
        F.count("event_id").alias("identified"),
    )
    runs = per_partition.groupBy("processing_id").agg(
        F.min("started_at").alias("started_at"),
        F.sum("rows").alias("row_count"),
        F.count("*").alias("partitions"),
        F.sum("identified").alias("identified"),
    )
    rows_with_id = col("identified")
    new_rows = zeroifnull("fresh")
    audit_columns = {
        "repeated_rows": rows_with_id - new_rows,
        "is_retry": (rows_with_id > 0) & (new_rows == 0),
    }
    joined = runs.join(_count_new_rows_per_run(lake), "processing_id", "left")
    return joined.withColumns(audit_columns).drop("identified", "fresh")


def late_arrivals(lake: DataFrame) -> DataFrame:
    """Count events by event type and days late, with the cumulative share of that type received by then."""
    days_late = datediff(
        utc_date(col("processed_at")), utc_date(col("timestamp"))
    ).alias("days_late")
    counts = (
        lake.dropna(subset="timestamp")
        .groupBy("event_type", days_late)
        .agg(F.count("*").alias("events"))
    )
    type_window = Window.partitionBy("event_type")
    cumulative_events = F.sum("events").over(type_window.orderBy("days_late"))
    return counts.withColumn(
        "complete_share", cumulative_events / F.sum("events").over(type_window)
    )


def delay_quantiles(
    lake: DataFrame, percents: tuple[int, ...] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of event-to-curation delay in seconds per event type, with rank error 1 / `accuracy`."""
    delay = micros_between(col("timestamp"), col("processed_at")) / 1e6
    estimates = percentile_approx(
        delay, [percent / 100 for percent in percents], accuracy
    )
    per_type = (
        limit_sketch_partitions(lake.filter(col("timestamp").isNotNull()))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("events"),
            map_from_arrays(lit(list(percents)), estimates).alias("delays"),
        )
    )
    exploded = per_type.select(
        "event_type", "events", explode("delays").alias("percent", "delay_seconds")
    )
    return exploded.select("event_type", "percent", "events", "delay_seconds")


def delivery_gaps(lake: DataFrame, longer_than: timedelta = HOUR) -> DataFrame:
    """Find gaps exceeding `longer_than` between consecutive events of the same type."""
    spans = with_inactivity_gap(
        aggregate_activity_spans(lake, "event_type", longer_than), "event_type"
    )
    return spans.filter(col("silence") > to_micros(longer_than)).select(
        "event_type",
        col("silent_since").alias("gap_start"),
        col("start").alias("gap_end"),
        (col("silence") / 1e6).alias("gap_seconds"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts for each column, plus the count of its most frequent value.

    All columns are profiled in one pass. They are unpivoted into one value column per data type to preserve types.
    """
    data_types = dict.fromkeys(field.dataType for field in rows.schema)
    slots_by_type = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }

    def build_cell(index: int, field: StructField) -> Column:
        values = {
            slot: lit(None).cast(data_type) for data_type, slot in slots_by_type.items()
        }
        values |= {
            slots_by_type[field.dataType]: named(field.name),
            "is_null": named(field.name).isNull(),
        }
        return struct(
            lit(index).alias("index"),
            *[value.alias(name) for name, value in values.items()],
        )

    cells = [build_cell(index, field) for index, field in enumerate(rows.schema)]
    count, is_null = col("count"), col("is_null")
    per_value = (
        rows.select(inline(array(*cells)))
        .groupBy("index", is_null, *slots_by_type.values())
        .count()
    )
    per_column = per_value.groupBy("index").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(is_null, count)).alias("nulls"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(~is_null, count)).alias("top_count"),
    )
    column_names = rows.sparkSession.range(1).select(
        posexplode(lit(rows.columns)).alias("index", "column_name")
    )
    return column_names.join(per_column, "index", "left").drop("index").fillna(0)


def volume_anomalies(
    lake: DataFrame, first_day: date, days: int, tolerance: float = 5
) -> DataFrame:
    """Find hours in the period where an event type's volume deviates from its median for that hour of day.

    The threshold is `tolerance` times the median absolute deviation (MAD), with the MAD floored at 1.
    """
    start = datetime.combine(first_day, time(), UTC)
    timestamp = col("timestamp")
    period_events = lake.filter(
        (timestamp >= start)
        & (timestamp < start + days * DAY)
        & col("event_type").isNotNull()
    )
    counts = period_events.groupBy(
        "event_type", periods_since(start, timestamp, HOUR).alias("hour")
    ).count()

    by_hour_of_day = counts.groupBy(
        "event_type", (col("hour") % 24).alias("hour_of_day")
    ).agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
    all_hours = explode(sequence("hour_of_day", lit(24 * days - 1), lit(24))).alias(
        "hour"
    )
    event_count = zeroifnull(try_element_at("counts", col("hour")))
    baseline_window = Window.partitionBy("event_type", "hour_of_day")
    deviation = F.abs(col("events") - col("usual"))
    hourly_stats = (
        by_hour_of_day.select("*", all_hours)
        .withColumn("events", event_count)
        .withColumn("usual", median("events").over(baseline_window))
        .withColumn("spread", median(deviation).over(baseline_window))
    )
    hour_start = add_hours(start, col("hour")).alias("hour_start")
    anomalies = hourly_stats.filter(deviation > tolerance * greatest("spread", lit(1)))
    return anomalies.select("event_type", hour_start, "events", "usual", "spread")
