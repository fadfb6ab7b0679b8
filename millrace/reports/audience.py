"""Audience reports: identity resolution, active user counts and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    when,
    xxhash64,
)

from millrace.functions.times import utc_date
from millrace.operators.components import connected_components, relabel
from millrace.operators.lookup import skew_aware_join
from millrace.session import checkpoint_dataframe

# A sketch of 2**14 registers takes at most 8 kB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def user_events(lake: DataFrame) -> DataFrame:
    """Return events with a non-null user ID and timestamp."""
    return lake.filter(col("user_id").isNotNull() & col("timestamp").isNotNull())


def active_users(lake: DataFrame) -> DataFrame:
    """Compute exact daily active, rolling seven-day active and new user counts per date.

    Each active day counts for up to seven days, ending before the user's next active day. These intervals
    never overlap, so weekly users can be summed without exploding each user into seven rows.
    """
    day = col("day")
    user_days = (
        user_events(lake)
        .select("user_id", utc_date(col("timestamp")).alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy(day)
    active_intervals = user_days.select(
        day,
        lag(day).over(user_window).isNull().alias("is_new"),
        least(datediff(lead(day).over(user_window), day), lit(7)).alias("length"),
    )
    day_offsets = explode(sequence(lit(0), col("length") - 1))
    counts_by_offset = (
        active_intervals.groupBy(*active_intervals.columns)
        .count()
        .withColumn("age", day_offsets)
    )
    user_count = col("count")
    is_active_day = col("age") == 0
    counts_by_date = counts_by_offset.groupBy(
        date_add(day, "age").alias("event_date")
    ).agg(
        F.sum(when(is_active_day, user_count)).alias("daily_users"),
        F.sum(user_count).alias("weekly_users"),
        F.sum(when(is_active_day & col("is_new"), user_count).otherwise(0)).alias(
            "new_users"
        ),
    )
    return counts_by_date.filter(col("daily_users").isNotNull())


def cohort_retention(lake: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by each user's first active week."""
    user_weeks = (
        user_events(lake)
        .select("user_id", trunc(utc_date(col("timestamp")), "week").alias("week"))
        .distinct()
    )
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", weeks_later).agg(count("*").alias("users"))
    return counts.withColumn(
        "retention",
        col("users") / F.max("users").over(Window.partitionBy("cohort_week")),
    )


def daily_user_sketches(lake: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog `sketch` of user IDs per event type and day."""
    daily_groups = user_events(lake).groupBy(
        "event_type", utc_date(col("timestamp")).alias("day")
    )
    return daily_groups.agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct users per event type using only the daily sketches."""
    period_starts = create_map(
        lit("day"), "day", lit("week"), trunc("day", "week"), lit("all"), lit(None)
    )
    period_sketches = sketches.select(
        "*", explode(period_starts).alias("period", "period_start")
    )
    return period_sketches.groupBy("event_type", "period", "period_start").agg(
        F.sum("events").alias("events"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"),
    )


def sample_users(lake: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Return all events for a fraction of users, sampled deterministically by user ID and seed."""
    normalized_hash = pmod(xxhash64("user_id", lit(seed)), 2**32) / 2**32
    return lake.filter(col("user_id").isNotNull() & (normalized_hash < share))


def stitch_identities(lake: DataFrame) -> DataFrame:
    """Label each user and device with its connected component's minimum user ID, user count and device count.

    Each device is assigned to its minimum user ID, so only shared devices add edges to the user graph.
    """
    user_id = col("user_id")
    device_id = col("device_id")
    user_device_pairs = checkpoint_dataframe(lake.select(user_id, device_id).distinct())
    device_groups = (
        user_device_pairs.filter(device_id.isNotNull())
        .groupBy(device_id)
        .agg(F.min(user_id).alias("group"))
    )
    edges = skew_aware_join(
        user_device_pairs, device_groups, "device_id", "inner"
    ).select(user_id.alias("a"), col("group").alias("b"))

    user_vertices = (
        user_device_pairs.select(user_id)
        .dropna()
        .distinct()
        .select(lit("user"), user_id, user_id)
    )
    vertices = checkpoint_dataframe(
        device_groups.select(
            lit("device").alias("id_kind"), device_id.alias("id"), "group"
        ).union(user_vertices)
    )
    labeled_vertices = checkpoint_dataframe(
        relabel(vertices, ["group"], connected_components(edges))
    )

    is_user = col("id_kind") == "user"
    component_stats = labeled_vertices.groupBy("group").agg(
        F.min(when(is_user, col("id"))).alias("identity_id"),
        count_if(is_user).alias("group_users"),
        count_if(~is_user).alias("group_devices"),
    )
    # A device with no associated user has a null group, so count it as a singleton component.
    return (
        skew_aware_join(labeled_vertices, component_stats, "group", "left")
        .drop("group")
        .fillna({"group_users": 0, "group_devices": 1})
    )
