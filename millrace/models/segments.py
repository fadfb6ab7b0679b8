"""Cluster users into behavioural segments by their distribution of event types."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from millrace.session import checkpoint_dataframe

COMMON_TYPES = ("view", "click", "search", "cart", "purchase", "signup", "error")
MIN_TASKS, USERS_PER_TASK = 8, 250_000


def segment_users(
    lake: DataFrame, num_segments: int = 4, event_types: Sequence[str] = COMMON_TYPES
) -> DataFrame:
    """Return each user's k-means `segment` and the `distance` from their event type shares to its centroid."""
    event_type = col("event_type")
    shares = col("shares")
    profiles = checkpoint_dataframe(
        lake.filter(col("user_id").isNotNull() & event_type.isin(*event_types))
        .groupBy("user_id")
        .agg(
            count("*").alias("events"),
            array(
                *[count_if(event_type == name) / count("*") for name in event_types]
            ).alias("shares"),
        )
    ).withColumn("features", array_to_vector(shares))
    user_count = profiles.count()
    if not user_count:
        return profiles.select(
            "user_id", "events", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    # K-means initialization depends on partitioning and row order, so make both deterministic for a set of users.
    training_df = profiles.repartition(
        max(MIN_TASKS, user_count // USERS_PER_TASK), "user_id"
    ).sortWithinPartitions("user_id")
    assignments = (
        KMeans(k=num_segments, seed=1, tol=2e-3, predictionCol="segment")
        .fit(training_df)
        .transform(profiles)
    )

    indexes = range(len(event_types))
    centroids = assignments.groupBy("segment").agg(
        array(*[avg(shares[index]) for index in indexes]).alias("centre")
    )
    distance = sqrt(
        sum((shares[index] - col("centre")[index]) ** 2 for index in indexes)
    )
    # Safe to broadcast: there is only one centroid per segment.
    with_centroids = assignments.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id", "events", "segment", distance.alias("distance")
    )
