"""Predict each user's probability of purchasing in the next week."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    when,
)

from millrace.functions.times import DAY, periods_since
from millrace.reports.audience import user_events
from millrace.session import checkpoint_dataframe


def _build_user_snapshots(
    lake: DataFrame, cutoff: datetime, lookback_weeks: int
) -> DataFrame:
    """Build point-in-time user features and next-week purchase labels at the cutoff and each lookback week."""
    event_type = col("event_type")
    day = periods_since(cutoff, col("timestamp"), DAY).alias("day")
    daily_counts = (
        user_events(lake)
        .filter(col("timestamp") < cutoff + 7 * DAY)
        .groupBy("user_id", day)
        .agg(
            count("*").alias("events"),
            count_if(event_type == "cart").alias("carts"),
            count_if(event_type == "purchase").alias("purchases"),
        )
    )
    age_days = -col("day") - 7 * col("weeks_back")
    is_past = age_days > 0

    def decayed_count(count_column: str, half_life_days: int) -> Column:
        # Sum as integer millionths so the result does not depend on summation order.
        weighted = when(
            is_past,
            floor(1e6 * col(count_column) * F.pow(0.5, age_days / half_life_days)),
        ).otherwise(0)
        return log1p(F.sum(weighted) / 1e6)

    log_recency = log(least(F.min(when(is_past, age_days)), lit(90)))
    features = [
        decayed_count("events", 3),
        decayed_count("events", 28),
        decayed_count("carts", 28),
        decayed_count("purchases", 28),
        log_recency,
    ]
    snapshot_days = daily_counts.withColumn(
        "weeks_back", explode(lit(list(range(lookback_weeks + 1))))
    )
    snapshots = snapshot_days.groupBy("user_id", "weeks_back").agg(
        F.sum(when(is_past, col("events"))).alias("past_events"),
        bool_or(age_days.between(-6, 0) & (col("purchases") > 0)).alias("purchased"),
        array(*features).alias("features"),
    )
    return snapshots.filter(col("past_events").isNotNull())


def _fit_score_expression(examples: DataFrame) -> Column:
    total_count, positive_count = examples.agg(
        count("*"), count_if("purchased")
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    label = col("purchased").cast("double").alias("label")
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"), label
    )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training_df)
    # Round the coefficients: the last digits of a distributed fit vary with task completion order.
    terms = [
        col("features")[index] * round(float(weight), 5)
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, round(model.intercept, 5))))


def purchase_propensity(
    lake: DataFrame, cutoff: datetime, training_weeks: int = 3
) -> DataFrame:
    """Return a propensity `score` and the next week's actual `purchased` label for each user seen before the cutoff.

    Trains a logistic regression on recent activity, carts and purchases from the weeks before the cutoff.
    Events at or after the cutoff never leak into the score.
    """
    snapshots = checkpoint_dataframe(
        _build_user_snapshots(lake, cutoff, training_weeks)
    )
    score = _fit_score_expression(snapshots.filter(col("weeks_back") > 0))
    return snapshots.filter(col("weeks_back") == 0).select(
        "user_id", "past_events", "purchased", score.alias("score")
    )
