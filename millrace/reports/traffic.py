"""Traffic reports: ingestion and publishing outcomes, redeliveries and stream load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
    zeroifnull,
)

from millrace.functions.payloads import encode_json, routing_key
from millrace.functions.times import (
    EPOCH,
    HOUR,
    add_hours,
    micros_between,
    time_bucket_index,
    utc_hour,
)
from millrace.operators.lookup import skew_aware_join
from millrace.operators.messages import get_rejection_reason
from millrace.operators.routing import route_batches
from millrace.session import checkpoint_dataframe, limit_sketch_partitions


def _count_outcomes(batches: DataFrame, group_key: Column) -> DataFrame:
    groups = route_batches(batches).groupBy(group_key)
    return groups.agg(
        count_if(col("reason").isNull()).alias("processed"),
        F.count("reason").alias("failed"),
    )


def ingest_counts(batches: DataFrame) -> DataFrame:
    """Count `processed` and `failed` messages per pushed batch. Empty batches get zero counts."""
    empty_batches = batches.filter(coalesce(array_size("records"), lit(0)) == 0).select(
        "batch_id"
    )
    return (
        _count_outcomes(batches, col("batch_id"))
        .unionByName(empty_batches, allowMissingColumns=True)
        .fillna(0)
    )


def ingest_failure_alarms(batches: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Return the failure rate by hour received, setting `alarm` if both it and the previous hour's exceed `threshold`."""
    hour = col("hour")
    hour_offset = col("ahead")
    failed = col("failed")
    hourly_counts = _count_outcomes(
        batches, time_bucket_index(col("received_at"), HOUR).alias("hour")
    )
    hourly_rates = hourly_counts.withColumn(
        "failure_rate", failed / (col("processed") + failed)
    )
    # Copy each row into the next hour's group, which avoids both decoding twice and an unpartitioned window.
    exploded = hourly_rates.withColumn("ahead", explode(lit([0, 1])))
    pairs = exploded.groupBy(add_hours(EPOCH, hour + hour_offset).alias("hour_start"))
    current_metrics = [
        F.max(when(hour_offset == 0, col(name))).alias(name)
        for name in ("processed", "failed", "failure_rate")
    ]
    alarm = count_if(col("failure_rate") > threshold) == 2
    return pairs.agg(*current_metrics, alarm.alias("alarm")).filter(failed.isNotNull())


def find_redelivered_batches(batches: DataFrame) -> DataFrame:
    """Find batches whose messages duplicate an earlier batch, with the first batch's id and the delay since it.

    Ingestion stores redelivered messages again, so this shows how many raw zone duplicates the stream caused.
    """
    original = col("original")
    deliveries = batches.filter(array_size("records") > 0).select(
        "batch_id",
        "received_at",
        array_size("records").alias("messages"),
        sha2(encode_json(col("records")), 256).alias("digest"),
    )
    deliveries = checkpoint_dataframe(deliveries)
    originals = deliveries.groupBy("digest").agg(
        F.min(struct("received_at", "batch_id")).alias("original")
    )
    redeliveries = skew_aware_join(deliveries, originals, "digest", "inner").filter(
        col("batch_id") != original["batch_id"]
    )
    delay = micros_between(original["received_at"], col("received_at")) / 1e6
    first_batch_id = original["batch_id"].alias("first_batch_id")
    return redeliveries.select(
        "batch_id", first_batch_id, "messages", delay.alias("delay_seconds")
    )


def count_publish_failures(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Count each request's publishable records and its rejected records by reason, without a shuffle."""

    def validate_record(record: Column) -> Column:
        return get_rejection_reason(
            routing_key(record["event_type"]), encode_json(record), max_bytes
        )

    def count_with_reason(reason: str | None) -> Column:
        return zeroifnull(
            array_size(F.filter("faults", lambda x: x.eqNullSafe(reason)))
        ).cast("bigint")

    validated = requests.select(
        "request_id",
        transform(array_compact("records"), validate_record).alias("faults"),
    )
    failures = [
        count_with_reason(reason).alias(reason) for reason in ("empty_key", "too_large")
    ]
    counts = validated.select(
        "request_id", count_with_reason(None).alias("published"), *failures
    )
    return counts.withColumn("failed_record_count", col("empty_key") + col("too_large"))


def shard_load(messages: DataFrame) -> DataFrame:
    """Return the message count, payload bytes, share of hourly traffic and hottest key per shard and hour."""
    count = col("messages")
    per_key = messages.groupBy(
        "shard",
        utc_hour(col("arrived_at")).alias("hour_start"),
        routing_key(col("partition_key")).alias("key"),
    ).agg(
        F.count("*").alias("messages"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
    )
    per_shard = per_key.groupBy("shard", "hour_start").agg(
        F.sum(count).alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min(struct((-count).alias("rank"), "key", count)).alias("top"),
    )
    return per_shard.withColumns(
        {
            "share": count / F.sum(count).over(Window.partitionBy("hour_start")),
            "top_key": col("top.key"),
            "top_key_messages": col("top.messages"),
        }
    ).drop("top")


def find_hot_routing_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find routing keys that account for at least `min_share` of the messages.

    A frequent-items sketch yields at most 2 / `min_share` candidates, with no false negatives and without
    shuffling the keys. A second pass counts only those candidates.
    """
    keys = messages.select(routing_key(col("partition_key")).alias("key"))
    (candidates,) = (
        limit_sketch_partitions(keys).freqItems(["key"], min_share / 2).first()
    )
    candidate = when(col("key").isin(candidates), col("key")).alias("partition_key")
    counts = keys.groupBy(candidate).agg(F.count("*").alias("approx_messages"))
    summary = counts.agg(
        collect_list(struct("*")).alias("keys"),
        F.sum("approx_messages").alias("total_messages"),
    )
    is_hot = col("approx_messages") / col("total_messages") >= min_share
    return summary.select(inline("keys"), "total_messages").filter(
        col("partition_key").isNotNull() & is_hot
    )
