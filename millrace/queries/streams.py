"""Jobs and reports over `stream_messages`. Streams are replayed in arrival order, with a restart midway."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, octet_length, size

from millrace.functions import open_json
from millrace.functions.payloads import decode_utf8
from millrace.functions.times import parse_iso_time
from millrace.operators import messages
from millrace.plans.relay import rebuild_archive
from millrace.queries import replay
from millrace.queries.replay import RUN
from millrace.reports import traffic
from millrace.session import new_scratch_dir
from millrace.sources import zones
from millrace.sources.tables import read_for_parsing, read_table
from millrace.streaming import flows, lookback, sessions, totals
from millrace.streaming.runner import StreamRunner


def _read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_messages")


def _replay_stream[T](
    spark: SparkSession, folder: str, job: Callable[..., T], *outputs: object
) -> T:
    """Run `job(stream, *outputs, runner)` over all messages."""
    messages_df = read_for_parsing(spark, folder, "stream_messages")

    def run_job(stream: DataFrame, runner: StreamRunner) -> T:
        return job(stream, *outputs, runner)

    return replay.run_with_restart(
        messages_df,
        replay.is_early_arrival(messages_df, "arrived_at"),
        new_scratch_dir(spark),
        run_job,
    )


def _text_field(name: str) -> Column:
    return open_json.field_as_raw_text(col("line"), col("record"), name).alias(name)


def _numeric_field(name: str) -> Column:
    return open_json.as_number(open_json.field(col("record"), name)).alias(name)


def stream_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the stream and return the published messages."""
    work_dir = new_scratch_dir(spark)
    outbox = zones.outbox(spark, f"{work_dir}/outbox")
    _replay_stream(
        spark,
        folder,
        flows.stream_relay,
        outbox,
        f"{work_dir}/archive",
        f"{work_dir}/dead_letters",
    )
    published = outbox.read().withColumn("line", col("value").cast("string"))
    return published.withColumn("record", open_json.parse(col("line"))).select(
        "origin.shard",
        "origin.sequence_no",
        col("key").alias("partition_key"),
        _text_field("processed_at"),
        _numeric_field("value_squared"),
        size(open_json.members(col("record"))).alias("field_count"),
        col("line").alias("payload"),
    )


def stream_enrich_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the stream with user purchase profiles from `stored_records` and return the published messages."""
    work_dir = new_scratch_dir(spark)
    record = col("record")
    record_table = replay.create_seeded_record_table(spark, folder, work_dir)
    outbox = zones.outbox(spark, f"{work_dir}/outbox").create()
    _replay_stream(
        spark,
        folder,
        flows.stream_profiles,
        record_table,
        outbox,
        f"{work_dir}/dead_letters",
    )
    return (
        outbox.read()
        .withColumn("record", open_json.parse(col("value").cast("string")))
        .select(
            "origin.shard",
            "origin.sequence_no",
            col("key").alias("partition_key"),
            open_json.as_integer(
                open_json.field(record, "user", "id"), quoted=True
            ).alias("user_id"),
            open_json.as_integer(open_json.field(record, "purchases")).alias(
                "purchases"
            ),
            _numeric_field("total_spent"),
            parse_iso_time(open_json.as_text(record, "last_purchase")).alias(
                "last_purchase"
            ),
        )
    )


def rebuild_dated_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the archive from the retained stream and read it back."""
    work_dir = new_scratch_dir(spark)
    archive = zones.dated_archive(spark, f"{work_dir}/archive")
    retained_messages = read_for_parsing(spark, folder, "stream_messages")
    rebuild_archive(
        retained_messages, archive.location, f"{work_dir}/dead_letters", RUN.id
    )
    return (
        archive.read()
        .withColumn("record", open_json.parse(col("line")))
        .select(
            concat_ws("/", *archive.partition_by).alias("date_path"),
            _text_field("processed_at"),
            _text_field("event_id"),
            _numeric_field("value_squared"),
        )
    )


def take_oldest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 messages, ordered by shard and then sequence number."""
    return messages.take_oldest(_read_messages(spark, folder)).select(
        "position",
        "shard",
        "sequence_no",
        "partition_key",
        decode_utf8(col("payload")).alias("payload_text"),
    )


def shard_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly load and most frequent key for each shard."""
    return traffic.shard_load(_read_messages(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the partition keys that account for at least 1% of messages."""
    return traffic.find_hot_routing_keys(_read_messages(spark, folder))


def stream_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stream and return the final hourly totals per event type."""
    return _replay_stream(
        spark, folder, totals.window_totals, new_scratch_dir(spark)
    ).read()


def stream_failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stream and return the final failure rate per one-hour sliding window."""
    return _replay_stream(
        spark, folder, totals.failure_rate, new_scratch_dir(spark)
    ).read()


def stream_key_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stream and return the final totals and latest event per partition key."""
    return _replay_stream(
        spark, folder, totals.key_state, new_scratch_dir(spark)
    ).read()


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stream and return the final sessions per partition key."""
    location = new_scratch_dir(spark)
    _replay_stream(spark, folder, sessions.stream_sessions, location)
    return sessions.read_sessions(spark, location)


def stream_click_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stream and return each purchase with click activity from the preceding 30 minutes."""
    return _replay_stream(
        spark, folder, lookback.click_to_purchase, new_scratch_dir(spark)
    ).read()


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream with a one-hour lookback and return the forwarded messages."""
    outbox = zones.outbox(spark, new_scratch_dir(spark)).create()
    _replay_stream(spark, folder, lookback.stream_dedup, outbox)
    return outbox.read().select(
        "origin.shard",
        "origin.sequence_no",
        col("key").alias("partition_key"),
        "origin.arrived_at",
        octet_length("value").alias("payload_bytes"),
    )
