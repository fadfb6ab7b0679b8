"""Message streams backed by a broker instead of files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamReader


class MessageSink(Protocol):
    """A sink for rows of `key` and `value`. The file outbox writes exactly once per idempotency token."""

    def append(self, df: DataFrame, token: str) -> int:
        """Send the messages and return the number sent."""


@dataclass(frozen=True)
class Broker:
    """A Spark connector with Kafka-compatible columns. Delivery is at-least-once: retried batches are resent."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream messages in the schema that streaming jobs expect, from the earliest offset by default."""
        records = reader.load(
            format=self.format, **{"startingOffsets": "earliest", **self.options}
        )
        return records.select(
            col("partition").alias("shard"),
            col("offset").alias("sequence_no"),
            col("timestamp").alias("arrived_at"),
            col("key").cast("string").alias("partition_key"),
            coalesce("value", lit(b"")).alias("payload"),
        )

    def append(self, df: DataFrame, token: str) -> int:
        """Send the messages and return the number sent."""
        observation = Observation()
        messages = df.select("key", "value").observe(
            observation, count("*").alias("messages")
        )
        messages.write.format(self.format).options(**self.options).save(mode="append")
        return observation.get["messages"]
