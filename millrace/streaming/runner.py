"""Read file streams and dispatch each micro-batch to a handler."""

import json
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from millrace.run import Run
from millrace.session import limit_listing_parallelism
from millrace.sources.folder import Folder

BatchHandler = Callable[[DataFrame, Run], object]


@dataclass(frozen=True)
class Stage:
    """A streaming DataFrame and its micro-batch handler."""

    stream: DataFrame
    handle: BatchHandler
    output_mode: str = "append"


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries with a given checkpoint location, trigger and batch size.

    Without a trigger `interval` such as "1 minute", it processes all available data and stops. `clock` sets a
    fixed processing timestamp for all batches.
    """

    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    clock: datetime | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader that, unlike Spark's default, does not skip old files."""
        limit_listing_parallelism(spark)
        reader = spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files_per_batch)
            if self.max_files_per_batch
            else reader
        )

    def follow(
        self, spark: SparkSession, location: str, schema: StructType
    ) -> DataFrame:
        """Read the Parquet files at `location` as a stream, oldest first."""
        return self.reader(spark).schema(schema).parquet(location)

    def run(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call `handler` for each micro-batch. A replayed batch reuses its original run ID and timestamp."""
        self.run_stages(main=Stage(stream, handler, output_mode))

    def run_stages(self, **stages: Stage) -> None:
        """Run dependent stages sequentially or, if `interval` is set, concurrently until one terminates."""
        with ExitStack() as stack:
            queries = []
            for name, stage in stages.items():
                queries.append(self._start(stage, f"{self.checkpoint}/{name}"))
                stack.callback(queries[-1].stop)
                if not self.interval:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(1) for query in queries):
                continue

    def _start(self, stage: Stage, checkpoint: str) -> StreamingQuery:
        runs_dir = Folder(stage.stream.sparkSession, f"{checkpoint}/runs")

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            stage.handle(batch, self._run_of_batch(runs_dir, f"{batch_id}.json"))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stage.stream.writeStream.outputMode(stage.output_mode).trigger(
            **trigger
        )
        return writer.foreachBatch(handle_batch).start(
            checkpointLocation=f"{checkpoint}/query"
        )

    def _run_of_batch(self, runs_dir: Folder, file_name: str) -> Run:
        if runs_dir.exists(file_name):
            metadata = json.loads(runs_dir.read_text(file_name))
            return Run(metadata["id"], datetime.fromisoformat(metadata["clock"]))
        run = Run(clock=self.clock) if self.clock else Run()
        runs_dir.write_text(
            file_name, json.dumps({"id": run.id, "clock": run.clock.isoformat()})
        )
        return run
