"""Read JSON Lines files as one raw text row per line, so that nothing is lost before validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
ROWS_PER_TASK = 2**33


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select each `line` of a batch or streaming text scan along with its source file metadata."""
    return text_df.select(
        col("_metadata.file_path").alias("object_key"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time").alias("landed_at"),
        col("value").alias("line"),
    )


def with_line_id(lines_df: DataFrame) -> DataFrame:
    """Add a `line_id` that increases monotonically within each file, even across input splits."""
    line_id = col("split_start") + monotonically_increasing_id() % ROWS_PER_TASK
    return lines_df.withColumn("line_id", line_id).drop("split_start")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of all files under `location`, with `object_key`, `line_id` and `landed_at` columns."""
    return with_line_id(
        with_source_file(
            spark.read.options(**TEXT_OPTIONS).format("text").load(location)
        )
    )
