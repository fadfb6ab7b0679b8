"""Typed scans of JSON and CSV files that share one schema, for exploring data before a job is set up for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, when
from pyspark.sql.types import StructType

from millrace.functions.columns import named
from millrace.functions.csv_text import is_missing, narrowest_type
from millrace.functions.open_json import STRICT_JSON_OPTIONS, parse_object
from millrace.operators.reuse import with_column_evaluated_once
from millrace.schemas import TEXT, build_schema
from millrace.sources.lines import TEXT_OPTIONS, read_lines

CORRUPT_RECORD_COLUMN = "corrupt_record"
JSON_OPTIONS = {
    **STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}
# Unlike schema inference, parsing with an explicit schema skips deeply nested fields without recursion.
UNLIMITED_DEPTH_OPTIONS = {"maxNestingDepth": str(2**31 - 1)}
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "enforceSchema": "false",
}


def scan_json(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Parse each non-blank line into a typed row. Non-objects and schema mismatches are kept in `corrupt_record`.

    If no schema is given, it is inferred in an extra pass. Spark's JSON reader is only used for inference,
    because it drops lines that are empty arrays and ignores trailing text after an object.
    """
    if schema is None:
        schema = (
            spark.read.options(**JSON_OPTIONS, **TEXT_OPTIONS).json(location).schema
        )
    line = F.col("line")
    is_object = F.col("is_object")
    lines_df = (
        read_lines(spark, location)
        .filter(line.rlike(r"\S"))
        .withColumn("is_object", parse_object(line).isNotNull())
    )
    json_text = when(is_object, line).otherwise("{}")
    options = JSON_OPTIONS | UNLIMITED_DEPTH_OPTIONS
    parsed = from_json(
        json_text, build_schema(schema, **{CORRUPT_RECORD_COLUMN: TEXT}), options
    )
    row = F.col("row").withField(
        CORRUPT_RECORD_COLUMN,
        when(is_object, F.col("row")[CORRUPT_RECORD_COLUMN]).otherwise(line),
    )
    return (
        with_column_evaluated_once(lines_df, "row", parsed)
        .select(row.alias("row"))
        .select("row.*")
    )


def scan_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read CSV files with a common header, inferring each column's type from all its values. Missing values are null."""
    raw_df = spark.read.options(**CSV_OPTIONS).csv(location)
    columns = {name: named(name) for name in raw_df.columns}
    dtypes = raw_df.select(*map(narrowest_type, columns.values())).first()
    return raw_df.select(
        *[
            when(~is_missing(col), col).cast(dtype).alias(name)
            for (name, col), dtype in zip(columns.items(), dtypes)
        ]
    )
