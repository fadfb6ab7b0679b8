"""Column expressions for deriving object keys and partition values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lpad,
    octet_length,
    regexp_count,
    regexp_replace,
    sha2,
    when,
)

from millrace.functions.times import date_parts

# Spark's partition directory name for nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Most file systems limit names to 255 bytes, including the `column=` prefix.
MAX_PARTITION_VALUE_LENGTH = 240
# Values that cannot be used in a directory name are replaced with this prefix plus their hash.
HASHED_VALUE_PREFIX = "sha256~"
# Characters that Spark percent-encodes (three bytes each) in partition directory names.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]"""


def parquet_sibling(object_key: Column) -> Column:
    """Replace the key's last file extension with `.parquet`, ignoring dots in directory names."""
    return concat(regexp_replace(object_key, r"\.[^./]*\z", ""), lit(".parquet"))


def date_partition_columns(timestamp: Column) -> dict[str, Column]:
    """Return UTC `year`, `month` and `day` columns, zero-padded so partitions sort chronologically."""
    return {
        name: lpad(part.cast("string"), 4 if name == "year" else 2, "0")
        for name, part in date_parts(timestamp).items()
    }


def is_valid_partition_value(value: Column) -> Column:
    """Check whether the value can be used in a partition directory name."""
    byte_length = octet_length(value)
    fits_worst_case = 3 * byte_length <= MAX_PARTITION_VALUE_LENGTH
    fits_escaped = (
        byte_length + 2 * regexp_count(value, lit(PARTITION_ESCAPE_PATTERN))
        <= MAX_PARTITION_VALUE_LENGTH
    )
    return (
        (fits_worst_case | fits_escaped)
        & ~value.contains("\0")
        & (value != NULL_PARTITION)
        & ~value.startswith(HASHED_VALUE_PREFIX)
    )


def hashed_partition_value(value: Column) -> Column:
    """Return the value's prefixed SHA-256 hash, which is always safe in a partition directory name."""
    return concat(lit(HASHED_VALUE_PREFIX), sha2(value, 256))


def safe_partition_value(value: Column) -> Column:
    """Return valid partition values unchanged and hash invalid ones."""
    return when(is_valid_partition_value(value), value).otherwise(
        hashed_partition_value(value)
    )
