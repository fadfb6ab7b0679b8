"""Parse RFC 4180 CSV text into arrays of records and cells.

Spark's CSV reader applies one header to all files in a scan and does not number rows. Each upload has
its own header and row order determines upsert precedence, so uploads are parsed with column expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from millrace.functions.numbers import DECIMAL, parse_integer

# Missing-value markers written by spreadsheet and dataframe tools.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive to avoid a regex stack overflow on long cells.
QUOTED = r'"(?:[^"]++|"")*+"'
RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED}|"|\r(?!\n))++'
CELL_WITH_DELIMITER = rf"((?:{QUOTED})?+[^,]*+),"


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, header first. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(coalesce(content, lit("")), lit(RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(CELL_WITH_DELIMITER), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def is_missing(cell: Column) -> Column:
    """Check whether a cell is null (absent from a short row) or a missing-value marker."""
    return coalesce(cell, lit("")).isin(*MISSING_MARKERS)


def narrowest_type(cell: Column) -> Column:
    """Aggregate non-missing cells to the narrowest of `bigint`, `double` and `string`; `double` if all are missing."""
    type_rank = (
        when(is_missing(cell), None)
        .when(parse_integer(cell).isNotNull(), 0)
        .when(cell.rlike(DECIMAL), 1)
    )
    return lit(["bigint", "double", "string"])[
        coalesce(F.max(type_rank.otherwise(2)), lit(1))
    ]


def clean_name(header: Column) -> Column:
    """Trim and lowercase a header, replacing each remaining space with `_`."""
    return replace(
        lower(regexp_replace(header, r"(?U)\A\s+|\s+\z", "")), lit(" "), lit("_")
    )
