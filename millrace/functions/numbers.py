"""Strict number parsing. Plain Spark casts would also accept padding, `NaN`, `1d` and hexadecimal floats."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import DecimalType, IntegralType, NumericType

INTEGER = r"\A[+-]?\d+\z"
DECIMAL = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null for invalid input."""
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double, returning null for invalid input."""
    return when(text.rlike(DECIMAL), finite_or_null(text.try_cast("double")))


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse text as the given numeric type, returning null if it is invalid or out of range."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        return when(text.rlike(DECIMAL), text.try_cast(data_type))
    return parse_decimal(text).cast(data_type)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into aggregates."""
    return when(F.abs(number) < math.inf, number)
