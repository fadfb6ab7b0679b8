"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, transform, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, treating dots and backticks as literal characters."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_true_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    case_expr = when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), func)[0]
