"""Helpers that avoid recomputing expensive expressions and DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected column's expression into the filter, which would
    reparse a payload for every reference. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, explode(array(expr)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for several actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache and eagerly materialize a DataFrame so that Spark uses its actual size when planning broadcast joins."""
    with cached(rows):
        rows.count()
        yield rows
