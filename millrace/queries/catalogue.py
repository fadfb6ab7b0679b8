"""Registry for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.queries import (
    analytics,
    curation,
    delivery,
    ingestion,
    loading,
    maintenance,
    stages,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            curation,
            delivery,
            streams,
            loading,
            maintenance,
            analytics,
            stages,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
