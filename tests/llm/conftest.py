"""Fixtures for the text operators."""

import re
from collections.abc import Iterator
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture
def without_broadcasts(monkeypatch) -> None:
    """Force operators to use their fallback joins for tables that are too large to broadcast."""
    monkeypatch.setattr("millrace.llm.frames.BROADCAST_BYTES", -1)


@pytest.fixture
def without_python() -> Iterator[None]:
    """Fail if the physical plan of a Parquet write runs Python code on the executors."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert not re.search(
            "Python|Pandas|Arrow",
            writer._df._jdf.queryExecution().executedPlan().toString(),
        )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", check_plan_and_write):
        yield
