"""Small synthetic corpora for testing the text operators."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "a",
    "b",
    "bucket",
    "component_id",
    "content",
    "copies",
    "copy",
    "count",
    "cut",
    "digest",
    "group",
    "key",
    "kept",
    "label",
    "locator",
    "n_tokens",
    "Number",
    "rate",
    "row",
    "row_id",
    "rows",
    "score",
    "shift",
    "size",
    "spans",
    "tile",
    "tokens",
    "word",
    "_metadata",
    "dotted.name",
)


def generate_text(seed: int, words: int, alphabet: str = "abcdeéß") -> str:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and very long texts, null IDs, a duplicate row, and an ID with two texts."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "🙂 \0",
        generate_text(1111, 120_000),
        "x" * 70_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text(2222, 60))
    shared_id = first_id + 21
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(3333, 60)),
        (shared_id, "short"),
    ]
    return [*rows, (None, generate_text(4444, 60)), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal string column for each name in CONFLICTING_COLUMNS."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add all conflicting columns."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, list(rows)))
