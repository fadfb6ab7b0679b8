"""Build a tokenised training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. All but the last preserve the input columns, including extra ones.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.queries import byte_pair_encoding, language_mixture, toxicity_model
from millrace.llm.toxicity import drop_toxic
from millrace.session import materialize
from millrace.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score >= 0.5, based on the labels in `sf_dir`. Null and empty texts score as clean."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to match the target weights. Duplicate rows are kept or dropped together."""
    return language_mixture(spark, sf_dir, docs).sample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with `n_tokens`, `token_ids` and `token_offsets`. Null or empty text yields no tokens."""
    return byte_pair_encoding(spark).tokenise(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_to_weights),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
