"""Queries that apply each operator to a full table in a folder, using the production parameters."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from millrace.llm import jaccard_join
from millrace.llm.bpe import BytePairEncoding, read_ranks
from millrace.llm.domains import fit_domain_classifier
from millrace.llm.exact_dedup import Deduplicator
from millrace.llm.frames import text_or_empty
from millrace.llm.lm_scoring import train_language_model
from millrace.llm.mixing import Mixture, fit_mixture
from millrace.llm.repeats import remove_repeats
from millrace.llm.sharding import assign_shards, shard_for_key
from millrace.llm.top_k import quantise, top_k
from millrace.llm.toxicity import ToxicityModel, score_toxicity
from millrace.llm.toxicity_fit import fit_toxicity
from millrace.llm.warc import read_warc, resolve_revisits, write_warc
from millrace.session import new_scratch_dir, materialize
from millrace.sources.tables import read_for_parsing, read_table, table_location

SHARDS = 16
QUERY_ONE_IN, NEIGHBOURS = 50, 5
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold out of five. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity grammar to `labels`, holding out fold 0."""
    return fit_toxicity(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "labels").filter(~_in_fold(0)),
    )


def language_mixture(spark: SparkSession, folder: str, documents: DataFrame) -> Mixture:
    """Fit a language mixture to the documents, using a classifier trained on the high-quality rows."""
    corpus = read_table(spark, folder, "documents")
    high_quality = read_table(spark, folder, "labels").filter("quality = 1")
    return fit_mixture(
        documents,
        fit_domain_classifier(
            corpus, corpus.join(high_quality, "doc_id", "semi"), "lang"
        ),
        LANGUAGE_WEIGHTS,
    )


def byte_pair_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the encoding from the ranks file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return BytePairEncoding(
        spark,
        read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives and read them back. Revisit records report the original response's payload."""
    location = new_scratch_dir(spark)
    write_warc(read_table(spark, folder, "pages"), location, datetime.now(UTC))
    records = read_warc(spark, location).select(
        col("fields")["page-id"].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        *["record_type", "record_id", "refers_to_record", "fault"],
    )
    is_revisit = col("record_type") == "revisit"
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(materialize(records), "page_id", *payload_cols).select(
        "page_id",
        *[
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in payload_cols
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
        "fault",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    source = table_location(folder, "documents")
    schema = read_table(spark, folder, "documents").schema
    decisions = (
        Deduplicator(spark, source, schema, new_scratch_dir(spark))
        .catch_up()
        .decisions()
    )
    return decisions.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        read_for_parsing(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each id divisible by 50, return the top 5 other embeddings by inner product after quantisation."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_ONE_IN == 0), vectors, NEIGHBOURS)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join.jaccard_components(read_for_parsing(spark, folder, "documents"))


def jump_hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resharding to 17."""
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = assign_shards(doc_stats, SHARDS, then_by=("size", "text_crc32"))
    return sharded.withColumn("grown_shard", shard_for_key(col("doc_id"), SHARDS + 1))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a digest of what remains."""
    return remove_repeats(read_for_parsing(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with fold 1 held out."""
    documents = read_for_parsing(spark, folder, "documents")
    model = train_language_model(documents.filter(~_in_fold(1)))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    columns = (
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(documents).select("doc_id", *columns)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoding = byte_pair_encoding(spark)
    token_ids = col("token_ids")
    return encoding.tokenise(read_for_parsing(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2(encoding.decode(token_ids), 256).alias("decoded_sha256"),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posteriors, plus its sampling rate and copy count for the target weights."""
    return language_mixture(
        spark, folder, read_for_parsing(spark, folder, "documents")
    ).plan()
