"""A naive Bayes domain classifier for text, trained and applied with Spark expressions only.

Feature hashing maps words to a fixed number of buckets, so model size is independent of corpus size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    split,
    sqrt,
    transform,
    when,
)

from millrace.llm.frames import (
    ROW_KEY,
    WHITESPACE,
    broadcast_if_small,
    sample_labelled_texts,
    row_key,
    text_or_empty,
)
from millrace.session import materialize

BUCKETS = 2**17
# Pseudocount added to each bucket, split across domains in proportion to their size so that rare words are neutral.
SMOOTHING = 2.0


def _split_words() -> Column:
    """Split `text` on whitespace. The first and last elements may be empty, so even an empty text yields one."""
    return split(text_or_empty(), f"{WHITESPACE}+")


def _hash_bucket(word: Column) -> Column:
    return when(word != "", pmod(F.hash(word), lit(BUCKETS))).alias("bucket")


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model: domains, log priors, and an `evidence` table of log-likelihood ratios by `bucket` and domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    evidence: DataFrame

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return the row key, `doc_id`, occurrence count (`rows`), `n_tokens` and `posteriors` for each distinct row.

        Tokens are delimited by ASCII whitespace. Posteriors follow the order of `domains` and equal the priors for
        null or empty text. Words are far from independent, so their log-likelihood ratios are temperature-scaled.
        """
        words = documents.select(*row_key(), "doc_id", _split_words().alias("words"))
        words = words.select(
            *ROW_KEY, "doc_id", posexplode("words").alias("place", "word")
        )
        evidence = broadcast_if_small(self.evidence, 8 * (2 + len(self.domains)))
        scored_words = words.withColumn("bucket", _hash_bucket(col("word"))).join(
            evidence, "bucket", "left"
        )

        row_count = count_if(col("place") == 0)
        evidence_cols = self.evidence.drop("bucket").columns
        scores = scored_words.groupBy(*ROW_KEY, "doc_id").agg(
            row_count.alias("rows"),
            (count("bucket") / row_count).cast("bigint").alias("n_tokens"),
            *[
                (coalesce(F.sum(name), lit(0)) / row_count).alias(name)
                for name in evidence_cols
            ],
        )
        temperature = sqrt(greatest("n_tokens", lit(1)))
        logits = array(
            *[
                prior + col(name) / temperature
                for name, prior in zip(evidence_cols, self.log_priors)
            ]
        )
        logits, odds = logits.cast("array<double>"), col("odds")
        scores = scores.withColumn(
            "odds", transform(logits, lambda logit: exp(logit - array_max(logits)))
        )
        posteriors = transform(
            odds,
            lambda value: value / aggregate(odds, lit(0.0), lambda acc, x: acc + x),
        )
        return scores.select(
            *ROW_KEY, "doc_id", "rows", "n_tokens", posteriors.alias("posteriors")
        )


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 10_000
) -> DomainClassifier:
    """Fit a classifier for `label_col` on at most `max_rows` labelled ids. Null labels and ids are ignored."""
    examples = materialize(
        sample_labelled_texts(documents, labels, label_col, max_rows).select(
            "text", col("label").cast("string")
        )
    )
    words = examples.select("label", explode(_split_words()).alias("word"))
    bucket_counts = materialize(
        words.groupBy("label", _hash_bucket(col("word"))).count().dropna()
    )
    doc_counts = dict(examples.groupBy("label").count().collect())
    token_counts = dict(bucket_counts.groupBy("label").sum("count").collect())
    domains = tuple(sorted(token_counts))

    def log_likelihood_ratio(domain: str) -> Column:
        token_share = token_counts[domain] / sum(token_counts.values())
        domain_count = F.sum(when(col("label") == domain, col("count")).otherwise(0))
        return log(
            (domain_count / token_share + SMOOTHING) / (F.sum("count") + SMOOTHING)
        )

    columns = [
        log_likelihood_ratio(domain).alias(f"evidence_{index}")
        for index, domain in enumerate(domains)
    ]
    evidence = (
        bucket_counts.groupBy("bucket").agg(*columns)
        if domains
        else bucket_counts.select("bucket")
    )
    return DomainClassifier(
        domains,
        tuple(math.log(doc_counts[domain]) for domain in domains),
        materialize(evidence),
    )
