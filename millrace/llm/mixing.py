"""Resample a corpus to target domain weights under soft domain membership, using only Spark expressions.

A document sampled at a given rate adds rate * tokens * posterior to each domain's expected token count. Rates are
fitted to the targets by least squares with projected gradient descent: each step sums the tokens per domain over
the corpus, moves every document's rate against its gradient, and clips it to the allowed range. Rates stay in a
DataFrame, and only one number per domain is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from millrace.functions.columns import named
from millrace.llm.domains import DomainClassifier
from millrace.llm.frames import ROW_KEY, broadcast_if_small, row_key, unique_column_name
from millrace.session import materialize

CHECKPOINT_INTERVAL = 8


def _evaluate_step(
    rates: DataFrame, new_rate: Column, domains: Sequence[str]
) -> list[float]:
    """Return the total absolute token change under `new_rate`, followed by each domain's expected token count."""
    tokens = col("rows") * col("n_tokens")
    factors = [
        F.abs(new_rate - col("rate")),
        *[new_rate * col("posteriors")[i] for i in range(len(domains))],
    ]
    return [
        total or 0.0
        for total in rates.agg(*[F.sum(tokens * factor) for factor in factors]).first()
    ]


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    temp_column = unique_column_name(df, "copy")
    return df.withColumn(
        temp_column, explode(array_repeat(lit(0), n_copies.cast("int")))
    ).drop(temp_column)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts for each domain."""

    rates: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]
    seed: int = 0

    def _copies(self) -> Column:
        """Round the rate stochastically, using a draw that depends only on the row key and the seed."""
        draw = shiftrightunsigned(xxhash64(*ROW_KEY, lit(self.seed)), 11) / 2**53
        return (floor("rate") + (draw < col("rate") % 1).cast("int")).cast("int")

    def plan(self) -> DataFrame:
        """Return `doc_id`, `n_tokens`, the most likely `domain`, `posteriors`, `rate` and `copies` for each row."""
        domains = lit(list(self.target_tokens)).cast("array<string>")
        posteriors = col("posteriors")
        top_domain = get(
            domains, array_position(posteriors, array_max(posteriors)).cast("int") - 1
        )
        columns = (
            top_domain.alias("domain"),
            posteriors,
            "rate",
            self._copies().alias("copies"),
        )
        return _repeat_rows(self.rates, col("rows")).select(
            "doc_id", "n_tokens", *columns
        )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Emit each row of the fitted documents as many times as the plan specifies, preserving all columns."""
        join_key = unique_column_name(documents, "key")
        copies_column = unique_column_name(documents, "copies")
        sampled_keys = self.rates.select(
            struct(*ROW_KEY).alias(join_key), self._copies().alias(copies_column)
        ).filter(col(copies_column) > 0)
        matched = documents.withColumn(join_key, struct(*row_key())).join(
            broadcast_if_small(sampled_keys, 64), join_key
        )
        return _repeat_rows(matched, col(copies_column)).select(
            *map(named, documents.columns)
        )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that best match each domain's weighted share of `total_tokens`.

    The total defaults to the most that the scarcest domain can support. Domains without a weight have a target of
    zero, and the weights of domains missing from the classifier or the corpus are redistributed to the others. If no
    weight remains, every row keeps a rate of 1. Fitting stops when a step's absolute token change is at most
    `tolerance` times the total.

    A null or empty text adds no tokens, and its rate is based on the priors. Rows with the same `doc_id` and `text`
    each add their tokens, but share a rate and a random draw. Other columns are ignored.
    """
    if max_rate <= 0 or min(weights.values(), default=0) < 0:
        raise ValueError("max_rate must be positive, and no weight negative")
    domains, rates = classifier.domains, materialize(
        classifier.memberships(documents)
    ).withColumn("rate", lit(1.0))
    _, *available_tokens = _evaluate_step(rates, col("rate"), domains)
    top_domain_index = array_position("posteriors", array_max("posteriors")) - 1
    present_domains = {
        i
        for (i,) in rates.filter(col("n_tokens") > 0)
        .select(top_domain_index)
        .distinct()
        .collect()
    }
    effective_weights = [
        weights.get(domain, 0) if i in present_domains else 0
        for i, domain in enumerate(domains)
    ]
    if not any(effective_weights):
        return Mixture(
            rates,
            dict(zip(domains, available_tokens)),
            dict(zip(domains, available_tokens)),
        )

    shares = [weight / sum(effective_weights) for weight in effective_weights]
    if total_tokens is None:
        total_tokens = max_rate * min(
            tokens / share for tokens, share in zip(available_tokens, shares) if share
        )
    targets = [share * total_tokens for share in shares]
    initial_rate = min(total_tokens / sum(available_tokens), max_rate)
    rates, expected = rates.withColumn("rate", lit(float(initial_rate))), [
        initial_rate * tokens for tokens in available_tokens
    ]

    for step in range(1, max_steps + 1):
        # Dividing each domain's squared error by its available tokens, and each gradient by its document's tokens,
        # bounds the curvature by 1. A step size of 1 is then safe, and exact if no document is in two domains.
        errors = [
            (current - target) / tokens if tokens else 0.0
            for current, target, tokens in zip(expected, targets, available_tokens)
        ]
        gradient = sum(col("posteriors")[i] * error for i, error in enumerate(errors))
        projected_rate = least(greatest(col("rate") - gradient, lit(0)), lit(max_rate))
        token_change, *expected = _evaluate_step(rates, projected_rate, domains)
        rates = rates.withColumn("rate", projected_rate)
        if token_change <= tolerance * total_tokens:
            break
        rates = rates if step % CHECKPOINT_INTERVAL else materialize(rates)
    return Mixture(rates, dict(zip(domains, targets)), dict(zip(domains, expected)))
