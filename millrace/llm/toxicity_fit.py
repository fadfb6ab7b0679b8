"""Learn the toxicity grammar's insult terms and weights from document-level labels.

Spark counts the toxic and clean texts containing each term, and terms that occur almost exclusively in toxic
texts become candidates. Many of these merely co-occur with real insults, so expectation maximisation distributes
responsibility for each toxic text among its attacks. A term loses strength when other terms explain its texts.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    make_valid_utf8,
    xxhash64,
)

from millrace.llm.abuse_grammar import ENGLISH_LEXICON, Factor, Role
from millrace.llm.arrays import run_bounds, iter_slices
from millrace.llm.frames import sample_labelled_texts, limit_arrow_batches
from millrace.llm.partenum import shingle_sets
from millrace.llm.toxicity import (
    ANALYSIS_BATCH_BYTES,
    Matcher,
    ToxicityModel,
    factor_flags,
    iter_term_variants,
    tokenise,
)
from millrace.session import materialize

# Assumed probability that a text containing a real insult is toxic.
INSULT_PURITY = 0.98
# A term in a smaller fraction of the toxic texts may come from a single passage, so its prior is discounted.
MIN_TRUSTED_FRACTION = 0.02
# Pseudo-counts, in attacks, for the priors on term strengths and factor weights.
TERM_INERTIA, FACTOR_INERTIA = 2.0, 2.0
FITTING_STEPS, NEGLIGIBLE_STRENGTH = 40, 1e-3


def _near_duplicate_keys(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which most of its near-duplicates share."""
    min_hashes = np.full(len(texts), 2**63 - 1)
    for row_slice in iter_slices(texts):
        shingles = shingle_sets(texts[row_slice], 5)
        np.minimum.at(
            min_hashes[row_slice], shingles.rows, shingles.values.view(np.int64)
        )
    return pa.array(min_hashes)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], ANALYSIS_BATCH_BYTES):
            words, texts = tokenise(batch["text"][row_slice])
            variants = list(iter_term_variants(words))
            terms = pa.concat_arrays(variants).dictionary_encode(null_encoding="encode")
            term_ids = terms.indices.to_numpy().reshape(len(variants), len(words))[
                :, texts.values
            ]
            row_term_keys = np.sort(texts.rows << 32 | term_ids, axis=None)
            rows, term_ids = np.divmod(
                row_term_keys[run_bounds(row_term_keys)[:-1]], 2**32
            )
            is_toxic = batch["is_toxic"][row_slice].to_numpy(False)[rows]
            counts = [
                np.bincount(term_ids[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [terms.dictionary, *counts], ["term", "toxic", "clean"]
            ).drop_null()


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the most likely insult terms, each with a probability estimated from its own counts."""
    toxic, clean = col("toxic"), col("clean")
    counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    ).groupBy("term")
    counts = materialize(
        counts.agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    )
    term_count, toxic_total, clean_total = counts.agg(
        count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not (toxic_total and clean_total):
        return {}
    base_rate = toxic_total / (toxic_total + clean_total)
    log_likelihood_ratio = toxic * math.log(
        INSULT_PURITY / base_rate
    ) + clean * math.log((1 - INSULT_PURITY) / (1 - base_rate))
    candidates = (
        counts.filter((toxic > 1) & (log_likelihood_ratio > 0))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    # Correct for multiple comparisons: the more terms there are, the more look toxic by chance.
    posterior = 1 / (1 + 10 * term_count * exp(-log_likelihood_ratio))
    support_ratio = least(
        toxic / (MIN_TRUSTED_FRACTION * examples.filter("is_toxic").count()), lit(1)
    )
    return dict(candidates.select("term", posterior * support_ratio**2).collect())


def _extract_attacks(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], ANALYSIS_BATCH_BYTES):
            attacks = matcher.attacks(*tokenise(batch["text"][row_slice]))
            examples = (
                batch[row_slice].select(["example", "is_toxic"]).take(attacks.rows)
            )
            columns = [*examples.columns, attacks.terms, attacks.factors]
            yield pa.record_batch(columns, ["example", "is_toxic", "term", "factors"])


def _fit_weights(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the weights to the labels by expectation maximisation, using the model's current weights as priors."""
    matcher = Matcher(model)
    schema = "example bigint, is_toxic boolean, term bigint, factors bigint"
    attacks = examples.mapInArrow(partial(_extract_attacks, matcher=matcher), schema)
    attacks = (
        attacks.groupBy(attacks.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in attacks.columns])
    )
    example_ids, is_toxic, term_ids, flags, counts = (
        column.to_numpy() for column in attacks.columns
    )
    example_ids = np.unique(example_ids, return_inverse=True)[1]
    flags = factor_flags(flags)
    text_count, toxic_count = examples.agg(count("*"), count_if("is_toxic")).first()
    text_is_toxic = np.bincount(example_ids, is_toxic) > 0

    prior_factors = np.array([model.factors[factor] for factor in Factor])
    strengths = np.maximum(matcher.strengths, NEGLIGIBLE_STRENGTH)
    factors = prior_factors
    background = model.background
    for _ in range(FITTING_STEPS):
        exposure = counts * np.where(flags, factors, 1).prod(axis=1)
        # E-step: expected responsibility per unit of weight, given the text's label.
        unit_responsibility = text_is_toxic / -np.expm1(
            -background - np.bincount(example_ids, strengths[term_ids] * exposure)
        )
        responsibility = (
            unit_responsibility[example_ids] * strengths[term_ids] * exposure
        )
        background = (
            background * unit_responsibility.sum()
            + toxic_count
            - text_is_toxic.sum()
            + model.background
        ) / (text_count + 1)
        sum_by_term = partial(np.bincount, term_ids, minlength=len(strengths))
        strengths = (sum_by_term(responsibility) + TERM_INERTIA * matcher.strengths) / (
            sum_by_term(exposure) + TERM_INERTIA
        )
        factor_exposure = (strengths[term_ids] * exposure) @ flags / factors
        factors = (responsibility @ flags + FACTOR_INERTIA * prior_factors) / (
            factor_exposure + FACTOR_INERTIA
        )

    fitted = zip(matcher.terms.to_pylist(), strengths.tolist(), matcher.strengths)
    retained_strengths = {
        term: strength
        for term, strength, prior in fitted
        if max(strength, prior) > NEGLIGIBLE_STRENGTH
    }
    return replace(
        model,
        strengths=retained_strengths,
        factors=dict(zip(Factor, factors.tolist())),
        background=float(background),
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    word_classes: Mapping[Role, str] = ENGLISH_LEXICON,
    max_rows: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a model with at most `max_terms` insults on at most `max_rows` of the ids that have a `toxic` label.

    Null labels and ids are ignored, and null text is treated as empty. Exact and near-duplicate texts with the
    same label are deduplicated. No insults are learnt unless the sample has both toxic and clean texts.
    """
    limit_arrow_batches(documents.sparkSession)
    sample = sample_labelled_texts(documents, labels, "toxic", max_rows)
    dedup_key = arrow_udf(_near_duplicate_keys, "bigint")("text").alias("family")
    examples = sample.select(
        dedup_key, (col("label").cast("int") != 0).alias("is_toxic"), "text"
    )
    examples = examples.groupBy("family", "is_toxic").agg(
        make_valid_utf8(F.min("text")).alias("text")
    )
    examples = materialize(
        examples.withColumn("example", xxhash64("family", "is_toxic"))
    )
    return _fit_weights(
        ToxicityModel(
            _select_candidate_terms(examples, max_terms), word_classes=word_classes
        ),
        examples,
    )
