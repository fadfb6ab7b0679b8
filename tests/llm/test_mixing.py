"""Tests for the domain classifier and the sampling rates used for domain mixing."""

from collections import Counter

import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.domains import fit_domain_classifier
from millrace.llm.mixing import fit_mixture
from millrace.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.support import to_sorted_tuples, table

LABEL_SCHEMA = "doc_id bigint, domain string"
ALPHABETS = {"news": "ab", "code": "cd", "chat": "ef"}
WEIGHTS = {"news": 1, "code": 1, "chat": 2, "unheard of": 5}


def generate_mixed_domain_text(seed: int, **words: int) -> str:
    return " ".join(
        generate_text(seed, count, ALPHABETS[domain]) for domain, count in words.items()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    domains = list(ALPHABETS) * 20
    docs_df = make_documents(
        spark,
        [
            (seed, generate_mixed_domain_text(seed, **{domain: 100}))
            for seed, domain in enumerate(domains)
        ],
    )
    return fit_domain_classifier(
        docs_df,
        table(spark, LABEL_SCHEMA, [*enumerate(domains), (0, None), (None, "ghost")]),
        "domain",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed towards news, with many documents split evenly between two domains."""
    domain_mixes = [{"news": 8}] * 5 + [
        {"code": 8},
        {"chat": 8},
        {"news": 3, "chat": 3},
        {"code": 2, "news": 2},
    ]
    return make_documents(
        spark,
        [
            (seed, generate_mixed_domain_text(seed, **domain_mixes[seed % 9]))
            for seed in range(900)
        ],
    )


def domain_tokens(plan) -> tuple[np.ndarray, np.ndarray]:
    """Return the document-by-domain matrix of expected token counts and each document's sampling rate."""
    return np.array(
        [np.multiply(row.posteriors, row.n_tokens) for row in plan]
    ), np.array([row.rate for row in plan])


def test_expected_tokens_meet_targets_with_soft_assignments(classifier, corpus):
    mixture = fit_mixture(
        corpus, classifier, WEIGHTS, total_tokens=6000, max_rate=10, tolerance=1e-4
    )
    plan = mixture.plan().collect()
    tokens, rates = domain_tokens(plan)
    assert sum(max(row.posteriors) < 0.9 for row in plan) > 100
    assert mixture.target_tokens == {"chat": 3000, "code": 1500, "news": 1500}
    assert rates @ tokens == pytest.approx([3000, 1500, 1500], rel=2e-3)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in plan)
    assert [row.copies for row in plan] @ tokens == pytest.approx(
        [3000, 1500, 1500], rel=0.15
    )

    rows_by_id = {row.doc_id: row for row in corpus.collect()}
    assert to_sorted_tuples(mixture.sample(corpus)) == to_sorted_tuples(
        [rows_by_id[row.doc_id] for row in plan for _ in range(row.copies)]
    )


def test_infeasible_targets_yield_constrained_optimum(classifier, corpus):
    mixture = fit_mixture(
        corpus, classifier, {"chat": 1}, total_tokens=9000, max_rate=2, tolerance=1e-5
    )
    tokens, rates = domain_tokens(mixture.plan().collect())
    gradient = (
        tokens
        @ ((rates @ tokens - [9000, 0, 0]) / tokens.sum(axis=0))
        / tokens.sum(axis=1)
    )
    assert (rates.min(), rates.max()) == (0, 2)
    assert np.abs(np.clip(rates - gradient, 0, 2) - rates).max() < 0.01


def test_every_edge_case_row_gets_a_sampling_rate(spark, classifier):
    rows = make_edge_case_rows()
    plan = (
        fit_mixture(make_documents(spark, rows), classifier, WEIGHTS, max_steps=2)
        .plan()
        .collect()
    )
    assert to_sorted_tuples([row[:2] for row in plan]) == to_sorted_tuples(
        [(doc_id, len((text or "").encode().split())) for doc_id, text in rows]
    )
    assert all(
        0 <= row.rate <= 1 and sum(row.posteriors) == pytest.approx(1) for row in plan
    )
    assert all(
        row.posteriors == pytest.approx([1 / 3] * 3) for row in plan if not row.n_tokens
    )


def test_mixing_is_noop_without_documents_or_labels(spark, classifier, corpus):
    assert (
        fit_mixture(make_documents(spark, []), classifier, WEIGHTS).plan().collect()
        == []
    )
    mixture = fit_mixture(
        corpus,
        fit_domain_classifier(corpus, table(spark, LABEL_SCHEMA, []), "domain"),
        WEIGHTS,
    )
    assert to_sorted_tuples(mixture.sample(corpus)) == to_sorted_tuples(corpus)
    assert to_sorted_tuples(mixture.plan().select("domain", "rate").distinct()) == [
        (None, 1.0)
    ]


def test_true_language_shares_match_target_weights_on_sample_documents(
    spark, sample_tables, without_python
):
    plan_df = queries.mixing_rates(spark, sample_tables).join(
        read_table(spark, sample_tables, "documents"), "doc_id"
    )
    unlabelled = plan_df.join(
        read_table(spark, sample_tables, "labels"), "doc_id", "anti"
    ).collect()
    assert sum(row.domain == row.lang for row in unlabelled) > 0.93 * len(unlabelled)
    expected_tokens = Counter()
    for row in plan_df.collect():
        expected_tokens[row.lang] += row.rate * row.n_tokens
    shares = {
        language: tokens / expected_tokens.total()
        for language, tokens in expected_tokens.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
