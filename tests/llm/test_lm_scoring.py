"""Tests for the language model: exact counts, normalised probabilities, and held-out likelihood gain."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.lm_scoring import train_language_model
from millrace.llm.maxent import LEAVES, WORD_LEAVES, tokenise_texts
from millrace.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_reference_scores(
    training_rows: list[tuple], eval_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokens(text)])
        for doc_id, text in eval_rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.5) / total) for freq in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


def generate_skip_gram_text(seed: int) -> str:
    """Generate trigrams in which the first word determines the last, regardless of the middle word."""
    rng = random.Random(seed)
    return " ".join(
        f"open{pair_id} any{rng.randrange(200)} close{pair_id}"
        for pair_id in rng.choices(range(8), k=40)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents(
            spark, [(seed, generate_skip_gram_text(seed)) for seed in range(1500)]
        )
    )


@pytest.mark.parametrize("training", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_are_exact_for_non_broadcast_words(spark, monkeypatch, training):
    monkeypatch.setattr("millrace.llm.lm_scoring.FAN_IN", 2)
    eval_rows = [*make_edge_case_rows(), (1, generate_text(5, 300)), (2, "ONE unseen")]
    trained_model = train_language_model(
        make_documents(spark, training).repartition(3), rounds=1, frequent_words=0
    )
    scores = trained_model.score(make_documents(spark, eval_rows)).collect()
    assert_same_rows(
        [row[:4] for row in scores], compute_reference_scores(training, eval_rows)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_input_returns_no_scores(spark, model):
    assert model.score(make_documents(spark, [])).collect() == []


def test_skip_gram_features_capture_non_adjacent_dependencies(spark, model):
    valid_text = generate_skip_gram_text(-9999)
    corrupted_text = " ".join(
        f"close{(int(word[5]) + 1) % 8}" if "close" in word else word
        for word in valid_text.split()
    )
    valid_row, corrupted_row = (
        model.score(make_documents(spark, [(1, valid_text), (2, corrupted_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert valid_row.score > corrupted_row.score + 40
    assert valid_row.score > valid_row.base_score + 60


def test_next_token_probabilities_sum_to_one(model):
    oov_words = [
        generate_text(seed, 1, "bdfghjklmpqrstuvwxz") + "?" for seed in range(20_000)
    ]
    oov_word_by_leaf = dict(
        zip(tokenise_texts(pa.array(oov_words)).spellings[::2].tolist(), oov_words)
    )
    vocabulary = [
        f"{stem}{i}"
        for stem, count in (("open", 8), ("close", 8), ("any", 200))
        for i in range(count)
    ]
    assert len(oov_word_by_leaf) == LEAVES - WORD_LEAVES

    network = model.network()
    continuations = tokenise_texts(
        pa.array(
            [
                f"open1 any2 {word}"
                for word in ["", *vocabulary, *oov_word_by_leaf.values()]
            ]
        )
    )
    ranks, leaves, events = network.read(continuations)
    within_leaf_probs = (
        np.append(model.frequent_counts, 0)[ranks] + 0.5
    ) / model.leaf_counts[leaves]
    next_token_indices = continuations.hashes.bounds[:-1] + 2
    assert (10 ** network.log10_leaves(events) * within_leaf_probs)[
        next_token_indices
    ].sum() == pytest.approx(1, abs=1e-4)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    training_rows = [
        row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 != 1
    ]
    scores = queries.language_model_scores(spark, sample_tables).collect()
    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores
    ]
    assert_same_rows(unigram_scores, compute_reference_scores(training_rows, rows))
    assert {row.train_tokens for row in scores} == {
        sum(len(tokens(text)) for _, text in training_rows)
    }
    held_out = [row for row in scores if row.held_out]
    assert len(held_out) == len(rows) - len(training_rows)
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
