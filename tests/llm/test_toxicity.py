"""Tests for the toxicity grammar and model fitting. All insults and threats here are synthetic test data."""

import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm import queries
from millrace.llm.abuse_grammar import DEFAULT_FACTOR_WEIGHTS, Factor
from millrace.llm.toxicity import Matcher, ToxicityModel, drop_toxic, score_toxicity
from millrace.llm.toxicity_fit import fit_toxicity
from millrace.llm.transducers import Transducer
from millrace.sources.tables import read_table
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.support import to_sorted_tuples, column, get_executed_plan, table

MODEL = ToxicityModel({"dolt": 0.4, "dimwi*": 0.4})
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def score():
    matcher = Matcher(MODEL)
    return lambda text: matcher.scores(pa.array([text], pa.string()))[0]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2)))
def test_transducer_composition_matches_sequential_application(symbols):
    first = Transducer.from_rule(
        3,
        0,
        lambda state, symbol: ((state + symbol) % 4, (state * symbol) % 3, state & 1),
    )
    second = Transducer.from_rule(
        3, 2, lambda state, symbol: (symbol, state, 2 * (state == symbol))
    )
    first_path = first.path(symbols)
    second_path = second.path([arc.output for arc in first_path])
    expected = [
        (second_arc.output, first_arc.factors | second_arc.factors)
        for first_arc, second_arc in zip(first_path, second_path)
    ]
    assert [arc[1:] for arc in first.compose(second).path(symbols)] == expected


@pytest.mark.parametrize(
    ("abusive", "harmless"),
    [
        ("You are a DOLT!", "A dolt is a word for a fool."),
        ("you are a dolt", "you are not a dolt"),
        ("You’re a dimwitted one", "You aren’t a dimwitted one"),
        ("it is not late, you dolt", "you came late, the dolt did too"),
        ("you are never not a dolt", "you were never a dolt"),
        ("She said so. You are a dolt.", "She said you are a dolt."),
        ('"Go." You dolt.', '"Go. You dolt," was the reply.'),
        ('"Go\nyou dolt', "you\ndolt"),
        ("dimwit dolt", "dimwit. dolt"),
        ("I will hurt you", "the fall may hurt you"),
        ("I'll strangle him", "I would never want to strangle him"),
        ("Kill them.", "Kill the process."),
    ],
)
def test_score_depends_on_clause_context(score, abusive, harmless):
    assert score(abusive) > 0.6 > score(harmless)


def test_edge_case_rows_are_scored_without_truncation_or_shuffle(spark):
    docs_df = make_documents(
        spark, [*make_edge_case_rows(), (1, generate_text(1, 100_000) + " you dolt")]
    )
    scored_df = score_toxicity(docs_df, MODEL)
    assert "Exchange" not in get_executed_plan(scored_df)
    assert sorted(round(value, 2) for value in column(scored_df, "score")) == [
        0.01
    ] * len(make_edge_case_rows()) + [0.8]
    assert to_sorted_tuples(drop_toxic(docs_df, MODEL)) == to_sorted_tuples(
        make_documents(spark, make_edge_case_rows())
    )


def test_matched_clauses_explain_score(spark):
    docs_df = make_documents(
        spark, [(1, "Fine. He said you dolt, sadly"), (2, None)]
    ).orderBy("doc_id")
    explanations = [
        clauses for (clauses,) in docs_df.select(MODEL.clauses(col("text"))).collect()
    ]
    assert explanations == [
        [("he said you dolt ,", "dolt", ["targeted", "reported"], pytest.approx(0.16))],
        [],
    ]


def test_fit_learns_insults_and_factors_but_ignores_cooccurring_words(spark):
    # These labels mark insults in reported speech as toxic and negated insults as non-toxic.
    suffixes = [
        (" a zorb", 1),
        (" he said zorb", 1),
        (" is not a zorb", 0),
        *[(" he said it is a", 0)] * 9,
    ]
    rows = [
        (generate_text(n, 30) + suffixes[n % 12][0], suffixes[n % 12][1])
        for n in range(600)
        if n % 12 != 2 or n < 60
    ]
    rows += [(generate_text(7777, 200) + f" bystander zorb {i}", 1) for i in range(50)]
    docs_df = make_documents(
        spark,
        [
            *[(doc_id, text) for doc_id, (text, _) in enumerate(rows)],
            *make_edge_case_rows(),
        ],
    )
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)] + [
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    model = fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels * 2))
    scores = Matcher(model).scores(
        pa.array(
            [
                "Zorb!",
                "she said zorb",
                "not a zorb",
                "bystander",
                generate_text(7777, 200),
            ]
        )
    )
    assert (scores > 0.5).tolist() == [True, True, False, False, False]
    assert model.factors[Factor.REPORTED] > DEFAULT_FACTOR_WEIGHTS[Factor.REPORTED]


def test_fit_on_empty_input_flags_threats_but_not_insults(spark):
    model = fit_toxicity(make_documents(spark, []), table(spark, LABEL_SCHEMA, []))
    assert score_toxicity(make_documents(spark, []), model).count() == 0
    assert (
        Matcher(model).scores(pa.array(["you dolt", "I will hurt you"])) > 0.5
    ).tolist() == [False, True]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    clean_predictions, toxic_predictions = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert sum(toxic_predictions) / len(toxic_predictions) > 0.88
    assert sum(clean_predictions) / len(clean_predictions) < 0.015
