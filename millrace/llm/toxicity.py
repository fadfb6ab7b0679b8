"""Scoring texts for toxicity by the abusive clauses that a weighted grammar finds in them.

An attack's weight is the strength of its word times the factors of its clause. Attacks count as independent
causes, so a text's score is 1 - exp(-sum of their weights). Scoring shuffles nothing.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from millrace.llm.abuse_grammar import (
    CLAUSE_DELIMITERS,
    ENGLISH_LEXICON,
    PUNCTUATION,
    DEFAULT_FACTOR_WEIGHTS,
    Factor,
    Role,
    build_abuse_transducer,
)
from millrace.llm.arrays import RaggedArray, sizes_to_bounds, concat_ranges, iter_slices
from millrace.llm.frames import limit_arrow_batches

# A term that ends in `*` stands for the longer words that begin with these many characters of it.
STEM_LENGTHS = (5, 7)
THREAT_STRENGTH, USUAL_BACKGROUND = 0.3, 0.01
# Each distinct word of a slice is analysed once, so large slices pay.
ANALYSIS_BATCH_BYTES = 2**22
SEPARATOR = rf"(n['’]t\b|[{''.join(PUNCTUATION.values())}])|[^\pL\pM\pN]"
CLAUSES_SCHEMA = "array<struct<clause: string, term: string, factors: array<string>, weight: double>>"


def tokenise(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """The distinct lower-case words and marks of the texts, and each text as their numbers."""
    chunks = pc.split_pattern(texts.cast(pa.string()).fill_null(""), " ")
    distinct = chunks.flatten().dictionary_encode()
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(distinct.dictionary), SEPARATOR, r" \1 "
    )
    parts = pc.split_pattern(spaced, " ")
    is_token = pc.binary_length(parts.values).to_numpy() > 0
    tokens = parts.values.filter(is_token).dictionary_encode()
    bounds = sizes_to_bounds(is_token)[parts.offsets.to_numpy()]
    by_chunk = (
        RaggedArray(tokens.indices.to_numpy(), bounds).to_lists().take(distinct.indices)
    )
    return tokens.dictionary, RaggedArray(
        by_chunk.values.to_numpy(), by_chunk.offsets.take(chunks.offsets).to_numpy()
    )


def iter_term_variants(words: pa.Array) -> Iterator[pa.Array]:
    """The terms that each word matches: itself, then its stem of each length, or null where it is too short."""
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def factor_flags(factors: np.ndarray) -> np.ndarray:
    """A column for each `Factor`, telling which of the sets of factors have it."""
    return (factors[:, None] & np.array(list(Factor))) > 0


class Attacks(NamedTuple):
    """For each attack: its text, its token's place, the number of its term and its clause's factors."""

    rows: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    factors: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar with its weights.

    `strengths` has the terms that attack. They are insults unless `word_classes` gives them another role.
    `background` is the weight of a text without attacks.
    """

    strengths: Mapping[str, float]
    factors: Mapping[Factor, float] = field(default_factory=DEFAULT_FACTOR_WEIGHTS.copy)
    background: float = USUAL_BACKGROUND
    word_classes: Mapping[Role, str] = field(default_factory=lambda: ENGLISH_LEXICON)

    def score(self, text: Column) -> Column:
        """How likely the whole text is to be toxic. A null or empty text gets the background's score."""
        matcher = Matcher(self)

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    pa.array(matcher.scores(texts[part]))
                    for part in iter_slices(texts, ANALYSIS_BATCH_BYTES)
                )

        return arrow_udf(score, "double")(make_valid_utf8(text))

    def clauses(self, text: Column) -> Column:
        """The reasons for a score: each attack's `clause`, `term`, `factors` and `weight`."""
        matcher = Matcher(self)

        def clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    matcher.clauses(texts[part])
                    for part in iter_slices(texts, ANALYSIS_BATCH_BYTES)
                )

        return arrow_udf(clauses, CLAUSES_SCHEMA)(make_valid_utf8(text))


class Matcher:
    """A model compiled for tasks."""

    def __init__(self, model: ToxicityModel):
        roles = {
            word: role
            for role, words in model.word_classes.items()
            for word in words.split()
        }
        roles |= {mark: role for role, marks in PUNCTUATION.items() for mark in marks}
        threats = {
            word: THREAT_STRENGTH
            for word, role in roles.items()
            if role == Role.VIOLENCE
        }
        # A word goes by the first term that it matches: one without strength, or else the strongest.
        attacking = sorted(
            (threats | dict(model.strengths)).items(),
            key=lambda entry: (-entry[1], entry[0]),
        )
        strengths = dict.fromkeys(sorted(roles.keys() - threats.keys()), 0.0) | dict(
            attacking
        )
        self.terms = pa.array(strengths, pa.string())
        self.strengths = np.array(list(strengths.values()))
        self._roles = np.array(
            [*(roles.get(term, Role.INSULT) for term in strengths), Role.WORD], np.uint8
        )
        self._factors = np.array([model.factors[factor] for factor in Factor])
        self._background = model.background
        self._transducer = build_abuse_transducer()

    def _terms(self, words: pa.Array) -> np.ndarray:
        matches = [
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
            for terms in iter_term_variants(words)
        ]
        return np.minimum.reduce(matches)

    def attacks(self, words: pa.Array, texts: RaggedArray) -> Attacks:
        """Run the grammar over each line that has an insult or a verb of violence. No other line can match."""
        terms = self._terms(words)
        roles = self._roles[terms].take(texts.values)
        lines = np.union1d(
            texts.bounds, np.flatnonzero(texts.values == words.index("\n").as_py())
        )
        triggers = np.flatnonzero(
            (roles == Role.INSULT.value) | (roles == Role.VIOLENCE.value)
        )
        places = []
        factors = []
        attack = Role.ATTACK.value
        for line in np.unique(np.searchsorted(lines, triggers, "right")):
            start, end = lines[line - 1 : line + 1].tolist()
            for place, (_, output, found) in enumerate(
                self._transducer.path(roles[start:end].tolist()), start
            ):
                if output == attack:
                    places.append(place)
                    factors.append(found)
                elif found:
                    factors[-1] |= found
        places = np.array(places, np.int64)
        rows = np.searchsorted(texts.bounds, places, "right") - 1
        return Attacks(
            rows,
            places,
            terms[texts.values[places]].astype(np.int64),
            np.array(factors, np.int64),
        )

    def _weights(self, attacks: Attacks) -> np.ndarray:
        return self.strengths[attacks.terms] * np.where(
            factor_flags(attacks.factors), self._factors, 1
        ).prod(axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        attacks = self.attacks(*tokenise(texts))
        return -np.expm1(
            -self._background
            - np.bincount(attacks.rows, self._weights(attacks), len(texts))
        )

    def clauses(self, texts: pa.Array) -> pa.ListArray:
        words, tokens = tokenise(texts)
        attacks = self.attacks(words, tokens)
        ends_clause = np.isin(self._roles[self._terms(words)], CLAUSE_DELIMITERS)[
            tokens.values
        ]
        cuts = np.union1d(tokens.bounds, np.flatnonzero(ends_clause) + 1)
        following = np.searchsorted(cuts, attacks.places, "right")
        starts = cuts[following - 1]
        sizes = cuts[following] - cuts[following - 1]
        spelt = RaggedArray(
            words.take(tokens.values[concat_ranges(starts, sizes)]),
            sizes_to_bounds(sizes),
        ).to_lists()
        names = [
            [factor.name.lower() for factor in Factor(found)]
            for found in attacks.factors.tolist()
        ]
        columns = {
            "clause": pc.binary_join(spelt, " "),
            "term": self.terms.take(attacks.terms),
            "factors": pa.array(names, pa.list_(pa.string())),
            "weight": self._weights(attacks),
        }
        bounds = np.searchsorted(attacks.rows, np.arange(len(texts) + 1))
        return RaggedArray(
            pa.record_batch(columns).to_struct_array(), bounds
        ).to_lists()


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each row's `score`, replacing a column of that name. Only `text` counts, so equal texts score alike."""
    limit_arrow_batches(documents.sparkSession)
    return documents.withColumn("score", model.score(col("text")))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    limit_arrow_batches(documents.sparkSession)
    return documents.filter(model.score(col("text")) < threshold)
