"""A maximum-entropy language model with hashed features and a class-factored softmax (Goodman, 2001).

A word's probability is the product of its class probability, its leaf probability within that class, and its share
of the leaf's counts. The most frequent words each have their own leaf. All others, including unseen words, are
hashed to shared leaves by byte prefix, so both softmaxes stay small regardless of vocabulary size.

A feature is a tuple of words at fixed distances before the target word. It is hashed to one weight row for the
classes and, combined with the class, to one row for the leaves. Each word therefore touches only a few rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    BYTE_PREFIX_MASKS,
    HashIndex,
    RaggedArray,
    sliding_uint64,
    mix64,
    split_words,
)

# Number of classes, and of leaves per class. The first half of the leaves hold one word each.
BRANCHES = 32
WORD_LEAVES = BRANCHES**2 // 2
LEAVES = BRANCHES**2
SPELLING_BYTES = 3
# Words beyond this frequency rank are too rare to be informative, so contexts use their leaf instead.
CONTEXT_WORDS = 2048
# Sentinel hash for the end-of-text token and for padding before the start of a text.
BOUNDARY_TOKEN = 0
TOKENS_PER_STEP = 512


class Tokens(NamedTuple):
    """Token hashes for each text, including the end-of-text token, and each token's prefix-based leaf."""

    hashes: RaggedArray
    spellings: np.ndarray


def tokenise_texts(texts: pa.Array) -> Tokens:
    """Split each text into hashed word tokens and append an end-of-text token."""
    words = split_words(texts)
    prefixes = (
        sliding_uint64(words.data)[words.starts]
        & BYTE_PREFIX_MASKS[np.minimum(words.ends - words.starts, SPELLING_BYTES)]
    )
    spellings = WORD_LEAVES + (mix64(prefixes) % (LEAVES - WORD_LEAVES)).view(np.int64)
    ends = words.bounds[1:]
    bounds = words.bounds + np.arange(len(words.bounds))
    return Tokens(
        RaggedArray(np.insert(words.hashes().values, ends, BOUNDARY_TOKEN), bounds),
        np.insert(spellings, ends, WORD_LEAVES),
    )


class Events(NamedTuple):
    """Prediction events over `BRANCHES` outcomes, each with its feature weight rows, prior row and observed outcome."""

    rows: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray

    def pick(self, indices: np.ndarray | slice) -> "Events":
        return Events(
            self.rows[:, indices], self.priors[indices], self.outcomes[indices]
        )


@dataclass(frozen=True)
class Features:
    """Context word distances and hash table size per feature. Defaults to a bigram, a trigram and two skip-grams."""

    distances: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    row_bits: int = 14

    @property
    def rows(self) -> int:
        return 2 * len(self.distances) << self.row_bits

    def events(self, contexts: RaggedArray, leaves: np.ndarray) -> Events:
        """Build the class prediction events for all tokens, followed by their leaf prediction events."""
        classes, leaf_offsets = np.divmod(leaves, BRANCHES)
        class_salts = mix64(np.arange(1, BRANCHES + 1, dtype=np.uint64))[classes]
        rows = np.empty((len(self.distances), 2, len(leaves)), np.int64)
        for feature, distances in enumerate(self.distances):
            hashes = np.zeros(len(leaves), np.uint64)
            for distance in distances:
                hashes = mix64(hashes + _lag_tokens(contexts, distance))
            for level, keys in enumerate((hashes, hashes + class_salts)):
                rows[feature, level] = (keys >> (64 - self.row_bits)) + (
                    2 * feature + level << self.row_bits
                )
        priors = np.concatenate([np.full(len(leaves), BRANCHES), classes])
        return Events(
            rows.reshape(len(rows), -1), priors, np.concatenate([classes, leaf_offsets])
        )


def _lag_tokens(tokens: RaggedArray, distance: int) -> np.ndarray:
    """Lag tokens by `distance` positions within each text, padding with `BOUNDARY_TOKEN`."""
    lagged = np.roll(tokens.values, distance)
    for offset in range(distance):
        lagged[tokens.bounds[:-1][tokens.sizes > offset] + offset] = BOUNDARY_TOKEN
    return lagged


def assign_leaves(ranks: np.ndarray, spellings: np.ndarray) -> np.ndarray:
    """Return each token's leaf, given its frequency rank (-1 if unranked)."""
    return np.where((ranks >= 0) & (ranks < WORD_LEAVES), ranks, spellings)


class Network:
    """The task-local model. With all-zero weights, it predicts each leaf's relative frequency."""

    def __init__(
        self,
        features: Features,
        frequent_hashes: np.ndarray,
        leaf_counts: np.ndarray,
        weights: np.ndarray,
    ):
        self._features = features
        self._index = HashIndex(frequent_hashes)
        self.weights = weights
        leaf_priors = leaf_counts.reshape(BRANCHES, BRANCHES) / leaf_counts.sum()
        self._priors = np.vstack([leaf_priors, leaf_priors.sum(axis=1)]).astype(
            np.float32
        )

    def read(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, Events]:
        """Return the tokens' ranks among the frequent words (-1 if absent), their leaves and their events."""
        ranks = self._index.find(tokens.hashes.values)
        leaves = assign_leaves(ranks, tokens.spellings)
        contexts = np.where(
            (ranks >= 0) & (ranks < CONTEXT_WORDS),
            tokens.hashes.values,
            leaves.view(np.uint64),
        )
        return (
            ranks,
            leaves,
            self._features.events(RaggedArray(contexts, tokens.hashes.bounds), leaves),
        )

    def _probabilities(self, active_weights: np.ndarray, events: Events) -> np.ndarray:
        unnormalised = np.exp(
            active_weights.sum(axis=0).clip(-20, 20)
        ) * self._priors.take(events.priors, axis=0)
        return unnormalised / np.einsum("ij->i", unnormalised)[:, None]

    def log10_leaves(self, events: Events) -> np.ndarray:
        """Return the log10 probability of each token's leaf."""
        probabilities = np.empty(len(events.outcomes))
        for start in range(0, len(probabilities), TOKENS_PER_STEP):
            batch = events.pick(slice(start, start + TOKENS_PER_STEP))
            predicted = self._probabilities(
                self.weights.take(batch.rows, axis=0), batch
            )
            probabilities[start : start + TOKENS_PER_STEP] = predicted[
                np.arange(len(predicted)), batch.outcomes
            ]
        return np.log10(probabilities).reshape(2, -1).sum(axis=0)

    def descend(
        self, events: Events, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run one pass of stochastic gradient descent. Each row's step size decays with its update count.

        All events in a mini-batch write their rows at once, and only one write survives when they share a row, as
        in lock-free SGD (Niu et al., "Hogwild!", 2011). This keeps frequent features from overshooting.
        """
        n_steps = -(-len(events.outcomes) // TOKENS_PER_STEP)
        for step in range(n_steps):
            batch = events.pick(
                np.roll(np.arange(step, len(events.outcomes), n_steps), 97 * step)
            )
            active_weights = self.weights.take(batch.rows, axis=0)
            gradient = self._probabilities(active_weights, batch)
            gradient[np.arange(len(gradient)), batch.outcomes] -= 1
            update_counts[batch.rows] = active_counts = (
                update_counts.take(batch.rows) + 1
            )
            active_weights -= (learning_rate / np.sqrt(active_counts))[
                :, :, None
            ] * gradient
            self.weights[batch.rows] = active_weights
