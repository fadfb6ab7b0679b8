"""Train the maximum-entropy language model on a full corpus and score documents with it.

The vocabulary table grows with the corpus, so only its frequent words are broadcast and the rest are looked up
with a join. The weights have a fixed size. In each round, every task runs gradient descent on its own documents
from the current weights, and the deltas are averaged in a shuffle (McDonald, Hall and Mann, "Distributed Training
Strategies for the Structured Perceptron", 2010).

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. Tokens are identified
by a 64-bit hash. A null text is treated as empty, so it has only the end-of-text token. Rows are not deduplicated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)

from millrace.llm.arrays import RaggedArray, sizes_to_bounds, iter_slices, text_bytes
from millrace.llm.frames import limit_arrow_batches, most_frequent, row_key
from millrace.llm.maxent import (
    BRANCHES,
    LEAVES,
    WORD_LEAVES,
    Features,
    Network,
    assign_leaves,
    tokenise_texts,
)
from millrace.operators.lookup import skew_aware_join
from millrace.session import materialize

# Pseudocount added to every known word, and used as the unknown-word count of each shared leaf.
SMOOTHING = 0.5
FREQUENT_WORDS = 2**19
# Weights are averaged in blocks of BLOCK_ROWS rows, from at most FAN_IN tasks at a time.
BLOCK_ROWS, FAN_IN = 2**9, 2**9
WEIGHT_DELTA_SCHEMA = "block int, team int, updates binary, change binary"
PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, log_counts double, in_context double, rare array<bigint>"
)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_chunks = [
            tokenise_texts(batch["text"][chunk]) for chunk in iter_slices(batch["text"])
        ]
        words = pa.array(
            np.concatenate([chunk.hashes.values for chunk in token_chunks]).view(
                np.int64
            )
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()
        spellings = np.empty(len(words.dictionary), np.int64)
        spellings[word_ids] = np.concatenate(
            [chunk.spellings for chunk in token_chunks]
        )
        yield pa.record_batch(
            {
                "word": words.dictionary,
                "spelling": spellings,
                "count": np.bincount(word_ids),
            }
        )


def _pack_blocks(values: np.ndarray, n_blocks: int) -> pa.BinaryArray:
    return RaggedArray(
        values.ravel().view(np.uint8),
        np.arange(n_blocks + 1) * (values.nbytes // n_blocks),
    ).to_binary()


def _unpack_deltas(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the update count and weight delta for each row of each block."""
    update_counts, deltas = (
        text_bytes(changes[name].combine_chunks()).values
        for name in ("updates", "change")
    )
    update_counts = update_counts.view(np.float32).reshape(len(changes), -1)
    return update_counts, deltas.view(np.float16).reshape(
        *update_counts.shape, BRANCHES
    )


def _average_deltas(changes: pa.Table) -> pa.Table:
    """Average one block's deltas, weighting each task by how often it updated each row."""
    update_counts, deltas = _unpack_deltas(changes)
    total = update_counts.sum(axis=0)
    mean = np.einsum(
        "tr,trb->rb", update_counts / np.maximum(total, 1), deltas.astype(np.float32)
    ).astype(np.float16)
    return pa.table(
        [*changes[:1].columns[:2], _pack_blocks(total, 1), _pack_blocks(mean, 1)],
        changes.column_names,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds each hashed `word` in the training texts with its `count`."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    leaf_counts: np.ndarray
    features: Features
    weights: np.ndarray

    def network(self) -> Network:
        """Return the network that predicts leaves, for inspecting individual contexts."""
        return Network(self.features, self.frequent, self.leaf_counts, self.weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per row.

        `score` comes from the full model. `base_score` comes from unigram counts with additive smoothing of 0.5.
        """
        limit_arrow_batches(documents.sparkSession)
        features = self.features
        broadcast = documents.sparkSession.sparkContext.broadcast
        broadcast_arrays = broadcast(
            (self.frequent, self.frequent_counts, self.leaf_counts, self.weights)
        )

        def score_frequent_words(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frequent_hashes, counts, leaf_counts, weights = broadcast_arrays.value
            network = Network(features, frequent_hashes, leaf_counts, weights)
            log_counts = np.append(np.log10(counts + SMOOTHING), 0)
            log_leaf_counts = np.log10(np.maximum(leaf_counts, SMOOTHING))
            for batch in batches:
                for chunk in iter_slices(batch["text"]):
                    tokens = tokenise_texts(batch["text"][chunk])
                    (hashes, bounds), (ranks, leaves, events) = (
                        tokens.hashes,
                        network.read(tokens),
                    )
                    context_scores = (
                        network.log10_leaves(events) - log_leaf_counts[leaves]
                    )
                    columns = {
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": tokens.hashes.sizes,
                        "log_counts": np.add.reduceat(log_counts[ranks], bounds[:-1]),
                        "in_context": np.add.reduceat(context_scores, bounds[:-1]),
                        "rare": RaggedArray(
                            hashes[ranks < 0].view(np.int64),
                            sizes_to_bounds(ranks < 0)[bounds],
                        ).to_lists(),
                    }
                    yield pa.record_batch(columns)

        texts = documents.select("doc_id", "text")
        schema = f"{texts.select('doc_id').schema.toDDL()}, {PARTIAL_SCORE_SCHEMA}"
        partial_scores = materialize(
            texts.mapInArrow(score_frequent_words, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        known_rare_words = skew_aware_join(
            partial_scores.select("row", explode("rare").alias("word")),
            self.vocabulary,
            "word",
            "inner",
        )
        rare_scores = known_rare_words.groupBy("row").agg(
            count("*").alias("known_rare"),
            F.sum(log10(col("count") + SMOOTHING)).alias("rare_log_counts"),
        )

        n_tokens = col("n_tokens")
        n_unknown = col("n_rare") - col("known_rare")
        log_counts = (
            col("log_counts")
            + col("rare_log_counts")
            + n_unknown * log10(lit(SMOOTHING))
        )
        smoothed_total = self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        combined_scores = partial_scores.withColumn("n_rare", size("rare")).join(
            rare_scores, "row", "left"
        )
        return combined_scores.fillna(0, ["known_rare", "rare_log_counts"]).select(
            "doc_id",
            n_tokens,
            (n_tokens - n_unknown).alias("n_known"),
            (log_counts - n_tokens * log10(lit(smoothed_total))).alias("base_score"),
            (log_counts + col("in_context")).alias("score"),
        )


def _fit_unigram_model(
    texts: DataFrame, features: Features, frequent_words: int
) -> LanguageModel:
    """Fit a model from word counts alone, with all context weights set to zero."""
    counts = texts.mapInArrow(
        _count_words, "word bigint, spelling bigint, count bigint"
    )
    vocabulary = materialize(
        counts.groupBy("word").agg(
            F.min("spelling").alias("spelling"), F.sum("count").alias("count")
        )
    )
    top_words = most_frequent(vocabulary, "word", max(frequent_words, WORD_LEAVES))
    words, spellings, word_counts = (column.to_numpy() for column in top_words.columns)

    by_spelling = (
        vocabulary.groupBy("spelling").agg(count("*"), F.sum("count")).toArrow()
    )
    leaves, distinct_counts, token_counts = (
        column.to_numpy() for column in by_spelling.columns
    )
    leaf_counts = np.where(np.arange(LEAVES) < WORD_LEAVES, 0, SMOOTHING)
    leaf_counts[leaves] += token_counts + SMOOTHING * distinct_counts
    np.subtract.at(leaf_counts, spellings, word_counts + SMOOTHING)
    np.add.at(
        leaf_counts,
        assign_leaves(np.arange(len(words)), spellings),
        word_counts + SMOOTHING,
    )

    totals = (int(token_counts.sum()), int(distinct_counts.sum()))
    weights = np.zeros((features.rows, BRANCHES), np.float32)
    known_words = vocabulary.select("word", "count")
    return LanguageModel(
        known_words,
        *totals,
        words.view(np.uint64),
        word_counts,
        leaf_counts,
        features,
        weights,
    )


def _train_round(
    model: LanguageModel, texts: DataFrame, learning_rate: float
) -> LanguageModel:
    """Run one training round on `texts` and return the updated model."""
    features = model.features
    n_blocks = max(1, model.features.rows // BLOCK_ROWS)
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(
        (model.frequent, model.leaf_counts, model.weights)
    )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_hashes, leaf_counts, weights = broadcast_arrays.value
        network = Network(features, frequent_hashes, leaf_counts, weights.copy())
        update_counts = np.zeros(len(weights), np.float32)
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                network.descend(
                    network.read(tokenise_texts(batch["text"][chunk]))[2],
                    update_counts,
                    learning_rate,
                )
        delta = (network.weights - weights).astype(np.float16)
        columns = [
            np.arange(n_blocks, dtype=np.int32),
            _pack_blocks(update_counts, n_blocks),
            _pack_blocks(delta, n_blocks),
        ]
        yield pa.record_batch(columns, ["block", "updates", "change"])

    n_groups = texts.rdd.getNumPartitions()
    if not n_groups:
        return model
    deltas = texts.mapInArrow(
        train_partition, "block int, updates binary, change binary"
    )
    deltas = deltas.select(
        "block", spark_partition_id().alias("team"), "updates", "change"
    )
    while n_groups > 1:
        n_groups = -(-n_groups // FAN_IN)
        deltas = deltas.withColumn("team", col("team") % n_groups).groupBy(
            "block", "team"
        )
        deltas = deltas.applyInArrow(_average_deltas, WEIGHT_DELTA_SCHEMA)
    _, delta = _unpack_deltas(deltas.toArrow().sort_by("block"))
    broadcast_arrays.unpersist()
    return replace(model, weights=model.weights + delta.reshape(model.weights.shape))


def train_language_model(
    documents: DataFrame,
    features: Features = Features(),
    rounds: int = 2,
    learning_rate: float = 0.3,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Train for one epoch on the `text` column, split into `rounds` shards.

    `learning_rate` is the initial gradient step size. `frequent_words` limits how much of the vocabulary is
    broadcast. With empty input, all words are unknown and context is ignored.
    """
    limit_arrow_batches(documents.sparkSession)
    model = _fit_unigram_model(documents.select("text"), features, frequent_words)
    for round_index in range(rounds):
        shard = documents.filter(
            pmod(xxhash64(*row_key()), lit(rounds)) == round_index
        ).select("text")
        model = _train_round(model, shard, learning_rate / (round_index + 1) ** 0.5)
    return model
