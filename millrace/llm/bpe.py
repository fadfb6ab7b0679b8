"""Byte-level byte pair encoding (BPE) and decoding with a given table of token ranks.

Texts are pre-tokenised into pieces, and each distinct piece in a batch is merged once unless the task has cached it.
Merging joins the adjacent pair that forms the lowest-ranked token, leftmost first, until no pair forms a token.
Nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from millrace.llm.arrays import (
    HashIndex,
    RaggedArray,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    iter_slices,
    text_bytes,
)
from millrace.llm.frames import limit_arrow_batches, unique_column_name
from millrace.llm.pretokenise import Pretokeniser

NO_TOKEN = 2**31 - 1
ENCODING_BYTES, CACHE_BYTES = 2**21, 2**21
# Pieces up to this size use the vectorised merge, whose cost is quadratic in piece size.
SHORT_PIECE_BYTES = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _pairs(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Return every valid merge as a row of (left id, right id, merged id)."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array(merges, np.int64).reshape(-1, 3)


class _BpeMerger:
    """Encodes pieces as token ids and caches the first pieces seen, which tend to include the frequent ones."""

    def __init__(self, tokens: pa.Array, pairs: np.ndarray):
        self._pairs = pairs
        self._pair_index = HashIndex(
            mix64((pairs[:, 0] << 32 | pairs[:, 1]).view(np.uint64))
        )
        self._merged = np.append(pairs[:, 2], NO_TOKEN)
        self._byte_ids = (
            pc.index_in([bytes([byte]) for byte in range(256)], tokens)
            .to_numpy()
            .astype(np.int64)
        )
        # A piece that is in the vocabulary encodes as one token, even if merging would not produce it.
        ids = np.flatnonzero(tokens.is_valid()).astype(np.int32)
        self._known = tokens.drop_null()
        self._known_ids = RaggedArray(ids, np.arange(len(ids) + 1)).to_lists()

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece."""
        dict_encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        new_ids = self._merge(text_bytes(dict_encoded.dictionary[len(self._known) :]))
        ids = pa.concat_arrays([self._known_ids, new_ids.to_lists()])
        if dict_encoded.dictionary.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[len(dict_encoded) - len(pieces) :])

    def _merge(self, pieces: RaggedArray) -> RaggedArray:
        """Apply BPE merges, storing each token at the position of its first byte and dropping the other positions."""
        ids = self._byte_ids[pieces.values]
        is_short = pieces.sizes <= SHORT_PIECE_BYTES
        self._merge_side_by_side(
            ids, pieces.bounds[:-1][is_short], pieces.sizes[is_short]
        )
        for start, end in zip(
            pieces.bounds[:-1][~is_short], pieces.bounds[1:][~is_short]
        ):
            ids[start:end] = self._merge_by_heap(ids[start:end].tolist())
        positions = np.flatnonzero(ids != NO_TOKEN)
        return RaggedArray(
            ids[positions].astype(np.int32), np.searchsorted(positions, pieces.bounds)
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge one pair per unfinished piece in each vectorised pass, refreshing only the adjacent pairs' ranks."""
        positions = concat_ranges(starts, sizes)
        ranks = np.zeros(len(positions), np.int64)
        is_stale = np.ones(len(positions), bool)
        while len(sizes):
            bounds = sizes_to_bounds(sizes)
            ranks[bounds[1:] - 1], is_stale[bounds[1:] - 1] = NO_TOKEN, False
            stale = np.flatnonzero(is_stale)
            pairs = ids[positions[stale]] << 32 | ids[positions[stale + 1]]
            ranks[stale] = self._merged[
                self._pair_index.find(mix64(pairs.view(np.uint64)))
            ]

            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), bounds[:-1])
            can_merge = best >> 32 != NO_TOKEN
            merge_idx = best[can_merge] & (2**32 - 1)
            ids[positions[merge_idx]], ids[positions[merge_idx + 1]] = (
                ranks[merge_idx],
                NO_TOKEN,
            )
            is_stale[:], active = False, np.repeat(can_merge, sizes)
            is_stale[merge_idx], is_stale[merge_idx - 1], active[merge_idx + 1] = (
                True,
                True,
                False,
            )
            active = np.flatnonzero(active)
            positions = positions[active]
            ranks = ranks[active]
            is_stale = is_stale[active]
            sizes = sizes[can_merge] - 1

    @cached_property
    def _merged_by_pair(self) -> dict[tuple[int, int], int]:
        return {(left, right): merged for left, right, merged in self._pairs.tolist()}

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        merged_by_pair = self._merged_by_pair
        size = len(ids)
        ids.append(NO_TOKEN)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            (merged_by_pair[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merged_by_pair
        ]
        heapq.heapify(heap)
        while heap:
            merged, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merged_by_pair.get((ids[pos], ids[right])) != merged:
                continue
            ids[pos], ids[right], next_pos[pos] = merged, NO_TOKEN, next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (pair := (ids[left], ids[next_pos[left]])) in merged_by_pair
                ):
                    heapq.heappush(heap, (merged_by_pair[pair], left))
        return ids[:size]


def _encode(
    texts: RaggedArray,
    pretokeniser: Pretokeniser,
    merger: _BpeMerger,
    token_sizes: np.ndarray,
) -> pa.StructArray:
    starts = pretokeniser.piece_starts(texts)
    ids_by_piece = merger.encode(
        RaggedArray(texts.values, np.append(starts, len(texts.values))).to_binary()
    )
    ids = RaggedArray(
        ids_by_piece.flatten().to_numpy(),
        ids_by_piece.offsets.to_numpy()[np.searchsorted(starts, texts.bounds)],
    )
    offsets = sizes_to_bounds(token_sizes.take(ids.values))[:-1] - np.repeat(
        texts.bounds[:-1], ids.sizes
    )
    columns = [
        ids.to_lists(),
        RaggedArray(offsets.astype(np.int32), ids.bounds).to_lists(),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "offsets"])


class BytePairEncoding:
    """Encodes and decodes columns using `ranks`, which must include all 256 bytes. There are no special tokens."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        limit_arrow_batches(spark)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._tokens = spark.sparkContext.broadcast(tokens)
        self._pairs = spark.sparkContext.broadcast(_pairs(ranks))
        self._splitter = Pretokeniser()

    def encode(self, text: Column) -> Column:
        """Encode text as a struct of token `ids` and their starting UTF-8 byte `offsets`.

        Null and empty texts produce no tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        tokens = self._tokens
        pairs = self._pairs
        pretokeniser = self._splitter

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_args = (
                pretokeniser,
                _BpeMerger(tokens.value, pairs.value),
                text_bytes(tokens.value).sizes,
            )
            for texts in batches:
                yield from (
                    _encode(text_bytes(texts[chunk]), *encode_args)
                    for chunk in iter_slices(texts, ENCODING_BYTES)
                )

        return arrow_udf(encode, "ids array<int>, offsets array<int>")(
            make_valid_utf8(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode a list of token ids to bytes. Return null if the list is null or contains a null or unknown id."""
        tokens = self._tokens

        def decode(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            pieces = tokens.value.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens.value)))
            )
            bounds = sizes_to_bounds(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ).astype(np.int32)
            return pc.binary_join(
                pa.ListArray.from_arrays(bounds, pieces, mask=id_lists.is_null()), b""
            )

        return arrow_udf(decode, "binary")(ids)

    def tokenise(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `n_tokens`, `token_ids` and `token_offsets`, overwriting those columns if they exist."""
        tokens_col = unique_column_name(documents, "tokens")
        ids = col(tokens_col)["ids"]
        offsets = col(tokens_col)["offsets"]
        output_columns = {
            "n_tokens": F.size(ids).cast("bigint"),
            "token_ids": ids,
            "token_offsets": offsets,
        }
        return (
            documents.withColumn(tokens_col, self.encode(col("text")))
            .withColumns(output_columns)
            .drop("text", tokens_col)
        )
