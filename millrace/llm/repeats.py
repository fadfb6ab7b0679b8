"""Exact substring deduplication: remove every long repeated substring in a corpus, using per-task suffix arrays.

1. Split texts into segments of windows that share an anchor. A segment with a unique anchor contains no
   repeats, so only hashes are shuffled for most of the corpus.
2. Extract the remaining segments. Identical ones are aggregated into one row with a count before the shuffle,
   so a passage that appears in a million documents is processed once.
3. Partition the distinct segments by anchor. Each task encodes their common anchor as one symbol, builds their
   suffix array, and detects duplicate windows as adjacent entries.
4. Join the unique windows back to their source documents; all other windows from step 2 are repeats.
   Joining the repeats back instead would require a skewed join on the most frequent passages.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    when,
    xxhash64,
)

from millrace.llm.anchors import (
    MAX_WINDOW_BYTES,
    Segments,
    anchor_length,
    iter_segments,
    unpack_segments,
)
from millrace.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    concat_ranges,
    iter_slices,
    text_bytes,
    find_true_runs,
)
from millrace.llm.collisions import CollisionGroups, report_collisions
from millrace.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    limit_arrow_batches,
    row_key,
    text_or_empty,
)
from millrace.llm.suffix_array import suffix_array
from millrace.session import materialize

SEGMENT_SCHEMA = "row_id bigint, row_check bigint, stretch bigint"
SPANS_SCHEMA = (
    "row_id bigint, row_check bigint, spans array<struct<start: bigint, end: bigint>>"
)
# Anchors are batched into one suffix array until it reaches USUAL_SYMBOLS. Any anchor above MOST_SYMBOLS is split.
USUAL_SYMBOLS, MOST_SYMBOLS = 2**14, 2**19


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Collect each text's segments whose anchor also occurs elsewhere into the `stretches` column."""

    def iter_anchor_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in ROW_KEY]
            for anchors, rows, segments in iter_segments(
                text_bytes(batch["text"]), window
            ):
                yield np.column_stack(
                    [anchors, *[key[rows] for key in keys], segments.packed()]
                )

    def build_segment_table(collisions: CollisionGroups) -> pa.Table:
        return pa.table(list(collisions.entries.T[1:]), [*ROW_KEY, "stretch"])

    shared_segments = report_collisions(
        texts, iter_anchor_entries, 4, build_segment_table, SEGMENT_SCHEMA
    )
    return materialize(
        shared_segments.groupBy(*ROW_KEY).agg(
            sort_array(collect_set("stretch")).alias("stretches")
        )
    )


def _deduplicate_segments(
    texts: DataFrame, shared_segments: DataFrame, window: int
) -> DataFrame:
    """Return each distinct segment's `anchor`, the bytes `before` and `after` it, and its count in `copies`."""
    anchor_size = anchor_length(window)
    candidate_ids = broadcast_if_small(shared_segments.select("row_id"), 16)
    segments = texts.join(candidate_ids, "row_id", "semi").join(
        shared_segments, ROW_KEY
    )
    segments = segments.select(*ROW_KEY, "text", explode("stretches").alias("stretch"))
    text, segment = col("text"), col("stretch")
    start, num_windows, anchor_offset = (
        field.cast("int")
        for field in (
            shiftright(segment, 32) + 1,
            shiftright(segment, 16) % 2**16,
            segment % 2**16,
        )
    )
    return _merge_equal_segments(
        segments.select(
            *ROW_KEY,
            "stretch",
            lit(1).alias("copies"),
            xxhash64(substring(text, start + anchor_offset, anchor_size)).alias(
                "anchor"
            ),
            substring(text, start, anchor_offset).alias("before"),
            substring(
                text,
                start + anchor_offset + anchor_size,
                num_windows + window - 1 - anchor_offset - anchor_size,
            ).alias("after"),
        )
    )


def _merge_equal_segments(segments: DataFrame) -> DataFrame:
    """Aggregate identical segments into one row, keeping the source location only for those that occur once."""
    copies = F.sum("copies")
    location_cols = [
        when(copies == 1, F.min(name)).alias(name) for name in (*ROW_KEY, "stretch")
    ]
    return segments.groupBy("anchor", "before", "after").agg(
        copies.alias("copies"), *location_cols
    )


def _explode_to_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode segments into single windows keyed by their full content, to spread a skewed anchor across tasks."""
    context_size = window - anchor_length(window)
    offset = col("skipped")
    max_offset = length("before") + length("after") - context_size
    before = substring("before", offset + 1, context_size)
    after = substring("after", 1, context_size - length(before))
    window_cols = {
        "anchor": xxhash64("anchor", before, after),
        "before": before,
        "after": after,
        "stretch": shiftleft(shiftright("stretch", 32) + offset, 32) + 2**16,
    }
    return _merge_equal_segments(
        segments.withColumn(
            "skipped", explode(sequence(lit(0), max_offset))
        ).withColumns(window_cols)
    )


def _find_unmatched_runs(
    anchor_groups: list[list[tuple]], window: int
) -> pa.RecordBatch:
    """Return the runs of windows that occur only once among the segments sharing their anchor."""
    group_ids = np.repeat(
        np.arange(len(anchor_groups)), [len(segments) for segments in anchor_groups]
    )
    _, before, after, *int_columns = zip(
        *[segment for segments in anchor_groups for segment in segments]
    )
    copies, row_ids, row_checks, packed_segments = (
        np.array(column, np.int64) for column in int_columns
    )
    before_sizes, after_sizes = (
        np.array([len(context) for context in contexts]) for contexts in (before, after)
    )
    bounds = sizes_to_bounds(before_sizes + 1 + after_sizes)
    symbols = np.frombuffer(
        b"".join(map(b"\0".join, zip(before, after))), np.uint8
    ).astype(np.uint16)
    symbols[bounds[:-1] + before_sizes] = 256 + group_ids

    width = window - anchor_length(window) + 1
    window_counts = np.diff(bounds) - width + 1
    windows = RaggedArray(
        concat_ranges(bounds[:-1], window_counts), sizes_to_bounds(window_counts)
    )
    is_unique = np.zeros(len(symbols), bool)
    is_unique[windows.values] = True
    order = suffix_array(symbols)
    order = order[is_unique[order]]
    prefixes = sliding_window_view(symbols, width)[order]
    equals_next = (prefixes[:-1] == prefixes[1:]).all(axis=1)
    is_unique[order[:-1][equals_next]] = is_unique[order[1:][equals_next]] = False

    segment_ids = windows.rows
    run_starts, run_ends = find_true_runs(
        is_unique[windows.values] & (copies[segment_ids] == 1), windows.bounds
    )
    segment_ids = segment_ids[run_starts]
    starts = (
        unpack_segments(packed_segments[segment_ids]).starts
        + run_starts
        - windows.bounds[segment_ids]
    )
    runs = Segments(starts, run_ends - run_starts, np.zeros_like(starts))
    return pa.record_batch(
        [row_ids[segment_ids], row_checks[segment_ids], runs.packed()],
        [*ROW_KEY, "stretch"],
    )


def _sort_suffixes(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield unique window runs from segments sorted by anchor. Anchors with only duplicated segments have none."""
    rows = (
        row
        for batch in batches
        for row in zip(*[column.to_numpy(False).tolist() for column in batch.columns])
    )
    pending_groups, num_symbols = [], 0
    for _, segments in groupby(rows, itemgetter(0)):
        segments = list(segments)
        if any(copies == 1 for _, _, _, copies, *_ in segments):
            pending_groups.append(segments)
            num_symbols += sum(
                len(before) + 1 + len(after) for _, before, after, *_ in segments
            )
        if num_symbols >= USUAL_SYMBOLS:
            yield _find_unmatched_runs(pending_groups, window)
            pending_groups, num_symbols = [], 0
    if pending_groups:
        yield _find_unmatched_runs(pending_groups, window)


def _find_unique_windows(
    segments: DataFrame, window: int, most_symbols: int
) -> DataFrame:
    """Collect the runs of unique windows within each text's shared segments into the `lone` column."""
    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(length("before") + 1 + length("after")).alias("symbols")
    )
    skewed_anchors = broadcast_if_small(
        materialize(
            anchor_sizes.filter(col("symbols") > most_symbols).select("anchor")
        ),
        16,
    )
    exploded = _explode_to_windows(
        segments.join(skewed_anchors, "anchor", "semi"), window
    )
    balanced = (
        segments.join(skewed_anchors, "anchor", "anti").unionByName(exploded).na.fill(0)
    )
    partitioned = balanced.select(
        "anchor", "before", "after", "copies", *ROW_KEY, "stretch"
    ).repartition("anchor")
    unique_runs = partitioned.sortWithinPartitions("anchor").mapInArrow(
        partial(_sort_suffixes, window=window), SEGMENT_SCHEMA
    )
    return unique_runs.groupBy(*ROW_KEY).agg(collect_list("stretch").alias("lone"))


def _unpack_window_runs(segment_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack segments into window run starts and ends, with the row index in the high bits so rows never overlap."""
    segments = unpack_segments(segment_lists.flatten().to_numpy())
    rows = np.repeat(
        np.arange(len(segment_lists)),
        pc.list_value_length(segment_lists).fill_null(0).to_numpy(),
    )
    starts = rows << 32 | segments.starts
    return starts, starts + segments.windows


def _merge_repeated_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Subtract the unique windows from each text's segments and merge the remaining windows into byte spans."""
    for batch in batches:
        (starts, ends), (unique_starts, unique_ends) = _unpack_window_runs(
            batch["stretches"]
        ), _unpack_window_runs(batch["lone"])
        starts = np.sort(np.append(starts, unique_ends))
        ends = np.sort(np.append(ends, unique_starts))
        starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
        overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, overlaps + 1)
        ends = np.delete(ends, overlaps)
        spans = pa.StructArray.from_arrays(
            [starts % 2**32, ends % 2**32], ["start", "end"]
        )
        bounds = np.searchsorted(starts >> 32, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        yield batch.select(ROW_KEY).append_column(
            "spans", pa.ListArray.from_arrays(bounds, spans)
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [pa.array([], pa.binary())]
    for row_slice in iter_slices(texts):
        data, bounds = text_bytes(texts[row_slice])
        starts, ends = (
            column.to_numpy() for column in spans[row_slice].flatten().flatten()
        )
        rows = np.repeat(
            np.arange(len(bounds) - 1),
            pc.list_value_length(spans[row_slice]).to_numpy(),
        )
        span_offsets = np.column_stack([starts, ends]) + bounds[rows, None]
        run_lengths = np.diff(span_offsets.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        cumulative_removed = sizes_to_bounds(ends - starts)[
            np.searchsorted(rows, np.arange(len(bounds)))
        ]
        chunks.append(
            RaggedArray(data[keep_mask], bounds - cumulative_removed).to_binary()
        )
    return pa.concat_arrays(chunks)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, most_symbols: int = MOST_SYMBOLS
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the corpus.

    Returns one row per input row: `doc_id`, `n_bytes` of its UTF-8 text, the maximal removed `spans` as (start, end)
    byte offsets, and the `kept` bytes, which may end mid-character. All occurrences are removed, including
    overlapping ones within one text. Matches never span documents, and anchors are compared by a 64-bit hash.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Each row is a separate document,
    even if its id is null or duplicated, so duplicate rows count as repeats of each other. Other columns are ignored.
    `most_symbols` limits the size of a task's suffix array and does not affect the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_WINDOW_BYTES}")
    limit_arrow_batches(documents.sparkSession)
    keyed_docs = documents.select(
        "doc_id", *row_key(), text_or_empty().cast("binary").alias("text")
    )
    texts = keyed_docs.drop("doc_id")

    shared_segments = _find_shared_segments(texts, min_bytes)
    unique_runs = _find_unique_windows(
        materialize(_deduplicate_segments(texts, shared_segments, min_bytes)),
        min_bytes,
        most_symbols,
    )
    spans = shared_segments.join(unique_runs, ROW_KEY, "left").mapInArrow(
        partial(_merge_repeated_spans, window=min_bytes), SPANS_SCHEMA
    )
    spans = broadcast_if_small(
        materialize(spans.filter(size("spans") > 0)), 64 + 32 * size("spans")
    )

    docs_with_spans = keyed_docs.join(spans, ROW_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    cleaned_text = arrow_udf(_remove_spans, "binary")("text", "spans")
    return docs_with_spans.select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        "spans",
        cleaned_text.alias("kept"),
    )
