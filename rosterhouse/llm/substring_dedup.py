"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so suffixes are first partitioned
into buckets such that all occurrences of a repeat share a bucket. A *window* is the minimum-length
substring at a position, and its *anchor* is its minimizer (the smallest hash of its n-grams), so
equal windows have equal anchors. A *segment* is a run of consecutive windows whose anchor comes
from the same position.

1. Split texts into segments and drop those with a unique anchor, which cannot match any other.
2. Fetch the bytes of the remaining segments, for at most two copies of each (the *candidates*).
   A passage found in a million documents thus costs no more to sort than one found in two.
3. Partition by anchor, run a two-stage suffix sort, and mark adjacent suffixes whose common prefix
   covers a full window. This is the only step that marks a window as repeated.
4. Handle skew: if an anchor has too many distinct segments for one task, split them into single
   windows, each anchored by its own hash, and apply the same steps to those.
5. Remove the ranges marked in a segment's first candidate from every copy of that segment.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
)

from rosterhouse.functions.binding import let
from rosterhouse.llm.columns import document_key, text_or_empty
from rosterhouse.llm.suffix_array import (
    TERMINATOR,
    adjacent_common_prefixes,
    sort_suffixes,
)
from rosterhouse.llm.tasks import (
    materialize_and_clean_shuffle,
    configure_task_session,
    splitmix64,
    spread,
    rebatch_by_group,
)
from rosterhouse.operators.joins import join_summary

Batches = Iterator[pa.RecordBatch]

_BYTE_HASHES = splitmix64(np.arange(256, dtype=np.uint64))
# These batch sizes keep each step's working arrays within the CPU cache.
_WINDOWS_AT_ONCE = 32_768
_SEGMENTS_AT_ONCE = 1024
_PIECES_AT_ONCE = 128


def remove_repeated_substrings(
    docs: DataFrame, window: int = 200, bucket_segments: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal UTF-8
    byte ranges ``[start, end)``), the ``kept`` bytes, and those bytes decoded as ``text``, with
    partial characters replaced by U+FFFD. A task sorts at most ``bucket_segments`` distinct
    segments per anchor.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Null text is treated as empty, and long text is not
    truncated. Each row is a separate document regardless of its id, so all text in a duplicate row
    counts as repeated. Other columns are ignored.
    """
    configure_task_session(docs.sparkSession, bulky_results=True)
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("bytes")
    )
    repeats = materialize_and_clean_shuffle(
        _find_repeated_ranges(texts, _split_into_segments, window, bucket_segments)
    )
    ranges = repeats.groupBy("doc").agg(flatten(collect_set(array("start", "end"))))
    return (
        texts.join(ranges.toDF("doc", "ranges"), "doc", "left")
        .mapInArrow(
            partial(_remove_repeated_spans, window=window),
            f"{_get_doc_column_ddl(texts)}, n_bytes long, spans array<struct<start long, end long>>, kept binary",
        )
        .selectExpr(
            "doc.doc_id",
            "n_bytes",
            "spans",
            "kept",
            "make_valid_utf8(string(kept)) text",
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, split_fn: Callable, window: int, bucket_segments: int
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for runs of repeated windows in ``split_fn``'s segments.

    Most segments have a unique anchor, so the texts are split twice to avoid materializing those.
    """
    schema = (
        f"{_get_doc_column_ddl(texts)}, start int, end int, anchor long, digest binary"
    )
    all_segments = texts.mapInArrow(partial(split_fn, window=window), schema)
    shared_anchors = materialize_and_clean_shuffle(
        all_segments.groupBy("anchor").count().where("count > 1")
    )
    segments = materialize_and_clean_shuffle(
        join_summary(all_segments, shared_anchors, ["anchor"], "left_semi")
    )
    candidates = materialize_and_clean_shuffle(_select_candidate_segments(segments))
    sortable = _with_segment_bytes(
        candidates.where(col("rivals") <= bucket_segments), texts, window
    )
    repeats = materialize_and_clean_shuffle(
        materialize_and_clean_shuffle(sortable)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_by_suffix_sort, window=window),
            "digest binary, low int, high int",
        )
    )
    skewed = candidates.where(col("rivals") > bucket_segments)
    if not skewed.isEmpty():
        skewed_with_bytes = _with_segment_bytes(skewed, texts, window)
        segment_texts = materialize_and_clean_shuffle(
            skewed_with_bytes.selectExpr("struct(digest, leads) doc", "bytes")
        )
        window_repeats = _find_repeated_ranges(
            segment_texts, _split_into_windows, window, sys.maxsize
        )
        runs = (
            window_repeats.where("doc.leads")
            .groupBy("doc.digest")
            .agg(_merge_adjacent_ranges("start", "end"))
        )
        repeats = repeats.union(runs.select("digest", inline("runs")))
    return segments.join(repeats, "digest").selectExpr(
        "doc", "start + low start", "start + high end"
    )


def _select_candidate_segments(segments: DataFrame) -> DataFrame:
    """Select up to two copies of each segment with a shared anchor; ``leads`` flags the first.

    ``rivals`` is the number of distinct segments with that anchor.
    """
    location = struct("doc", "start", "end")
    distinct_segments = materialize_and_clean_shuffle(
        segments.groupBy("anchor", "digest")
        .agg(
            F.slice(
                array(F.min(location), F.max(location)),
                1,
                expr("int(least(count(*), 2))"),
            )
        )
        .toDF("anchor", "digest", "places")
    )
    anchor_counts = distinct_segments.groupBy("anchor").agg(count("*").alias("rivals"))
    return (
        join_summary(distinct_segments, anchor_counts, ["anchor"], "inner")
        .select("*", posexplode("places"))
        .selectExpr("anchor", "digest", "rivals", "pos = 0 AS leads", "col.*")
    )


def _merge_adjacent_ranges(start: str, end: str) -> Column:
    """Build an aggregate that merges adjacent ranges into ``runs``. Ranges must be disjoint."""
    starts = collect_list(start)
    ends = collect_list(end)
    bounds = (array_except(starts, ends), array_except(ends, starts))
    return arrays_zip(*map(sort_array, bounds)).alias("runs")


def _get_doc_column_ddl(texts: DataFrame) -> str:
    return f"doc {texts.schema['doc'].dataType.simpleString()}"


def _split_into_segments(batches: Batches, window: int) -> Batches:
    """Emit one row per segment, covering the windows that begin in ``[start, end)``."""
    for batch in batches:
        texts = batch["bytes"].to_pylist()
        data = b"".join(texts)
        lengths = np.array([len(text) for text in texts])
        if len(data) < window:
            continue
        offsets = lengths.cumsum() - lengths
        change_positions, anchors = _find_anchor_changes(
            np.frombuffer(data, np.uint8), window
        )
        starts = np.union1d(change_positions, offsets[lengths >= window])
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), (offsets + lengths - window + 1)[row_idx]
        )
        starts, ends, row_idx = (
            values[starts < ends] for values in (starts, ends, row_idx)
        )
        segment_bytes = map(data.__getitem__, map(slice, starts, ends + window - 1))
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx),
                "start": (starts - offsets[row_idx]).astype(np.int32),
                "end": (ends - offsets[row_idx]).astype(np.int32),
                "anchor": anchors[
                    np.searchsorted(change_positions, starts, "right") - 1
                ].view(np.int64),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, segment_bytes), pa.binary()
                ),
            }
        )


def _split_into_windows(batches: Batches, window: int) -> Batches:
    """Like ``_split_into_segments``, but emit one segment per window, anchored by its own hash."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_PIECES_AT_ONCE):
            texts = chunk["bytes"].to_pylist()
            counts = np.array([len(text) - window + 1 for text in texts])
            row_idx, starts = np.repeat(np.arange(len(texts)), counts), spread(
                0 * counts, counts
            )
            windows = (
                texts[i][start : start + window]
                for i, start in zip(row_idx.tolist(), starts.tolist())
            )
            digests = list(map(xxhash.xxh3_128_digest, windows))
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(row_idx),
                    "start": starts.astype(np.int32),
                    "end": starts.astype(np.int32) + 1,
                    "anchor": np.frombuffer(b"".join(digests), np.int64)[::2],
                    "digest": digests,
                }
            )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors.

    Hash ties resolve to the leftmost position, so a segment never contains two equal windows.
    """
    gram = 1 << max(window.bit_length() - 3, 0)
    change_positions, anchors = [], []
    for offset in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
        hashes = _hash_ngrams(data[offset : offset + _WINDOWS_AT_ONCE + window], gram)
        minimizers = _sliding_minimum(hashes, window - gram + 1)
        expired = hashes[: len(minimizers) - 1] == minimizers[:-1]
        changes = np.flatnonzero(
            np.append(offset == 0, expired | (minimizers[1:] != minimizers[:-1]))
        )
        change_positions.append(offset + changes)
        anchors.append(minimizers[changes])
    return np.concatenate(change_positions), np.concatenate(anchors)


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position. ``gram`` must be a power of two."""
    hashes, width = _BYTE_HASHES.take(data), 1
    while width < gram:
        combined = hashes[:-width] * (_BYTE_HASHES[width.bit_length()] | np.uint64(1))
        combined ^= combined >> np.uint64(32)
        combined += hashes[width:]
        hashes, width = combined, 2 * width
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    def attach_bytes(text: Column, segment: Column) -> Column:
        segment_bytes = text.substr(
            segment.start + 1, segment.end - segment.start + (window - 1)
        )
        return segment.withField("bytes", segment_bytes).dropFields("start", "end")

    segment_list = collect_list(
        struct("anchor", "digest", "leads", "start", "end")
    ).alias("wanted")
    joined = texts.join(
        segments.groupBy("doc").agg(segment_list), "doc"
    ).dropDuplicates(["doc"])
    with_bytes = let(
        col("bytes"),
        lambda text: transform("wanted", lambda segment: attach_bytes(text, segment)),
    )
    return joined.select("doc", inline(with_bytes))


def _find_repeats_by_suffix_sort(batches: Batches, window: int) -> Batches:
    """Emit the ranges ``[low, high)`` of repeated windows in each segment's first candidate."""
    for batch in rebatch_by_group(batches, ["anchor"], _SEGMENTS_AT_ONCE):
        segments = batch["bytes"].to_pylist()
        text = TERMINATOR.join(segments)
        lengths = np.array([len(segment) for segment in segments])
        offsets = np.append(0, (lengths + len(TERMINATOR)).cumsum()[:-1])
        suffix_array = sort_suffixes(
            text, spread(offsets, lengths - window + 1), window
        )
        matches_next = adjacent_common_prefixes(text, suffix_array, window) == window

        is_repeated = np.zeros(len(text) + 1, bool)
        is_repeated[suffix_array[:-1][matches_next]] = is_repeated[
            suffix_array[1:][matches_next]
        ] = True
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(row_idx),
                "low": (starts - offsets[row_idx]).astype(np.int32),
                "high": (ends - offsets[row_idx]).astype(np.int32),
            }
        ).filter(batch["leads"].take(row_idx))


def _remove_repeated_spans(batches: Batches, window: int) -> Batches:
    for batch in batches:
        texts = batch["bytes"].to_pylist()
        ranges = batch["ranges"].fill_null([]).to_numpy(zero_copy_only=False)
        spans = [_merge_window_ranges(doc_ranges, window) for doc_ranges in ranges]
        span_structs = pa.StructArray.from_arrays(
            list(np.concatenate(spans).T), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, spans)]), span_structs
                ),
                "kept": pa.array(map(_delete_spans, texts, spans), pa.binary()),
            }
        )


def _merge_window_ranges(ranges: np.ndarray, window: int) -> np.ndarray:
    """Merge disjoint window ranges into the maximal byte spans they cover, as (start, end) rows."""
    spans = np.sort(ranges).reshape(-1, 2) + [0, window - 1]
    is_boundary = np.ones(spans.shape, bool)
    is_boundary[1:, 0] = is_boundary[:-1, 1] = spans[1:, 0] > spans[:-1, 1]
    return spans[is_boundary].reshape(-1, 2)


def _delete_spans(text: bytes, spans: np.ndarray) -> bytes:
    bounds = [0, *spans.ravel().tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
