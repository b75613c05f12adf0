"""Count the token pairs of two tokenizers that cover the same bytes, using a bitmap inverted index.

Documents are numbered within *segments*. For each pair of token ids, a segment stores a compressed
bitmap of the documents that link them, plus bit *planes* encoding each document's number of
additional links. Each task ORs the bitmaps of its batches and counts the set bits, and Spark sums
those counts. A second pass over the postings attributes each pair's count to its documents.

Bitmaps are compressed by keeping only their non-zero 16-bit words. Each word is stored in 32 bits,
prefixed by its layer (0 for the document bitmap, then the planes) and its position. A pair that
occurs in every document thus takes one row per segment, and bitmaps are never shuffled by pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat
from pyspark.sql.pandas.types import from_arrow_schema

from rosterhouse.llm.tasks import (
    cache_per_worker,
    configure_task_session,
    run_boundaries,
)
from rosterhouse.llm.token_links import Aligner, Alignment, TokenizerPair
from rosterhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]

# Bit widths of a token id, a word's layer, its position, and a document's offset within the word.
_ID_BITS = 23
_LAYER_BITS = 5
_PLACE_BITS = 11
_WITHIN_BITS = 4
_ADDRESS_BITS = _LAYER_BITS + _PLACE_BITS
_SLOT_BITS = _PLACE_BITS + _WITHIN_BITS
# A segment is flushed when it runs out of slots or exceeds this many bitmap words.
_SEGMENT_WORDS = 2_000_000
_TEXT_BATCH_SIZE = 4096
_POSTING_BATCH_SIZE = 10_000
# Number of links a set bit represents in each layer.
_LINKS_PER_BIT = np.array([1, *(1 << digit for digit in range((1 << _LAYER_BITS) - 1))])

_PAIR_KEY = ["a_id", "b_id"]
_DOCUMENT_FIELDS = {
    **dict.fromkeys(
        ["slot", "doc_id", "n_a", "n_b", "n_groups", "n_links"], pa.int64()
    ),
    "groups": pa.string(),
}
_POSTING_FIELDS = {
    **dict.fromkeys(_PAIR_KEY, pa.int32()),
    **dict.fromkeys(["documents", "links"], pa.int64()),
    **dict.fromkeys(["bitmap", "planes"], pa.binary()),
}
_INDEX_SCHEMA = pa.schema(
    {"segment": pa.int64(), **_DOCUMENT_FIELDS, **_POSTING_FIELDS}
)


class LinkIndex(NamedTuple):
    """Aligned ``documents``, keyed by ``segment`` and ``slot``, and their ``postings``."""

    documents: DataFrame
    postings: DataFrame


class _BitmapWords(NamedTuple):
    """Non-zero bitmap words (``bits``) with sorted ``keys`` that pack pair, layer and position."""

    keys: np.ndarray
    bits: np.ndarray


def index_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    transform_groups: Callable[[Column], Column] = lambda groups: groups,
    segment_words: int = _SEGMENT_WORDS,
) -> LinkIndex:
    """Align each full text, prefixed with a space, and index its links without a shuffle.

    Each document row has ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    and the token ids of its ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``. That string is three
    times the document's size, so ``transform_groups`` can shrink it before it is materialized.

    A text has no tokens if it is null or empty, or does not round-trip byte for byte through both
    tokenizers. Special tokens are treated as plain text. Each row is a separate document regardless
    of its length, even with a null or duplicate id. Other columns are ignored.
    """
    aligner = cache_per_worker(
        configure_task_session(docs.sparkSession, bulky_results=True),
        Aligner,
        tokenizers,
    )
    index_df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(
        partial(_index_batches, aligner=aligner, limit=segment_words),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    materialized = materialize(
        index_df.withColumn("groups", transform_groups(col("groups")))
    )
    return LinkIndex(
        materialized.where("slot IS NOT NULL").select("segment", *_DOCUMENT_FIELDS),
        materialized.where("a_id IS NOT NULL").select("segment", *_POSTING_FIELDS),
    )


def pair_counts(index: LinkIndex) -> DataFrame:
    """Count ``documents`` and ``links`` for each linked ``a_id`` and ``b_id``, and add ``is_best``.

    The best pairs for an A id are those with the highest document frequency, including ties. They
    map one vocabulary to the other.
    """
    totals = index.postings.groupBy(_PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in ("documents", "links"))
    )
    # Window partitions are bounded: an A id has at most one row per entry in B's vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return totals.withColumn("is_best", col("documents") == max_documents)


def score_documents(index: LinkIndex) -> DataFrame:
    """Return the documents with ``n_best`` and ``count_sum`` scores.

    ``n_best`` counts a document's links that are best pairs, and ``count_sum`` sums the document
    frequency of each link's pair. Both are 0 for a document without links.
    """
    counts = pair_counts(index).select(*_PAIR_KEY, "documents", "is_best")
    counts_by_segment = index.postings.select(
        col("segment").alias("asker"), *_PAIR_KEY
    ).join(counts, _PAIR_KEY)
    bitmaps = index.postings.select(
        "segment", *_PAIR_KEY, concat("bitmap", "planes").alias("words")
    )
    scores = (
        bitmaps.groupBy("segment")
        .cogroup(materialize(counts_by_segment).groupBy("asker"))
        .applyInArrow(
            _score_segment, "segment long, slot long, n_best long, count_sum long"
        )
    )
    scored = index.documents.join(scores, ["segment", "slot"], "left")
    return scored.fillna(0, ["n_best", "count_sum"]).drop("segment", "slot")


def _index_batches(
    batches: Batches, aligner: Callable[[], Aligner], limit: int
) -> Batches:
    """Emit document and posting rows. Each task's segments are self-contained."""
    segment, used_slots, pending = TaskContext.get().partitionId() << 32, 0, []
    for batch in batches:
        for offset in range(0, len(batch), _TEXT_BATCH_SIZE):
            doc_ids, texts = batch.slice(offset, _TEXT_BATCH_SIZE).columns
            if (
                used_slots + len(texts) > 1 << _SLOT_BITS
                or sum(len(bitmap.keys) for bitmap in pending) > limit
            ):
                yield from _build_postings(segment, pending)
                segment, used_slots, pending = segment + 1, 0, []
            alignment = aligner()(texts)
            slots = np.arange(used_slots, used_slots + len(texts))
            pending.append(_build_bitmaps(alignment, slots))
            used_slots += len(texts)
            stats = dict(zip(alignment.figures.schema.names, alignment.figures.columns))
            yield _rows(segment, slot=slots, doc_id=doc_ids, **stats)
    yield from _build_postings(segment, pending)


def _build_bitmaps(alignment: Alignment, slots: np.ndarray) -> _BitmapWords:
    """Build the document bitmaps and bit planes for one batch."""
    pairs = alignment.a_ids.astype(np.int64) << _ID_BITS | alignment.b_ids
    link_slots = np.repeat(slots, alignment.figures["n_links"].to_numpy())
    postings, link_counts = np.unique(
        pairs << _SLOT_BITS | link_slots, return_counts=True
    )
    keys = (
        postings >> _SLOT_BITS << _ADDRESS_BITS
        | _low_bits(postings, _SLOT_BITS) >> _WITHIN_BITS
    )
    bits = (1 << _low_bits(postings, _WITHIN_BITS)).astype(np.uint16)
    layers, extra_links = [_BitmapWords(keys, bits)], link_counts - 1
    while extra_links.any():
        keys, bits, extra_links = (
            values[extra_links > 0] for values in (keys, bits, extra_links)
        )
        is_set = extra_links & 1 > 0
        layers.append(
            _BitmapWords(keys[is_set] | len(layers) << _PLACE_BITS, bits[is_set])
        )
        extra_links >>= 1
    return _union_bitmaps(layers)


def _union_bitmaps(bitmaps: list[_BitmapWords]) -> _BitmapWords:
    """Return the bitwise OR of compressed bitmaps."""
    keys, bits = map(np.concatenate, zip(*bitmaps))
    order = np.argsort(keys, kind="stable")
    starts = run_boundaries(keys[order])[:-1]
    return _BitmapWords(
        keys[order[starts]], np.bitwise_or.reduceat(bits[order], starts)
    )


def _build_postings(segment: int, bitmaps: list[_BitmapWords]) -> Batches:
    """Emit one row per pair in a completed segment, with its bitmaps and document and link counts."""
    if not any(len(bitmap.keys) for bitmap in bitmaps):
        return
    keys, bits = _union_bitmaps(bitmaps)
    bounds = run_boundaries(keys >> _ADDRESS_BITS)
    pairs = keys[bounds[:-1]] >> _ADDRESS_BITS
    layers = _low_bits(keys, _ADDRESS_BITS) >> _PLACE_BITS
    words = (_low_bits(keys, _ADDRESS_BITS) << 16 | bits).astype("<u4")
    popcounts = np.bitwise_count(bits)

    def pack_words(mask: np.ndarray) -> pa.Array:
        offsets = 4 * np.append(0, mask.cumsum())[bounds].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words[mask])]
        return pa.Array.from_buffers(pa.binary(), len(pairs), buffers)

    postings = _rows(
        segment,
        a_id=pairs >> _ID_BITS,
        b_id=_low_bits(pairs, _ID_BITS),
        documents=np.add.reduceat(
            popcounts * (layers == 0), bounds[:-1], dtype=np.int64
        ),
        links=np.add.reduceat(popcounts * _LINKS_PER_BIT[layers], bounds[:-1]),
        bitmap=pack_words(layers == 0),
        planes=pack_words(layers > 0),
    )
    yield from pa.table(postings).to_batches(_POSTING_BATCH_SIZE)


def _score_segment(postings: pa.Table, counts: pa.Table) -> pa.Table:
    """Add each pair's count to the documents whose bits are set, weighted by layer."""
    sort_keys = [(name, "ascending") for name in _PAIR_KEY]
    weighted = counts.sort_by(sort_keys).append_column(
        "words", postings.sort_by(sort_keys)["words"]
    )
    n_best, count_sum = np.zeros((2, 1 << _SLOT_BITS), np.int64)
    for batch in weighted.to_batches(_POSTING_BATCH_SIZE):
        packed = batch["words"].to_pylist()
        words = np.frombuffer(b"".join(packed), "<u4")
        pair_idx = np.repeat(
            np.arange(len(packed)), np.fromiter(map(len, packed), np.int64) // 4
        )
        links_per_bit = _LINKS_PER_BIT[words >> 16 + _PLACE_BITS]
        set_bits = np.flatnonzero(
            np.unpackbits(words.astype("<u2").view(np.uint8), bitorder="little")
        )
        word_idx = set_bits >> _WITHIN_BITS
        slots = _low_bits(words >> 16, _PLACE_BITS)[
            word_idx
        ] << _WITHIN_BITS | _low_bits(set_bits, _WITHIN_BITS)
        for totals, weights in (
            (n_best, batch["is_best"]),
            (count_sum, batch["documents"]),
        ):
            np.add.at(
                totals,
                slots,
                (links_per_bit * weights.to_numpy(zero_copy_only=False)[pair_idx])[
                    word_idx
                ],
            )
    slots = np.flatnonzero(count_sum)
    scores = {"slot": slots, "n_best": n_best[slots], "count_sum": count_sum[slots]}
    return pa.table(
        {"segment": pa.repeat(postings["segment"][0], len(slots)), **scores}
    )


def _rows(segment: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a batch of document or posting rows, filling the remaining index columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    columns["segment"] = np.full(num_rows, segment)
    all_columns = {
        field.name: columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _INDEX_SCHEMA
    }
    return pa.record_batch(all_columns, _INDEX_SCHEMA)


def _low_bits(values: np.ndarray, num_bits: int) -> np.ndarray:
    return values & (1 << num_bits) - 1
