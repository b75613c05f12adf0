"""Byte-level BPE encoding and decoding, with merges applied in bulk to the words of a corpus.

Rather than encoding words one at a time, the distinct words are concatenated, an inverted index
records the positions of each token pair, and merges are applied in rank order at those positions
only. Spark counts and distributes the words, and the most frequent form a lexicon of bounded size.
Each batch of texts looks up its words in the lexicon and applies the merges to any misses, so the
text is never shuffled.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, inline, length

from rosterhouse.llm.columns import pack_columns, unpack_columns, text_or_empty
from rosterhouse.llm.tasks import cache_per_worker, configure_task_session
from rosterhouse.llm.word_split import WORD_PATTERN, Splitter, character_kinds
from rosterhouse.runtime import materialize

Batches = Iterator[pa.RecordBatch]
Ranks = dict[bytes, int]

_MAX_LEXICON_WORD_BYTES = 24
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Sentinel for word boundaries and for tokens that were merged into their left neighbour.
_NO_TOKEN = -1


def read_ranks(path: str | None = None) -> Ranks:
    """Read token ranks from a file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    entries = filter(None, map(bytes.split, file.read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_lexicon(
    docs: DataFrame, ranks: Ranks, pattern: str = WORD_PATTERN, size: int = 400_000
) -> pa.Table:
    """Return ``word`` and ``token_ids`` for up to ``size`` short words found in the most batches.

    The lexicon is only a cache: ``encode`` returns the same ids with any other lexicon, or none.
    """
    spark = configure_task_session(docs.sparkSession)
    get_merge_table = cache_per_worker(spark, MergeTable, ranks)
    get_splitter = cache_per_worker(
        spark, lambda args: Splitter(*args), (pattern, character_kinds())
    )

    def extract_distinct_words(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch({"word": get_splitter()(batch[0]).values.unique()})

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "token_ids", get_merge_table().replay(batch["word"].to_pylist())
            )

    words = docs.select(text_or_empty()).mapInArrow(
        extract_distinct_words, "word binary"
    )
    short_words = words.where(length("word") <= _MAX_LEXICON_WORD_BYTES)
    # Bin the counts on a log scale so the collected histogram has at most 256 rows.
    binned = materialize(
        short_words.groupBy("word").agg(expr("floor(4 * log2(count(*))) AS grade"))
    )
    histogram = sorted(binned.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    selected_bins = [
        bin_id for (bin_id, _), total in zip(histogram, running_totals) if total <= size
    ]
    frequent_words = binned.where(col("grade").isin(selected_bins)).select("word")
    repartitioned = frequent_words.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned.mapInArrow(
        encode_words, "word binary, token_ids array<int>"
    ).toArrow()


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = WORD_PATTERN,
    lexicon: pa.Table | None = None,
) -> DataFrame:
    """Add ``token_ids`` for each full text and ``decoded``, the bytes those ids decode to.

    Each match of ``pattern`` is encoded separately, with no special tokens. If no ``lexicon`` is
    given, one is built from ``docs``. Null or empty text yields no tokens, and runtime is
    proportional to text or word length. Each input row produces one output row. Other columns
    pass through unless an output column has the same name.

    The ids match tiktoken's. They can differ only with a custom ``pattern``, around recently added
    Unicode characters that tiktoken and ``regex`` classify differently as letters or digits.
    """
    if lexicon is None:
        lexicon = build_lexicon(docs, ranks, pattern)
    spark = configure_task_session(docs.sparkSession, bulky_results=True)
    encoder_args = ranks, pattern, character_kinds(), lexicon
    get_encoder = cache_per_worker(spark, lambda args: _Encoder(*args), encoder_args)
    get_token_bytes = cache_per_worker(spark, _spellings, ranks)

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_tokens(ids, get_token_bytes())], ["token_ids", "decoded"]
        )

    encoded = pack_columns(docs, text=text_or_empty()).select(
        "row", inline(array(encode_and_decode("text")))
    )
    return unpack_columns(encoded, token_ids=col("token_ids"), decoded=col("decoded"))


def decode(rows: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any column of that name.

    A null list is treated as empty, and null or out-of-vocabulary ids decode to empty bytes.
    """
    get_token_bytes = cache_per_worker(
        configure_task_session(rows.sparkSession, bulky_results=True), _spellings, ranks
    )

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return _decode_tokens(token_ids, get_token_bytes())

    return rows.withColumn("decoded", decode_batch("token_ids"))


class MergeTable:
    """All token pairs that concatenate to another token, whose id is the rank of the merge."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._byte_tokens = [ranks[bytes([byte])] for byte in range(256)]
        # Maps left token -> right token -> merge rank. The last entry is for _NO_TOKEN.
        self._partners: list[dict[int, int]] = [
            {} for _ in range(max(ranks.values()) + 2)
        ]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._partners[ranks[token[:split]]][ranks[token[split:]]] = rank

    def replay(self, words: Sequence[bytes]) -> pa.Array:
        """Return the token ids of each word. A word in the vocabulary encodes to a single token."""
        tokens, offsets = [_NO_TOKEN], [0]
        for word in words:
            token_id = self._ranks.get(word)
            tokens += (
                map(self._byte_tokens.__getitem__, word)
                if token_id is None
                else [token_id]
            )
            offsets.append(len(tokens))
            tokens.append(_NO_TOKEN)
        self._apply(tokens)
        merged = np.array(tokens, np.int32)
        token_positions = np.flatnonzero(merged != _NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets), merged[token_positions]
        )

    def _apply(self, tokens: list[int]) -> None:
        """Apply merges in place, lowest rank first and left to right within a rank.

        Tokens form a doubly linked list, and ``positions`` is the inverted index, keyed by rank.
        Each merge indexes only its two new pairs; stale entries are discarded lazily when popped.
        """
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))
        merge_ranks = self._partners
        positions = defaultdict(list)
        for pos, (left, right) in enumerate(pairwise(tokens)):
            if right in merge_ranks[left]:
                positions[merge_ranks[left][right]].append(pos)

        rank_heap = sorted(positions)
        while rank_heap:
            rank = rank_heap[0]
            pos = heappop(positions[rank])
            if not positions[rank]:
                del positions[heappop(rank_heap)]
            right_pos = next_pos[pos]
            if merge_ranks[tokens[pos]].get(tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = rank, _NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                new_rank = merge_ranks[tokens[pair_pos]].get(tokens[next_pos[pair_pos]])
                if new_rank is not None:
                    if new_rank not in positions:
                        heappush(rank_heap, new_rank)
                    heappush(positions[new_rank], pair_pos)


class _Encoder:
    def __init__(
        self, ranks: Ranks, pattern: str, char_kinds: np.ndarray, lexicon: pa.Table
    ) -> None:
        self._merges = MergeTable(ranks)
        self._split = Splitter(pattern, char_kinds)
        self._known = lexicon["word"].combine_chunks()
        self._entries = lexicon["token_ids"].combine_chunks().cast(_TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = self._split(texts)
        dict_encoded = words.values.dictionary_encode()
        codes = pc.index_in(self._known, value_set=dict_encoded.dictionary)
        hits = codes.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        encoded_misses = self._merges.replay(
            dict_encoded.dictionary.take(misses).to_pylist()
        )
        encodings = pa.concat_arrays(
            [self._entries.filter(codes.is_valid()), encoded_misses]
        )
        encoding_index = np.argsort(np.concatenate([hits, misses]))
        ids_by_word = encodings.take(encoding_index[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )


def _spellings(ranks: Ranks) -> pa.Array:
    """Build an id-to-bytes lookup array, with a trailing empty entry for invalid ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.binary()
    )


def _decode_tokens(token_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    offsets = np.append(
        0, pc.list_value_length(token_ids).fill_null(0).to_numpy().cumsum()
    )
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    parts = token_bytes.take(np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
