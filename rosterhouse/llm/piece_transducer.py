"""A SentencePiece model compiled into weighted transducers over the tropical semiring.

A text's encoding is the output of the shortest path through text ∘ N ∘ L ∘ G:

- N, the normaliser, rewrites characters and marks spaces. It is deterministic, so composing a text
  with it yields a single string.
- L, the lexicon, is a trie that consumes a piece, emits its id and returns to the root. An
  out-of-vocabulary character has a fallback arc, which emits its bytes.
- G holds the weights. In a unigram model, a piece costs its negative log probability. BPE scores
  are ranks and must not be summed. Instead, a sequence is a valid BPE tokenization if and only if
  each adjacent pair in it is one (Berglund, Martens and van der Merwe, "Constructing a BPE
  Tokenization DFA", 2024). Valid pairs therefore cost 0, and all others cost infinity.

Composition is lazy and vectorized over all distinct words in a batch, using arrays of arcs.
"""

import math
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterhouse.llm.piece_model import PieceKind, PieceModel
from rosterhouse.llm.tasks import run_boundaries

# SentencePiece's whitespace marker. This module treats it as a plain space.
SPACE_MARKER = "▁"

_MAX_CACHE_ENTRIES = 1 << 17
_TABLE_BITS = 20
_WORD_BATCH_SIZE = 8192
_MAX_CACHED_BYTES = 2_000_000
_PIECE_IDS_TYPE = pa.list_(pa.int32())
_FALLBACK_PENALTY = 10.0
_NO_CHARACTER = 0x110000
# The largest code points that UTF-8 encodes in one, two and three bytes.
_UTF8_LIMITS = (0x7F, 0x7FF, 0xFFFF)


class Normaliser:
    """The transducer N. Models store its normalisation rules as a double-array trie over bytes."""

    def __init__(self, model: PieceModel, reserved_pattern: re.Pattern | None) -> None:
        self._model = model
        self._reserved = reserved_pattern
        trie_size = int.from_bytes(model.character_map[:4], "little")
        self._units = struct.unpack(
            f"<{trie_size // 4}I", model.character_map[4 : 4 + trie_size]
        )
        self._outputs = model.character_map[4 + trie_size :]
        self._rewrite = lru_cache(_MAX_CACHE_ENTRIES)(self._rewrite_word)

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._units:
            parts = self._reserved.split(text) if self._reserved else [text]
            parts[::2] = (
                " ".join(map(self._rewrite, part.split(" "))) for part in parts[::2]
            )
            text = "".join(parts)
        prefix = " " * self._model.adds_prefix_space
        if self._model.squeezes_spaces:
            text = " ".join(filter(None, text.split(" ")))
            return (prefix + text.replace(SPACE_MARKER, " ")).rstrip(" ")
        return prefix + text.replace(SPACE_MARKER, " ")

    def _rewrite_word(self, word: str) -> str:
        data, chunks, pos = word.encode(), [], 0
        while pos < len(data):
            replacement, pos = self._longest_rule(data, pos)
            chunks.append(replacement)
        return b"".join(chunks).decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest rule matching at ``start``.

        If no rule matches, one byte is copied unchanged.
        """
        units = self._units
        longest_match = (data[start : start + 1], start + 1)
        state = _decode_trie_offset(units[0])
        for pos in range(start, len(data)):
            state ^= data[pos]
            unit = units[state]
            if unit & 0x800000FF != data[pos]:
                break
            state ^= _decode_trie_offset(unit)
            if unit & 0x100:
                offset = units[state] & 0x7FFFFFFF
                longest_match = (
                    self._outputs[offset : self._outputs.index(0, offset)],
                    pos + 1,
                )
        return longest_match


class MergeGrammar:
    """The acceptor G of a BPE model. Its state is the previous piece's label, or 0 if there is none."""

    def __init__(self, labels: Sequence[str], scores: dict[str, float]) -> None:
        self._labels, self._scores = labels, scores
        self._merges = lru_cache(_MAX_CACHE_ENTRIES)(partial(_trace_merges, scores))

    def weight(self, state: int, label: int) -> float:
        """Return 0 if BPE encodes the concatenated pieces as the same two pieces, else infinity."""
        previous = self._labels[state]
        piece = self._labels[label]
        if not piece:
            return 0.0
        right_trace = self._merges(piece)
        if right_trace[-1][0] != piece:
            return math.inf
        if not previous:
            return 0.0
        left_trace, i, j = self._merges(previous), 0, 0
        while True:
            (_, last, left_score), (first, _, right_score) = (
                left_trace[i],
                right_trace[j],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            # Ties between merges are broken in favour of the leftmost.
            if left_score < boundary_score >= right_score:
                return math.inf
            if left_score == right_score == -math.inf:
                return 0.0
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


class Lattice:
    """The composition L ∘ G. Each arc label identifies a piece or a fallback-only character.

    Label 0 represents all characters that do not occur in any piece.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = _get_piece_ids(model, PieceKind.NORMAL)
        self._byte_ids = np.array(
            [i for _, i in sorted(_get_piece_ids(model, PieceKind.BYTE).items())]
        )
        (self._unknown_id,) = _get_piece_ids(model, PieceKind.UNKNOWN).values()
        scores = {
            piece: model.pieces[piece_id].score for piece, piece_id in ids.items()
        }
        labels = ["", *ids, *sorted(set("".join(ids)) - set(ids))]
        self._outputs = np.array([ids.get(piece, -1) for piece in labels], np.int32)
        self._lengths = np.array([len(piece) or 1 for piece in labels])

        arcs: dict[tuple[int, int], int] = {}
        self._accepted = np.zeros(self._lengths.sum(), np.int64)
        for label, piece in enumerate(labels):
            state = 0
            for character in piece:
                state = arcs.setdefault((state, ord(character)), len(arcs) + 1)
            self._accepted[state] = label
        self._next_states = _TransitionCache(lambda *arc: arcs.get(arc, 0), np.int64)

        fallback_score = min(scores.values()) - _FALLBACK_PENALTY
        self._weights = _TransitionCache(
            (
                MergeGrammar(labels, scores).weight
                if model.merges_pairs
                else lambda _, label: -scores.get(labels[label], fallback_score)
            ),
            np.float64,
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the piece ids along each word's shortest path. Words must be non-empty."""
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        word_offsets = np.append(0, pc.utf8_length(words).to_numpy().cumsum())
        starts, labels = self._shortest_path(
            *self._arcs(code_points, word_offsets), len(code_points)
        )
        ids = self._outputs[labels]
        is_oov = ids < 0
        repeats = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            oov_code_points = code_points[starts[is_oov]]
            repeats[is_oov] += np.searchsorted(_UTF8_LIMITS, oov_code_points)
            oov_bytes = oov_code_points.tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        else:
            repeats[1:] = ~(is_oov[1:] & is_oov[:-1]) | np.isin(
                starts[1:], word_offsets
            )
            fallback_ids = self._unknown_id
        ids = ids.repeat(repeats)
        starts = starts.repeat(repeats)
        ids[ids < 0] = fallback_ids
        return pa.ListArray.from_arrays(starts.searchsorted(word_offsets), ids)

    def _arcs(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compose with L by traversing the trie from every position. Return arc starts and labels."""
        lookahead = np.append(code_points, 0)
        lookahead[word_offsets] = _NO_CHARACTER
        starts = np.arange(len(code_points))
        states = self._next_states(np.zeros_like(starts), code_points)
        arcs_by_length = [(starts, self._accepted[states])]
        while len(active := np.flatnonzero(states)):
            starts = starts[active]
            states = self._next_states(
                states[active], lookahead[starts + len(arcs_by_length)]
            )
            labels = self._accepted[states]
            accepting = np.flatnonzero(labels)
            arcs_by_length.append((starts[accepting], labels[accepting]))
        return tuple(map(np.concatenate, zip(*arcs_by_length)))

    def _shortest_path(
        self, starts: np.ndarray, labels: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest path's arc starts and labels, relaxing arcs in topological order.

        Positions that no arc spans are cut points shared by every path, so the search restarts at
        each one and processes all segments together. Each position has a single shortest path,
        which also determines the state of G at that position.
        """
        ends = starts + self._lengths[labels]
        positions = np.arange(length + 1)
        max_end = np.zeros(length + 1, np.int64)
        max_end[starts + 1] = ends
        is_cut_point = np.maximum.accumulate(max_end) == positions
        position_depths = positions - np.maximum.accumulate(positions * is_cut_point)
        arc_depths = position_depths.astype(np.min_scalar_type(position_depths.max()))[
            starts
        ]
        order = np.argsort(arc_depths, kind="stable")
        sources = (positions * ~is_cut_point)[starts[order]]
        labels = labels[order]
        ends = ends[order]

        distance = np.full(length + 1, math.inf)
        best_label = np.zeros(length + 1, np.int64)
        distance[0] = 0.0
        level_offsets = run_boundaries(arc_depths[order]).tolist()
        for level in map(slice, level_offsets, level_offsets[1:]):
            source = sources[level]
            label = labels[level]
            end = ends[level]
            cost = distance[source] + self._weights(best_label[source], label)
            improved = (cost < distance[end]).nonzero()
            distance[end[improved]], best_label[end[improved]] = (
                cost[improved],
                label[improved],
            )

        on_path = is_cut_point.copy()
        cursors = np.flatnonzero(is_cut_point)[1:]
        while len(cursors):
            cursors = cursors - self._lengths[best_label[cursors]]
            cursors = cursors[~is_cut_point[cursors]]
            on_path[cursors] = True
        path_positions = np.flatnonzero(on_path)
        return path_positions[:-1], best_label[path_positions[1:]]


class Transducer:
    """The composition N ∘ L ∘ G. User-defined pieces are matched first, as standalone tokens."""

    def __init__(self, model: PieceModel) -> None:
        self._reserved_ids = _get_piece_ids(model, PieceKind.USER_DEFINED)
        self._reserved = _compile_longest_match_pattern(self._reserved_ids)
        self._normalise = Normaliser(model, self._reserved)
        self._lattice = Lattice(model)
        self._spans_words = any(
            " " in piece.lstrip(" ")
            for piece in _get_piece_ids(model, PieceKind.NORMAL)
        )
        self._recent = pa.record_batch(
            {"word": pa.array([], "string"), "ids": pa.array([], _PIECE_IDS_TYPE)}
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalised = list(map(self._normalise, texts))
        if not self._reserved:
            return self._encode_plain(normalised)
        split_texts = list(map(self._reserved.split, normalised))
        plain_ids = iter(
            self._encode_plain([part for parts in split_texts for part in parts[::2]])
        )
        for parts in split_texts:
            parts[::2] = (next(plain_ids).values for _ in parts[::2])
            parts[1::2] = ([self._reserved_ids[piece]] for piece in parts[1::2])
        return pa.array(map(np.concatenate, split_texts), _PIECE_IDS_TYPE)

    def _encode_plain(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text word by word, or as a whole if any piece can span a word boundary."""
        text_bytes = [text.encode() for text in texts]
        data = b"".join(text_bytes)
        text_offsets = np.cumsum([0, *map(len, text_bytes)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & (not self._spans_words)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )

        dict_encoded = words.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        id_offsets = ids_by_word.offsets.take(word_offsets.searchsorted(text_offsets))
        return pa.ListArray.from_arrays(id_offsets, ids_by_word.values)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the piece ids of distinct ``words``, caching the results of recent batches."""
        indices = (
            pc.index_in(words, self._recent["word"]).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(indices < 0)
        batches = [self._recent]
        for offset in range(0, len(uncached_words), _WORD_BATCH_SIZE):
            chunk = uncached_words.slice(offset, _WORD_BATCH_SIZE)
            batches.append(
                pa.record_batch({"word": chunk, "ids": self._lattice.encode(chunk)})
            )
        cache = pa.concat_batches(batches)
        indices[indices < 0] = np.arange(len(self._recent), len(cache))
        cache = cache.take(
            np.append(indices, np.delete(np.arange(len(cache)), indices))
        )
        cumulative_bytes = pc.binary_length(cache["word"]).to_numpy().cumsum()
        self._recent = cache.slice(0, cumulative_bytes.searchsorted(_MAX_CACHED_BYTES))
        return cache["ids"].slice(0, len(words))


class _TransitionCache:
    """Apply a (state, symbol) function to arrays, memoizing results in a fixed-size hash table."""

    def __init__(self, function: Callable[[int, int], float], dtype: type) -> None:
        self._function = function
        self._keys = np.full(1 << _TABLE_BITS, -1)
        self._values = np.zeros(1 << _TABLE_BITS, dtype)

    def __call__(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states << 32 | symbols
        slots = keys * 0x1E3779B97F4A7C15 >> (64 - _TABLE_BITS) & (1 << _TABLE_BITS) - 1
        values = self._values.take(slots)
        if len(misses := (self._keys.take(slots) != keys).nonzero()[0]):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = [
                self._function(*divmod(key, 1 << 32)) for key in unique_keys.tolist()
            ]
            values[misses] = np.take(computed, inverse)
            self._keys[slots[misses]] = keys[misses]
            self._values[slots[misses]] = values[misses]
        return values


def _trace_merges(scores: dict[str, float], piece: str) -> list[tuple[str, str, float]]:
    """Run BPE on ``piece`` and return (first symbol, last symbol, next merge score) for each step."""
    symbols, trace = list(piece), []
    while True:
        pair_scores = [
            scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        best_score = max(pair_scores, default=-math.inf)
        trace.append((symbols[0], symbols[-1], best_score))
        if best_score == -math.inf:
            return trace
        pos = pair_scores.index(best_score)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _get_piece_ids(model: PieceModel, kind: PieceKind) -> dict[str, int]:
    indexed_pieces = enumerate(model.pieces)
    return {
        piece.text.replace(SPACE_MARKER, " "): i
        for i, piece in indexed_pieces
        if piece.kind == kind
    }


def _decode_trie_offset(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


def _compile_longest_match_pattern(literals: Iterable[str]) -> re.Pattern | None:
    alternation = "|".join(map(re.escape, sorted(literals, key=len, reverse=True)))
    return re.compile(f"({alternation})") if alternation else None
