"""Laying two tokenizations of the same texts side by side, for one batch of a task.

A is a byte-level BPE tokenizer and B a SentencePiece model. Offsets at which a token of each ends
cut a text into *groups*. A *link* is an A token and a B token whose bytes overlap.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import batched
from operator import invert
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterhouse.llm.piece_model import PieceKind, Piece, PieceModel, parse_model
from rosterhouse.llm.piece_transducer import SPACE_MARKER
from rosterhouse.llm.text_parts import split_texts, string_buffers

# The most that remembered encodings may take, and about what an entry and each character of it do.
_CACHE_BYTES = 120_000_000
_ENTRY_BYTES = 140
_CHARACTER_BYTES = 5
_PART_BATCH_SIZE = 512


class TokenizerPair(NamedTuple):
    """The contents of a byte-level ``tokenizer.json`` (A) and of a SentencePiece model (B)."""

    a: str
    b: bytes


def read_tokenizers(
    a_path: str | None = None, b_path: str | None = None
) -> TokenizerPair:
    """By default, ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    a = Path(a_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    b = Path(b_path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return TokenizerPair(a.read_text("utf-8"), b.read_bytes())


class Alignment(NamedTuple):
    """A row of ``figures`` per text, and the ``a_ids`` and ``b_ids`` of all links, text by text."""

    figures: pa.RecordBatch
    a_ids: np.ndarray
    b_ids: np.ndarray


class _Tokens(NamedTuple):
    """The ``ids`` of all texts in a row, the byte at which each ``ends``, and the texts' bounds."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Aligner:
    """Tokenizes texts both ways. Where neither tokenizer looks across words, each is done once."""

    def __init__(self, files: TokenizerPair) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(files.a)
        self._b = SentencePieceProcessor(model_proto=files.b)
        self._a.encode_special_tokens = True
        model = parse_model(files.b)
        spellings = _byte_level_token_bytes(self._a), list(
            map(_piece_to_bytes, model.pieces)
        )
        self._spellings = [pa.array(side, pa.binary()) for side in spellings]
        self._lengths = [np.array(list(map(len, side))) for side in spellings]
        most = max(map(len, self._spellings))
        self._labels = pa.array(
            f"{number}{mark}" for number in range(most) for mark in ",|;"
        )
        self._by_word = _supports_per_word_tokenization(json.loads(files.a), model)
        self._known, self._known_bytes = {}, 0

    def __call__(self, texts: pa.Array) -> Alignment:
        a, b = self._tokenize(texts)
        # A link ends wherever a token of either side ends, and a group where one of each does.
        marks = np.zeros(a.ends[-1] + 1 if len(a.ids) else 0, np.uint8)
        marks[a.ends] = 1
        marks[b.ends] |= 2
        link_ends = np.flatnonzero(marks)
        a_stops = marks[link_ends] & 1
        b_stops = marks[link_ends] >> 1
        text_bounds = np.append(0, a.ends)[a.bounds]
        group_ends = link_ends[(a_stops & b_stops) > 0]
        figures = {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(np.searchsorted(group_ends, text_bounds, "right")),
            "n_links": np.diff(np.searchsorted(link_ends, text_bounds, "right")),
            "groups": self._spelt_groups(a, b, marks[a.ends] == 3, marks[b.ends] == 3),
        }
        linked = (
            a.ids[_exclusive_prefix_sum(a_stops)],
            b.ids[_exclusive_prefix_sum(b_stops)],
        )
        return Alignment(pa.record_batch(figures), *linked)

    def _tokenize(self, texts: pa.Array) -> Iterator[_Tokens]:
        spaced = pc.binary_join_element_wise(
            " ", texts.cast(pa.string()).fill_null(""), ""
        )
        coded, first_parts = split_texts(spaced, self._by_word)
        offsets, data = string_buffers(
            self._packed(coded.dictionary.to_pylist()).take(coded.indices)
        )
        both = data.view(np.int32)
        bounds = offsets[first_parts] // 4
        a_bounds = np.append(0, np.cumsum(both >= 0))[bounds]
        sides = [(both[both >= 0], a_bounds), (~both[both < 0], bounds - a_bounds)]

        is_sound = np.ones(len(texts), bool)
        for (ids, bounds), spellings in zip(sides, self._spellings):
            spelt = pc.binary_join(
                pa.ListArray.from_arrays(bounds, spellings.take(ids)), b""
            )
            is_sound &= pc.equal(spelt, spaced.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )

        for (ids, bounds), lengths in zip(sides, self._lengths):
            kept = ids[np.repeat(is_sound, np.diff(bounds))]
            counts = np.diff(bounds) * is_sound
            yield _Tokens(kept, lengths[kept].cumsum(), np.append(0, counts.cumsum()))

    def _packed(self, parts: list[str]) -> pa.Array:
        """For each text that begins with a space: its A ids, then the complements of its B ids."""
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        for new in batched(
            (part for part in parts if part not in self._known), _PART_BATCH_SIZE
        ):
            by_a = self._a.encode_batch_fast(list(new), add_special_tokens=False)
            by_b = self._b.encode([part[1:] for part in new], num_threads=1)
            for part, a, b in zip(new, by_a, by_b):
                self._known[part] = array("i", [*a.ids, *map(invert, b)]).tobytes()
            self._known_bytes += _ENTRY_BYTES * len(new) + _CHARACTER_BYTES * sum(
                map(len, new)
            )
        return pa.array(list(map(self._known.get, parts)), pa.binary())

    def _spelt_groups(
        self, a: _Tokens, b: _Tokens, a_closes: np.ndarray, b_closes: np.ndarray
    ) -> pa.Array:
        """Each text as ``a1,a2|b1;a3|b2,b3``, given which tokens close their group."""
        a_through = np.flatnonzero(a_closes) + 1
        b_through = np.flatnonzero(b_closes) + 1
        labels = np.empty(len(a.ids) + len(b.ids), np.int32)
        a_places = (
            np.arange(len(a.ids))
            + np.append(0, b_through)[_exclusive_prefix_sum(a_closes)]
        )
        labels[a_places] = 3 * a.ids + a_closes
        labels[np.arange(len(b.ids)) + a_through[_exclusive_prefix_sum(b_closes)]] = (
            3 * b.ids + 2 * b_closes
        )
        by_text = pa.ListArray.from_arrays(
            a.bounds + b.bounds, self._labels.take(labels)
        )
        return pc.ascii_rtrim(pc.binary_join(by_text, ""), ";")


def _exclusive_prefix_sum(flags: np.ndarray) -> np.ndarray:
    """For each place, how many of the flags before it are set."""
    return flags.cumsum(dtype=np.int64) - flags


def _supports_per_word_tokenization(a: dict, b: PieceModel) -> bool:
    """Whether both leave text as it is, and begin a new token at the space before each word."""
    splitter = a["pre_tokenizer"] or {}
    splits = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    rewrites = a["normalizer"] or b.character_map or b.squeezes_spaces
    spans_words = any(
        re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text) for piece in b.pieces
    )
    has_phrases = any(not token["special"] for token in a["added_tokens"])
    return splits and b.merges_pairs and not (rewrites or spans_words or has_phrases)


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Visible Latin-1 characters stand for themselves, and those from U+0100 on for the rest."""
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_bytes = dict(enumerate(hidden, 0x100))
    entries = (
        tokenizer.id_to_token(number) or ""
        for number in range(tokenizer.get_vocab_size())
    )
    return [entry.translate(to_bytes).encode("latin-1", "replace") for entry in entries]


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return piece.text.replace(SPACE_MARKER, " ").encode()
