"""Pre-tokenization: split texts into the words that a byte-level vocabulary encodes separately."""

import sys
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from rosterhouse.llm.text_parts import string_buffers

# Split pattern of the 50k vocabularies: contractions, letters, digits, symbols or whitespace.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _BLANK = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Classify each code point as a symbol, letter, digit or whitespace, according to tiktoken.

    Python, ``regex`` and tiktoken each use their own Unicode version and disagree on thousands of
    recently added letters, so the classes come from tiktoken itself: encoding with a single-byte
    vocabulary retains only the characters that the pattern matches.
    """
    kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    all_characters = str(np.r_[:0xD800, 0xE000 : len(kinds)].astype("<u4"), "utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    for kind, pattern in ((_LETTER, r"\p{L}"), (_DIGIT, r"\p{N}"), (_BLANK, r"\s")):
        encoder = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        kinds[
            list(map(ord, bytes(encoder.encode_ordinary(all_characters)).decode()))
        ] = kind
    return kinds


class Splitter:
    """Split each text into a list of ``pattern`` matches, as bytes.

    ``WORD_PATTERN`` matches end where ``character_kinds`` changes, so matching is vectorised over
    the whole batch. Any other pattern falls back to ``regex``, which uses its own Unicode tables.
    """

    def __init__(self, pattern: str, kinds: np.ndarray) -> None:
        self._pattern = regex.compile(pattern)
        self._kinds = kinds

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._pattern.pattern != WORD_PATTERN:
            matches = list(map(self._pattern.findall, texts.to_pylist()))
            words = pa.array(chain.from_iterable(matches), pa.binary())
            return pa.ListArray.from_arrays(
                list(accumulate(map(len, matches), initial=0)), words
            )

        offsets, data = string_buffers(texts.cast(pa.string()))
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        word_offsets = char_offsets[
            self._word_starts(code_points, np.searchsorted(char_offsets, offsets))
        ]
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)

    def _word_starts(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask marking the start of each word and the end of the batch."""
        kinds = self._kinds[code_points]
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_starts] = True
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= kinds[1:] != kinds[:-1]

        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        whitespace_ends = np.flatnonzero(
            (kinds[:-1] == _BLANK) & is_start[1:-1] & ~is_text_boundary[1:-1]
        )
        is_start[whitespace_ends] = True
        is_start[whitespace_ends + 1] = code_points[whitespace_ends] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == ord(letter)]
            is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
        return is_start
