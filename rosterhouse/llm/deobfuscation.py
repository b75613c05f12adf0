"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each character of a token can be substituted or deleted
at a cost, as can the whitespace between short tokens. These alternatives form a lattice. The
Viterbi algorithm finds the decoding that minimizes the sum of the edit costs and its cost under
the corpus's character language model. All costs are negative log probabilities.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterhouse.llm.character_model import ORDER, CharacterModel, normalize_texts

# Maps each digit or symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "(": "c",
    "€": "e",
    "£": "l",
}

_LEET_COST = 2.0
# A word rarely ends at a digit or inside a run of spaced-out characters.
_UNLIKELY_END_COST = 4.0
# A doubled letter or a single symbol in a word is usually intentional. More than that usually is not.
_DOUBLED_CHAR_COST = 5.0
_ELONGATION_COST = 0.3
_EXTRA_SYMBOL_COST = 6.0
_SPACING_COST = 0.1
# A token up to this length whose cost as a standalone word exceeds this may be a word fragment.
_LONGEST_FRAGMENT, _FRAGMENT_COST = 4, 13.0

_MAX_CACHE_ENTRIES = 1 << 17
_MAX_CACHED_TOKEN_LENGTH = 64

# At the end of a token, these characters are never decoded as letters.
_TRAILING_PUNCTUATION = "!" + "".join(
    symbol for symbol in string.punctuation if symbol not in LEETSPEAK
)
_SPACED_CHARS_PATTERN = re.compile(r".(?:[\W_].){2,}+\W*")
_DOUBLED_CHAR_PATTERN = re.compile(r"(.)\1")
# Matches a possibly obfuscated character: a repeat of the previous one, or any non-letter.
_AMBIGUOUS_CHAR_PATTERN = re.compile(r"(?<=(.))\1|[\W\d_]")


class Deobfuscator:
    """Maps texts to their most likely decodings: lowercase words separated by single spaces.

    Each distinct token in a batch is processed once. A token whose lattice has only one path
    decodes to itself.
    """

    def __init__(self, ngram_counts: pa.Table) -> None:
        ngram_cost = lru_cache(_MAX_CACHE_ENTRIES)(CharacterModel(ngram_counts).cost)

        def cost_after(context: str, letters: str) -> float:
            cost = 0.0
            for letter in letters:
                context = context[1 - ORDER :] + letter
                cost += ngram_cost(context)
            return cost

        self._decode = partial(_viterbi_decode, cost_after)
        self._recall = lru_cache(_MAX_CACHE_ENTRIES)(self._decode)
        self._is_no_word = lru_cache(_MAX_CACHE_ENTRIES)(
            lambda token: cost_after("", f"{token} ") > _FRAGMENT_COST
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokenized = pc.utf8_split_whitespace(normalize_texts(texts))
        encoded = pc.utf8_rtrim(
            tokenized.values, _TRAILING_PUNCTUATION
        ).dictionary_encode()
        tokens = encoded.dictionary.to_pylist()
        token_ids = np.array(encoded.indices)
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        is_fragment = lengths <= _LONGEST_FRAGMENT
        is_fragment[is_fragment] = [
            self._is_no_word(tokens[i]) for i in is_fragment.nonzero()[0]
        ]
        is_last = pc.utf8_length(tokenized.values).to_numpy() > lengths[token_ids]
        is_last[tokenized.offsets.to_numpy()[1:] - 1] = True

        # Merge tokens separated by ambiguous spaces into one lattice, at the first token's position.
        ambiguous_spaces = _flag_ambiguous_spaces(
            lengths[token_ids], is_fragment[token_ids], is_last
        )
        empty_id = len(tokens)
        tokens.append("")
        for first, last in (
            np.flatnonzero(np.diff(ambiguous_spaces, prepend=False))
            .reshape(-1, 2)
            .tolist()
        ):
            tokens.append(
                " ".join(tokens[token_id] for token_id in token_ids[first : last + 1])
            )
            token_ids[first], token_ids[first + 1 : last + 1] = (
                len(tokens) - 1,
                empty_id,
            )

        decoded = pa.array(map(self._reading, tokens), pa.string())
        words = pa.ListArray.from_arrays(tokenized.offsets, decoded.take(token_ids))
        return pc.utf8_rtrim(pc.binary_join(words, ""), " ")

    def _reading(self, token: str) -> str:
        if token.isalpha() and not _DOUBLED_CHAR_PATTERN.search(token):
            return f"{token} "
        return (
            self._recall(token)
            if len(token) <= _MAX_CACHED_TOKEN_LENGTH
            else self._decode(token)
        )


def _viterbi_decode(cost_after: Callable[[str, str], float], token: str) -> str:
    """Return the best decoding of ``token`` with a space after each word, or "" if it has no letters.

    For each context, the best path so far is stored as its cost and a linked list of backpointers.
    """
    if not any(map(str.isalpha, token)):
        return ""
    states: dict[str, tuple[float, tuple | None]] = {"": (0.0, None)}
    for arcs in _lattice(token):
        next_states: dict[str, tuple[float, tuple | None]] = {}
        # Skip costs shared by all paths: a sole arc, and the later letters of a long arc.
        has_alternatives = len(states) > 1 or len(arcs) > 1
        for context, (path_cost, backpointer) in states.items():
            for letters, arc_cost in arcs:
                output = letters if context else letters.strip()
                cost = (
                    path_cost
                    + arc_cost
                    + (has_alternatives and cost_after(context, output[: ORDER - 1]))
                )
                next_context = (
                    "" if letters == " " else (context + letters)[1 - ORDER :]
                )
                if (
                    next_context not in next_states
                    or cost < next_states[next_context][0]
                ):
                    next_states[next_context] = (cost, (backpointer, output))
        states = next_states

    parts, (_, backpointer) = [], states[""]
    while backpointer:
        backpointer, part = backpointer
        parts.append(part)
    return "".join(reversed(parts))


def _lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate (output, cost) arcs for each step through ``token``.

    No word has the same character more than five times in a row, so further repeats are skipped.
    """
    spaced_match = _SPACED_CHARS_PATTERN.fullmatch(token)
    consumed = 0
    for match in _AMBIGUOUS_CHAR_PATTERN.finditer(token):
        pos, char = match.start(), match[0]
        if consumed < pos:
            yield [(token[consumed:pos], 0.0)]
        consumed = pos + 1
        if token.endswith(char * ORDER, 0, pos):
            continue
        if unicodedata.category(char)[0] in "LM":
            arcs = [(char, 0.0)]
        elif unicodedata.category(char) == "Cf":
            arcs = [("", 0.0)]
        else:
            arcs = [
                (" ", _UNLIKELY_END_COST if spaced_match or char.isdigit() else 0.0),
                ("", _SPACING_COST if spaced_match and pos % 2 else _EXTRA_SYMBOL_COST),
                *((letter, _LEET_COST) for letter in LEETSPEAK.get(char, "")),
            ]
        if match[1] == char:
            is_elongated = char * 3 in token[max(pos - 2, 0) : pos + 2]
            arcs.append(("", _ELONGATION_COST if is_elongated else _DOUBLED_CHAR_COST))
        yield arcs
    yield [(token[consumed:], 0.0)]
    yield [(" ", 0.0)]


def _flag_ambiguous_spaces(
    lengths: np.ndarray, is_fragment: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Flag each token whose trailing whitespace may have been inserted into a word.

    This applies within a run of three or more single characters, and between two short tokens when
    at least one is a fragment. A token that ``is_last`` in its clause or text is never flagged.
    """

    def flag_adjacent_pairs(flags: np.ndarray) -> np.ndarray:
        return flags & np.roll(flags, -1) & ~is_last

    single_char_pairs = flag_adjacent_pairs(lengths == 1)
    is_spaced = single_char_pairs & (
        np.roll(single_char_pairs, 1) | np.roll(single_char_pairs, -1)
    )
    is_short = (
        (lengths > 0)
        & (lengths <= _LONGEST_FRAGMENT)
        & ~(is_spaced | np.roll(is_spaced, 1))
    )
    return is_spaced | flag_adjacent_pairs(is_short) & (
        is_fragment | np.roll(is_fragment, -1)
    )
