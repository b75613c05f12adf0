"""A character n-gram language model of a whole corpus, stored in fixed-size tables.

N-grams of every order are counted in a count-min sketch. Each n-gram hashes to one slot in each of
two rows, and its estimate is the smaller value, which limits the error from hash collisions.
"""

import math
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr

from rosterhouse.llm.columns import text_or_empty
from rosterhouse.llm.tasks import configure_task_session

# An n-gram packs five characters into one integer, 12 bits each. Zero marks a word boundary.
ORDER, _BITS = 5, 12
_CODE_POINTS = 1 << 16
_FIRST_ROW, _SECOND_ROW = 1_999_993, 1_899_983
# Per n-gram: its count, its count as a context, and the number of distinct following characters.
_STAT_NAMES = ("count", "total", "variety")


def count_character_ngrams(docs: DataFrame) -> pa.Table:
    """Count character n-grams in the words of ``docs`` and return the non-empty sketch slots.

    Words are lowercased runs of letters.
    """
    configure_task_session(docs.sparkSession)
    batch_counts = docs.select(text_or_empty()).mapInArrow(
        _count_batch_ngrams, "gram long, count long"
    )
    max_order_counts = batch_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    all_order_counts = (
        max_order_counts.withColumn("length", expr(f"explode(sequence(1, {ORDER}))"))
        .groupBy("length", expr(f"gram & shiftleft(1L, {_BITS} * length) - 1 AS gram"))
        .agg(F.sum("count").alias("count"))
    )
    with_contexts = all_order_counts.selectExpr(
        f"""stack(2, length, gram, count, 0L, 0L,
                  length - 1, shiftright(gram, {_BITS}), 0L, count, 1L)"""
    ).toDF("length", "gram", *_STAT_NAMES)
    slots = explode(
        array(*_hash_to_slots(col("gram"), col("length"))).cast("array<int>")
    )
    by_slot = with_contexts.withColumn("slot", slots).groupBy("slot")
    return by_slot.agg(
        *(F.sum(name).cast("float").alias(name) for name in _STAT_NAMES)
    ).toArrow()


class CharacterModel:
    """Scores a character given up to four preceding ones in its word, with Witten-Bell smoothing."""

    def __init__(self, ngram_counts: pa.Table) -> None:
        tables = np.zeros((len(_STAT_NAMES), _FIRST_ROW + _SECOND_ROW), np.float32)
        tables[:, ngram_counts["slot"].to_numpy()] = [
            ngram_counts[n].to_numpy() for n in _STAT_NAMES
        ]
        self._counts, self._totals, self._varieties = map(memoryview, tables)

    def count(self, characters: str) -> float:
        """Estimate the count of an n-gram of up to five characters. A space is a word boundary."""
        return _count_min_estimate(
            self._counts, _encode_ngram(characters), len(characters)
        )

    def cost(self, characters: str) -> float:
        ngram = _encode_ngram(characters)
        probability = 1 / 256
        for length in range(ORDER):
            suffix = ngram & (1 << _BITS * (length + 1)) - 1
            num_successors = _count_min_estimate(
                self._varieties, suffix >> _BITS, length
            )
            if not num_successors:
                break
            total = _count_min_estimate(self._totals, suffix >> _BITS, length)
            count = min(_count_min_estimate(self._counts, suffix, length + 1), total)
            probability = (count + num_successors * probability) / (
                total + num_successors
            )
        return -math.log(probability)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFKC normalization and lowercase the texts."""
    normalized = (
        unicodedata.normalize("NFKC", text).lower() for text in texts.to_pylist()
    )
    return pa.array(normalized, pa.string())


def _hash_to_slots[N: (int, Column)](ngram: N, length: N) -> tuple[N, N]:
    key = ngram * (ORDER + 1) + length
    return key % _FIRST_ROW, key % _SECOND_ROW + _FIRST_ROW


def _count_min_estimate(table: memoryview, ngram: int, length: int) -> float:
    first, second = _hash_to_slots(ngram, length)
    return min(table[first], table[second])


def _encode_ngram(characters: str) -> int:
    return reduce(
        lambda ngram, code: ngram << _BITS | code, map(_encode_character, characters)
    )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts for each batch, from its distinct tokens weighted by frequency."""
    codes = np.array(
        [_encode_character(chr(code_point)) for code_point in range(_CODE_POINTS)],
        np.uint16,
    )
    for batch in batches:
        tokenized = pc.utf8_split_whitespace(normalize_texts(batch[0]))
        tokens, counts = pc.value_counts(tokenized.flatten()).flatten()
        text = " ".join([" " * (ORDER - 2), *tokens.to_pylist(), ""])
        encoded = codes.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        ngrams = np.zeros(len(encoded) - ORDER + 1, np.int64)
        for offset in range(ORDER):
            ngrams <<= _BITS
            ngrams |= encoded[offset : offset + len(ngrams)]
            if offset < ORDER - 1:
                # Reset the context at word boundaries.
                ngrams *= encoded[offset : offset + len(ngrams)] > 0
        dict_encoded = pa.array(ngrams).dictionary_encode()
        weights = np.repeat(counts.to_numpy(), pc.utf8_length(tokens).to_numpy() + 1)
        totals = np.bincount(dict_encoded.indices.to_numpy(), weights).astype(np.int64)
        ngram_counts = pa.record_batch(
            {"gram": dict_encoded.dictionary, "count": totals}
        )
        yield ngram_counts.filter(pc.not_equal(ngram_counts["gram"], 0))


def _encode_character(character: str) -> int:
    """Return a letter's 12-bit code, or 0 for anything else. Letters from U+0800 up share codes."""
    code_point = ord(character)
    if code_point >= _CODE_POINTS or unicodedata.category(character)[0] not in "LM":
        return 0
    return code_point if code_point < 0x800 else 0x800 | code_point & 0x7FF
