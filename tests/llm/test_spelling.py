"""Tests for spelling variant grouping against brute-force pairwise comparison of synthetic words."""

import random
from itertools import product

import pytest

from rosterhouse.llm import spelling
from tests.builders import make_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, with_clashing_columns


def make_word_counts_df(spark, counts):
    return with_clashing_columns(make_df(spark, "word string, n long", list(counts)))


def is_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_corrections(counts: dict[str, int]):
    neighbours = {
        word: [other for other in counts if is_one_edit(word, other)] for word in counts
    }
    best = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbours.items()
        if others
    }
    corrections = {
        word: target
        for word, target in best.items()
        if counts[target] >= 5 * counts[word]
    }
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )


@pytest.mark.parametrize("block_words", [2, 256])
def test_groups_match_brute_force_for_any_block_size(spark, block_words):
    rng = random.Random(block_words)
    words = [
        "".join(rng.choices("aab\0é🦜\uffff", k=rng.randint(0, 6))) for _ in range(700)
    ]
    words += ["x" * 3000 + suffix for suffix in ("", "x", "y", "yy")]
    words += [f"same{chr(code_point)}end" for code_point in range(0x4E00, 0x4E20)]
    counts = {word: 5 ** rng.randint(0, 6) for word in words}
    result = spelling.group_variants(
        make_word_counts_df(spark, counts.items()), block_words=block_words
    )
    assert_same_rows(rows(result), brute_force_corrections(counts))


def test_handles_long_chains_ties_nulls_and_duplicate_rows(spark):
    chain = {"a" * length: 5**length for length in range(1, 12)}
    tied = {"colour": 2, "colous": 10, "colout": 10}
    input_rows = [
        *chain.items(),
        ("colour", 1),
        ("colour", 1),
        ("colous", 10),
        ("colout", 10),
    ]
    result = rows(
        spelling.group_variants(
            make_word_counts_df(spark, [*input_rows, (None, 9), ("color", None)])
        )
    )
    assert_same_rows(result, brute_force_corrections(chain | tied))
    assert ("a", "aa", "a" * 11, 5, 1, 25) in result
    assert ("colour", "colous", "colous", 2, 2, 10) in result


def test_bucket_size_is_bounded_for_words_with_common_prefix(spark):
    words = ["sharedhalf" + "".join(suffix) for suffix in product("abcdef", repeat=4)]
    buckets = spelling._assign_buckets(
        make_word_counts_df(spark, ((word, 1) for word in words)), crowd=40
    )
    assert max(rows(buckets.select("members").distinct())) <= (40,)


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        (1, "Éclair's ÉCLAIR-short 12abcdefg"),
        (None, "abcdefg×"),
        (2, None),
        (3, ""),
    ]
    words_df = spelling.extract_words(
        with_clashing_columns(documents(spark, [*texts, texts[1]]))
    )
    assert rows(spelling.count_words(words_df, min_count=2)) == [
        ("abcdefg×", 2),
        ("Éclair", 2),
    ]


def test_handles_empty_input_and_rejects_ratio_allowing_cycles(spark):
    empty_df = spelling.count_words(spelling.extract_words(documents(spark, [])))
    assert spelling.group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        spelling.group_variants(empty_df, ratio=1)
