"""Tests for suffix arrays and substring deduplication against naive sorting and window counting."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterhouse.llm import queries, substring_dedup
from rosterhouse.llm.substring_dedup import remove_repeated_substrings
from rosterhouse.llm.suffix_array import adjacent_common_prefixes, sort_suffixes
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)


def brute_force_dedup(docs, window):
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        drop_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                drop_mask[i : i + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", drop_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, dropped in zip(text, drop_mask) if not dropped
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b"\x00\x01ab\xff"), min_size=8, max_size=80).map(bytes),
    st.integers(1, 8),
    st.randoms(),
)
def test_sorts_suffixes_and_computes_common_prefix_lengths(text, depth, rng):
    offsets = range(len(text) - depth + 1)
    starts = rng.sample(offsets, rng.randint(1, len(offsets)))
    order = sort_suffixes(text, np.array(starts), depth)
    prefixes = [text[i : i + depth] for i in order]
    assert sorted(order) == sorted(starts) and prefixes == sorted(prefixes)
    expected_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert adjacent_common_prefixes(text, order, depth).tolist() == expected_lengths


@pytest.mark.parametrize(
    ("window", "bucket_segments"), [(200, 4096), (40, 2), (3, 4096)]
)
def test_dedup_matches_brute_force(spark, window, bucket_segments):
    rng = random.Random(window)
    passage = random_text(rng, 90)
    text_to_split = random_text(rng, 80).encode()[:300].decode(errors="ignore")
    suffixes = [passage[rng.randrange(300) :] for _ in range(25)]
    texts = [
        *(random_text(rng, 20) + suffix + random_text(rng, 9) for suffix in suffixes),
        *(text_to_split, text_to_split[:140], text_to_split[140:]),
        *("z" * 200, "y" * 201, "xw" * 150, "é" * 199, "\x00\x01" * 120),
        random_text(rng, 15_000) + passage,
        *(None, "", "short"),
    ]
    duplicate = random_text(rng, 60)
    docs = [
        *enumerate(texts),
        (99, duplicate),
        (99, duplicate),
        (99, random_text(rng, 60)),
        (None, passage),
    ]
    result = remove_repeated_substrings(
        with_clashing_columns(documents(spark, docs)), window, bucket_segments
    )
    assert_same_rows(rows(result.drop("text")), brute_force_dedup(docs, window))


@pytest.mark.parametrize("bucket_segments", [0, 4096])
def test_removes_only_repeats_confirmed_by_suffix_array(
    spark, monkeypatch, bucket_segments
):
    def stub_common_prefixes(text, order, depth):
        return np.zeros(len(order) - 1)

    monkeypatch.setattr(
        substring_dedup, "adjacent_common_prefixes", stub_common_prefixes
    )
    duplicate_docs = documents(
        spark, enumerate([random_text(random.Random(1), 200)] * 5)
    )
    result = remove_repeated_substrings(duplicate_docs, bucket_segments=bucket_segments)
    assert rows(result.select("spans")) == [([],)] * 5


def test_split_multibyte_character_becomes_replacement_character(spark):
    result = remove_repeated_substrings(
        documents(spark, [(1, "abcé!"), (2, "abcè?")]), window=4
    )
    assert rows(result.select("doc_id", "text")) == [(1, "\ufffd!"), (2, "\ufffd?")]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, tiny_dir):
    docs = read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(docs, 200)
    ]
    assert_same_rows(rows(queries.repeated_substrings(spark, tiny_dir)), expected)
