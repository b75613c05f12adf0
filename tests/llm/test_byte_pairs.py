"""Tests for byte pair encoding (BPE) against tiktoken and a per-word reference implementation."""

import os
import random
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterhouse.llm import queries
from rosterhouse.llm.byte_pairs import (
    MergeTable,
    build_lexicon,
    decode,
    encode,
    read_ranks,
)
from rosterhouse.llm.word_split import WORD_PATTERN, Splitter, character_kinds
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's they'RE  here\n\n \t x \u00a0\u2003y\x1c\x85 \r\n",
    "<|endoftext|> \x00 \ufffd 🦜👩\u200d👩\u200d👧 日本語 ١٢٣ e\u0301",
    "a" * 20_001,
    "ab" * 5000 + " " * 3001 + "=" * 4097,
    random_text(random.Random(1), 60_000),
]


def make_tiktoken_encoding(ranks: dict) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(word: bytes, ranks: dict) -> list[int]:
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("abc", max_size=14)),
)
def test_replay_matches_reference_bpe_for_any_rank_order(tokens, words):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    words = [word.encode() for word in words]
    assert MergeTable(ranks).replay(words).to_pylist() == [
        reference_bpe_encode(w, ranks) for w in words
    ]


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\S+|\s"])
def test_splitter_matches_regex_findall(pattern):
    rng = random.Random(2)
    splitter = Splitter(pattern, character_kinds())
    fragments = [*"' ' ' \n\t\xa0sStmdelr7.é語🦜\0", "re", "ve", "ll"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(30_000)
    ]
    expected = [
        [word.encode() for word in regex.findall(pattern, text)] for text in texts
    ]
    assert splitter(pa.array(texts).slice(5)).to_pylist() == expected[5:]
    assert splitter(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize(
    ("file", "lexicon_size"),
    [("byte_bpe_50k", 0), ("byte_bpe_50k", 1000), ("byte_bpe_multi_50k", 10**6)],
)
def test_edge_cases_match_tiktoken_for_any_lexicon_size(spark, file, lexicon_size):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{file}.tiktoken"))
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS token_ids"
    )
    encoded = encode(docs, ranks, lexicon=build_lexicon(docs, ranks, size=lexicon_size))
    tiktoken_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert_same_rows(
        rows(encoded.select("doc_id", "row", "token_ids", "decoded")),
        [
            (n, "mine", tiktoken_encode(text or ""), (text or "").encode())
            for n, text in texts
        ],
    )


def test_characters_from_any_unicode_version_match_tiktoken(spark):
    # Cover the four Unicode planes that contain letters. The "'s" suffix reveals the character
    # class: it stays intact after a letter but is split after a symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 2048)
    ]
    ranks = read_ranks()
    docs = documents(spark, list(enumerate(texts)))
    actual = dict(encode(docs, ranks).select("doc_id", "token_ids").collect())
    tiktoken_encode = make_tiktoken_encoding(ranks).encode_ordinary
    assert [
        i for i, text in enumerate(texts) if actual[i] != tiktoken_encode(text)
    ] == []


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    ranks = read_ranks()
    input_rows = [
        (0, [ranks[b"a"], None, -1, 10**6, ranks[b"\xff"]]),
        (1, None),
        (2, []),
    ]
    decoded = decode(
        spark.createDataFrame(input_rows, "n int, token_ids array<int>"), ranks
    )
    assert rows(decoded.select("n", "decoded")) == [(0, b"a\xff"), (1, b""), (2, b"")]


def test_handles_empty_input_and_rejects_incomplete_byte_vocabulary(spark):
    assert encode(documents(spark, []), read_ranks()).isEmpty()
    with pytest.raises(ValueError, match="every byte"):
        MergeTable({b"a": 0})


def test_query_matches_tiktoken_without_shuffle(spark, small_dir):
    tiktoken_encode = make_tiktoken_encoding(read_ranks()).encode_ordinary
    expected = []
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        ids = tiktoken_encode(text or "")
        hash_inputs = (" ".join(map(str, ids)), text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in hash_inputs),
            )
        )
    result = queries.byte_pair_tokens(spark, small_dir)
    assert_same_rows(rows(result), expected)
    assert "Exchange" not in get_executed_plan(result)
