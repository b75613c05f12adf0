"""Tests for token alignments and pair counts against a byte-level reference on whole texts."""

import json
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rosterhouse.llm import queries
from rosterhouse.llm.byte_pairs import read_ranks
from rosterhouse.llm.token_alignment import index_links, pair_counts, score_documents
from rosterhouse.llm.token_links import Aligner, read_tokenizers
from tests.builders import settings
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u3000",
    "a",
    "the",
    "'s",
    "é",
    "🦜",
    "語",
    "12",
    "<s>",
    ".",
]


class ReferenceAligner:
    def __init__(self) -> None:
        files = read_tokenizers()
        self.a = Tokenizer.from_str(files.a)
        self.b = SentencePieceProcessor(model_proto=files.b)
        self.a.encode_special_tokens = True
        self.a_bytes = {rank: token for token, rank in read_ranks().items()}

    def b_bytes(self, piece_id: int) -> bytes:
        piece = self.b.id_to_piece(piece_id)
        is_byte = self.b.is_byte(piece_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def __call__(self, text: str | None) -> tuple[tuple, list[tuple]]:
        """Return the alignment statistics for a text and the token ID pair of each link."""
        text = text or ""
        a = self.a.encode(f" {text}", add_special_tokens=False).ids
        b = self.b.encode(text)
        token_bytes = [self.a_bytes[n] for n in a], [self.b_bytes(n) for n in b]
        if any(b"".join(side) != f" {text}".encode() for side in token_bytes):
            return (0, 0, 0, 0, ""), []
        byte_to_token = (
            [pos for pos, token in enumerate(side) for _ in token]
            for side in token_bytes
        )
        links = [link for link, _ in groupby(zip(*byte_to_token))]
        groups = []
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a[i]), str(b[j])
        serialized = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        return (len(a), len(b), len(groups), len(links), serialized), [
            (a[i], b[j]) for i, j in links
        ]


def brute_force_alignment(docs: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected document scores and token pair counts."""
    align = ReferenceAligner()
    max_doc_freq = defaultdict(int)
    aligned = [(doc_id, *align(text)) for doc_id, text in docs]
    doc_freq = Counter(pair for *_, links in aligned for pair in set(links))
    link_counts = Counter(pair for *_, links in aligned for pair in links)
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    is_best = {pair: count == max_doc_freq[pair[0]] for pair, count in doc_freq.items()}
    scored = [
        (doc_id, *stats, sum(map(is_best.get, links)), sum(map(doc_freq.get, links)))
        for doc_id, stats, links in aligned
    ]
    return scored, [
        (*pair, doc_freq[pair], link_counts[pair], is_best[pair]) for pair in doc_freq
    ]


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    texts += [None, "", " ", "a mark ▁ is lost", "<|endoftext|>\x00", "again " * 70_000]
    texts.append(random_text(rng, 20_000))
    return [*enumerate(texts), (None, "twice"), (7, "twice"), (7, "twice")]


@pytest.mark.parametrize("segment_words", [100, 10**6])
def test_scores_and_counts_match_brute_force_for_any_segment_size(spark, segment_words):
    input_rows = make_edge_case_documents()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        docs = with_clashing_columns(documents(spark, input_rows))
        index = index_links(docs, read_tokenizers(), segment_words=segment_words)
    expected_scores, expected_pairs = brute_force_alignment(input_rows)
    assert_same_rows(rows(score_documents(index)), expected_scores)
    assert_same_rows(rows(pair_counts(index)), expected_pairs)


def test_pair_in_all_documents_has_one_postings_row_per_segment(spark):
    docs = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS doc_id", "'the the the' AS text"
    )
    index = index_links(docs, read_tokenizers())
    assert index.postings.count() == 3
    scores = score_documents(index).groupBy("n_best", "count_sum").count()
    assert rows(scores) == [(3, 210_000, 70_000)]


def test_tokenizer_with_normalizer_receives_whole_texts():
    files = read_tokenizers()
    lowercase_config = json.dumps(
        json.loads(files.a) | {"normalizer": {"type": "Lowercase"}}
    )
    stats = Aligner(files._replace(a=lowercase_config))(
        pa.array(["two words", "Two words"])
    ).figures
    assert stats["n_groups"].to_pylist() == [2, 0]


def test_handles_input_without_tokens(spark):
    for input_rows in ([], [(1, None), (2, "")]):
        scored = score_documents(
            index_links(documents(spark, input_rows), read_tokenizers())
        )
        assert rows(scored) == [
            (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in input_rows
        ]


def test_query_matches_brute_force(spark, tiny_dir):
    scored, _ = brute_force_alignment(
        read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*stats, n_best, count_sum, groups and sha256(groups.encode()).hexdigest())
        for *stats, groups, n_best, count_sum in scored
    ]
    assert_same_rows(rows(queries.aligned_tokens(spark, tiny_dir)), expected)
