"""Tests for transducer parity with SentencePiece and lossless encode/decode round trips."""

import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterhouse.llm import queries
from rosterhouse.llm.piece_model import PieceKind, parse_model
from rosterhouse.llm.piece_transducer import Transducer
from rosterhouse.llm.tokenization import decode, encode, read_model
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"abet   \n\t▁éﬁ①Ａ́ \x00😀梦",
    "the",
    "ing",
    "aaaa",
    "<s>",
    "<mask>",
    "<0x41>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
)


def field(number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def unigram_model() -> bytes:
    """Build a toy model with Unicode normalisation, a user-defined piece and no byte fallback."""
    costs = {
        "▁": 2,
        "a": 3,
        "b": 3,
        "e": 3,
        "t": 3,
        "h": 4,
        "aa": 4,
        "ab": 7,
        "▁the": 5,
        "he": 2,
    }
    pieces = [("<unk>", 0, PieceKind.UNKNOWN), ("<s>", 0, PieceKind.CONTROL)]
    pieces.append(("<mask>", 0, PieceKind.USER_DEFINED))
    pieces += [
        (text, -cost, PieceKind.NORMAL)
        for text, cost in {**costs, "fi": 3, "é": 5}.items()
    ]
    piece_protos = (
        field(1, t.encode()) + field(2, float(s)) + field(3, kind)
        for t, s, kind in pieces
    )
    normalizer_spec = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_model_proto()
    whitespace_options = field(3, field(3, 1) + field(4, 1) + field(5, 1))
    return (
        b"".join(field(1, piece) for piece in piece_protos)
        + normalizer_spec
        + whitespace_options
    )


@pytest.fixture(scope="module", params=[read_model, unigram_model])
def both(request):
    model = request.param()
    return Transducer(parse_model(model)), sentencepiece.SentencePieceProcessor(
        model_proto=model
    )


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_transducer_encoding_matches_sentencepiece(both, texts):
    transducer, reference = both
    assert transducer.encode(texts).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_edge_case_texts_round_trip(spark, library):
    texts = [None, "", " ", "  two  spaces ", "<s>\x00😀\r\n", "a" * 20_001, " " * 100]
    texts += ["twice", "twice", random_text(random.Random(0), 30_000)]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    result = decode(encode(docs, read_model()), read_model())
    assert result.columns == [*docs.columns, "piece_ids", "round_trip", "decoded"]
    expected = [(text, library.encode(text or ""), text or "") for text in texts]
    assert_same_rows(rows(result.select("text", "piece_ids", "decoded")), expected)


def test_text_with_word_boundary_marker_fails_round_trip_check(spark):
    encoded = encode(
        documents(spark, [(1, "a▁b"), (2, "a b"), (3, None)]), read_model()
    )
    assert rows(encoded.select("doc_id", "round_trip")) == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(4)
    id_pool = [0, 1, 2, 35, 198, 172, 229, 153, 259, 272, 28705, 31999]
    id_sequences = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(400)]
    expected = [(ids, library.decode(ids)) for ids in id_sequences]
    expected += [(None, ""), ([None, -1, 32_000], library.decode([0, 0, 0]))]
    ids_df = spark.createDataFrame(
        [(ids,) for ids, _ in expected], "piece_ids array<int>"
    )
    assert_same_rows(rows(decode(ids_df, read_model())), expected)


def test_handles_empty_input_and_rejects_unsupported_model(spark):
    assert queries.with_validated_pieces(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="BPE and unigram"):
        parse_model(read_model() + field(2, field(3, 4)))


def test_query_encodes_once_and_matches_sentencepiece(spark, small_dir, library):
    result = queries.tokenized_documents(spark, small_dir)
    plan = get_executed_plan(result)
    assert plan.count("shortest_paths(") == 1 and "Exchange" not in plan
    docs = read_sample_rows(small_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, library.encode(text)) for doc_id, text in docs]
    assert rows(result) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(encoded)
    ]
