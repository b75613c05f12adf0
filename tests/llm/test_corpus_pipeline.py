"""End-to-end tests for the corpus pipeline on documents with injected data quality issues."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from rosterhouse.llm.tokenization import read_model
from rosterhouse.runtime import materialize
from tests.llm.corpus import random_text, with_clashing_columns


def write_corpus(data_dir, texts: dict, toxic_ids: set) -> str:
    columns = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(
            ["web" if n % 3 else None for n in range(len(texts))], pa.string()
        ),
        "n_chars": pa.array([len(text or "") for text in texts.values()], pa.int64()),
    }
    toxic_flags = pa.array([int(doc_id in toxic_ids) for doc_id in texts], pa.int32())
    labels = {"doc_id": columns["doc_id"], "toxic": toxic_flags}
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(7)
    texts = {n: random_text(rng, 100) for n in range(240)}
    # The toxic term is made up for this test.
    toxic = {n: f"{texts[n]} {'vexwump' if n else 'v3xwuuump'}" for n in range(30)}
    clean = {n: text for n, text in texts.items() if n not in toxic}
    injected = {
        300: f"{texts[50]}\nits own line",
        301: f"{texts[51]} more",
        302: None,
        None: "x",
    }
    data_dir = write_corpus(tmp_path, texts | toxic | injected, set(toxic) - {0})

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_clashing_columns(docs), data_dir))
        results[name] = docs.collect()

    def get_stage_texts(stage_name):
        return {row.doc_id: row.text for row in results[stage_name]}

    assert get_stage_texts("toxicity") == clean | injected
    expected_texts = clean | injected | {300: "its own line", 302: ""}
    assert get_stage_texts("line_dedup") == expected_texts
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    del expected_texts[301]
    assert get_stage_texts("jaccard_join") == expected_texts

    word_counts = Counter()
    for row in results["source_mix"]:
        word_counts[row.source] += len(row.text.split())
    assert word_counts[None] / word_counts["web"] == pytest.approx(2, rel=0.02)
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    decoded = Counter(
        tokenizer.decode(row.piece_ids) for row in results["sentencepiece"]
    )
    assert decoded == Counter(
        expected_texts[row.doc_id] for row in results["source_mix"]
    )
    assert all(row.round_trip for row in results["sentencepiece"])


def test_deduplicates_very_long_document(spark, tmp_path):
    text = random_text(random.Random(8), 100_000)
    data_dir = write_corpus(tmp_path, {1: text}, set())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs, counts = docs.union(docs), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        counts.append(docs.count())
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    assert (
        counts == [2, 2, 1, 1, 1] and tokenizer.decode(docs.first().piece_ids) == text
    )


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, {}, set()))
    assert "piece_ids" in result.columns and result.isEmpty()
