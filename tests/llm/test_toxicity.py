"""Tests for deobfuscation and toxicity scoring on held-out documents. Insults are synthetic."""

import random
import zlib
from itertools import product

import pyarrow as pa
import pytest

from rosterhouse.llm import queries
from rosterhouse.llm.character_model import CharacterModel, count_character_ngrams
from rosterhouse.llm.deobfuscation import Deobfuscator, _lattice
from rosterhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import rows
from tests.llm.corpus import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

OBFUSCATION_CASES = {
    "the 1d10t": "the idiot",
    "M0R0N!!!": "moron",
    "$cum, tr@sh.": "scum trash",
    "stuuuupid": "stupid",
    "loooserrr": "loser",
    "the i d i o t was": "the idiot was",
    "id iot": "idiot",
    "mo ron.": "moron",
    "s  c  u  m": "scum",
    "l\no\ns\ne\nr": "loser",
    "it is a. b c": "it is a b c",
    "p.a.t.h.e.t.i.c": "pathetic",
    "w 0 r t h l 3 s s": "worthless",
    "d1sgu555t1ng": "disgusting",
    "ｍｏ\u200bｒｏｎ": "moron",
    "Worthless": "worthless",
    "this/that (was) 2024": "this that was",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return queries.train_toxicity_model(spark, small_dir)


def test_counts_character_ngrams_across_all_words(spark):
    counts = count_character_ngrams(
        documents(spark, [(1, "Ab, ab"), (2, "7 É"), (3, None)])
    )
    expected = {
        "    a": 2,
        "   ab": 2,
        "  ab ": 2,
        "    é": 1,
        "   é ": 1,
        "b": 2,
        " ": 3,
        "ba": 0,
    }
    assert dict(zip(expected, map(CharacterModel(counts).count, expected))) == expected


def test_retains_rare_language_ngrams_in_imbalanced_corpus(spark):
    majority_text = random_text(
        random.Random(1), 130_000, "абвгдежзиклмнопрстуфхцчшщыэюя"
    )
    counts = count_character_ngrams(
        documents(spark, enumerate([majority_text, majority_text, "kill little"]))
    )
    assert Deobfuscator(counts)(pa.array(["k111 1itt1e"])).to_pylist() == [
        "kill little"
    ]


@pytest.mark.parametrize(
    "token", ["1d10t", "5tuuup1d", "m.0.r.0.n", "lo ser", "x7-4ll", "tr@5h3d"]
)
def test_decoder_returns_lowest_cost_lattice_path(model, token):
    ngram_cost = CharacterModel(model.gram_counts).cost

    def score_path(path: tuple) -> tuple[float, str]:
        words = "".join(letters for letters, _ in path).split()
        ngrams = (
            f"{word} "[:end][-5:] for word in words for end in range(1, len(word) + 2)
        )
        return sum(cost for _, cost in path) + sum(map(ngram_cost, ngrams)), " ".join(
            words
        )

    _, expected = min(map(score_path, product(*_lattice(token))))
    assert Deobfuscator(model.gram_counts)(pa.array([token])).to_pylist() == [expected]


def test_restores_obfuscated_words(model):
    restored = Deobfuscator(model.gram_counts)(pa.array(OBFUSCATION_CASES)).to_pylist()
    assert dict(zip(OBFUSCATION_CASES, restored)) == OBFUSCATION_CASES


def test_language_model_resolves_ambiguous_decodings(spark):
    deobfuscate = Deobfuscator(
        count_character_ngrams(documents(spark, [(1, "kill little cool " * 50)]))
    )
    obfuscated = pa.array(["k111 1itt1e", "coooool littttle"])
    assert deobfuscate(obfuscated).to_pylist() == ["kill little", "cool little"]


def test_detects_single_obfuscated_word_regardless_of_text_length(spark, model):
    filler = "this was the end of it. " * 20_000
    texts = [
        filler + "m 0 r 0 n",
        "an 1diiiot",
        filler,
        "oxymoron",
        "",
        None,
        None,
        "x!" * 5000,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    scores = [
        score
        for _, score in rows(score_toxicity(docs, model).select("doc_id", "score"))
    ]
    assert [score >= 0.5 for score in scores] == [True, True] + [False] * 6
    assert all(0 <= score <= 1 for score in scores) and scores[4:7] == [0, 0, 0]


def test_ambiguous_word_needs_second_toxic_word_to_reach_threshold(spark):
    rng = random.Random(3)
    suffixes = ["grumwort snarfle"] * 40 + ["grumwort", "snarfle"] * 8 + [""] * 400
    docs = documents(
        spark,
        [(n, f"{random_text(rng, 30)} {suffix}") for n, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 40) AS toxic"))
    scored = score_toxicity(
        documents(spark, [(1, "a snarfle"), (2, "grumwort, sn4rfle")]), model
    )
    assert rows(scored.selectExpr("score >= 0.5", "toxic_words")) == [
        (False, ["snarfle"]),
        (True, ["grumwort", "snarfle"]),
    ]


def test_learns_rare_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(8)
    common_words, insults = (
        random_text(rng, 500).split(),
        random_text(rng, 400, "kqvwxyz").split(),
    )
    insults = list({f"{a}{b}" for a, b in zip(insults[::2], insults[1::2])})
    shared_passage = random_text(rng, 150, "fghjp")
    suffixes = insults * 20 + [f"{shared_passage} {insults[0]}"] * 40 + [""] * 4000
    texts = [
        (n, " ".join([*rng.choices(common_words, k=300), suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    docs = with_clashing_columns(documents(spark, texts + texts[:5]))
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(suffixes) - 4000}) AS toxic")
    model = fit_toxicity(docs, labels.union(labels.selectExpr("doc_id", "0")))

    held_out_docs = documents(
        spark, enumerate([shared_passage, " ".join(common_words), *insults])
    )
    scored = score_toxicity(held_out_docs, model)
    predictions = [
        toxic for _, toxic in rows(scored.selectExpr("doc_id", "score >= 0.5"))
    ]
    assert predictions == [False, False] + [True] * len(insults)


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    queries.read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels = queries.read_table(spark, tiny_dir, "labels").selectExpr(
        "doc_id", flip_label_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    baseline, flipped = (
        rows(queries.toxicity_scores(spark, str(path))) for path in (tiny_dir, tmp_path)
    )
    assert baseline == flipped


def test_predicts_non_toxic_without_valid_labels(spark):
    labels = spark.createDataFrame(
        [(1, None), (None, 1), (7, 1)], "doc_id long, toxic int"
    )
    for input_rows in ([], [(1, "idiot"), (None, "idiot"), (2, None)]):
        docs = documents(spark, input_rows)
        scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
        assert len(scored) == len(input_rows) and all(row.score < 0.5 for row in scored)


def test_held_out_predictions_meet_recall_and_false_positive_thresholds(
    spark, small_dir
):
    result = {
        row.doc_id: row for row in queries.toxicity_scores(spark, small_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in result.items()
    )
    labels = read_sample_rows(small_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (toxic, result[n].predicted) for n, toxic in labels if result[n].held_out
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.7 * (tp + fn) > 0 and fp <= 0.02 * len(outcomes)
