"""Toxicity scoring for documents, after normalising leetspeak, spacing and repeated letters.

A single insult makes a document toxic regardless of its length, so the classifier is a noisy-OR:
each distinct word in the deobfuscated text has its own probability of making the document toxic,
estimated with Bayes' rule from the labelled examples that contain it. Insults often share a prefix,
so a *stem* whose words are mostly toxic raises their prior and is the fallback for unseen words.

Related texts share rare words, which would all appear toxic. Each toxic example's weight is
therefore split among its candidate words, in proportion to their toxic counts.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from rosterhouse.llm.character_model import count_character_ngrams
from rosterhouse.llm.columns import pack_columns, unpack_columns, text_or_empty
from rosterhouse.llm.deobfuscation import Deobfuscator
from rosterhouse.llm.tasks import cache_per_worker, configure_task_session
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.runtime import materialize

# Priors: the expected number of toxic words and stems, independent of vocabulary size, and the
# expected fraction of their occurrences that fall in toxic examples (purity).
_EXPECTED_WORDS, _WORD_PURITY = 15, 0.98
_EXPECTED_STEMS, _STEM_PURITY = 1, 0.85
# Purity of a word that also has benign uses. It takes two such words to make a text toxic.
_AMBIGUOUS_PURITY, _AMBIGUOUS_CHANCE = 0.8, 0.35
# A toxic example gives full weight to at most this many equally frequent candidate words.
_ATTRIBUTION_FACTOR = 8
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# Lower probabilities are treated as zero, since thousands of them would accumulate in a long text.
_MIN_PROBABILITY = 0.1

_SCORE_TYPE = pa.struct({"score": pa.float64(), "toxic_words": pa.list_(pa.string())})


@dataclass(frozen=True)
class ToxicityModel:
    """The language model's n-gram counts and the toxicity probability of each stem and word.

    Whole-word entries end in a space. Each word in a text is scored by its longest matching entry.
    """

    gram_counts: pa.Table
    chances: dict[str, float]


class _BackgroundStats(NamedTuple):
    """The base ``rate`` of word occurrences in toxic examples, and vocabulary size (``words``)."""

    rate: float
    words: int


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit the language model on all ``docs`` and the toxicity probabilities on the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Probabilities are fitted on at most
    ``max_examples`` labels, sampled by a hash of the id, which also bounds the model size. Nothing
    else is sampled or truncated, and texts of any length are read in full.

    Null ids, null labels and other columns are ignored. Duplicate rows and texts that are identical
    after deobfuscation count once, and conflicting labels for an id resolve to toxic. Unless both
    classes have examples, the model classifies nothing as toxic.
    """
    gram_counts = count_character_ngrams(docs)
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = materialize(_distinct_examples(restore_texts(labelled, gram_counts)))
    words = materialize(_count_words(examples))
    toxic, clean, vocab_size = words.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not toxic or not clean:
        return ToxicityModel(gram_counts, {})

    background = _BackgroundStats(toxic / (toxic + clean), vocab_size)
    stem_probs = materialize(_stem_probabilities(words, background))
    word_probs = _word_probabilities(
        words, stem_probs, _attribute_toxicity(words, examples, background), background
    )
    entries = stem_probs.select("entry", "chance").union(
        word_probs.select("entry", "chance")
    )
    return ToxicityModel(gram_counts, dict(entries.collect()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that each text is toxic, and its ``toxic_words``.

    Scoring uses only the text, without truncation; null or empty text scores 0. Returns one row per
    input row. Other columns pass through unless a new column has the same name.
    """
    get_scorer = cache_per_worker(
        configure_task_session(docs.sparkSession),
        lambda fields: _ToxicityScorer(**fields),
        vars(model),
    )

    @arrow_udf("struct<score: double, toxic_words: array<string>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        return get_scorer()(texts)

    scored = pack_columns(docs, text=text_or_empty()).select(
        "row", inline(array(score_texts("text")))
    )
    return unpack_columns(scored, score=col("score"), toxic_words=col("toxic_words"))


def restore_texts(docs: DataFrame, gram_counts: pa.Table) -> DataFrame:
    """Add or replace ``restored``, the most likely deobfuscated text (empty for null text)."""
    get_deobfuscator = cache_per_worker(
        configure_task_session(docs.sparkSession), Deobfuscator, gram_counts
    )

    @arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return get_deobfuscator()(texts)

    return docs.withColumn("restored", deobfuscate(text_or_empty()))


class _ToxicityScorer:
    def __init__(self, gram_counts: pa.Table, chances: dict[str, float]) -> None:
        self._restore = Deobfuscator(gram_counts)
        self._entries = ahocorasick.Automaton()
        for entry, prob in chances.items():
            self._entries.add_word(f" {entry}", (len(entry), prob))
        self._entries.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        restored = self._restore(texts).to_pylist()
        return pa.array((self._score(f" {text} ") for text in restored), _SCORE_TYPE)

    def _score(self, text: str) -> tuple[float, list[str]]:
        matches = self._entries.iter(text) if len(self._entries) else ()
        # Matches are ordered by end offset, so the last match for a word is the longest.
        prob_by_start = {end - length + 1: prob for end, (length, prob) in matches}
        word_probs = {
            text[i : text.index(" ", i)]: p for i, p in prob_by_start.items() if p
        }
        return 1.0 - math.prod(1 - prob for prob in word_probs.values()), sorted(
            word_probs
        )


def _distinct_examples(restored: DataFrame) -> DataFrame:
    """Return each deduplicated ``example`` with its ``toxic`` label and distinct ``words``."""
    words = "array_except(split(restored, ' '), array('')) AS words"
    examples = restored.selectExpr("md5(restored) AS example", "toxic", words)
    return examples.dropDuplicates(["example", "toxic"])


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    return (
        examples.select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(expr("count_if(toxic) AS toxic"), expr("count_if(NOT toxic) AS clean"))
        .withColumn("suspect", expr("toxic >= 19 * clean"))
    )


def _attribute_toxicity(
    words: DataFrame, examples: DataFrame, background: _BackgroundStats
) -> DataFrame:
    """Return words that score as toxic without a stem prior, on both raw and attributed counts."""
    is_candidate = (
        _toxicity_probability(_common_prior(background), background) > _MIN_PROBABILITY
    )
    candidates = materialize(words.where(is_candidate))
    occurrences = examples.where("toxic").select(
        "example", explode("words").alias("word")
    )
    share = (
        _ATTRIBUTION_FACTOR
        * col("toxic")
        / F.sum("toxic").over(Window.partitionBy("example"))
    )
    attributed_counts = (
        occurrences.join(broadcast_if_small(candidates), "word")
        .withColumn("share", least(share, lit(1.0)).cast("decimal(7,6)"))
        .groupBy("word", "clean", "suspect")
        .agg(F.sum("share").cast("double").alias("toxic"))
    )
    return candidates.join(attributed_counts.where(is_candidate), "word", "left_semi")


def _stem_probabilities(words: DataFrame, background: _BackgroundStats) -> DataFrame:
    """Return likely toxic stems, with a ``prior`` for their words and a ``chance`` for unseen ones.

    Evidence is counted per word rather than per occurrence, so one frequent benign word cannot rule
    out a stem. The probability for unseen words is estimated from words seen exactly once.
    """
    stem_counts = (
        _explode_stems(words)
        .groupBy("entry")
        .agg(
            expr("sum(if(suspect, least(toxic, 2), 0)) AS toxic"),
            expr("count_if(NOT suspect) AS clean"),
            expr("count_if(toxic + clean = 1) AS rare"),
            expr("count_if(toxic = 1 AND clean = 0) AS rare_toxic"),
        )
    )
    prior = lit(_EXPECTED_STEMS / (background.words + _EXPECTED_STEMS))
    posteriors = stem_counts.withColumn(
        "belief", _posterior(prior, _STEM_PURITY, background)
    )
    return posteriors.where("belief > 0.2 AND toxic > clean").withColumns(
        {
            "prior": expr("belief * toxic / (toxic + clean + 1)"),
            "chance": expr("belief * (rare_toxic + 0.3D) / (rare + 1)"),
        }
    )


def _word_probabilities(
    words: DataFrame,
    stems: DataFrame,
    attributed_words: DataFrame,
    background: _BackgroundStats,
) -> DataFrame:
    """Compute ``chance`` for each word that is in ``attributed_words`` or has a toxic stem."""
    stem_matches = _explode_stems(words).join(
        broadcast_if_small(stems.select("entry", "prior")), "entry"
    )
    priors = (
        stem_matches.unionByName(attributed_words, allowMissingColumns=True)
        .groupBy(*words.columns)
        .agg(F.max("prior").alias("prior"))
    )
    prob = _toxicity_probability(
        greatest("prior", _common_prior(background)), background
    )
    return priors.withColumns(
        {
            "entry": concat("word", lit(" ")),
            "chance": when(prob > _MIN_PROBABILITY, prob).otherwise(0.0),
        }
    ).where("chance > 0 OR prior IS NOT NULL")


def _common_prior(background: _BackgroundStats) -> Column:
    return lit(_EXPECTED_WORDS / (background.words + _EXPECTED_WORDS))


def _toxicity_probability(prior: Column, background: _BackgroundStats) -> Column:
    """Return the probability that a word makes a text toxic; null unless most uses are toxic."""
    return when(
        col("suspect"), _posterior(prior, _WORD_PURITY, background) * _WORD_PURITY
    ).when(
        expr("toxic > clean"),
        _posterior(prior, _AMBIGUOUS_PURITY, background) * _AMBIGUOUS_CHANCE,
    )


def _posterior(prior: Column, purity: float, background: _BackgroundStats) -> Column:
    """Return the posterior that the toxic rate is ``purity`` rather than the background rate."""
    purity = max(purity, (1 + background.rate) / 2)
    log_odds = (
        log(prior / (1 - prior))
        + col("toxic") * math.log(purity / background.rate)
        + col("clean") * math.log((1 - purity) / (1 - background.rate))
    )
    return 1 / (1 + exp(-log_odds))


def _explode_stems(words: DataFrame) -> DataFrame:
    lengths = sequence(lit(_SHORTEST_STEM), least(F.length("word"), lit(_LONGEST_STEM)))
    exploded = words.where(F.length("word") >= _SHORTEST_STEM).withColumn(
        "length", explode(lengths)
    )
    return exploded.withColumn("entry", left("word", "length"))
