"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output and the input directory. Its result is
materialized to the shared directory before the next stage reads it, so losing an executor
recomputes at most the current stage.

All stages accept empty tables, null or very long texts, null ids and sources, and duplicate rows;
see each operator for how these are handled. Columns outside the ``documents`` schema are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterhouse.llm import queries
from rosterhouse.llm.jaccard_join import drop_near_duplicates
from rosterhouse.llm.line_dedup import dedup_lines
from rosterhouse.llm.mixing import plan_mix
from rosterhouse.llm.toxicity import score_toxicity
from rosterhouse.runtime import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    scored = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.where(col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document. Documents are kept even if left empty."""
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return dedup_lines(docs).withColumn("n_chars", length).select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with one row each time a document is sampled."""
    return (
        plan_mix(docs, queries.build_cyclic_source_weights(docs))
        .apply(docs)
        .select(DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids and flag whether they round-trip to the original."""
    return queries.with_validated_pieces(docs.select(DOCUMENT_COLUMNS)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also hold ``labels``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
