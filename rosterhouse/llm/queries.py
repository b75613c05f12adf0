"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    isnull,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rosterhouse.llm import byte_pairs, tokenization, vector_search
from rosterhouse.llm.exact_dedup import find_exact_duplicates
from rosterhouse.llm.jaccard_join import find_near_duplicates
from rosterhouse.llm.license_scan import scan_licenses
from rosterhouse.llm.line_dedup import dedup_lines
from rosterhouse.llm.mixing import plan_mix
from rosterhouse.llm.substring_dedup import remove_repeated_substrings
from rosterhouse.llm.token_alignment import index_links, score_documents
from rosterhouse.llm.token_links import read_tokenizers
from rosterhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rosterhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from rosterhouse.operators.ordering import value_positions
from rosterhouse.runtime import create_literal_df

TOXICITY_THRESHOLD = 0.5

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = with_validated_pieces(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "piece_ids", "n_pieces", "round_trip")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a weighted source mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, build_cyclic_source_weights(docs)).usage()


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return removal statistics per document."""
    removed_bytes = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links.

    Uses a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop("doc")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages")
    rules = create_literal_df(spark, URL_RULES, schema)
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest", "doc"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line deduplication statistics, keeping each line only in the first document containing it."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of the pinned base phrases."""

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections.label)), ",")

    base_detections = F.filter("detections", lambda detection: detection.pinned)
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.start).cast("long").alias("first_word"),
        array_max(base_detections.start).cast("long").alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(col("detections")).alias("labels"),
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100."""
    vectors = vector_search.quantise(read_table(spark, data_dir, "embeddings"))
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.where("vec_id % 100 = 0"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return byte_pairs.encode(docs, byte_pairs.read_ranks()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output and return alignment and link frequency metrics per document."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    index = index_links(
        read_table(spark, data_dir, "documents"), read_tokenizers(), hash_groups
    )
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return score_documents(index).selectExpr(
        "doc_id", *metric_cols, "groups AS groups_sha256"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_cyclic_source_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    sources = docs.select(
        struct(isnull("source").alias("missing"), "source").alias("name")
    )
    ranked_sources = value_positions(sources.distinct(), [], "name")
    return ranked_sources.selectExpr("name.source", "below % 3 + 1 AS weight")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the documents and labels in ``data_dir``, holding out a fifth of the labels."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def with_validated_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize with the default model, adding ``piece_ids``, ``n_pieces`` and a ``round_trip`` flag."""
    encoded = tokenization.encode(docs, tokenization.read_model())
    return encoded.withColumn("n_pieces", size("piece_ids").cast("long"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
