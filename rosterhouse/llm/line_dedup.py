"""Deduplicate lines across documents, using only built-in Spark functions.

Lines are reduced to 128-bit hashes, then range-partitioned and sorted by hash, document and
position, so a single streaming pass over each partition finds the first occurrences. A sparse
bitmap of the lines to keep is joined back to each document. No line text is shuffled to build it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    bit_count,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    getbit,
    length,
    lit,
    md5,
    pmod,
    posexplode,
    rank,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from rosterhouse.functions.binding import let
from rosterhouse.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from rosterhouse.runtime import materialize
from rosterhouse.session import prepare

_WORD_BITS = 64

# The most frequent lines in a sample are salted to reduce skew. This never affects the result.
_SAMPLE_FRACTION = 0.01
_HOT_LINE_MIN_COUNT = 4
_MAX_HOT_LINES = 100_000
_SALT_BUCKETS = 1024


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc`` (see ``document_key``) and a ``keep`` bitmap per document with lines to keep.

    The bitmap is a sorted array of (``word``, ``bits``), where bit b represents line
    64 * word + b. Words with no set bits are omitted. See ``dedup_lines`` for the rules.
    """
    prepare(docs.sparkSession)
    key = btrim("line", lit(WHITESPACE))
    digest = when(length("key") >= min_length, unhex(md5(ascii_lower(col("key")))))
    lines = materialize(
        docs.select(
            document_key().alias("doc"), _split_lines(text_or_empty()).alias("lines")
        )
        .select("doc", posexplode("lines").alias("position", "line"))
        .withColumn("key", key)
        .select("doc.*", "position", digest.alias("hash"))
    )
    hashed_lines = lines.where("hash IS NOT NULL")
    hot_hashes = broadcast(materialize(_find_hot_hashes(hashed_lines)))
    salt = pmod(xxhash64("doc_id", "mark"), lit(_SALT_BUCKETS))
    salted_lines = hashed_lines.join(hot_hashes, "hash", "semi").withColumn(
        "lane", salt
    )
    retained_lines = (
        lines.where("hash IS NULL")
        .unionByName(
            _get_first_occurrences(
                hashed_lines.join(hot_hashes, "hash", "anti"), "hash"
            )
        )
        .unionByName(
            _filter_to_first_document(
                _get_first_occurrences(salted_lines, "hash", "lane").drop("lane"),
                "hash",
            )
        )
    )
    return (
        retained_lines.groupBy(
            "doc_id", "mark", expr(f"int(position DIV {_WORD_BITS}) AS word")
        )
        .agg(expr(f"bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
        .groupBy(struct("doc_id", "mark").alias("doc"))
        .agg(sort_array(collect_list(struct("word", "bits"))).alias("keep"))
    )


def dedup_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove duplicate lines and add ``n_lines`` (the original line count) and ``n_dropped``.

    Text is split on line feeds. The deduplication key is the line trimmed of ASCII whitespace,
    with A-Z lowercased. Lines whose key has at least ``min_length`` code points are kept only in
    the document with the smallest ID that contains the key, including any repeats within it.

    Each input row produces one output row, even if all its lines are removed. Null or empty text
    counts as one empty line and is returned as an empty string. Rows with the same ID count as one
    document, and null IDs sort last. Other columns pass through unless replaced by a new column
    of the same name.
    """
    packed_docs = pack_columns(docs, doc=document_key())
    lines = _split_lines(coalesce("row.text", lit("")))
    retained_count = aggregate(
        "keep", lit(0), lambda acc, word: acc + bit_count(word.bits)
    )
    deduped_text = let(
        lines,
        lambda lines: array_join(_select_lines_by_bitmap(lines, col("keep")), "\n"),
    )
    return unpack_columns(
        packed_docs.join(build_keep_bitmaps(docs, min_length), "doc", "left"),
        text=coalesce(deduped_text, lit("")),
        n_lines=size(lines).cast("long"),
        n_dropped=(size(lines) - coalesce(retained_count, lit(0))).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _find_hot_hashes(hashed_lines: DataFrame) -> DataFrame:
    sample_counts = (
        hashed_lines.sample(_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    )
    frequent_hashes = sample_counts.where(col("count") >= _HOT_LINE_MIN_COUNT)
    return frequent_hashes.orderBy(desc("count")).limit(_MAX_HOT_LINES).select("hash")


def _get_first_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys``, then keep the lines from each key's first document."""
    partitioned_lines = lines.repartitionByRange(*keys)
    return _filter_to_first_document(
        partitioned_lines.sortWithinPartitions(
            *keys, asc_nulls_last("doc_id"), "position"
        ),
        *keys,
    )


def _filter_to_first_document(lines: DataFrame, *keys: str) -> DataFrame:
    """Keep the lines from each key's first document. Spark skips the rest without buffering."""
    doc_rank = rank().over(Window.partitionBy(*keys).orderBy(asc_nulls_last("doc_id")))
    return lines.withColumn("place", doc_rank).where("place = 1").drop("place")


def _select_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    def select_lines_for_word(word: Column) -> Column:
        line_slice = F.slice(lines, word.word * _WORD_BITS + 1, _WORD_BITS)
        return F.filter(line_slice, lambda _, bit: getbit(word.bits, bit) == 1)

    return flatten(transform(bitmap, select_lines_for_word))
