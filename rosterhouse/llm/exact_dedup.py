"""Exact deduplication of documents by text, ignoring whitespace.

Duplicates are aggregated in three stages, so no single task has to process every copy of a text:

1. each task reduces its own rows to one winner per text before the shuffle;
2. those winners are aggregated by digest and salt;
3. the salted results for each digest are merged to select the row to keep.

Every stage also groups by the full content. The digest only partitions rows, so a hash collision
never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from rosterhouse.llm.columns import (
    WHITESPACE,
    document_key,
    select_one_row_per_key,
    repeat_rows,
    text_or_empty,
)
from rosterhouse.runtime import materialize
from rosterhouse.session import prepare


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``doc`` per input row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The row with the most code points is kept, with ties broken by
    smallest id, nulls last. Repeated rows are all counted, and exactly one row per group is marked
    ``kept``. Texts are compared in full regardless of length. ``doc`` is the ``document_key``.
    Other columns are ignored.
    """
    prepare(docs.sparkSession)
    sort_key = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        document_key().alias("doc"),
    )
    rows = docs.select(
        sort_key.alias("standing"),
        regexp_replace(text_or_empty(), f"[{WHITESPACE}]+", "").alias("content"),
    ).withColumn("digest", digest(col("content")))

    groups = materialize(_aggregate_duplicate_groups(rows, salts))
    # Join rows to their group on the digest alone, unless a hash collision was detected.
    join_condition = col("digest") == col("group_digest")
    if groups.where("disputed_content IS NOT NULL").isEmpty():
        rows = rows.drop("content")
    else:
        join_condition &= expr("disputed_content IS NULL OR disputed_content = content")
    members = rows.groupBy(*rows.columns).count().join(groups, join_condition)
    return repeat_rows(members, "count").selectExpr(
        "standing.doc.doc_id",
        "winner.doc.doc_id AS keep_id",
        "group_size",
        "standing = winner AND copy = 1 AS kept",
        "digest",
        "standing.doc",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each group, with all its columns."""
    return select_one_row_per_key(docs, find_exact_duplicates(docs).where("kept"))


def _aggregate_duplicate_groups(rows: DataFrame, salts: int) -> DataFrame:
    """Return each group's ``winner`` and size, plus its content only if its digest collides."""
    # All rows in a task share one salt, so Spark's partial aggregation serves as the local stage.
    salted = (
        rows.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("standing").alias("winner"), count("*").alias("group_size"))
    )
    groups = (
        salted.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("winner").alias("winner"), F.sum("group_size").alias("group_size"))
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        col("digest").alias("group_digest"),
        when(has_collision, col("content")).alias("disputed_content"),
        "winner",
        "group_size",
    )
