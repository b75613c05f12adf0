"""Tests for exact deduplication: canonical row selection and handling of hash collisions."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from rosterhouse.llm import queries, queries_sql
from rosterhouse.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    read_sample_rows,
    with_clashing_columns,
)

LONG_TEXT = "word " * 300_000

# Input (doc_id, text) followed by expected (keep_id, group_size, kept).
CASES = [
    (1, "a b", 3, 4, False),
    (2, "ab", 3, 4, False),
    (3, "a\t\nb", 3, 4, True),
    (4, " ab\r", 3, 4, False),
    (5, "a\u00a0b", 5, 1, True),
    (6, "AB", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, " ", 9, 3, True),
    (10, "twice", 10, 3, True),
    (10, "twice", 10, 3, False),
    (None, "twice", 10, 3, False),
    (None, "alone", None, 1, True),
    (11, LONG_TEXT + "x", 11, 1, True),
    (12, LONG_TEXT + "y", 12, 1, True),
]


@pytest.mark.parametrize("digest", [sha256, lambda content: length(content) % 2])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    docs = with_clashing_columns(
        documents(spark, [case[:2] for case in CASES], partitions=5)
    )
    result = find_exact_duplicates(docs, salts=2, digest=digest).drop("digest", "doc")
    assert_same_rows(rows(result), [(case[0], *case[2:]) for case in CASES])


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = with_clashing_columns(documents(spark, [case[:2] for case in CASES]))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        rows(deduped.select("doc_id", "text")), [case[:2] for case in CASES if case[4]]
    )


def test_skewed_group_is_counted_across_all_salts(spark):
    docs = spark.range(3000, numPartitions=7).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    skewed_group = find_exact_duplicates(docs, salts=4).where("group_size > 1")
    assert rows(skewed_group.groupBy("keep_id", "group_size", "kept").count()) == [
        (1, 1000, False, 999),
        (1, 1000, True, 1),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, small_dir):
    result = queries.exact_duplicate_documents(spark, small_dir)
    assert_matches_sql(
        result, small_dir, "documents", queries_sql.EXACT_DUPLICATE_DOCUMENTS
    )


def test_query_matches_python_reference(spark, small_dir):
    groups = defaultdict(list)
    for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text"):
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    expected = [
        (
            doc_id,
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, keep_id in [min(group)]
        for _, doc_id in group
    ]
    assert_same_rows(
        rows(queries.exact_duplicate_documents(spark, small_dir)), expected
    )
