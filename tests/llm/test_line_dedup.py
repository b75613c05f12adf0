"""Tests for line deduplication: matching rules, keep bitmaps and high-frequency lines."""

from hashlib import sha256

from rosterhouse.llm import queries, queries_sql
from rosterhouse.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_matches_sql,
    documents,
    get_executed_plan,
    read_sample_rows,
    with_clashing_columns,
)

# (doc_id, input text, expected text, expected n_lines, expected n_dropped)
CASES = [
    (1, "Shared line!\nshort\nshared line!", "Shared line!\nshort\nshared line!", 3, 0),
    (
        2,
        "short\n \tSHARED LINE!\r\n\nÉlan of a line\n",
        "short\n\nÉlan of a line\n",
        5,
        1,
    ),
    (3, "élan of a line\nshared  line!", "élan of a line\nshared  line!", 2, 0),
    (4, "shared line!", "", 1, 1),
    (5, "😀" * 9 + "\n" + "😀" * 10, "😀" * 9 + "\n" + "😀" * 10, 2, 0),
    (6, "😀" * 9 + "\n" + "😀" * 10, "😀" * 9, 2, 1),
    (7, None, "", 1, 0),
    (8, "", "", 1, 0),
    (9, "a repeated row", "a repeated row", 1, 0),
    (9, "a repeated row", "a repeated row", 1, 0),
    (9, "shared line!\nthe same id", "the same id", 2, 1),
    (None, "a repeated row\nonly without id", "only without id", 2, 1),
]


def test_keeps_duplicate_line_only_in_first_document(spark):
    docs = with_clashing_columns(documents(spark, [case[:2] for case in CASES]))
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    passthrough_values = [None, *["mine"] * len(CLASHING_COLUMNS)]
    assert_same_rows(
        rows(result), [(c[0], c[2], *passthrough_values, *c[3:]) for c in CASES]
    )


def test_bitmaps_omit_all_zero_words(spark):
    lines = [f"line number {number}" for number in range(50_000)]
    edited_lines = ["x", *lines[1:191], "x", *lines[192:]]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    bitmap = build_keep_bitmaps(docs).where("doc.doc_id = 2").first().keep
    assert [tuple(word) for word in bitmap] == [(0, 1), (2, -(2**63))]
    assert rows(dedup_lines(docs).select("doc_id", "text")) == [
        (1, "\n".join(lines)),
        (2, "x\nx"),
    ]


def test_line_shared_by_all_documents_is_kept_in_only_one(spark):
    docs = spark.range(5, 4000, numPartitions=4).selectExpr(
        "id AS doc_id",
        r"concat('accept cookies\nits own line ', id, '\naccept cookies') AS text",
    )
    stats = dedup_lines(docs).groupBy("n_dropped").agg({"doc_id": "min", "*": "count"})
    assert rows(stats.select("n_dropped", "min(doc_id)", "count(1)")) == [
        (0, 5, 1),
        (2, 6, 3994),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_query_matches_sql_without_python_udfs(spark, small_dir):
    result = queries.repeated_lines(spark, small_dir)
    plan = get_executed_plan(result)
    assert (
        "rangepartitioning(hash" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )
    assert_matches_sql(result, small_dir, "documents", queries_sql.REPEATED_LINES)


def test_query_matches_sequential_reference(spark, small_dir):
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        lines = text.encode().split(b"\n")
        keyed = ((line, line.strip().lower().decode()) for line in lines)
        kept_lines = [
            line
            for line, k in keyed
            if len(k) < 10 or first_doc_ids.setdefault(k, doc_id) == doc_id
        ]
        digest = sha256(b"\n".join(kept_lines)).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(kept_lines), digest))
    assert_same_rows(rows(queries.repeated_lines(spark, small_dir)), expected)
