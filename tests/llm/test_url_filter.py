"""Tests for URL rules: parsing, precedence and hash prefix collisions. All URLs are synthetic."""

import random

from rosterhouse.llm import queries, queries_sql
from rosterhouse.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    assert_matches_sql,
    get_executed_plan,
    with_clashing_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"


def judged(spark, urls, rules=queries.URL_RULES, **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    rules_df = spark.createDataFrame(list(rules), RULE_SCHEMA)
    return apply_url_rules(pages_df, rules_df, **options)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/148",
            "example.org",
            "/en/148",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        ("x://com/de/a://b", "com", "/de/a://b", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        (
            "http://a.com/de/" + "x" * 200_000,
            "a.com",
            "/de/" + "x" * 200_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(rows(judged(spark, [row[0] for row in expected])), expected)


def test_breaks_ties_by_longer_host_then_block_verdict(spark):
    rules = [
        ("b.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("D", None, "allow"),
        ("d", "", "block"),
        (None, "/", "allow"),
        ("e", "/", None),
    ]
    result = judged(spark, ["x://b.c/xy", "x://d", "x://e/"], rules, default="block")
    assert rows(result.select("host", "rule", "verdict")) == [
        ("b.c", "b.c/", "allow"),
        ("d", "d", "block"),
        ("e", None, "block"),
    ]


def test_hash_prefix_collisions_do_not_affect_verdicts(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcd", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    urls = [generate_host_and_path() for _ in range(300)]

    def match_rule(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    result = judged(
        spark, [f"x://{host}{path}" for host, path in urls], rules, prefix_bytes=1
    )
    assert_same_rows(
        rows(result.drop("url")), [(*url, *match_rule(*url)) for url in urls]
    )


def test_handles_empty_inputs_and_column_name_collisions(spark):
    assert judged(spark, []).isEmpty()
    assert rows(judged(spark, ["x://a/"], [])) == [("x://a/", "a", "/", None, "allow")]
    pages_df = with_clashing_columns(
        spark.createDataFrame([("x://org/", 1)], "url string, Host int")
    )
    rules_df = spark.createDataFrame(list(queries.URL_RULES), RULE_SCHEMA)
    result = apply_url_rules(pages_df, with_clashing_columns(rules_df))
    assert rows(result) == [
        ("x://org/", "org", *["mine"] * len(CLASHING_COLUMNS), "/", "org/", "allow")
    ]


def test_query_matches_sql_and_prunes_html_column(spark, small_dir):
    result = queries.url_verdicts(spark, small_dir)
    assert "html" not in get_executed_plan(result)
    assert_matches_sql(result, small_dir, "pages", queries_sql.URL_VERDICTS)
