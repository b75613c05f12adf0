"""URL filtering with arbitrarily large allowlists and blocklists of host and path rules.

Instead of testing every rule against every URL, each URL is expanded into the few expressions (host
suffix plus path prefix) that a rule could equal. URLs and rules are equi-joined on a prefix of the
expression's SHA-256. The full digest then confirms each match, and precedence selects one rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    unhex,
)

from rosterhouse.llm.columns import ascii_lower, pack_columns, unpack_columns
from rosterhouse.operators.joins import join_summary
from rosterhouse.session import prepare

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    its host and all subdomains when its path is a prefix of the URL's. The longest rule takes
    precedence, then the longer host, then block. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules without a host or a valid verdict are ignored; a null path matches
    every path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Returns one row per input row; the new columns replace existing columns of the same name.
    """
    prepare(pages.sparkSession)
    url = coalesce(col("url"), lit(""))
    urls = pack_columns(
        pages,
        host=ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    )
    rules = rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    hashed_rules = rules.select(
        _digest(col("host"), col("path")).alias("listed"), _rule_precedence()
    )
    # Collect the rules for each hash prefix into one array, so the join compares only prefixes.
    rules_by_prefix = (
        hashed_rules.groupBy("listed")
        .agg(F.max("choice").alias("choice"))
        .groupBy(substring("listed", 1, prefix_bytes).alias("prefix"))
        .agg(collect_list(struct("listed", "choice")).alias("entries"))
    )
    digest_matches = F.filter("entries", lambda entry: entry.listed == col("digest"))
    best_matches = (
        _url_expression_digests(urls, rules)
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
        .transform(join_summary, rules_by_prefix, ["prefix"], "inner")
        .select("host", "path", inline(digest_matches))
        .groupBy("host", "path")
        .agg(F.max("choice").alias("choice"))
    )
    return unpack_columns(
        join_summary(urls, best_matches, ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("choice.rule"),
        verdict=coalesce("choice.verdict", lit(default)),
    )


def _url_expression_digests(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a ``digest`` per host suffix and path prefix pair, for the lengths that rules use."""
    label_count = F.size(split("host", r"\."))
    depths, lengths = (
        lit(sorted(sizes)).cast("array<int>")
        for sizes in rules.agg(
            collect_set(label_count), collect_set(length("path"))
        ).first()
    )
    host_suffix = expr("substring_index(host, '.', -depth)")
    path_prefix = left("path", "length")
    return (
        urls.select("host", "path", label_count.alias("labels"))
        .withColumn(
            "depth", explode(F.filter(depths, lambda depth: depth <= col("labels")))
        )
        .withColumn(
            "length", explode(F.filter(lengths, lambda size: size <= length("path")))
        )
        .select("host", "path", _digest(host_suffix, path_prefix).alias("digest"))
    )


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path joined by ``#``, which neither URL part can contain."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _rule_precedence() -> Column:
    """Encode a rule as a sortable struct, where the greatest value has the highest precedence."""
    rule = concat("host", "path")
    return struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    ).alias("choice")
