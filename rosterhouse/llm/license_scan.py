"""Finding licence statements with ordered signature rules, with built-in functions only.

A document is scanned in its own row, so nothing is shuffled. One pass over its words finds the
keywords it has, and only the rules of those keywords run their regular expressions. Detections
that overlap are then resolved by priority and by containment.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rosterhouse.functions.binding import let
from rosterhouse.llm.columns import (
    ascii_lower,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from rosterhouse.llm.license_rules import CONFIDENCE_BY_PRIORITY, RULES, Rule

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_METADATA_FIELDS = ("rule", "label", "priority", "confidence", "pinned")
_RULE_TYPE = (
    "struct<rule: int, keyword: string, pattern: string, "
    "label: string, priority: int, confidence: double, pinned: boolean>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, the ``detections`` of each whole text, and their best confidence, ``score``.

    Words are runs of ASCII letters, digits and any characters beyond ASCII, with A to Z in lower
    case. A detection has the words from ``start`` up to ``end``, counted from 0, the number of its
    ``rule``, and that rule's ``label``, ``priority``, ``confidence`` and ``pinned``.

    A detection is suppressed if it overlaps one of higher priority, or lies within one of the
    same; on the very same words, the earlier rule wins. Those of pinned rules always stay.

    A null or empty text has no words, no detections and the score 0. Every input row gives one
    output row, and other columns pass through, unless a new one has their name.
    """
    # Both the first word and the last have a space on either side, like all others.
    padded = concat(lit(" "), ascii_lower(col("text")), lit(" "))
    scanned = let(
        regexp_replace(padded, _WORD_SEPARATOR_PATTERN, " "),
        lambda text: _scan(text, rules),
    )
    rows = pack_columns(docs, text=text_or_empty()).select(
        "row", inline(array(scanned))
    )
    return unpack_columns(
        rows,
        n_words=col("n_words"),
        detections=col("detections"),
        score=coalesce(array_max("detections.confidence"), lit(0.0)),
    )


def _scan(text: Column, rules: Sequence[Rule]) -> Column:
    keywords = split(lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def detect(present: Column) -> Column:
        gated = F.filter(
            _table(rules), lambda rule: array_contains(present, rule.keyword)
        )
        found = flatten(transform(gated, lambda rule: _find_rule_matches(text, rule)))
        return when(
            size(present) > 0, let(sort_array(found), _resolve_overlaps)
        ).otherwise(array())

    return let(
        split(text, " "),
        lambda words: struct(
            (size(words) - 2).cast("long").alias("n_words"),
            let(array_intersect(words, keywords), detect).alias("detections"),
        ),
    )


def _table(rules: Sequence[Rule]) -> Column:
    """The rules as a constant. A pattern takes in the space before its words, but not the next."""
    listed = [
        {
            "rule": number,
            "keyword": rule.keyword,
            "pattern": f" (?:{rule.pattern})(?= )",
            "label": rule.label,
            "priority": rule.priority,
            "confidence": CONFIDENCE_BY_PRIORITY[rule.priority],
            "pinned": rule.pinned,
        }
        for number, rule in enumerate(rules)
    ]
    return from_json(lit(json.dumps(listed)), f"array<{_RULE_TYPE}>")


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Every match of one rule. A mark behind the word before each match tells its position."""
    marked = split(regexp_replace(text, rule.pattern, lit("!$0")), " ")
    starts = array_compact(
        transform(marked, lambda word, at: when(word.endswith("!"), at))
    )

    def detection(start: Column, match: Column) -> Column:
        end = start + size(split(match, " ")) - 1
        facts = (rule[name].alias(name) for name in _RULE_METADATA_FIELDS)
        return struct(start.alias("start"), end.alias("end"), *facts)

    def located(matches: Column) -> Column:
        found = zip_with(starts, matches, detection)
        return when(size(matches) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, rule.pattern, 0), located)


def _resolve_overlaps(found: Column) -> Column:
    """The labelled detections that nothing suppresses; ``found`` is sorted by start.

    A rule starts at most one match at a word. So detections that overlap are no further apart in
    the list than the longest one's words times the rules involved, and only those are compared.
    """

    def stays(own: Column, at: Column, reach: Column) -> Column:
        nearby = F.slice(found, greatest(at + 1 - reach, lit(1)), 2 * reach + 1)
        beaten = exists(nearby, lambda other: _suppresses(other, own))
        return own.label.isNotNull() & (own.pinned | ~beaten)

    longest = array_max(transform(found, lambda own: own.end - own.start))
    return let(
        longest * size(array_distinct(found.rule)),
        lambda reach: F.filter(found, lambda own, at: stays(own, at, reach)),
    )


def _suppresses(other: Column, own: Column) -> Column:
    overlaps = (other.start < own.end) & (own.start < other.end)
    contains = (other.start <= own.start) & (own.end <= other.end)
    ahead = (other.end - other.start > own.end - own.start) | (other.rule < own.rule)
    outranks = other.priority > own.priority
    return (overlaps & outranks) | (contains & ahead & (other.priority == own.priority))
