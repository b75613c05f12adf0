"""String expressions for ids, slugs, URLs and level captions."""

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    to_json,
    translate,
    when,
)

# Matches a level caption: "Level 3", "Level 1-3" or "Level 1 & 3".
_LEVEL_RANGE_PATTERN = r"(?U)^Level\s*([0-9]+)(?:\s*[-&]\s*([0-9]+))?\z"
# Case-insensitive version that also accepts an en dash.
_LENIENT_LEVEL_RANGE_PATTERN = r"(?iU)^Level\s*([0-9]+)(?:\s*[-–&]\s*([0-9]+))?\z"


def hash_name(*parts: Column | str) -> Column:
    """Return the hex SHA-256 of an entity's name, for use as its id.

    Additional parts, such as the village, disambiguate entities with the same name.
    """
    return sha2(parts[0] if len(parts) == 1 else to_json(array(*parts)), 256)


def lower_case(text: Column | str) -> Column:
    """Lowercase each character independently, so a sigma never takes its word-final form.

    Spark's ``lower`` also builds case tables on first use, which stalls an executor for seconds.
    """
    # U+0130 is the only uppercase letter that lowercases to two characters.
    expanded = replace(text, lit("İ"), lit("İ".lower()))
    return translate(
        expanded,
        _get_uppercase_chars(),
        "".join(map(str.lower, _get_uppercase_chars())),
    )


def slug(name: Column | str) -> Column:
    """Lowercase a name and replace each non-alphanumeric character with ``_``."""
    return lower_case(regexp_replace(name, r"[^\p{L}\p{N}]", "_"))


def column_name(key: Column | str) -> Column:
    """Normalize a payload key to a column name by trimming whitespace and lowercasing."""
    return lower_case(regexp_replace(key, r"(?U)^\s+|\s+\z", ""))


def build_tag_url(base_url: Column, tag: Column | str) -> Column:
    """Build a clan or player URL, escaping the tag's ``#`` so it does not start a fragment."""
    return concat(base_url, replace(tag, lit("#"), lit("%23")))


def page_url(base_url: Column, title: Column | str) -> Column:
    """Build the URL of a wiki article."""
    return concat(base_url, translate(title, " ", "_"))


def parse_level_range(
    caption: Column | str, lenient: bool = False
) -> tuple[Column, Column]:
    """Parse a caption into its first and last level. Both ``-`` and ``&`` denote a range.

    Non-matching text and reversed ranges return nulls. ``lenient`` ignores case and also accepts an
    en dash.
    """
    pattern = _LENIENT_LEVEL_RANGE_PATTERN if lenient else _LEVEL_RANGE_PATTERN
    first_text, last_text = (
        regexp_extract(caption, pattern, group) for group in (1, 2)
    )
    first = first_text.try_cast("int")
    last = when(last_text == "", first).otherwise(last_text.try_cast("int"))
    return when(first <= last, first), when(first <= last, last)


@cache
def _get_uppercase_chars() -> str:
    characters = map(chr, range(sys.maxunicode + 1))
    return "".join(c for c in characters if c.lower() != c and len(c.lower()) == 1)
