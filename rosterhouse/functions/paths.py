"""Storage paths of documents (``{clan}/{stamp}/{file}``) and icons (``{slug}/{level}/{file}``)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    split_part,
    struct,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
)

from rosterhouse.functions.times import format_utc_timestamp

_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{6})?\+00:00\z"
_MEMBER_FILE_PATTERN = r"(?s)^member_(.*)_info\.json\z"


def stamp(timestamp: Column | str) -> Column:
    """An instant as a path segment: ``2025-12-09 02:00:04.476394+00:00``.

    A fraction of zero is left out. Stamps sort as text in the order of their instants.
    """
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    fraction = when(micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    return concat(
        format_utc_timestamp(timestamp), fraction.otherwise(""), lit("+00:00")
    )


def parse_path_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in the ``stamp`` format, returning null for any other text."""
    return regexp_substr(text, lit(_TIMESTAMP_PATTERN)).try_cast("timestamp")


def build_document_path(
    clan_tag: Column | str, timestamp: Column | str, member_tag: Column
) -> Column:
    """Build the path of a member document, or of the clan document if ``member_tag`` is null."""
    member_file = concat(lit("member_"), member_tag, lit("_info.json"))
    return concat_ws(
        "/", clan_tag, stamp(timestamp), coalesce(member_file, lit("clan_info.json"))
    )


def segment(path: Column | str, index: int) -> Column:
    """Return the path segment at a 1-based ``index``. Negative indexes count from the end."""
    return split_part(path, lit("/"), lit(index))


def segment_count(path: Column | str) -> Column:
    """Count the segments in a path, including empty ones."""
    return size(split(path, "/"))


def document_kind(path: Column | str) -> Column:
    """Return ``clan`` or ``member`` based on the file name, or null for any other file."""
    file_name = segment(path, -1)
    return when(file_name.startswith("clan_info"), "clan").when(
        file_name.startswith("member"), "member"
    )


def member_tag(file_name: Column) -> Column:
    """Extract the tag from a member file name, returning null for any other name."""
    return when(
        file_name.rlike(_MEMBER_FILE_PATTERN),
        regexp_extract(file_name, _MEMBER_FILE_PATTERN, 1),
    )


def parse_entity_path(path: Column | str, extension: str) -> Column:
    """Parse a clan or member path into ``kind``, ``clan_tag``, ``snapshot_ts`` and ``tag``.

    Returns null unless the path has the exact ``build_document_path`` format, with ``extension``
    as its file extension.
    """
    pattern = rf"^([^/]*)/([^/]*)/(clan|member_([^/]*))_info\.{extension}\z"
    clan_tag, timestamp_text, entity, tag = (
        regexp_extract(path, pattern, group) for group in range(1, 5)
    )
    parsed = struct(
        when(entity == "clan", "clan").otherwise("member").alias("kind"),
        clan_tag.alias("clan_tag"),
        parse_path_timestamp(timestamp_text).alias("snapshot_ts"),
        when(entity == "clan", clan_tag).otherwise(tag).alias("tag"),
    )
    return when(stamp(parse_path_timestamp(timestamp_text)) == timestamp_text, parsed)


def encode_object_key(key: Column | str) -> Column:
    """Encode an object key as a relative path that is safe for file systems and Spark.

    Simple keys are unchanged. The key is percent-encoded except for slashes, then escaped with
    markers that the encoding never emits: ``@/`` splits an overlong name, ``~`` prefixes an empty
    or hidden name, and ``!`` is appended to a file name without a dot. Directory names never
    contain a dot, so one key's file cannot collide with another key's directory.
    """
    path = replace(url_encode(key), lit("%2F"), lit("/"))
    for pattern, replacement in (
        (r"\*", "%2A"),
        (r"(?:[^/.]{1,3}+|\.){66}+(?=[^/])", "$0@/"),
        (r"\.(?=.*/|_COPYING_)", "%2E"),
        (r"(?<=^|/)(?=[_./]|\z)", "~"),
        (r"(?<=^|/)[^/.]+\z", "$0!"),
    ):
        path = regexp_replace(path, pattern, replacement)
    return path


def object_key(path: Column | str) -> Column:
    """Decode a path produced by ``encode_object_key``. Undecodable paths are returned unchanged."""
    return coalesce(try_url_decode(regexp_replace(path, "@/|[~!]", "")), path)


def icon_key(slug: Column | str, level: Column | str, url: Column | str) -> Column:
    """Build an icon's object key, keeping the URL's query string and always appending ``.png``."""
    return format_string("%s/%d/%s.png", slug, level, segment(url, -1))
