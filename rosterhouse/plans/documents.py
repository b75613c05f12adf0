"""Queries over the document collection.

The collection is append-only, so a path can have several documents. The first write wins.
Documents that already have a variant column, as in a stored collection, are not parsed again.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from rosterhouse.functions import json_values as js
from rosterhouse.functions import paths
from rosterhouse.model import SNAPSHOT_KEY, STRING, Snapshots
from rosterhouse.operators.dedup import keep_first
from rosterhouse.plans import snapshots
from rosterhouse.runtime import checkpoint


def build_document_filter(
    prefix: str = "", equals: Mapping[str, js.Scalar] | None = None
) -> Column:
    """Build a predicate on a literal path prefix and field values, for ``find`` and deletes.

    ``equals`` maps dotted field paths to values, which must also match in type.
    """
    condition = col("path").startswith(prefix)
    for path, value in (equals or {}).items():
        condition &= js.equals(_field_at_path(path), value)
    return condition


def find(
    documents: DataFrame,
    condition: Column,
    projection: Mapping[str, str] | None = None,
    types: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Return ``document_id``, ``path`` and either ``data`` or the projected fields of each match.

    ``projection`` maps column names to dotted field paths. Fields are read as strings unless
    ``types`` specifies another type for the column.
    """
    fields = [
        js.as_type(_field_at_path(path), (types or {}).get(name, STRING)).alias(name)
        for name, path in (projection or {}).items()
    ]
    document_id = col("write_seq").cast("string").alias("document_id")
    return (
        _parse_documents(documents)
        .where(condition)
        .select(document_id, "path", *(fields or ["data"]))
    )


def latest_members(documents: DataFrame) -> DataFrame:
    """Return the member documents under each clan's latest path timestamp as typed rows.

    Older documents are never parsed, and only the extracted values are shuffled.
    """
    snapshot_files = _with_path_segments(documents)
    member_files = snapshot_files.where(paths.document_kind("path") == "member")
    latest = snapshots.newest_members(
        Snapshots(snapshot_files, member_files), time="stamp"
    )
    columns = {
        "tag": js.as_string(_field_at_path("tag")),
        "name": js.as_string(_field_at_path("name")),
        "town_hall_level": js.as_integer(
            _field_at_path("townHallLevel"), or_digits=True
        ),
        "trophies": js.as_integer(_field_at_path("trophies"), or_digits=True),
        "league_id": js.as_integer(
            _field_at_path("league.id"), "bigint", or_digits=True
        ),
        "raid_opt_in": js.as_boolean(_field_at_path("raidOptIn")),
        "win_rate": js.as_number(_field_at_path("winRate")),
    }
    typed = (
        _parse_documents(latest)
        .withColumns(columns)
        .select("path", "clan_tag", "write_seq", *columns)
    )
    return keep_first(typed, ["path", "clan_tag"], ["write_seq"], keep=list(columns))


def top_players(documents: DataFrame) -> DataFrame:
    """Return the top player's ``name`` and ``trophies`` from each clan's latest member documents."""
    order_by = snapshots.trophy_order(tie_break="path")
    return keep_first(
        latest_members(documents), ["clan_tag"], order_by, keep=["name", "trophies"]
    )


def extract_payloads(documents: DataFrame) -> DataFrame:
    """Return ``kind`` and the ``fields`` map of clan and member documents that are JSON objects."""
    entity_documents = documents.withColumn("kind", paths.document_kind("path")).where(
        "kind IS NOT NULL"
    )
    return _with_fields(entity_documents).select("kind", "fields")


def entities(documents: DataFrame) -> DataFrame:
    """Return the collection's clans and members with the schema of ``crawl.entities``.

    Documents with an unrecognized path, or whose data is not a JSON object, are dropped. Ingestion
    time is unknown, so ``landed_at`` is set to the run timestamp.
    """
    keys = [*SNAPSHOT_KEY, "tag"]
    is_entity = col("tag").isNotNull() | col("path").endswith("/clan_info.json")
    deduplicated = keep_first(
        _with_snapshot_keys(documents).where(is_entity),
        keys,
        ["write_seq"],
        keep=["data"],
    )
    return (
        _with_fields(deduplicated)
        .withColumn("is_fragile", js.has_lossy_numbers("data"))
        .selectExpr(
            "if(tag IS NULL, 'clan', 'member') AS kind",
            *SNAPSHOT_KEY,
            "coalesce(tag, clan_tag) AS tag",
            "snapshot_ts AS landed_at",
            "fields",
            "is_fragile",
        )
    )


def find_member_mismatches(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Reconcile member documents against the nested snapshots and return the mismatches.

    The collection holds only some runs, so snapshots with no member documents are skipped.
    """
    keys = [*SNAPSHOT_KEY, "tag"]
    member_files = _with_snapshot_keys(documents).where("tag IS NOT NULL")
    trophies = js.as_integer(_field_at_path("trophies"), or_digits=True).alias(
        "document_trophies"
    )
    document_members = checkpoint(
        keep_first(
            _parse_documents(member_files).select(*keys, "write_seq", trophies),
            keys,
            ["write_seq"],
        )
    )
    snapshot_members = (
        snapshots.members_of(members, document_members)
        .selectExpr(*keys, "trophies AS snapshot_trophies", "true AS in_snapshots")
        .distinct()
    )
    mismatch_type = """CASE
        WHEN in_snapshots IS NULL THEN 'only_in_documents'
        WHEN write_seq IS NULL THEN 'only_in_snapshots'
        WHEN NOT document_trophies <=> snapshot_trophies THEN 'trophies_differ' END AS problem"""
    return (
        document_members.join(snapshot_members, keys, "full")
        .selectExpr(*keys, mismatch_type, "document_trophies", "snapshot_trophies")
        .where("problem IS NOT NULL")
    )


def _with_path_segments(documents: DataFrame) -> DataFrame:
    """Filter to three-segment snapshot paths and add the first two as ``clan_tag`` and ``stamp``."""
    return documents.where(paths.segment_count("path") == 3).withColumns(
        {"clan_tag": paths.segment("path", 1), "stamp": paths.segment("path", 2)}
    )


def _with_snapshot_keys(documents: DataFrame) -> DataFrame:
    """Parse ``snapshot_ts`` and the member ``tag`` from snapshot paths; drop invalid timestamps."""
    key_columns = {
        "snapshot_ts": paths.parse_path_timestamp("stamp"),
        "tag": paths.member_tag(paths.segment("path", 3)),
    }
    return (
        _with_path_segments(documents)
        .withColumns(key_columns)
        .where("snapshot_ts IS NOT NULL")
    )


def _with_fields(documents: DataFrame) -> DataFrame:
    objects = _parse_documents(documents, as_written=True).where(
        js.is_object("document")
    )
    return objects.withColumn("fields", js.fields("document"))


def _parse_documents(documents: DataFrame, as_written: bool = False) -> DataFrame:
    if "document" in documents.columns and not as_written:
        return documents
    return documents.withColumn("document", js.parse_variant_once("data", as_written))


def _field_at_path(dotted_path: str) -> Column:
    return js.field("document", *dotted_path.split("."))
