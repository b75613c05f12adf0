"""Normalize nested snapshots into the seven flat warehouse tables.

A player can be on two rosters and an array can repeat a name, so each table keeps the first row per
key. Member rows are ordered by their ``precedence`` columns (the clan tag by default), and entries
within a row by array and position. The input does not need to be deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    xxhash64,
)

from rosterhouse.functions.text import hash_name
from rosterhouse.model import ITEM_LISTS, Snapshots
from rosterhouse.operators.dedup import keep_first, split_candidate_duplicates
from rosterhouse.operators.joins import broadcast_if_small

# Every achievement has a maximum of three stars.
MAX_PROGRESS = 3
# Default icon_link value until the icon job's images are linked.
ICON_PLACEHOLDER = "icon_link"

BY_CLAN = ("clan_tag",)

# Deduplicating with array_position is quadratic, so it only beats sorting for short arrays.
_LONGEST_SEARCHED = 500


def achievement_entries(
    members: DataFrame, carry: Sequence[str] = BY_CLAN
) -> DataFrame:
    """Explode named achievements into ``tag``, ``carry``, ``position``, ``name`` and ``stars``."""
    return (
        members.select(
            "tag", *carry, posexplode("achievements").alias("position", "entry")
        )
        .select("tag", *carry, "position", "entry.*")
        .where("name IS NOT NULL")
    )


def item_entries(members: DataFrame, carry: Sequence[str] = BY_CLAN) -> DataFrame:
    """Explode troops, heroes and spells into one row per entry with a non-null name.

    Returns ``tag``, the ``carry`` columns, the source array's name as ``type``, ``list_number``,
    ``position`` and the entry's fields.
    """
    exploded_arrays = posexplode(array(*ITEM_LISTS)).alias("list_number", "entries")
    item_type = get(lit(list(ITEM_LISTS)), "list_number").alias("type")
    return (
        members.select("tag", *carry, exploded_arrays)
        .select("*", posexplode("entries").alias("position", "entry"))
        .select("tag", *carry, item_type, "list_number", "position", "entry.*")
        .where("name IS NOT NULL")
    )


def clan(clans: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project clan records to the warehouse schema, appending any extra SQL expressions."""
    return clans.selectExpr(
        "clan_tag AS tag",
        "name",
        "members AS members_count",
        "war_wins",
        "clan_level",
        "clan_points",
        *extra_exprs,
    )


def player_rows(members: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project member rows to the warehouse schema, appending any extra SQL expressions."""
    return members.selectExpr(
        "tag",
        "name",
        "town_hall_level AS townhall_level",
        "clan_tag AS clan_id",
        "league.id AS league_id",
        *extra_exprs,
    )


def player(members: DataFrame) -> DataFrame:
    """Return one row per player, keeping the smallest clan tag for players on several rosters."""
    return keep_first(player_rows(members), ["tag"], ["clan_id"])


def league(members: DataFrame) -> DataFrame:
    """Return the distinct leagues. The key is (id, name), so a renamed league has two rows."""
    return _with_league(members).select("league.id", "league.name").distinct()


def achievement(members: DataFrame) -> DataFrame:
    """Return the distinct achievements across all members."""
    names = achievement_entries(members).select("name").distinct()
    return names.select(
        hash_name("name").alias("id"), "name", lit(MAX_PROGRESS).alias("max_progress")
    )


def player_achievement(
    members: DataFrame, precedence: Sequence[str] = BY_CLAN
) -> DataFrame:
    """Return the stars earned per player and achievement."""
    deduped = _first_entries(members, ["achievements"], precedence, ["name"], "stars")
    return deduped.select(hash_name("name"), "tag", "stars").toDF(
        "achievement_id", "player_id", "progress"
    )


def item(
    members: DataFrame,
    precedence: Sequence[str] = BY_CLAN,
    identity: Sequence[str] = ("name",),
) -> DataFrame:
    """Return the distinct items, taking each item's attributes from its first entry.

    Items are keyed by name, so same-named items in two villages merge unless ``identity`` adds
    key columns. Only entries from rosters that could rank first for some item are sorted.
    """
    entries = item_entries(
        _candidate_item_holders(members, precedence, identity), precedence
    )
    order_by = [*precedence, "tag", "list_number", "position"]
    attributes = ["name", "type", "village", "max_level"]
    deduped = keep_first(entries, identity, order_by, keep=attributes)
    return deduped.select(hash_name(*identity).alias("id"), *attributes)


def player_camp(
    members: DataFrame,
    precedence: Sequence[str] = BY_CLAN,
    identity: Sequence[str] = ("name",),
) -> DataFrame:
    """Return the level per player and item. See ``item`` for ``identity``."""
    deduped = _first_entries(members, ITEM_LISTS, precedence, identity, "level")
    return deduped.select(
        "tag", hash_name(*identity), "level", lit(ICON_PLACEHOLDER)
    ).toDF("player_id", "item_id", "level", "icon_link")


def build_type1_tables(
    members: DataFrame,
    precedence: Sequence[str] = BY_CLAN,
    item_holders: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the five SCD Type 1 tables, keyed by name. ``item`` uses ``item_holders`` if given."""
    return {
        "league": league(members),
        "achievement": achievement(members),
        "player_achievement": player_achievement(members, precedence),
        "player_camp": player_camp(members, precedence),
        "item": item(members if item_holders is None else item_holders, precedence),
    }


def tables(latest: Snapshots) -> dict[str, DataFrame]:
    """Build all seven tables, keyed by name, from one snapshot per clan."""
    return {
        "clan": clan(latest.clans),
        "player": player(latest.members),
        **build_type1_tables(latest.members),
    }


def candidate_rows(latest: Snapshots) -> dict[str, DataFrame]:
    """Return each table's source rows before deduplication."""
    achievements = achievement_entries(latest.members)
    items = item_entries(latest.members)
    return {
        "clan": latest.clans,
        "player": latest.members,
        "league": _with_league(latest.members),
        "achievement": achievements,
        "player_achievement": achievements,
        "player_camp": items,
        "item": items,
    }


def _candidate_item_holders(
    members: DataFrame, precedence: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Filter ``members`` to a superset of the rows that rank first by ``precedence`` for any item.

    Each partition picks its first roster per item, so only one row per partition and item is
    shuffled. Rows are compared by position, since Spark would sort all entries to compare strings.
    """
    roster_hash = xxhash64(*precedence)
    item_keys = members.select(
        *precedence, *(_concat_entry_field(ITEM_LISTS, field) for field in identity)
    )
    indexed = item_keys.sortWithinPartitions(*precedence).select(
        spark_partition_id().alias("_task"),
        monotonically_increasing_id().alias("_place"),
        roster_hash.alias("_roster"),
        *identity,
    )
    entries = indexed.select(
        "_task", "_place", "_roster", inline(arrays_zip(*identity))
    )
    first_rosters = entries.groupBy("_task", *identity).agg(
        min_by("_roster", "_place").alias("_roster")
    )
    candidate_rosters = broadcast_if_small(first_rosters.select("_roster"))
    return members.join(candidate_rosters, roster_hash == col("_roster"), "left_semi")


def _concat_entry_field(array_columns: Sequence[str], field: str) -> Column:
    """Concatenate one struct ``field`` across ``array_columns``. Other fields are not read."""
    return concat(
        *(coalesce(f"{name}.{field}", array()) for name in array_columns)
    ).alias(field)


def _first_entries(
    members: DataFrame,
    array_columns: Sequence[str],
    precedence: Sequence[str],
    identity: Sequence[str],
    value_field: str,
) -> DataFrame:
    """Return ``value_field`` of the first named array entry per ``tag`` and ``identity``.

    Players with a single row are deduplicated within that row. Only entries from the remaining
    players, and from very long arrays, are sorted and shuffled.
    """

    def explode_entries(df: DataFrame) -> DataFrame:
        return (
            df.select(
                "tag",
                *precedence,
                *(
                    _concat_entry_field(array_columns, f)
                    for f in [*identity, value_field]
                ),
            )
            .select(
                "tag", *precedence, arrays_zip(*identity).alias("_all"), value_field
            )
            .select("*", posexplode_outer("_all").alias("position", "_own"))
            .withColumn(value_field, get(value_field, "position"))
            .select("*", "_own.*")
            .where("name IS NOT NULL")
        )

    candidate_duplicates, unique_rows = split_candidate_duplicates(members, ["tag"])
    is_short = size(_concat_entry_field(array_columns, "name")) <= _LONGEST_SEARCHED
    deduped_in_row = explode_entries(unique_rows.where(is_short)).where(
        "array_position(_all, _own) = position + 1"
    )
    remaining = explode_entries(
        candidate_duplicates.unionByName(unique_rows.where(~is_short))
    )
    deduped_by_sort = keep_first(
        remaining, ["tag", *identity], [*precedence, "position"], keep=[value_field]
    )
    return deduped_in_row.select(deduped_by_sort.columns).unionByName(deduped_by_sort)


def _with_league(members: DataFrame) -> DataFrame:
    return members.where("league.id IS NOT NULL")
