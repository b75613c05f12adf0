"""Denormalize the seven warehouse tables into one nested document per current player."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
)

from rosterhouse.functions.paths import stamp
from rosterhouse.model import CLAN, PLAYER
from rosterhouse.operators.joins import broadcast_if_small, join_summary
from rosterhouse.operators.scd import current_versions


def player_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return current player versions with ``clan``, ``league``, ``achievements`` and ``camp``.

    A clan or league missing from the warehouse is null, and a league with several names uses the
    one that sorts first. The arrays are sorted by name and may be empty. Their source tables are
    bucketed by player, so they are aggregated without a shuffle.
    """
    clans = current_versions(tables["clan"], CLAN.keys).select(
        col("tag").alias("clan_id"), struct(*CLAN.schema.names).alias("clan")
    )
    leagues = tables["league"].groupBy("id").agg(F.min("name").alias("name"))
    leagues = leagues.selectExpr("id AS league_id", "struct(id, name) AS league")
    entries_by_column = {
        "achievements": _collect_player_entries(
            tables["player_achievement"], tables["achievement"], "achievement"
        ),
        "camp": _collect_player_entries(tables["player_camp"], tables["item"], "item"),
    }

    profiles = current_versions(tables["player"], PLAYER.keys)
    profiles = join_summary(profiles, clans, ["clan_id"], "left")
    profiles = join_summary(profiles, leagues, ["league_id"], "left")
    for name, entries in entries_by_column.items():
        profiles = profiles.join(entries.toDF("tag", name), "tag", "left")
    non_null_arrays = (
        coalesce(name, array()).alias(name) for name in entries_by_column
    )
    # Spark's JSON writer would truncate a timestamp to milliseconds.
    start_date = stamp("start_date").alias("start_date")
    return profiles.select(
        *PLAYER.schema.names, start_date, "clan", "league", *non_null_arrays
    )


def summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten each profile, formatting arrays as ``name=value;...`` and counting maxed items."""
    return profiles.select(
        "tag",
        "name",
        "townhall_level",
        col("clan.name").alias("clan_name"),
        col("league.name").alias("league_name"),
        _format_entries("achievements", "progress"),
        _format_entries("camp", "level"),
        size(F.filter("camp", lambda entry: entry.level >= entry.max_level)).alias(
            "maxed_items"
        ),
    )


def _collect_player_entries(
    entries: DataFrame, dimension: DataFrame, dimension_name: str
) -> DataFrame:
    """Join ``entries`` to ``dimension`` and collect them into a name-sorted array per player."""
    lookup = broadcast_if_small(
        dimension.withColumnRenamed("id", f"{dimension_name}_id")
    )
    enriched = entries.join(lookup, f"{dimension_name}_id", "left")
    entry = struct("name", *enriched.drop("player_id", "name").columns)
    return enriched.groupBy("player_id").agg(sort_array(collect_list(entry)))


def _format_entries(column: str, value_field: str) -> Column:
    pairs = expr(
        f"transform({column}, entry -> concat_ws('', entry.name, '=', entry.{value_field}))"
    )
    return array_join(pairs, ";").alias(column)
