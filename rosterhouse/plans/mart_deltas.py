"""Identify the mart rows affected by one or more merges, for incremental refresh.

``changes`` maps warehouse table names to the rows that the merges inserted or updated, as returned
by ``Warehouse.changes_since``. All other tables reflect the state after the last merge.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, expr, lit, split

from rosterhouse.operators import scd
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import keep_last
from rosterhouse.operators.joins import broadcast_if_small

Changes = Mapping[str, DataFrame]


def clans_with_new_versions(changes: Changes) -> DataFrame:
    """Return the ``clan_tag`` of each clan whose activity rows must be recomputed."""
    return changes["clan"].selectExpr("tag AS clan_tag").distinct()


def players_with_new_progress(
    changes: Changes, player_achievement: DataFrame
) -> DataFrame:
    """Return each ``player_tag`` with a new version, new progress or a new/renamed achievement."""
    affected = _players_affected_by_dimension(
        player_achievement, "achievement_id", changes["achievement"]
    )
    changed = changes["player"].select("tag"), changes["player_achievement"].select(
        "player_id"
    )
    return union_all(df.toDF("player_tag") for df in (*changed, affected)).distinct()


def clans_with_new_levels(
    changes: Changes, player: DataFrame, player_camp: DataFrame
) -> DataFrame:
    """Return the ``clan_tag`` of each clan whose level statistics must be recomputed.

    Includes new clans, clans with a player version that a merge closed or opened, and clans with
    a member whose levels changed. ``player`` may omit versions closed before these merges.
    """
    opened = changes["player"]
    superseded_keys = broadcast_if_small(
        opened.selectExpr("tag", "start_date AS end_date")
    )
    closed = player.join(superseded_keys, ["tag", "end_date"], "left_semi")
    level_changes = _filter_changes(changes["player_camp"], "level").select("player_id")
    player_ids = level_changes.union(
        _players_affected_by_dimension(player_camp, "item_id", changes["item"])
    )
    affected = scd.open_versions(player).join(
        broadcast_if_small(player_ids.distinct().toDF("tag")), "tag", "left_semi"
    )
    new_clans = (
        changes["clan"]
        .where(col("change_type") == scd.NEW)
        .selectExpr("tag AS clan_id")
    )
    clans = union_all(
        df.select("clan_id") for df in (opened, closed, affected, new_clans)
    )
    return clans.dropna().distinct().toDF("clan_tag")


def changed_descriptions(changes: Changes) -> DataFrame:
    """Return ``troop_name``, ``troop_type`` and ``village`` of items with a new type or village."""
    changed = changes["item"].where(col("change_type") == scd.CHANGED)
    latest = keep_last(
        _filter_changes(changed, "type", "village"), ["id"], ["log_file"]
    )
    return latest.selectExpr("name AS troop_name", "type AS troop_type", "village")


def update_descriptions(clan_stats: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Apply the output of ``changed_descriptions`` to the mart. Metrics are unaffected."""
    updates = descriptions.selectExpr(
        "troop_name", "struct(troop_type, village) AS new"
    )
    updated_stats = clan_stats.join(updates, "troop_name", "left").withColumns(
        {
            name: expr(f"if(new IS NULL, {name}, new.{name})")
            for name in ("troop_type", "village")
        }
    )
    return updated_stats.select(clan_stats.columns)


def _filter_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Keep new rows and rows in which any of ``columns`` changed."""
    has_changed = arrays_overlap(split("changed_columns", ","), lit(list(columns)))
    return changes.where((col("change_type") == scd.NEW) | has_changed)


def _players_affected_by_dimension(
    entries: DataFrame, join_key: str, dimension_changes: DataFrame
) -> DataFrame:
    """Return the ``player_id`` of entries whose item or achievement is new or renamed.

    If there are no such dimension changes, Spark skips scanning ``entries``.
    """
    changed_ids = _filter_changes(dimension_changes, "name").select(
        col("id").alias(join_key)
    )
    return entries.join(broadcast_if_small(changed_ids), join_key, "left_semi").select(
        "player_id"
    )
