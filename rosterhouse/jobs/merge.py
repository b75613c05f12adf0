"""Load the warehouse from the latest staged snapshot, or day by day from raw snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterhouse.functions.times import EPOCH
from rosterhouse.jobs.icons import with_icon_links
from rosterhouse.model import (
    BIGINT,
    DATE,
    ITEM_LISTS,
    LEAGUE,
    SNAPSHOT_KEY,
    STRING,
    TABLES,
    Snapshots,
    struct_type,
)
from rosterhouse.operators import scd
from rosterhouse.operators.conform import row_counts, union_named
from rosterhouse.operators.joins import broadcast_if_small, join_null_safe
from rosterhouse.plans import normalize, snapshots
from rosterhouse.runtime import checkpoint, map_concurrently, materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.snapshots import StagedTables
from rosterhouse.sources.warehouse import Warehouse


def merge_staged(lake: Lake, players: DataFrame | None = None) -> StagedTables:
    """Merge the latest staged snapshot into all seven tables concurrently and return it.

    If nothing is staged, this only creates missing tables. If only some ``players`` can have
    changed since the last merge, camp and achievement comparisons are limited to those players.
    """
    staged = lake.staging.newest()
    incoming = prepare_merge_sources(staged, lake)

    def merge_table(name: str) -> None:
        candidates_df, player_ids_df = filter_merge_candidates(
            name, incoming[name], players, lake.warehouse
        )
        lake.warehouse.merge(
            name, candidates_df, staged.snapshot_ts or EPOCH, within=player_ids_df
        )

    map_concurrently(lake.spark, merge_table, TABLES)
    return staged


def prepare_merge_sources(staged: StagedTables, lake: Lake) -> dict[str, DataFrame]:
    """Return the staged tables to merge, with the camps linked to the lake's icons."""
    camps_df = with_icon_links(
        staged.tables["player_camp"], staged.tables["item"], lake
    )
    return staged.tables | {"player_camp": camps_df}


def filter_merge_candidates(
    name: str, rows: DataFrame, players: DataFrame | None, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``rows`` that may have changed and the player ids in scope (``None`` for all).

    The scope covers the given ``players`` plus any whose changes were deferred.
    """
    if players is None or not TABLES[name].bucket_key:
        return rows, None
    player_ids_df = players.toDF("player_id")
    deferred_table = warehouse.held(name)
    if deferred_table.exists():
        player_ids_df = player_ids_df.union(
            deferred_table.read().select("player_id")
        ).distinct()
    player_ids_df = broadcast_if_small(player_ids_df)
    return rows.join(player_ids_df, "player_id", "left_semi"), player_ids_df


def rejected_changes(warehouse: Warehouse) -> DataFrame:
    """Return one row per value that the latest clan and player merges rejected as too early."""
    return union_named(
        {
            spec.name: scd.rejected_values(
                warehouse.changes(spec.name), spec.keys, spec.values
            )
            for spec in TABLES.values()
            if spec.keeps_history
        }
    )


def build_merge_report(staged: StagedTables, warehouse: Warehouse) -> DataFrame:
    """Count each table's ``staged`` rows by latest merge outcome, along with its ``total_rows``."""
    changes = {name: warehouse.changes(name) for name in TABLES}

    def filter_changes(change_type: str) -> dict[str, DataFrame]:
        condition = col("change_type") == change_type
        return {name: df.where(condition) for name, df in changes.items()}

    counts_df = row_counts(
        incoming=staged.tables,
        inserted=filter_changes(scd.NEW),
        changed=filter_changes(scd.CHANGED),
        rejected=filter_changes(scd.REJECTED),
        total_rows=warehouse.read_all(),
    )
    return counts_df.selectExpr(
        "table_name",
        "inserted",
        "changed",
        "rejected",
        "incoming - inserted - changed - rejected AS unchanged",
        "total_rows",
    )


def load_camps_daily(raw: Snapshots, lake: Lake) -> DataFrame:
    """Upsert the players' item levels as of the end of each crawled day and return the table.

    Raw snapshots are read once, not once per day. Rows are deduplicated when lists are exploded.
    """
    columns = ["clan_tag", "tag", *ITEM_LISTS, "run_date", "next_date"]
    members_df = materialize(snapshots.day_end_members(raw).select(columns))
    for day in snapshots.run_dates(raw.clans):
        players_df = snapshots.affected_players_for_day(members_df, day)
        camps_df = normalize.player_camp(
            snapshots.incremental_members_for_day(members_df, day)
        )
        lake.warehouse.merge(
            "player_camp", camps_df, within=players_df.toDF("player_id")
        )
    return lake.warehouse.read("player_camp")


def load_leagues_daily(raw: Snapshots, lake: Lake) -> DataFrame:
    """Append the leagues first seen on each crawled day and return all leagues.

    Unlike the warehouse's league table, ``league_register`` records each row's ``first_load``.
    """
    league_table = lake.table(
        "league_register", struct_type(id=BIGINT, name=STRING, first_load=DATE)
    )
    league_table.create()
    roster_leagues = raw._replace(
        members=raw.members.select(*SNAPSHOT_KEY, "league").distinct()
    )
    daily_leagues_df = checkpoint(
        snapshots.day_end_members(roster_leagues)
        .select("league", "run_date")
        .distinct()
    )
    for day in snapshots.run_dates(raw.clans):
        # Leagues from earlier days' rosters have already been loaded.
        leagues_df = normalize.league(daily_leagues_df.where(col("run_date") == day))
        new_leagues_df = checkpoint(
            join_null_safe(leagues_df, league_table.read(), LEAGUE.keys, "left_anti")
        )
        if not new_leagues_df.isEmpty():
            league_table.append(new_leagues_df.withColumn("first_load", lit(day)))
    return league_table.read()
