"""Queries that build the seven normalized tables from each clan's latest raw snapshot."""

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.jobs import staging
from rosterhouse.plans import normalize, snapshots
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake


def normalize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all seven tables and return their row counts before and after deduplication."""
    lake = Lake.scratch(spark)
    latest = staging.update_latest_snapshots(
        lake, InputTables(spark, data_dir).snapshots(optional=True)
    )
    return staging.build_staging_report(
        latest, staging.write_staging_tables(latest, lake)
    )


def norm_clan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each clan."""
    return normalize.clan(
        snapshots.latest_clans(InputTables(spark, data_dir).read("clan_snapshots"))
    )


def norm_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players on the latest rosters, deduplicated to one clan per player."""
    return normalize.player(_read_latest_members(spark, data_dir))


def norm_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct leagues of players on the latest rosters."""
    return normalize.league(_read_latest_members(spark, data_dir))


def norm_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct achievements of players on the latest rosters."""
    return normalize.achievement(_read_latest_members(spark, data_dir))


def norm_player_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stars per achievement."""
    return normalize.player_achievement(_read_latest_members(spark, data_dir))


def norm_player_camp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's level per troop, hero and spell."""
    return normalize.player_camp(_read_latest_members(spark, data_dir))


def norm_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct troops, heroes and spells of players on the latest rosters."""
    return normalize.item(_read_latest_members(spark, data_dir))


def _read_latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.newest_members(InputTables(spark, data_dir).snapshots())
