"""Analytics over the full raw history: clan transfers, progression and player models."""

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.plans import models, movement, progress, snapshots
from rosterhouse.sources.inputs import InputTables


def clan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every player transfer between clans."""
    return movement.detect_transfers(_read_members(spark, data_dir))


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who joined, left and stayed between consecutive snapshots of a clan."""
    return movement.compute_turnover(InputTables(spark, data_dir).snapshots())


def clan_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of clans linked by shared players."""
    return movement.find_clan_families(_read_members(spark, data_dir))


def clan_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clan's PageRank over the player transfer graph."""
    return movement.compute_clan_page_rank(_read_members(spark, data_dir))


def clan_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clan's daily war wins and points, with their gains and its daily rank."""
    return progress.clan_daily_trend(
        InputTables(spark, data_dir).read("clan_snapshots")
    )


def most_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by achievement stars gained."""
    return progress.player_activity_ranking(_read_members(spark, data_dir))


def camp_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily upgrades for each troop, hero and spell."""
    return progress.daily_upgrades(
        InputTables(spark, data_dir).read_spread("player_snapshots")
    )


def clan_strength_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clans per village by the sum of item levels in their latest roster."""
    return progress.clan_strength(
        snapshots.newest_members(InputTables(spark, data_dir).snapshots())
    )


def item_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct items that the warehouse merges because they share a name."""
    return progress.item_name_collisions(_read_members(spark, data_dir))


def approx_item_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players who own each item, per day and overall."""
    return progress.estimate_item_holders(
        InputTables(spark, data_dir).read_spread("player_snapshots")
    )


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into segments by their progress in each part of the camp."""
    return models.segments(_read_members(spark, data_dir))


def trophy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trophies for each player in the holdout set."""
    return models.predict_trophies(_read_members(spark, data_dir))


def leave_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted clan churn risk and the actual outcome for each member in the holdout set."""
    return models.predict_churn_risk(InputTables(spark, data_dir).snapshots())


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("player_snapshots")
