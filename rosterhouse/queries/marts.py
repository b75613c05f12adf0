"""Queries for data marts, dashboard datasets and ad hoc SQL on the warehouse."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.jobs.marts import publish_mart, run_sql
from rosterhouse.jobs.refresh import refresh
from rosterhouse.model import BUILDER_VILLAGE, HOME_VILLAGE, ITEM_LISTS
from rosterhouse.plans import marts, normalize, snapshots
from rosterhouse.runtime import new_scratch_path
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake

ROSTER_AS_OF_TS = datetime(2025, 12, 1, tzinfo=UTC)

# If a corrupt history has overlapping versions of a tag, use the one with the highest id.
ROSTERS_AS_OF = """
    WITH clans AS (
        SELECT tag, max_by(struct(name, war_wins), id) AS version
        FROM clan WHERE start_date <= :as_of AND end_date > :as_of GROUP BY tag
    ), players AS (
        SELECT max_by(struct(clan_id, townhall_level), id) AS version
        FROM player WHERE start_date <= :as_of AND end_date > :as_of GROUP BY tag
    ), rosters AS (
        SELECT version.clan_id, count(*) AS size, avg(version.townhall_level) AS avg_townhall_level
        FROM players GROUP BY version.clan_id
    )
    SELECT tag AS clan_tag, version.name AS clan_name, version.war_wins,
           coalesce(size, 0) AS player_count, avg_townhall_level
    FROM clans LEFT JOIN rosters ON clan_id = tag
"""


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from API responses to marts and return the refreshed ``clan_stats``."""
    return (
        refresh(spark, data_dir, new_scratch_path(spark, "lake"))
        .mart("clan_stats")
        .read()
    )


def mart_clan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of current clans' war wins and points."""
    return publish_mart(
        "clan_activity", _build_clan_activity(spark, data_dir), Lake.scratch(spark)
    )


def mart_clan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of each clan's levels per troop, hero and spell."""
    return publish_mart(
        "clan_stats", _build_clan_stats(spark, data_dir), Lake.scratch(spark)
    )


def mart_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of current players' progress per achievement."""
    return publish_mart(
        "player_activity", _build_player_activity(spark, data_dir), Lake.scratch(spark)
    )


def dash_achievement_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for current players' average progress per achievement."""
    return marts.achievement_progress(_build_player_activity(spark, data_dir))


def dash_home_strength_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for clans' average levels per item type in the home village."""
    return marts.strength_box_plot(
        _build_clan_stats(spark, data_dir), village=HOME_VILLAGE
    )


def dash_builder_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the average level per item type in the builder village."""
    return marts.mean_strength(
        _build_clan_stats(spark, data_dir), village=BUILDER_VILLAGE
    )


def dash_war_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for total war wins per clan name."""
    return marts.war_wins(_build_clan_activity(spark, data_dir))


def dash_avg_clan_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average member count across current clans as a single row."""
    return marts.average_clan_size(InputTables(spark, data_dir).read("stored_clans"))


def adhoc_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = ROSTER_AS_OF_TS
) -> DataFrame:
    """Query each clan's size and average town hall level at ``as_of`` using parameterized SQL."""
    return run_sql(
        spark, InputTables(spark, data_dir).histories(), ROSTERS_AS_OF, {"as_of": as_of}
    )


def _build_clan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.clan_activity(InputTables(spark, data_dir).read("stored_clans"))


def _build_clan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    members = snapshots.latest_rosters(inputs.snapshots(), *ITEM_LISTS)
    return marts.clan_stats(
        normalize.player_camp(members), normalize.item(members), **inputs.histories()
    )


def _build_player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    members = snapshots.latest_rosters(inputs.snapshots(), "achievements")
    return marts.player_activity(
        normalize.player_achievement(members),
        normalize.achievement(members),
        inputs.read("stored_players"),
    )
