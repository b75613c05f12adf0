"""Warehouse merges, and queries that backfill, repair and read SCD history.

Version end dates are returned as UTC strings because ``OPEN_END_DATE`` is outside the pandas
timestamp range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rosterhouse.functions.times import EPOCH, format_utc_timestamp
from rosterhouse.jobs import maintenance, merge
from rosterhouse.model import CLAN, PLAYER, TableSpec
from rosterhouse.operators import scd
from rosterhouse.operators.ids import get_max_id
from rosterhouse.plans import history, normalize, snapshots
from rosterhouse.queries.normalized import norm_clan, norm_player
from rosterhouse.runtime import map_concurrently
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake


def player_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest player records that are new or differ from their current stored version."""
    current = scd.current_versions(
        InputTables(spark, data_dir).read("stored_players"), PLAYER.keys
    )
    changes = scd.diff(norm_player(spark, data_dir), current, PLAYER.keys)
    return changes.select("tag", "change_type", *PLAYER.values, "changed_columns")


def current_versions_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open player versions whose (tag, clan) pair appears in any raw snapshot."""
    inputs = InputTables(spark, data_dir)
    lookup_keys = inputs.read("player_snapshots").selectExpr(
        "tag", "clan_tag AS clan_id"
    )
    return scd.open_versions_for(inputs.read("stored_players"), lookup_keys).drop(
        "end_date"
    )


def scd2_merge_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest records and return the clan history; new versions have no ``stored_id``."""
    return _run_scd2_merge(
        InputTables(spark, data_dir), CLAN, norm_clan(spark, data_dir)
    )


def scd2_merge_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest rosters and return the player history; new versions have no ``stored_id``."""
    return _run_scd2_merge(
        InputTables(spark, data_dir), PLAYER, norm_player(spark, data_dir)
    )


def rejected_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clan and player changes the merge rejects as out of order, with the stored values."""
    inputs = InputTables(spark, data_dir)
    warehouse = Lake.scratch(spark, adopted=inputs.histories()).warehouse
    source_queries = {"clan": norm_clan, "player": norm_player}
    merge_ts = snapshots.latest_run_timestamp(inputs.read("clan_snapshots")) or EPOCH
    map_concurrently(
        spark,
        lambda table: warehouse.merge(
            table, source_queries[table](spark, data_dir), merge_ts
        ),
        source_queries,
    )
    return merge.rejected_changes(warehouse)


def close_departed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the open versions of departed players and return the closed versions."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark, adopted={"player": inputs.read("stored_players")})
    return maintenance.close_departed(inputs.snapshots(), lake).withColumnRenamed(
        "id", "stored_id"
    )


def scd1_merge_player_camp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player item levels after running an SCD Type 1 load at the end of each day."""
    return merge.load_camps_daily(
        InputTables(spark, data_dir).snapshots(), Lake.scratch(spark)
    )


def scd1_insert_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leagues inserted by daily loads, each with its first-seen date."""
    return merge.load_leagues_daily(
        InputTables(spark, data_dir).snapshots(), Lake.scratch(spark)
    )


def scd2_versioned_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numbered daily SCD Type 2 versions of clan name, size and level, ignoring scores."""
    clans = normalize.clan(
        InputTables(spark, data_dir).read("clan_snapshots"), "snapshot_ts"
    )
    tracked_columns = ["name", "members_count", "clan_level"]
    versions = scd.daily_versions(clans, CLAN.keys, tracked_columns, "snapshot_ts")
    return versions.withColumn("end_date", col("end_date").cast("string"))


def backfill_clan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clan history from all raw records."""
    clans = InputTables(spark, data_dir).read("clan_snapshots")
    versions = maintenance.backfill_clans(clans, Lake.scratch(spark))
    return versions.drop("id").withColumn("end_date", format_utc_timestamp("end_date"))


def backfill_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the player history as if every hourly merge had run."""
    raw_snapshots = InputTables(spark, data_dir).snapshots()
    versions = maintenance.backfill_players(raw_snapshots, Lake.scratch(spark))
    return versions.drop("id").withColumn("end_date", format_utc_timestamp("end_date"))


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicate, unchanged and incorrectly dated versions in the stored player history."""
    stored_history = InputTables(spark, data_dir).read("stored_players")
    repaired = maintenance.repair(stored_history, PLAYER, Lake.scratch(spark))
    return repaired.withColumn("end_date", format_utc_timestamp("end_date"))


def player_clan_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player version to the state of the player's clan at that time."""
    timeline = history.player_clan_timeline(**InputTables(spark, data_dir).histories())
    return timeline.withColumn("end_date", format_utc_timestamp("end_date"))


def _run_scd2_merge(
    inputs: InputTables, spec: TableSpec, incoming: DataFrame
) -> DataFrame:
    warehouse = Lake.scratch(inputs.spark, adopted=inputs.histories()).warehouse
    is_existing = col("id") <= get_max_id(warehouse.read(spec.name))
    warehouse.merge(
        spec.name,
        incoming,
        snapshots.latest_run_timestamp(inputs.read("clan_snapshots")) or EPOCH,
    )
    return warehouse.read(spec.name).select(
        "tag",
        when(is_existing, col("id")).alias("stored_id"),
        *spec.values,
        "start_date",
        format_utc_timestamp("end_date").alias("end_date"),
    )
