"""Final results of the streaming jobs after replaying full input tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rosterhouse.functions.times import format_utc_timestamp
from rosterhouse.model import Snapshots
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.streaming.crawls import CrawlAssembly
from rosterhouse.streaming.documents import DocumentLanding
from rosterhouse.streaming.job import InboxJob
from rosterhouse.streaming.loads import Normalizer, RawStoreJob, WarehouseLoader
from rosterhouse.streaming.replay import replay_rows, replay_runs
from rosterhouse.streaming.run_log import TaskDurations
from rosterhouse.streaming.snapshots import (
    AchievementProgress,
    ClanHistory,
    SnapshotCompleteness,
    TopPlayers,
)


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the seven normalized tables as runs arrive and summarize the latest set per player."""
    staged_tables = (
        _run_raw_store_job(Normalizer, InputTables(spark, data_dir))
        .staging.newest()
        .tables
    )
    tag = col("player_id").alias("tag")
    achievements_df = (
        staged_tables["player_achievement"]
        .groupBy(tag)
        .agg(count("*").alias("achievement_rows"))
    )
    camps_df = (
        staged_tables["player_camp"]
        .groupBy(tag)
        .agg(count("*").alias("camp_rows"), F.sum("level").alias("level_sum"))
    )
    players_df = (
        staged_tables["player"]
        .join(achievements_df, "tag", "left")
        .join(camps_df, "tag", "left")
    )
    return players_df.fillna(0, ["achievement_rows", "camp_rows"])


def stream_scd_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving runs into an empty warehouse and return the player mart with version counts."""
    lake = _run_raw_store_job(WarehouseLoader, InputTables(spark, data_dir))
    version_counts_df = (
        lake.warehouse.read("player")
        .groupBy("tag")
        .count()
        .toDF("player_tag", "versions")
    )
    return (
        lake.mart("player_activity")
        .read()
        .join(version_counts_df, "player_tag", "left")
    )


def stream_late_clan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the clan SCD2 history, handling late-arriving and duplicate records."""
    history_df = _run_inbox_job(ClanHistory, InputTables(spark, data_dir))
    return history_df.withColumn("end_date", format_utc_timestamp("end_date"))


def stream_achievement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each player's latest progress per achievement as member rows arrive."""
    return _run_inbox_job(AchievementProgress, InputTables(spark, data_dir))


def stream_top_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each clan's top player as clan records and member rows arrive independently."""
    return _run_inbox_job(TopPlayers, InputTables(spark, data_dir))


def stream_snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each snapshot was fully received, or null if it is incomplete."""
    return _run_inbox_job(SnapshotCompleteness, InputTables(spark, data_dir))


def stream_document_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing target of the first document for each path."""
    return _run_inbox_job(
        DocumentLanding, InputTables(spark, data_dir), arrival="write_seq"
    )


def stream_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures and durations by task and hour as run-log pages arrive."""
    return _run_inbox_job(
        TaskDurations, InputTables(spark, data_dir), arrival="fetched_at"
    )


def stream_crawl_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each crawl once all its responses arrive and report the status of every crawl."""
    return _run_inbox_job(
        CrawlAssembly, InputTables(spark, data_dir), arrival="fetched_at"
    )


def _run_raw_store_job(job_type: type[RawStoreJob], inputs: InputTables) -> Lake:
    lake = Lake.scratch(inputs.spark)
    raw = Snapshots(
        inputs.read("clan_snapshots"), inputs.read_spread("player_snapshots")
    )
    replay_runs(job_type(lake), raw)
    return lake


def _run_inbox_job(
    job_type: type[InboxJob], inputs: InputTables, arrival: str = "landed_at"
) -> DataFrame:
    lake = Lake.scratch(inputs.spark)
    job = job_type(lake, f"{lake.path}/inbox")
    return replay_rows(job, {name: inputs.read(name) for name in job.reads}, arrival)
