"""Queries over raw snapshots, in nested and wide-table form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterhouse.jobs import ingest, maintenance, metrics
from rosterhouse.model import BIGINT, DATE, MEMBER_KEY, Snapshots, struct_type
from rosterhouse.operators.dedup import deduplicate_rows
from rosterhouse.plans import snapshots
from rosterhouse.runtime import create_literal_df
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.wide_tables import WideTable

# Trophy thresholds: a member is strong if >= STRONG_TROPHIES and weak if < WEAK_TROPHIES.
STRONG_TROPHIES = 3000
WEAK_TROPHIES = 1500


def latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members in each clan's latest snapshot."""
    members_df = snapshots.newest_members(InputTables(spark, data_dir).snapshots())
    return members_df.select(
        "clan_tag",
        "tag",
        "snapshot_ts",
        "name",
        "town_hall_level",
        "trophies",
        col("league.id").alias("league_id"),
        snapshots.item_count().alias("item_count"),
    ).distinct()


def clan_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each clan's latest snapshot and the latest run."""
    return snapshots.freshness(InputTables(spark, data_dir).read("clan_snapshots"))


def top_player_per_clan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member with the most trophies in each clan's latest snapshot."""
    return snapshots.top_players(InputTables(spark, data_dir).snapshots()).drop(
        "snapshot_ts"
    )


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample snapshots older than a day to one per clan per day and report retained counts."""
    raw = InputTables(spark, data_dir).snapshots()
    return maintenance.build_downsampling_report(
        raw, maintenance.thin(raw, Lake.scratch(spark))
    )


def storage_form_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark snapshot size, load time and read time as nested files, documents and wide tables."""
    return metrics.benchmark_storage_formats(
        InputTables(spark, data_dir).snapshots(), Lake.scratch(spark)
    )


def top_player_from_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one snapshot per clan per day into wide tables and query each clan's top player."""
    lake = Lake.scratch(spark)
    ingest.copy_to_wide_tables(InputTables(spark, data_dir).snapshots(), lake)
    wide_snapshots = Snapshots(lake.wide("clan").read(), lake.wide("member").read())
    return snapshots.top_players(wide_snapshots, time="run_date")


def wide_table_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strong members from the wide table's latest date, with league and heroes decoded."""
    table = _build_wide_member_table(spark, data_dir)
    latest_date = max(table.dates(), default=None)
    levels_expr = "array_compact(heroes.level)"
    return table.find(
        latest_date, "trophies >= :least", {"least": STRONG_TROPHIES}
    ).selectExpr(
        "clan_tag",
        "snapshot_ts",
        "tag",
        "name",
        "trophies",
        "league.id AS league_id",
        "league.name AS league_name",
        "array_size(heroes) AS hero_count",
        f"aggregate({levels_expr}, bigint(NULL), (sum, level) -> nvl(sum, 0) + level) AS hero_levels",
    )


def wide_table_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the wide table's earliest date, then weak members, and report row counts per date."""
    table = _build_wide_member_table(spark, data_dir)
    run_dates = table.dates()
    counts_before = table.row_counts()
    deleted_by_date = table.delete(run_date=run_dates[0]) if run_dates else {}
    deleted_by_condition = table.delete(
        condition="trophies < :least", params={"least": WEAK_TROPHIES}
    )
    count_columns = {
        "rows_before": counts_before,
        "deleted_by_date": deleted_by_date,
        "deleted_by_condition": deleted_by_condition,
        "rows_after": table.row_counts(),
    }
    rows = [
        (day, *(counts.get(day, 0) for counts in count_columns.values()))
        for day in run_dates
    ]
    return create_literal_df(
        spark, rows, struct_type(run_date=DATE, **dict.fromkeys(count_columns, BIGINT))
    )


def _build_wide_member_table(spark: SparkSession, data_dir: str) -> WideTable:
    table = Lake.scratch(spark).wide("member")
    members_df = deduplicate_rows(
        InputTables(spark, data_dir).read_spread("player_snapshots"), MEMBER_KEY
    )
    table.replace_dates(ingest.flatten_snapshots(members_df))
    return table
