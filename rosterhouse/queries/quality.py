"""Data quality checks and storage metrics for the warehouse and raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.functions.times import EPOCH
from rosterhouse.jobs import merge, screening, staging
from rosterhouse.jobs.check_upkeep import update_history_reports
from rosterhouse.jobs.quality import compare_sizes, build_quality_report, profile_tables
from rosterhouse.jobs.reference_upkeep import update_reference_reports
from rosterhouse.model import ITEM_LISTS, TABLES
from rosterhouse.plans import normalize, quality, references, sizes, snapshots
from rosterhouse.queries.normalized import norm_clan, norm_player
from rosterhouse.runtime import map_concurrently, run_concurrently
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake

PROFILED_TABLES = (
    "clan_snapshots",
    "player_snapshots",
    "raw_documents",
    "stored_clans",
    "stored_players",
)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pass/fail row for each warehouse value, history and size check."""
    inputs = InputTables(spark, data_dir)
    listing = inputs.read("store_objects")
    baseline = inputs.read("size_baseline")
    return build_quality_report(inputs.histories(), listing, baseline)


def dq_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clan and player versions with a negative count or level."""
    return quality.anomalies(InputTables(spark, data_dir).histories())


def dq_scd2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SCD2 versions with inconsistent validity intervals and report the violation type."""
    return quality.broken_intervals(InputTables(spark, data_dir).histories())


def dq_key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate start or end dates within a tag, duplicate ids and null keys."""
    return quality.broken_constraints(InputTables(spark, data_dir).histories())


def dq_delta_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations per tag after a merge, using prior findings and an incremental check."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    warehouse = lake.warehouse
    builders = {"clan": norm_clan, "player": norm_player}
    map_concurrently(
        spark, lambda table: warehouse.restore(*table), inputs.histories().items()
    )
    update_history_reports(lake)
    run_ts = snapshots.latest_run_timestamp(inputs.read("clan_snapshots")) or EPOCH
    map_concurrently(
        spark,
        lambda name: warehouse.merge(name, builders[name](spark, data_dir), run_ts),
        builders,
    )
    return quality.findings_by_tag(update_history_reports(lake).reports)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned records for each of the warehouse's six foreign keys."""
    inputs = InputTables(spark, data_dir)
    members = snapshots.latest_rosters(
        inputs.snapshots(), "league", "achievements", *ITEM_LISTS
    )
    return quality.orphans(inputs.histories() | normalize.build_type1_tables(members))


def dq_missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent keys still missing after a merge by incrementally updating the prior ledger."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)

    def initialize_warehouse() -> None:
        map_concurrently(
            spark,
            lambda table: lake.warehouse.restore(*table),
            inputs.histories().items(),
        )
        for name in TABLES:
            lake.warehouse.stored(name).create()
        update_reference_reports(lake)

    run_concurrently(
        spark, initialize_warehouse, lambda: _stage_latest_snapshots(inputs, lake)
    )
    merge.merge_staged(lake)
    return references.missing_parents(update_reference_reports(lake).ledger)


def screened_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshots and report each change with any constraint that blocked it."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark, adopted=inputs.histories())
    _stage_latest_snapshots(inputs, lake)
    screening.merge_screened(lake)
    return screening.build_screening_report(lake.warehouse)


def dq_roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw snapshots whose member rows do not match the clan's declared member count."""
    return quality.incomplete_snapshots(InputTables(spark, data_dir).snapshots())


def dq_size_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest raw snapshot's size with warehouse growth since the saved baseline."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.size_baseline.replace(inputs.read("size_baseline"))
    return compare_sizes(inputs.read("store_objects"), lake)


def snapshot_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clan, object and byte counts for each raw snapshot in the object store."""
    return sizes.snapshot_sizes(InputTables(spark, data_dir).read("store_objects"))


def object_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object store's prefix hierarchy with a summary of each prefix's contents."""
    return sizes.folder_tree(InputTables(spark, data_dir).read("store_objects"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and storage size in MiB of each raw and history table."""
    inputs = InputTables(spark, data_dir)
    table_paths = {name: [inputs.path(name)] for name in PROFILED_TABLES}
    return profile_tables(table_paths, Lake.scratch(spark))


def _stage_latest_snapshots(inputs: InputTables, lake: Lake) -> None:
    staging.write_staging_tables(
        staging.update_latest_snapshots(lake, inputs.snapshots()), lake
    )
