"""Maintenance jobs: backfill and repair history, and downsample raw snapshots."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import count, count_distinct

from rosterhouse.functions.times import to_utc_date
from rosterhouse.jobs.quality import validate_and_publish
from rosterhouse.model import CLAN, PLAYER, SNAPSHOT_KEY, Snapshots, TableSpec
from rosterhouse.operators import scd
from rosterhouse.operators.conform import union_named
from rosterhouse.operators.ids import with_surrogate_ids
from rosterhouse.plans import history, snapshots
from rosterhouse.plans.departures import find_departures
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import TableSet


def read_all_snapshots(inputs: InputTables, lake: Lake) -> Snapshots:
    """Return the full raw history: the lake's loads upserted over any legacy snapshots.

    The lake's rows retain their ``payload``, so copies preserve fields that are not in the model.
    Raises ``FileNotFoundError`` if there are no snapshots, since any rebuild would be empty.
    """
    raw = snapshots.upsert_snapshots(
        inputs.snapshots(optional=True), lake.raw.read(payloads=True)
    )
    if raw.clans.isEmpty():
        raise FileNotFoundError(
            f"there are no snapshots in {inputs.folder} or {lake.path}"
        )
    return raw


def backfill_clans(clans_df: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the warehouse's clan history from all raw clan records and return it."""
    return _replace_history(CLAN, history.clan_history(clans_df), lake)


def backfill_players(raw: Snapshots, lake: Lake) -> DataFrame:
    """Rebuild the warehouse's player history from all raw snapshots and return it."""
    return _replace_history(PLAYER, history.player_history(raw), lake)


def repair(history_df: DataFrame, spec: TableSpec, lake: Lake) -> DataFrame:
    """Validate, write and return a repaired copy of a history table.

    The copy is written to ``repaired/{table}`` for review before it replaces the original.
    """
    repaired_df = scd.repair_history(history_df, spec.keys)
    return validate_and_publish(repaired_df, spec, lake.table(f"repaired/{spec.name}"))


def close_departed(raw: Snapshots, lake: Lake) -> DataFrame:
    """Close the current versions of players who have left their clan; see ``find_departures``.

    No new version is inserted. Returns the ``departed_players`` report, which lists these players.
    A rerun finds no departures, and a player who rejoins gets a new version from the next merge.
    """
    departures_df = find_departures(lake.warehouse.read_active("player"), raw)
    report_df = lake.report("departed_players").replace(departures_df)
    if not (report_df.isEmpty() and lake.warehouse.stored("player").exists()):
        lake.warehouse.end_versions(
            "player", report_df.selectExpr("id", "left_at AS end_date")
        )
    return report_df


def thin(
    raw: Snapshots, lake: Lake, full_retention: timedelta = timedelta(hours=24)
) -> Snapshots:
    """Write and return a copy of ``raw`` with older history downsampled to daily snapshots."""
    downsampled = snapshots.downsample_snapshots(raw, full_retention)._asdict()
    schemas = {name: df.schema for name, df in downsampled.items()}
    store = TableSet(lake.spark, f"{lake.path}/thinned", schemas)
    store.replace(downsampled)
    return Snapshots(**store.read())


def build_downsampling_report(raw: Snapshots, downsampled: Snapshots) -> DataFrame:
    """Return ``rows_before``, ``rows_kept`` and ``snapshots_kept`` per raw table and UTC date."""

    def group_by_table_and_date(source: Snapshots) -> GroupedData:
        clans_df, members_df = (df.select(SNAPSHOT_KEY) for df in source)
        keys_df = union_named(
            {"clan_snapshots": clans_df, "player_snapshots": members_df}
        )
        return keys_df.groupBy(
            "table_name", to_utc_date("snapshot_ts").alias("run_date")
        )

    before_df = group_by_table_and_date(raw).agg(count("*").alias("rows_before"))
    after_df = group_by_table_and_date(downsampled).agg(
        count("*").alias("rows_kept"),
        count_distinct(*SNAPSHOT_KEY).alias("snapshots_kept"),
    )
    return before_df.join(after_df, ["table_name", "run_date"], "left").fillna(0)


def _replace_history(spec: TableSpec, versions_df: DataFrame, lake: Lake) -> DataFrame:
    history_df = with_surrogate_ids(versions_df, [*spec.keys, "start_date"])
    return validate_and_publish(
        history_df.to(spec.stored_schema), spec, lake.warehouse.stored(spec.name)
    )
