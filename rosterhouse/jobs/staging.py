"""Maintain the latest snapshot of each clan and stage the normalized tables from it.

The latest snapshots are stored separately, so an hourly run reads only them and its own load
rather than the full raw history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rosterhouse.model import Snapshots
from rosterhouse.operators.conform import row_counts
from rosterhouse.operators.joins import split_by_bloom_filter
from rosterhouse.plans import normalize, snapshots
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.snapshots import StagedTables

_PER_PLAYER_NORMALIZERS = {
    "player_achievement": normalize.player_achievement,
    "player_camp": normalize.player_camp,
}


def update_latest_snapshots(
    lake: Lake, *adopted: Snapshots, until_load: int | None = None
) -> Snapshots:
    """Merge unprocessed raw loads into the latest snapshots and return the result.

    ``adopted`` snapshots from outside the lake are merged on the first run and never read again.
    They do not overwrite the lake's own snapshots.
    """
    manifest = lake.newest.versions.latest()
    watermark = int(manifest.label or 0)
    last_load = max(
        watermark, lake.raw.last_load() if until_load is None else until_load
    )
    if last_load > watermark or (adopted and not manifest.version):
        existing, incoming = _read_stored_and_new_snapshots(lake, last_load)
        sources = [
            *(existing or adopted),
            *([incoming] if last_load > watermark else []),
        ]
        latest = snapshots.newest(*sources, unique=len(existing))
        lake.newest.replace(latest._asdict(), label=str(last_load))
    return Snapshots(**lake.newest.read())


def read_recent_snapshots(lake: Lake) -> Snapshots:
    """Return snapshots that include each clan's latest, without rereading processed loads."""
    existing, incoming = _read_stored_and_new_snapshots(lake, lake.raw.last_load())
    return snapshots.upsert_snapshots(*existing, incoming) if existing else incoming


def get_changed_players_since(lake: Lake, load_id: int) -> DataFrame | None:
    """Return the ``tag`` of each player that raw loads after ``load_id`` may affect.

    This needs the rosters those loads replace, so it is computed and persisted before they are
    merged into the latest snapshots. Returns ``None`` if it was not saved in time, or if the loads
    withdraw runs.
    """
    state_table = lake.table("state/load_players")
    label = f"{load_id}-{lake.raw.last_load()}"
    if (
        lake.newest.versions.latest().label == str(load_id)
        and lake.raw.withdrawn_runs(load_id) is None
    ):
        incoming = lake.raw.read(load_id)
        members = lake.newest.read()["members"].unionByName(incoming.members)
        state_table.replace(snapshots.crawled_players(members, incoming.clans), label)
    return state_table.read() if state_table.versions.latest().label == label else None


def write_staging_tables(
    latest: Snapshots, lake: Lake, players: DataFrame | None = None
) -> StagedTables:
    """Write the seven normalized tables under the latest run's timestamp; no-op without a run.

    If only ``players`` can have changed since the last staging run, all other players' camps and
    achievements are copied from it without a shuffle.
    """
    run_ts = snapshots.latest_run_timestamp(latest.clans)
    if run_ts is None:
        return lake.staging.nothing()
    tables = normalize.tables(latest)
    if players is not None:
        # Both Bloom filters have the same false positives, which are harmlessly renormalized.
        (members, _), previous = (
            split_by_bloom_filter(latest.members, players),
            lake.staging.newest().tables,
        )
        for name, normalizer in _PER_PLAYER_NORMALIZERS.items():
            _, unchanged = split_by_bloom_filter(
                previous[name], players.toDF("player_id")
            )
            tables[name] = unchanged.unionByName(normalizer(members))
    return lake.staging.write(run_ts, tables)


def build_staging_report(latest: Snapshots, staged: StagedTables) -> DataFrame:
    """Count each table's candidate rows (``rows_split``) and staged rows (``rows_written``)."""
    counts = row_counts(
        rows_split=normalize.candidate_rows(latest), rows_written=staged.tables
    )
    run_ts = lit(staged.snapshot_ts).cast("timestamp").alias("snapshot_ts")
    return counts.select("table_name", run_ts, "rows_split", "rows_written")


def _read_stored_and_new_snapshots(
    lake: Lake, last_load: int
) -> tuple[list[Snapshots], Snapshots]:
    """Read the stored latest snapshots, if any, and the raw snapshots that may supersede them.

    Withdrawing a run makes an older snapshot the latest for its clans, so all loads are searched.
    """
    manifest = lake.newest.versions.latest()
    watermark = int(manifest.label or 0)
    existing = [Snapshots(**lake.newest.read())] if manifest.version else []
    withdrawn = lake.raw.withdrawn_runs(watermark, last_load)
    if withdrawn is not None:
        existing, watermark = [
            snapshots.without_runs(part, withdrawn) for part in existing
        ], 0
    return existing, lake.raw.read_recent(watermark, last_load)
