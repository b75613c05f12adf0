"""Hourly pipeline that ingests landed API responses and refreshes the data marts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterhouse.jobs import (
    constrained,
    ingest,
    mart_upkeep,
    merge,
    quality,
    screening,
    staging,
)
from rosterhouse.plans.snapshots import latest_run_timestamp
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import ManifestLog

# Merge function for each constraint violation policy.
MERGE_STRATEGIES = {
    "report": merge.merge_staged,
    "hold": screening.merge_screened,
    "quarantine": constrained.merge_constrained,
    "fail": partial(constrained.merge_constrained, strict=True),
}


def refresh(
    spark: SparkSession,
    input_folder: str,
    lake_folder: str,
    on_violation: str = "report",
) -> Lake:
    """Process the ``api_responses`` in ``input_folder`` through every stage of the lake.

    When migrating from a legacy system, the folder may also contain its raw snapshots and history
    tables; later runs need only the responses.

    Each stage publishes its output atomically and reads only published data. Stages already
    completed for these responses are skipped, so an interrupted run can safely be restarted.
    Quality checks run last and are non-blocking: their results go to the lake's reports. To keep
    invalid rows out of the warehouse, set ``on_violation`` to another key of ``MERGE_STRATEGIES``.
    """
    inputs = InputTables(spark, input_folder)
    lake = Lake(spark, lake_folder, adopted=inputs.histories(optional=True))

    fingerprint = inputs.fingerprint("api_responses")
    if lake.raw.versions.latest().label != fingerprint:
        entities = ingest.extract_crawled_entities(
            inputs.read_spread("api_responses"), lake
        )
        ingest.load_raw_store(entities, lake, fingerprint)
    players = _get_unmerged_players(lake)
    merges = MERGE_STRATEGIES | {
        mode: partial(MERGE_STRATEGIES[mode], players=players)
        for mode in ("report", "hold")
    }
    latest = staging.update_latest_snapshots(lake, inputs.snapshots(optional=True))
    _run_once_per_load(
        lake,
        "staging",
        lambda lake: staging.write_staging_tables(latest, lake, players),
    )
    _run_once_per_load(lake, "size_baseline", quality.save_size_baseline)
    _run_once_per_load(lake, "merge", merges[on_violation])
    _run_once_per_load(lake, "marts", mart_upkeep.update_marts)
    _run_once_per_load(lake, "checks", quality.check_warehouse)
    return lake


def _get_unmerged_players(lake: Lake) -> DataFrame | None:
    """Return the players that may have changed since the last merge, or ``None`` to compare all.

    A full comparison is needed after a constrained merge, since rows it rejected may now be valid,
    and when the latest staged run has been withdrawn.
    """
    merged_load = _get_stage_checkpoint(lake, "merge").latest().label
    if merged_load in (None, str(lake.raw.last_load())):
        return None
    staged = lake.staging.newest()
    was_constrained = staged.label == lake.warehouse.editions.latest().label
    if was_constrained or staged.snapshot_ts != latest_run_timestamp(
        lake.newest.read()["clans"]
    ):
        return None
    return staging.get_changed_players_since(lake, int(merged_load))


def _get_stage_checkpoint(lake: Lake, stage: str) -> ManifestLog:
    return ManifestLog(lake.spark, f"{lake.path}/progress/{stage}")


def _run_once_per_load(lake: Lake, name: str, stage: Callable[[Lake], object]) -> None:
    checkpoint = _get_stage_checkpoint(lake, name)
    load_id = str(lake.raw.last_load())
    last_completed = checkpoint.latest()
    if last_completed.label != load_id:
        stage(lake)
        checkpoint.publish(last_completed, [], label=load_id)
