"""Refresh the marts incrementally from the changes of each merge.

An incremental mart is bucketed by clan or player and records the warehouse state it reflects. A
refresh recomputes only the clans or players affected by changes since that state and rewrites only
their buckets. It is published atomically, so readers never see a partial update and an interrupted
refresh can safely be rerun.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterhouse.jobs.marts import MARTS
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.operators.scd import open_versions
from rosterhouse.plans import mart_deltas, marts
from rosterhouse.runtime import checkpoint, map_concurrently
from rosterhouse.sources.bucketed import BucketedTable
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import ChangeBacklog, Warehouse


class MartUpdate(NamedTuple):
    """The rewritten part of a mart ``before`` and ``after`` a refresh; other rows are unchanged.

    ``redone`` lists the recomputed clans or players, or is ``None`` after a full rebuild.
    """

    before: DataFrame
    after: DataFrame
    redone: DataFrame | None


class _MartDelta(NamedTuple):
    """Affected ``groups``, their ``fresh`` rows, and any new ``descriptions`` for other groups."""

    groups: DataFrame
    fresh: DataFrame
    descriptions: DataFrame | None = None


def update_marts(lake: Lake) -> dict[str, MartUpdate]:
    """Refresh all marts concurrently to match the current warehouse state."""
    return dict(
        zip(
            MARTS,
            map_concurrently(lake.spark, lambda name: update_mart(name, lake), MARTS),
        )
    )


def update_mart(name: str, lake: Lake) -> MartUpdate:
    """Refresh a mart, rebuilding it in full if it is new or its change backlog is unavailable."""
    spec, warehouse = MARTS[name], lake.warehouse
    group_key, compute_delta = _DELTA_BUILDERS[name]
    table = BucketedTable(lake.spark, lake.mart(name).path, group_key, spec.order)
    label = json.dumps({source: warehouse.state(source) for source in spec.sources})
    published_label = table.versions.latest().label
    if published_label == label:
        empty_df = table.read_buckets(())
        return MartUpdate(empty_df, empty_df, empty_df.select(group_key))

    if backlog := warehouse.backlog(published_label):
        return _apply(compute_delta(backlog, warehouse), table, label)
    rebuilt_df = spec.build(*map(warehouse.read, spec.sources))
    before_df = lake.mart(name).read() if table.exists() else rebuilt_df.limit(0)
    return MartUpdate(before_df, table.replace(rebuilt_df, label), None)


def _apply(delta: _MartDelta, table: BucketedTable, label: str) -> MartUpdate:
    affected_keys_df = delta.groups
    if delta.descriptions is not None:
        stale_df = table.read().join(delta.descriptions, "troop_name", "left_semi")
        affected_keys_df = affected_keys_df.union(stale_df.select(table.key))
    buckets = table.buckets_of(affected_keys_df)
    before_df = table.read_buckets(buckets)
    retained_df = before_df.join(delta.groups, table.key, "left_anti")
    if delta.descriptions is not None:
        retained_df = mart_deltas.update_descriptions(retained_df, delta.descriptions)
    table.replace_buckets(
        retained_df.unionByName(table.aligned(delta.fresh)), buckets, label
    )
    return MartUpdate(before_df, table.read_buckets(buckets), delta.groups)


def _compute_clan_activity_delta(
    backlog: ChangeBacklog, warehouse: Warehouse
) -> _MartDelta:
    clans_df = broadcast_if_small(mart_deltas.clans_with_new_versions(backlog.changes))
    return _MartDelta(
        clans_df,
        marts.clan_activity(warehouse.read_within("clan", clans_df.toDF("tag"))),
    )


def _compute_player_activity_delta(
    backlog: ChangeBacklog, warehouse: Warehouse
) -> _MartDelta:
    progress_df = warehouse.read("player_achievement")
    affected_df = mart_deltas.players_with_new_progress(backlog.changes, progress_df)
    players_df = broadcast_if_small(checkpoint(affected_df))
    recomputed_df = marts.player_activity(
        warehouse.read_within("player_achievement", players_df.toDF("player_id")),
        warehouse.read("achievement"),
        warehouse.read_within("player", players_df.toDF("tag")),
    )
    return _MartDelta(players_df, recomputed_df)


def _compute_clan_stats_delta(
    backlog: ChangeBacklog, warehouse: Warehouse
) -> _MartDelta:
    changes = backlog.changes
    recent_df = warehouse.read_active("player", last_closed=backlog.merges)
    affected_df = mart_deltas.clans_with_new_levels(
        changes, recent_df, warehouse.read("player_camp")
    )
    clans_df = broadcast_if_small(checkpoint(affected_df))
    members_df = checkpoint(
        open_versions(warehouse.read_within("player", clans_df.toDF("clan_id")))
    )
    recomputed_df = marts.clan_stats(
        warehouse.read_within("player_camp", members_df.selectExpr("tag AS player_id")),
        warehouse.read("item"),
        members_df,
        warehouse.read("clan").join(clans_df.toDF("tag"), "tag", "left_semi"),
    )
    return _MartDelta(
        clans_df,
        recomputed_df,
        broadcast_if_small(mart_deltas.changed_descriptions(changes)),
    )


# Maps each mart to its grouping key and the function that computes its delta.
_DELTA_BUILDERS: dict[
    str, tuple[str, Callable[[ChangeBacklog, Warehouse], _MartDelta]]
] = {
    "clan_activity": ("clan_tag", _compute_clan_activity_delta),
    "clan_stats": ("clan_tag", _compute_clan_stats_delta),
    "player_activity": ("player_tag", _compute_player_activity_delta),
}
