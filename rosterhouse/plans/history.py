"""Build clan and player history from many snapshots at once, and query across both histories.

Replaying one merge per run would scan the warehouse once for every hour of data. These plans
produce the same result in a single pass, regardless of the number of runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count_distinct,
    lit,
    nullif,
    struct,
    unix_micros,
    xxhash64,
)

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.model import (
    CLAN,
    ITEM_LISTS,
    MEMBER_KEY,
    PLAYER,
    SNAPSHOT_KEY,
    Snapshots,
)
from rosterhouse.operators import scd
from rosterhouse.operators.dedup import keep_first
from rosterhouse.operators.intervals import join_overlapping, min_active_value
from rosterhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    split_by_bloom_filter,
)
from rosterhouse.plans import normalize
from rosterhouse.plans.snapshots import roster_spans
from rosterhouse.runtime import checkpoint, materialize

_RECENCY_ORDER = ("age", "clan_tag")


def clan_observations(clans: DataFrame) -> DataFrame:
    """Return the warehouse clan row for each snapshot, with the snapshot time as ``start_date``."""
    return normalize.clan(clans, "snapshot_ts AS start_date").distinct()


def player_observations(members: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the warehouse player row as of each run (``start_date``) where it may have changed.

    ``spans`` is the output of ``roster_spans``. A roster is valid until its clan is crawled again,
    and a player on several rosters is assigned to the smallest clan tag. The row can therefore also
    change when the player drops off one roster and another clan's older roster takes precedence.
    """
    player_rows = checkpoint(
        normalize.player_rows(members, "snapshot_ts AS start_date").distinct()
    )
    rosters = spans.selectExpr(
        "clan_tag AS clan_id", "snapshot_ts AS start_date", "held_until"
    )
    observations = player_rows.join(rosters, ["clan_id", "start_date"])
    clan_counts = player_rows.groupBy("tag").agg(
        count_distinct("clan_id").alias("clans")
    )
    multi_clan_tags = broadcast_if_small(clan_counts.where("clans > 1").select("tag"))
    # Most players appear in only one clan, so their observations need no conflict resolution.
    single_clan_rows = observations.join(multi_clan_tags, "tag", "left_anti").drop(
        "held_until"
    )

    state = struct("clan_id", *(name for name in PLAYER.values if name != "clan_id"))
    valid_until = nullif("held_until", lit(OPEN_END_DATE))
    multi_clan_rows = observations.join(multi_clan_tags, "tag", "left_semi").select(
        "tag", "start_date", valid_until.alias("until"), state.alias("state")
    )
    resolved = min_active_value(
        checkpoint(multi_clan_rows), ["tag"], "state", "start_date", "until"
    )
    return single_clan_rows.unionByName(
        resolved.selectExpr("tag", "state.*", "instant AS start_date")
    )


def clan_history(clans: DataFrame) -> DataFrame:
    """Build the clan versions that merging each run in order would produce, without ids."""
    return scd.to_versions(clan_observations(clans), CLAN.keys, CLAN.values)


def player_history(snapshots: Snapshots) -> DataFrame:
    """Build the player versions that merging each run in order would produce, without ids."""
    observations = player_observations(snapshots.members, roster_spans(snapshots.clans))
    return scd.to_versions(observations, PLAYER.keys, PLAYER.values)


def select_candidate_members(
    members: DataFrame, tags: DataFrame, spans: DataFrame
) -> DataFrame:
    """Materialize the member rows whose arrays may hold the latest value of an entry.

    Among a player's rows with the same entry names, only the one with the latest ``held_until``
    qualifies. Rows are selected by 64-bit hashes of the names, so the other rows' arrays are never
    exploded or sorted. Adds ``age`` and ``is_affected``, which is true for the players in ``tags``.
    """
    name_hashes = {
        "earned": xxhash64("achievements.name"),
        "held": xxhash64(*(f"{name}.name" for name in ITEM_LISTS)),
    }
    hashed = members.withColumns(name_hashes).select(*MEMBER_KEY, *name_hashes)
    with_age = hashed.join(spans, SNAPSHOT_KEY).withColumn(
        "age", -unix_micros("held_until")
    )
    latest = keep_first(
        with_age, ["tag", *name_hashes], _RECENCY_ORDER, keep=[*SNAPSHOT_KEY, "age"]
    )
    affected = tags.withColumn("is_affected", lit(True))
    candidates = checkpoint(latest.drop(*name_hashes).join(affected, "tag", "left"))
    member_arrays = members.select(*MEMBER_KEY, "league", "achievements", *ITEM_LISTS)
    prefiltered, _ = split_by_bloom_filter(member_arrays, candidates.select(MEMBER_KEY))
    return materialize(
        join_null_safe(
            prefiltered, candidates.hint("shuffle_hash"), MEMBER_KEY, "inner"
        )
    )


def rebuild_type1_tables(
    members: DataFrame, tags: DataFrame, spans: DataFrame
) -> dict[str, DataFrame]:
    """Rebuild the Type 1 tables that merging each run in order would produce.

    Each key takes its row from the last run that contained it. The rosters with the latest
    ``held_until`` therefore take precedence, with ties broken by the smallest clan tag as usual.

    Only members in ``tags``, which must be distinct, produce rows. The exception is item
    attributes, which can come from any member.
    """
    candidates = select_candidate_members(members, tags, spans)
    tables = normalize.build_type1_tables(
        candidates.where("is_affected"), _RECENCY_ORDER, item_holders=candidates
    )
    observations = members.join(tags, "tag", "left_semi").join(
        spans, SNAPSHOT_KEY, "left_semi"
    )
    return tables | {"league": normalize.league(observations)}


def player_clan_timeline(player: DataFrame, clan: DataFrame) -> DataFrame:
    """Join each player version to the overlapping versions of its clan, clipped to the overlap."""
    interval_columns = ["start_date", "end_date"]
    players = player.selectExpr(
        "id AS player_version",
        "tag AS player_tag",
        "clan_id AS clan_tag",
        "townhall_level",
        *interval_columns,
    )
    clans = clan.selectExpr(
        "id AS clan_version",
        "tag AS clan_tag",
        "clan_level",
        "war_wins",
        *interval_columns,
    )
    return join_overlapping(players, clans, ["clan_tag"]).select(
        "player_version",
        "clan_version",
        "player_tag",
        "clan_tag",
        "townhall_level",
        "clan_level",
        "war_wins",
        *interval_columns,
    )
