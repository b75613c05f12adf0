"""Detect player departures. Merges miss them and leave those versions open indefinitely."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from rosterhouse.model import SNAPSHOT_KEY, Snapshots
from rosterhouse.operators.intervals import join_overlapping
from rosterhouse.operators.ordering import with_neighbours
from rosterhouse.operators.scd import open_versions
from rosterhouse.plans.snapshots import newest_members
from rosterhouse.runtime import checkpoint

_MIN_TIMESTAMP = datetime(1, 1, 2, tzinfo=UTC)


def complete_snapshots(snapshots: Snapshots) -> DataFrame:
    """Return ``clan_tag`` and ``snapshot_ts`` where actual and declared member counts match."""
    actual_counts = snapshots.members.groupBy(SNAPSHOT_KEY).agg(
        count_distinct("tag").alias("landed")
    )
    declared_counts = snapshots.clans.select(*SNAPSHOT_KEY, "members").distinct()
    counts = declared_counts.join(actual_counts, SNAPSHOT_KEY, "left")
    return counts.where("members = coalesce(landed, 0)").select(SNAPSHOT_KEY)


def find_departures(player: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the open versions of players who left their clan and are on no clan's latest roster.

    The columns are ``id``, ``tag``, ``clan_id``, ``start_date``, ``last_seen_at`` (in any clan) and
    ``left_at``, the first complete snapshot of the version's clan after both timestamps. Absence
    from an incomplete snapshot does not confirm a departure.
    """
    last_seen = snapshots.members.groupBy("tag").agg(
        F.max("snapshot_ts").alias("last_seen_at")
    )
    absent_players = open_versions(player).join(
        newest_members(snapshots).select("tag"), "tag", "left_anti"
    )
    last_seen_intervals = absent_players.join(last_seen, "tag", "left").selectExpr(
        "id",
        "tag",
        "clan_id",
        "start_date",
        "last_seen_at",
        "greatest(start_date, last_seen_at) AS since",
        "timestamp_micros(unix_micros(greatest(start_date, last_seen_at)) + 1) AS until",
    )
    # For any timestamp in [since, until), the next complete snapshot is the one at left_at.
    snapshot_intervals = with_neighbours(
        complete_snapshots(snapshots), ["clan_tag"], "snapshot_ts"
    ).select(
        col("clan_tag").alias("clan_id"),
        col("snapshot_ts").alias("left_at"),
        coalesce("previous.snapshot_ts", lit(_MIN_TIMESTAMP)).alias("since"),
        col("snapshot_ts").alias("until"),
    )
    departures = join_overlapping(
        checkpoint(last_seen_intervals),
        checkpoint(snapshot_intervals),
        ["clan_id"],
        "since",
        "until",
    )
    return departures.select(
        "id", "tag", "clan_id", "start_date", "last_seen_at", "left_at"
    )
