"""Raw snapshot selection: latest snapshots, end-of-day snapshots and validity intervals.

Clans are crawled at different times, and a clan that leaves the ranking is not crawled again.
"Latest" is therefore always per clan and is determined by the clan records: if a clan's latest
snapshot has no members, its roster is empty and does not fall back to an earlier snapshot.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnull,
    lead,
    lit,
    unix_micros,
)

from rosterhouse.functions.times import OPEN_END_DATE, to_utc_date
from rosterhouse.model import ITEM_LISTS, MEMBER_KEY, SNAPSHOT_KEY, Snapshots
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import (
    deduplicate_rows,
    max_timestamp,
    keep_first,
    keep_last,
)
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.operators.ordering import with_neighbours
from rosterhouse.operators.partitions import spread
from rosterhouse.runtime import checkpoint

# Approximate size of a member row with its array columns decoded.
_MEMBER_BYTES = 5000


def latest_run_timestamp(clans: DataFrame) -> datetime | None:
    """Return the latest snapshot timestamp across all clans."""
    return max_timestamp(clans, "snapshot_ts")


def where(snapshots: Snapshots, condition: Column) -> Snapshots:
    """Filter clan records and member rows by a condition on their shared columns."""
    return Snapshots(*(df.where(condition) for df in snapshots))


def deduplicate_snapshots(snapshots: Snapshots) -> Snapshots:
    """Drop duplicate clan and member rows. Rows with the same key are assumed to be identical."""
    return Snapshots(
        snapshots.clans.dropDuplicates(SNAPSHOT_KEY),
        deduplicate_rows(snapshots.members, MEMBER_KEY),
    )


def members_of(members: DataFrame, clans: DataFrame) -> DataFrame:
    """Return the member rows that belong to the snapshots in ``clans``."""
    snapshot_keys = broadcast_if_small(clans.select(SNAPSHOT_KEY).distinct())
    return members.join(snapshot_keys, SNAPSHOT_KEY, "left_semi")


def upsert_snapshots(existing: Snapshots, incoming: Snapshots) -> Snapshots:
    """Upsert ``incoming`` into ``existing``, fully replacing snapshots with a matching key."""
    incoming_keys = broadcast_if_small(incoming.clans.select(SNAPSHOT_KEY).distinct())
    unmatched = (df.join(incoming_keys, SNAPSHOT_KEY, "left_anti") for df in existing)
    return Snapshots(*map(union_all, zip(unmatched, incoming)))


def without_runs(snapshots: Snapshots, runs: DataFrame) -> Snapshots:
    """Exclude snapshots whose ``snapshot_ts`` appears in ``runs``."""
    excluded_runs = broadcast_if_small(runs)
    return Snapshots(
        *(df.join(excluded_runs, "snapshot_ts", "left_anti") for df in snapshots)
    )


def latest_clans(clans: DataFrame) -> DataFrame:
    """Return the latest record for each clan."""
    return keep_last(clans, ["clan_tag"], ["snapshot_ts"])


def newest_members(snapshots: Snapshots, time: str = "snapshot_ts") -> DataFrame:
    """Return member rows at each clan's latest ``time``. Deduplication is left to the caller."""
    latest_timestamps = broadcast_if_small(_latest_timestamps(snapshots.clans, time))
    return snapshots.members.join(latest_timestamps, ["clan_tag", time], "left_semi")


def latest_rosters(snapshots: Snapshots, *columns: str) -> DataFrame:
    """Return the tags and ``columns`` of each clan's latest members, checkpointed for reuse.

    Checkpointing ensures the much larger raw history is scanned only once.
    """
    members = newest_members(snapshots).select("clan_tag", "tag", *columns)
    return checkpoint(spread(members, ["clan_tag", "tag"], _MEMBER_BYTES).distinct())


def newest(*sources: Snapshots, unique: int = 0) -> Snapshots:
    """Return each clan's latest snapshot across ``sources``, deduplicated.

    The first ``unique`` sources are assumed to have no duplicates and skip the shuffle.
    """
    latest = latest_by_source(*sources)
    latest[unique:] = map(_deduplicate_single_pass, latest[unique:])
    return Snapshots(*map(union_all, zip(*latest)))


def latest_by_source(*sources: Snapshots, per: Sequence[str] = ()) -> list[Snapshots]:
    """Filter each source to the rows of each clan's latest snapshot across all sources.

    If several sources contain that snapshot, only the last source's rows are kept.
    ``per`` lists additional grouping columns, such as a date; one snapshot is kept per group.
    """
    indexed_sources = [
        Snapshots(*(df.withColumn("_source", lit(index)) for df in source))
        for index, source in enumerate(sources)
    ]
    order_by = ["snapshot_ts", "_source"]
    clans = union_all(
        source.clans.select("clan_tag", *per, *order_by) for source in indexed_sources
    )
    latest_keys = broadcast_if_small(
        keep_last(clans, ["clan_tag", *per], order_by).drop(*per)
    )

    def filter_latest(df: DataFrame) -> DataFrame:
        return df.join(latest_keys, latest_keys.columns, "left_semi").drop("_source")

    return [Snapshots(*map(filter_latest, source)) for source in indexed_sources]


def crawled_players(members: DataFrame, crawled_clans: DataFrame) -> DataFrame:
    """Return each player ``tag`` on any roster of ``crawled_clans``. Only these can change."""
    clan_tags = broadcast_if_small(crawled_clans.select("clan_tag").distinct())
    return members.join(clan_tags, "clan_tag", "left_semi").select("tag").distinct()


def freshness(clans: DataFrame) -> DataFrame:
    """Return each clan's snapshot count, latest timestamp and ``hours_behind`` the latest run.

    The warehouse shows a clan as current no matter how stale its last crawl is.
    """
    latest_ts = lit(latest_run_timestamp(clans)).cast("timestamp")
    lag_hours = (
        unix_micros(latest_ts) - unix_micros(F.max("snapshot_ts"))
    ) / 3_600_000_000
    return clans.groupBy("clan_tag").agg(
        count_distinct("snapshot_ts").alias("snapshots"),
        F.max("snapshot_ts").alias("newest_ts"),
        lag_hours.alias("hours_behind"),
    )


def trophy_order(tie_break: str = "tag") -> list[Column | str]:
    """Return sort keys for trophies descending, nulls last, with ties broken by ``tie_break``."""
    return [isnull("trophies"), -col("trophies").cast("bigint"), tie_break]


def top_players(snapshots: Snapshots, time: str = "snapshot_ts") -> DataFrame:
    """Return each clan's latest ``time`` with the ``name`` and ``trophies`` of its top member.

    Older rosters are filtered out first; each task then emits only one member per clan.
    """
    members = newest_members(snapshots, time).select(
        "clan_tag", time, "tag", "name", "trophies"
    )
    return keep_first(
        members, ["clan_tag", time], trophy_order(), keep=["name", "trophies"]
    )


def item_count() -> Column:
    """Return the total number of troops, heroes and spells in a member row."""
    return expr(" + ".join(f"coalesce(array_size({name}), 0)" for name in ITEM_LISTS))


def inventory(snapshots: Snapshots) -> DataFrame:
    """List each clan record and member row with its ``kind``, name, ``points`` and item count."""
    key_columns = ["snapshot_ts", "clan_tag"]
    clans = snapshots.clans.selectExpr(
        *key_columns,
        "'clan' AS kind",
        "clan_tag AS tag",
        "name",
        "clan_points AS points",
    )
    members = snapshots.members.withColumn("item_count", item_count()).selectExpr(
        *key_columns,
        "'member' AS kind",
        "tag",
        "name",
        "trophies AS points",
        "item_count",
    )
    return union_all([clans, members])


def roster_spans(clans: DataFrame) -> DataFrame:
    """Return each snapshot's ``previous_ts`` and the end of its validity, ``held_until``.

    ``held_until`` is the clan's next snapshot timestamp, or ``OPEN_END_DATE`` if there is none.
    The result is materialized and broadcast if small, ready to be joined to the member rows.
    """
    ordered = with_neighbours(
        clans.select(SNAPSHOT_KEY).distinct(), ["clan_tag"], "snapshot_ts"
    )
    intervals = ordered.select(
        *SNAPSHOT_KEY,
        col("previous.snapshot_ts").alias("previous_ts"),
        coalesce("following.snapshot_ts", lit(OPEN_END_DATE)).alias("held_until"),
    )
    return broadcast_if_small(intervals)


def day_end_snapshots(clans: DataFrame) -> DataFrame:
    """Return the last ``snapshot_ts`` for each ``clan_tag`` and UTC ``run_date``."""
    by_clan_and_day = clans.groupBy(
        "clan_tag", to_utc_date("snapshot_ts").alias("run_date")
    )
    return by_clan_and_day.agg(F.max("snapshot_ts").alias("snapshot_ts"))


def run_dates(clans: DataFrame) -> list[date]:
    """Return the distinct UTC crawl dates in ascending order."""
    return sorted(
        day for (day,) in clans.select(to_utc_date("snapshot_ts")).distinct().collect()
    )


def day_end_members(snapshots: Snapshots) -> DataFrame:
    """Return the member rows of each clan's end-of-day snapshots.

    A row is the end-of-day state from ``run_date`` (inclusive) to ``next_date`` (exclusive).
    """
    clan_window = Window.partitionBy("clan_tag").orderBy("run_date")
    next_date = coalesce(lead("run_date").over(clan_window), lit(OPEN_END_DATE.date()))
    daily_snapshots = day_end_snapshots(snapshots.clans).withColumn(
        "next_date", next_date
    )
    return snapshots.members.join(broadcast_if_small(daily_snapshots), SNAPSHOT_KEY)


def affected_players_for_day(daily_members: DataFrame, day: date) -> DataFrame:
    """Return each ``tag`` with a ``day_end_members`` row whose validity starts or ends on ``day``."""
    affected_rows = daily_members.where(
        (col("run_date") == day) | (col("next_date") == day)
    )
    return affected_rows.select("tag").distinct()


def incremental_members_for_day(daily_members: DataFrame, day: date) -> DataFrame:
    """Return the ``day_end_members`` rows valid at the end of ``day`` for affected players.

    Players not in ``affected_players_for_day`` are unchanged since the previous load.
    """
    active_rows = daily_members.where(
        (col("run_date") <= day) & (col("next_date") > day)
    )
    return active_rows.join(
        broadcast_if_small(affected_players_for_day(daily_members, day)),
        "tag",
        "left_semi",
    )


def downsample_snapshots(
    snapshots: Snapshots, keep_all_for: timedelta = timedelta(hours=24)
) -> Snapshots:
    """Keep all recent snapshots, reduce older ones to each clan's last per day, and deduplicate.

    A clan's latest snapshot is also the last of its day, so it is always retained.
    """
    latest_ts = latest_run_timestamp(snapshots.clans)
    if latest_ts is None:
        return where(snapshots, lit(False))
    is_recent = col("snapshot_ts") > lit(latest_ts - keep_all_for)
    day_end_keys = broadcast_if_small(
        day_end_snapshots(snapshots.clans).select(SNAPSHOT_KEY)
    )

    def downsample(df: DataFrame) -> DataFrame:
        older_rows = df.where(~is_recent).join(day_end_keys, SNAPSHOT_KEY, "left_semi")
        return df.where(is_recent).unionByName(older_rows)

    return deduplicate_snapshots(Snapshots(*map(downsample, snapshots)))


def _deduplicate_single_pass(picked: Snapshots) -> Snapshots:
    """Like ``deduplicate_snapshots``, for a small subset of history; avoids decoding arrays twice."""
    members = spread(picked.members, MEMBER_KEY, _MEMBER_BYTES)
    return Snapshots(
        picked.clans.dropDuplicates(SNAPSHOT_KEY), members.dropDuplicates(MEMBER_KEY)
    )


def _latest_timestamps(clans: DataFrame, time: str) -> DataFrame:
    return clans.groupBy("clan_tag").agg(F.max(time).alias(time))
