"""Streaming jobs for individual clan and member rows that may be late, duplicate or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, unix_micros
from pyspark.sql.types import StructType

from rosterhouse.functions.text import hash_name
from rosterhouse.functions.times import to_utc_date
from rosterhouse.model import (
    BIGINT,
    BOOLEAN,
    CLAN,
    INT,
    SNAPSHOT_KEY,
    STRING,
    TIMESTAMP,
    struct_type,
)
from rosterhouse.operators import scd
from rosterhouse.operators.dedup import keep_first, min_timestamp
from rosterhouse.operators.joins import join_summary
from rosterhouse.operators.ordering import value_positions
from rosterhouse.plans import history, normalize, snapshots
from rosterhouse.runtime import checkpoint
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import Table, UpsertTable
from rosterhouse.sources.wide_tables import WideTable
from rosterhouse.streaming.job import InboxJob

_SNAPSHOT_KEY_FIELDS = {"clan_tag": STRING, "snapshot_ts": TIMESTAMP}
_TRACKED_CLAN_FIELDS = ("name", "members", "war_wins", "clan_level", "clan_points")


class ClanHistory(InboxJob):
    """Maintains an SCD Type 2 clan history, correcting it when snapshots arrive late.

    A late row can split a version, and only the snapshots show where its second half starts. All
    snapshots are therefore logged, and a clan's versions are rebuilt from its earliest row in the
    batch onwards. Versions are partitioned by end date, so earlier partitions are pruned.
    """

    name = "clan_history"
    reads = {"clan_snapshots": [*SNAPSHOT_KEY, *_TRACKED_CLAN_FIELDS]}

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        _, *observation_fields, end_date_field = CLAN.stored_schema.fields
        self._log = lake.table(f"state/{self.name}", StructType(observation_fields))
        history_schema = StructType([*observation_fields, end_date_field]).add(
            "run_date", "date"
        )
        self._versions = WideTable(
            self.spark, f"{lake.path}/live/{self.name}", history_schema
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        observations = checkpoint(history.clan_observations(batch))
        batch_start = min_timestamp(observations, "start_date")
        if batch_start is None:
            return
        self._log.append(observations, label)
        clan_cutoffs = observations.groupBy("tag").agg(
            F.min("start_date").alias("since")
        )
        recent_log = self._log.read().where(col("start_date") >= batch_start)
        affected_log = join_summary(recent_log, clan_cutoffs, ["tag"], "inner")
        replayed = affected_log.where("start_date >= since").distinct()

        affected_dates = [
            day for day in self._versions.dates() if day >= batch_start.date()
        ]
        existing = self._versions.read_dates(affected_dates).drop("run_date")
        existing = join_summary(existing, clan_cutoffs, ["tag"], "left")
        overlapping = existing.where("start_date < since AND since <= end_date").drop(
            "end_date"
        )
        rebuilt = scd.to_versions(
            overlapping.unionByName(replayed), CLAN.keys, CLAN.values
        )
        versions = existing.where("since IS NULL OR end_date < since").unionByName(
            rebuilt
        )
        output_df = versions.drop("since").withColumn(
            "run_date", to_utc_date("end_date")
        )
        self._versions.replace_dates(output_df, emptied=affected_dates)

    def result(self) -> DataFrame:
        return self._versions.read().drop("run_date")


class AchievementProgress(InboxJob):
    """Tracks each player's latest stars per achievement; a late row never replaces a newer one."""

    name = "achievement_progress"
    reads = {"player_snapshots": [*SNAPSHOT_KEY, "tag", "achievements"]}

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        schema = struct_type(
            tag=STRING, **_SNAPSHOT_KEY_FIELDS, position=INT, name=STRING, stars=INT
        )
        self._entries = UpsertTable(
            lake.table(f"live/{self.name}", schema),
            keys=["tag", "name"],
            order=[-unix_micros("snapshot_ts"), "clan_tag", "position"],
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        deduplicated = batch.groupBy("tag", "clan_tag", "achievements").agg(
            F.max("snapshot_ts").alias("snapshot_ts")
        )
        self._entries.upsert(
            normalize.achievement_entries(deduplicated, SNAPSHOT_KEY), label
        )

    def result(self) -> DataFrame:
        return (
            self._entries.read()
            .select(hash_name("name"), "tag", "stars", "snapshot_ts")
            .toDF("achievement_id", "player_id", "progress", "snapshot_ts")
        )


class TopPlayers(InboxJob):
    """Tracks the member with the most trophies in each clan's latest snapshot.

    The state holds each clan's latest record (a row with a null tag) and the top member of that
    snapshot and every later one, whose clan record may still arrive. Earlier snapshots can no
    longer affect the result and are dropped.
    """

    name = "top_players"
    reads = {
        "clan_snapshots": SNAPSHOT_KEY,
        "player_snapshots": [*SNAPSHOT_KEY, "tag", "name", "trophies"],
    }

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        schema = struct_type(
            **_SNAPSHOT_KEY_FIELDS, tag=STRING, name=STRING, trophies=INT, leads=BOOLEAN
        )
        self._contenders = lake.table(f"live/{self.name}", schema)

    def apply(self, batch: DataFrame, label: str) -> None:
        rows = self._contenders.read().drop("leads").unionByName(batch)
        rows = rows.withColumn("is_record", isnull("tag"))
        top_rows = checkpoint(
            keep_first(rows, [*SNAPSHOT_KEY, "is_record"], snapshots.trophy_order())
        )
        clan_records = top_rows.where("is_record")
        latest_per_clan = clan_records.groupBy("clan_tag").agg(
            F.max("snapshot_ts").alias("newest")
        )
        candidates = (
            join_summary(top_rows, latest_per_clan, ["clan_tag"], "left")
            .where("newest IS NULL OR snapshot_ts >= newest")
            .withColumn("leads", expr("NOT is_record AND snapshot_ts <=> newest"))
        )
        self._contenders.replace(candidates.drop("is_record", "newest"), label)

    def result(self) -> DataFrame:
        return self._contenders.read().where("leads").drop("leads")


class SnapshotCompleteness(InboxJob):
    """Tracks when each snapshot's clan record and declared number of members have all arrived.

    Arrivals are logged, so duplicates are detected however late they arrive. A batch recomputes
    only the snapshots that it affects.
    """

    name = "snapshot_completeness"
    reads = {
        "clan_snapshots": [*SNAPSHOT_KEY, "members", "landed_at"],
        "player_snapshots": [*SNAPSHOT_KEY, "tag", "landed_at"],
    }

    def __init__(self, lake: Lake, inbox: str) -> None:
        super().__init__(lake, inbox)
        arrival_schema = struct_type(
            **_SNAPSHOT_KEY_FIELDS, tag=STRING, declared=INT, landed_at=TIMESTAMP
        )
        status_schema = struct_type(
            **_SNAPSHOT_KEY_FIELDS, declared=INT, landed=BIGINT, complete_at=TIMESTAMP
        )
        self._log = lake.table(f"state/{self.name}", arrival_schema)
        self._status = UpsertTable(
            lake.table(f"live/{self.name}", status_schema),
            SNAPSHOT_KEY,
            [-col("landed"), "complete_at"],
        )

    def source(self) -> DataFrame:
        return super().source().withColumnRenamed("members", "declared")

    def apply(self, batch: DataFrame, label: str) -> None:
        self._log.append(_get_first_arrivals(batch), label)
        affected_df = snapshots.members_of(
            _filter_since_batch_start(self._log, batch, "snapshot_ts"), batch
        )
        self._status.upsert(_compute_completeness(affected_df), label)

    def result(self) -> DataFrame:
        return self._status.read()


def _filter_since_batch_start(
    log: Table, batch: DataFrame, ts_column: str
) -> DataFrame:
    """Read the log from the batch's minimum ``ts_column``; file statistics enable data skipping."""
    return log.read().where(col(ts_column) >= min_timestamp(batch, ts_column))


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    grouped = arrivals.groupBy(*SNAPSHOT_KEY, "tag", "declared")
    return grouped.agg(F.min("landed_at").alias("landed_at"))


def _compute_completeness(arrivals: DataFrame) -> DataFrame:
    """Compute the status of each snapshot whose clan record (null tag) is in ``arrivals``."""
    first_arrivals = checkpoint(_get_first_arrivals(arrivals))
    clan_records = first_arrivals.where("tag IS NULL").withColumnRenamed(
        "landed_at", "recorded_at"
    )
    arrival_ranks = value_positions(
        first_arrivals.where("tag IS NOT NULL"), SNAPSHOT_KEY, "landed_at"
    )
    member_stats = (
        arrival_ranks.join(clan_records.select(*SNAPSHOT_KEY, "declared"), SNAPSHOT_KEY)
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.sum("equal").alias("landed"),
            expr("max(landed_at) FILTER (WHERE below < declared) AS filled_at"),
        )
    )
    complete_at = (
        "if(declared BETWEEN 0 AND landed, greatest(recorded_at, filled_at), NULL)"
    )
    return (
        clan_records.join(member_stats, SNAPSHOT_KEY, "left")
        .fillna({"landed": 0})
        .selectExpr(
            *SNAPSHOT_KEY, "declared", "landed", f"{complete_at} AS complete_at"
        )
    )
