"""Streaming jobs that normalize and merge each raw store load as soon as it is committed.

They stream the store's manifests rather than its data files. A manifest is written after all files
in its load, so a batch never contains a partial run, even on stores without atomic folder renames.
"""

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterhouse.jobs import icons, mart_upkeep, staging
from rosterhouse.model import BOOLEAN, TABLES, TIMESTAMP, Snapshots, struct_type
from rosterhouse.operators.dedup import max_timestamp
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.plans import history, snapshots
from rosterhouse.runtime import map_concurrently, run_concurrently
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.snapshots import SNAPSHOT_SCHEMAS
from rosterhouse.sources.tables import TableSet
from rosterhouse.streaming.job import StreamJob


class RawStoreJob(StreamJob):
    """A streaming job that consumes raw store loads; a batch can contain several."""

    def source(self) -> DataFrame:
        folder = self.lake.raw.versions.manifest_folder
        FileSystemClient(self.spark).make_folder(folder)
        return self.spark.readStream.schema("version int").json(folder)

    def apply(self, batch: DataFrame, label: str) -> None:
        min_version, max_version = batch.agg(F.min("version"), F.max("version")).first()
        if max_version is not None:
            self.apply_loads(min_version - 1, max_version, label)

    @abstractmethod
    def apply_loads(self, after_load: int, until_load: int, label: str) -> None:
        """Process the loads from ``after_load`` (exclusive) to ``until_load`` (inclusive)."""


class Normalizer(RawStoreJob):
    """Stages the seven tables from all data received so far, under the latest run's timestamp."""

    name = "normalizer"

    def apply_loads(self, after_load: int, until_load: int, label: str) -> None:
        staging.write_staging_tables(
            staging.update_latest_snapshots(self.lake, until_load=until_load), self.lake
        )


class WarehouseLoader(RawStoreJob):
    """Updates the warehouse and marts as if every run were normalized and merged sequentially.

    A batch is merged in one pass, however many runs it contains. The state between batches is each
    clan's latest roster, which stays valid until that clan is crawled again.

    ``runs`` records every run received. Duplicate runs are skipped. A run that is not newer than
    the last applied run would rewrite history, so it is recorded with ``applied`` set to false.
    """

    name = "warehouse_loader"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        state_dir = f"state/{self.name}"
        self.runs = lake.table(
            f"{state_dir}/runs", struct_type(snapshot_ts=TIMESTAMP, applied=BOOLEAN)
        )
        self._rosters = TableSet(
            self.spark, f"{lake.path}/{state_dir}/rosters", SNAPSHOT_SCHEMAS
        )

    def apply_loads(self, after_load: int, until_load: int, label: str) -> None:
        if self.runs.versions.latest().label == label:
            return
        received = self.lake.raw.read(after_load, until_load)
        known_runs = self.runs.read()
        last_applied = max_timestamp(known_runs, "snapshot_ts")
        incoming = snapshots.where(received, _is_after("snapshot_ts", last_applied))
        previous = Snapshots(**self._rosters.read())

        self._merge(previous, incoming, last_applied, label)
        run_concurrently(
            self.spark,
            lambda: mart_upkeep.update_marts(self.lake),
            lambda: self._rosters.replace(
                snapshots.newest(previous, incoming, unique=1)._asdict()
            ),
        )
        # Record the runs last, so that a retry reprocesses the batch if any earlier step fails.
        new_runs = received.clans.select("snapshot_ts").subtract(
            known_runs.drop("applied")
        )
        run_statuses = new_runs.withColumn(
            "applied", _is_after("snapshot_ts", last_applied)
        )
        self.runs.replace(known_runs.unionByName(run_statuses), label)

    def _merge(
        self,
        previous: Snapshots,
        incoming: Snapshots,
        last_applied: datetime | None,
        label: str,
    ) -> None:
        clans, members = (old.unionByName(new) for old, new in zip(previous, incoming))
        spans = snapshots.roster_spans(clans)
        tags = broadcast_if_small(snapshots.crawled_players(members, incoming.clans))
        affected_members = members.join(tags, "tag", "left_semi")
        type1_tables = history.rebuild_type1_tables(members, tags, spans)
        camps = type1_tables["player_camp"]
        items = type1_tables["item"]
        type1_tables["player_camp"] = icons.with_icon_links(camps, items, self.lake)
        warehouse = self.lake.warehouse

        def merge_table(name: str) -> None:
            if name == "clan":
                warehouse.merge_observed(
                    name, history.clan_observations(incoming.clans), label
                )
            elif name == "player":
                observations = history.player_observations(affected_members, spans)
                unmerged = observations.where(_is_after("start_date", last_applied))
                warehouse.merge_observed(name, unmerged, label)
            else:
                player_ids = (
                    tags.toDF("player_id") if "player_id" in TABLES[name].keys else None
                )
                warehouse.merge(
                    name, type1_tables[name], label=label, within=player_ids
                )

        map_concurrently(self.spark, merge_table, TABLES)


def _is_after(column: str, cutoff: datetime | None) -> Column:
    return lit(True) if cutoff is None else col(column) > lit(cutoff)
