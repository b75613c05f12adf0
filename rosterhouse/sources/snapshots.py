"""Snapshot storage: raw crawl loads and the normalized staging tables derived from them."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct, unix_seconds
from pyspark.sql.types import StructType

from rosterhouse.functions.times import from_micros, to_micros
from rosterhouse.model import (
    BIGINT,
    CLAN_SNAPSHOT,
    DOUBLE,
    INT,
    PLAYER_SNAPSHOT,
    SNAPSHOT_KEY,
    STRING,
    TABLES,
    TIMESTAMP,
    VARIANT,
    Snapshots,
    struct_type,
)
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import max_timestamp
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.tables import TableSet, ManifestLog

SNAPSHOT_SCHEMAS = {"clans": CLAN_SNAPSHOT, "members": PLAYER_SNAPSHOT}
_EXTRA_FIELDS = struct_type(payload=STRING, document=VARIANT, load=INT, run_hour=BIGINT)
_RAW_SCHEMAS = {
    f"{name}_by_hour": StructType([*schema, *_EXTRA_FIELDS])
    for name, schema in SNAPSHOT_SCHEMAS.items()
}
_TOMBSTONE_SCHEMA = struct_type(withdrawn_ts=TIMESTAMP, withdrawn_by=INT)
_TOMBSTONE_SUFFIX = "-withdraws"
# Up to this many member rows, a shuffle costs less than the small files that it avoids.
_MOST_GATHERED_ROWS = 100_000
# Limit memory use: a task buffers one Parquet page per column for each hourly partition it writes.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "4000"}
_STAGED_SCHEMAS = {name: spec.schema for name, spec in TABLES.items()}


class RawStore:
    """Append-only store of nested snapshots, committed in atomic loads numbered from 1.

    Alongside its typed columns, each row keeps the source record as the JSON ``payload`` or the
    variant ``document``, so that fields not yet in the model can be read later.

    Loads are partitioned by run hour and are immutable: a snapshot that a later load supersedes
    or tombstones is filtered out at read time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.versions = ManifestLog(spark, path)

    def last_load(self) -> int:
        return self.versions.latest().version

    def write(
        self,
        snapshots: Snapshots,
        label: str | None = None,
        withdraw: DataFrame | None = None,
    ) -> None:
        """Append a load. It must contain complete runs, since streams consume it once committed.

        The same commit tombstones runs in earlier loads whose ``snapshot_ts`` is in ``withdraw``.
        """
        self._write(snapshots, label, withdraw, gather=True)

    def copy(self, snapshots: Snapshots) -> None:
        """Like ``write``, but for bulk loading snapshots stored elsewhere, such as a full history.

        Only small inputs are rebalanced; otherwise each task writes its rows without a shuffle.
        """
        self._write(
            snapshots,
            None,
            None,
            gather=snapshots.members.count() <= _MOST_GATHERED_ROWS,
        )

    def read(
        self, after: int = 0, until: int | None = None, payloads: bool = False
    ) -> Snapshots:
        """Read the snapshots from load ``after`` (exclusive) to load ``until`` (inclusive)."""
        return _to_input_schema(
            self._valid(self.versions.folders()[after:until]), payloads
        )

    def read_recent(self, after: int = 0, until: int | None = None) -> Snapshots:
        """Like ``read``, but for callers that only need the latest snapshot of each clan.

        Hourly member partitions that contain no such snapshot are pruned from the scan.
        """
        snapshots = self._valid(self.versions.folders()[after:until])
        latest_df = snapshots.clans.groupBy("clan_tag").agg(
            F.max("run_hour").alias("run_hour")
        )
        hours = [hour for (hour,) in latest_df.select("run_hour").distinct().collect()]
        return _to_input_schema(
            snapshots._replace(members=snapshots.members.where(_run_hour_in(hours)))
        )

    def withdrawn_runs(
        self, after: int = 0, until: int | None = None
    ) -> DataFrame | None:
        """Return the ``snapshot_ts`` of runs tombstoned by these loads, or ``None`` if none are."""
        tombstones_df = self._withdrawals(self.versions.folders()[after:until])
        return (
            None
            if tombstones_df is None
            else tombstones_df.selectExpr("withdrawn_ts snapshot_ts")
        )

    def last_run_size(self) -> DataFrame:
        """Return the latest run's ``snapshot_ts`` and stored ``length`` in bytes; empty if no run.

        The size of a file shared with other runs or superseded rows is prorated by row count.
        """
        folders = self.versions.folders()
        run_ts = max_timestamp(self._valid(folders).clans, "snapshot_ts")
        if run_ts is None:
            return create_literal_df(
                self.spark, [], struct_type(snapshot_ts=TIMESTAMP, length=DOUBLE)
            )
        columns = [*SNAPSHOT_KEY, "load", "_metadata.file_path", "_metadata.file_size"]
        hour_filter = col("run_hour") == _to_epoch_hour(lit(run_ts))
        snapshots = Snapshots(
            *(df.where(hour_filter).select(columns) for df in self._scan(folders))
        )
        row_bytes = expr("max(file_size) / count(*) AS row_bytes")
        row_size_df = union_all(snapshots).groupBy("file_path").agg(row_bytes)
        run_df = union_all(self._valid(folders, snapshots)).where(
            col("snapshot_ts") == run_ts
        )
        files_df = (
            run_df.groupBy("snapshot_ts", "file_path")
            .count()
            .join(row_size_df, "file_path")
        )
        return files_df.groupBy("snapshot_ts").agg(
            expr("round(sum(count * row_bytes)) AS length")
        )

    def _write(
        self,
        snapshots: Snapshots,
        label: str | None,
        withdraw: DataFrame | None,
        gather: bool,
    ) -> None:
        """Write and commit a load. ``gather`` rebalances by hour first to produce fewer files."""
        base = self.versions.latest()
        folder = self.versions.new_folder(base) + _TOMBSTONE_SUFFIX * (
            withdraw is not None
        )
        path = f"{self.versions.path}/{folder}"
        load_id = lit(base.version + 1)
        tables = dict(zip(_RAW_SCHEMAS, snapshots))

        def write_table(name: str) -> None:
            df = tables[name].withColumns(
                {"load": load_id, "run_hour": _to_epoch_hour("snapshot_ts")}
            )
            df = df.to(_RAW_SCHEMAS[name])
            output_df = df.hint("rebalance", "run_hour") if gather else df
            output_df.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(
                "run_hour"
            ).parquet(f"{path}/{name}")

        map_concurrently(self.spark, write_table, tables)
        if withdraw is not None:
            tombstones_df = withdraw.select("snapshot_ts", load_id).toDF(
                *_TOMBSTONE_SCHEMA.names
            )
            tombstones_df.write.parquet(f"{path}/withdrawn")
        self.versions.publish(base, [*base.folders, folder], label=label)

    def _scan(self, folders: list[str]) -> Snapshots:
        def scan_table(name: str) -> DataFrame:
            if not folders:
                return create_literal_df(self.spark, [], _RAW_SCHEMAS[name])
            # Without this option, partition discovery fails across multiple root paths.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            return reader.schema(_RAW_SCHEMAS[name]).parquet(
                *(f"{folder}/{name}" for folder in folders)
            )

        return Snapshots(*map(scan_table, _RAW_SCHEMAS))

    def _valid(
        self, folders: list[str], snapshots: Snapshots | None = None
    ) -> Snapshots:
        """Drop tombstoned and superseded rows from these loads, or from ``snapshots`` if given."""
        snapshots = snapshots or self._scan(folders)
        if (tombstones_df := self._withdrawals(folders[1:])) is not None:
            lookup_df = broadcast_if_small(tombstones_df)
            is_tombstoned = expr("snapshot_ts = withdrawn_ts AND load < withdrawn_by")
            snapshots = Snapshots(
                *(df.join(lookup_df, is_tombstoned, "left_anti") for df in snapshots)
            )
        return _drop_superseded(snapshots) if len(folders) > 1 else snapshots

    def _withdrawals(self, folders: list[str]) -> DataFrame | None:
        paths = [
            f"{folder}/withdrawn"
            for folder in folders
            if folder.endswith(_TOMBSTONE_SUFFIX)
        ]
        return (
            self.spark.read.schema(_TOMBSTONE_SCHEMA).parquet(*paths) if paths else None
        )


def _to_epoch_hour(timestamp_col: Column | str) -> Column:
    return floor(unix_seconds(timestamp_col) / 3600)


def _run_hour_in(hours: list[int]) -> Column:
    return expr(f"run_hour IN ({', '.join(map(str, hours)) or 'NULL'})")


def _to_input_schema(snapshots: Snapshots, payloads: bool = False) -> Snapshots:
    payload_exprs = (
        ["coalesce(payload, to_json(document)) AS payload"] if payloads else []
    )
    tables = zip(snapshots, SNAPSHOT_SCHEMAS.values())
    return Snapshots(
        *(df.selectExpr(*schema.names, *payload_exprs) for df, schema in tables)
    )


def _drop_superseded(snapshots: Snapshots) -> Snapshots:
    reloaded_df = broadcast_if_small(
        snapshots.clans.groupBy(struct(*SNAPSHOT_KEY).alias("snapshot"))
        .agg(F.min("load").alias("first_load"), F.max("load").alias("last_load"))
        .where("first_load < last_load")
    )
    is_superseded = expr(
        "clan_tag = snapshot.clan_tag AND snapshot_ts = snapshot.snapshot_ts AND load < last_load"
    )
    return Snapshots(
        *(df.join(reloaded_df, is_superseded, "left_anti") for df in snapshots)
    )


class StagedTables(NamedTuple):
    """The seven normalized tables as of a run. They are empty if there is no run.

    ``label`` identifies the staging write, for jobs that must process it only once.
    """

    snapshot_ts: datetime | None
    tables: dict[str, DataFrame]
    label: str | None = None


class StagingArea:
    """Normalized tables in one directory per run, named by its timestamp in epoch microseconds."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(
        self, snapshot_ts: datetime, tables: Mapping[str, DataFrame]
    ) -> StagedTables:
        """Stage ``tables`` for a run, replacing any previously staged for it."""
        self._run(to_micros(snapshot_ts)).replace(tables)
        return self._staged(to_micros(snapshot_ts))

    def newest(self) -> StagedTables:
        """Return the tables of the latest fully committed run."""
        run_timestamps = map(int, FileSystemClient(self.spark).subfolders(self.path))
        for micros in sorted(run_timestamps, reverse=True):
            if self._run(micros).versions.latest().version:
                return self._staged(micros)
        return self.nothing()

    def nothing(self) -> StagedTables:
        """Return empty tables with the staging schemas, for when there is no run."""
        empty = {
            name: create_literal_df(self.spark, [], s)
            for name, s in _STAGED_SCHEMAS.items()
        }
        return StagedTables(None, empty)

    def _staged(self, micros: int) -> StagedTables:
        table_set = self._run(micros)
        return StagedTables(
            from_micros(micros),
            table_set.read(),
            f"{micros}-{table_set.versions.latest().version}",
        )

    def _run(self, micros: int) -> TableSet:
        return TableSet(self.spark, f"{self.path}/{micros}", _STAGED_SCHEMAS)
