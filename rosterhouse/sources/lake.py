"""Directory layout of the data lake under a job's output path."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterhouse.model import SIZE_BASELINE
from rosterhouse.runtime import new_scratch_path
from rosterhouse.session import prepare
from rosterhouse.sources.documents import DocumentCollection
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.objects import ObjectStore
from rosterhouse.sources.snapshots import SNAPSHOT_SCHEMAS, RawStore, StagingArea
from rosterhouse.sources.tables import Table, TableSet, ManifestLog
from rosterhouse.sources.warehouse import Warehouse
from rosterhouse.sources.wide_tables import WideTable


class Lake:
    """Entry point to the stores under ``path``. Each store is created on its first write.

    ``adopted`` provides existing tables to bootstrap the warehouse from; see ``Warehouse``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        adopted: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = prepare(spark)
        self.path = FileSystemClient(spark).qualified(str(path)).rstrip("/")
        self.raw = RawStore(spark, f"{self.path}/raw")
        self.documents = DocumentCollection(spark, f"{self.path}/documents")
        self.newest = TableSet(spark, f"{self.path}/newest", SNAPSHOT_SCHEMAS)
        self.staging = StagingArea(spark, f"{self.path}/staging")
        self.warehouse = Warehouse(spark, f"{self.path}/warehouse", adopted)
        self.icons = self.table("icons")
        self.size_baseline = Table(
            spark, f"{self.path}/metrics/sizes", SIZE_BASELINE, "json"
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, adopted: Mapping[str, DataFrame] | None = None
    ) -> "Lake":
        """Return an empty, temporary lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "lake"), adopted)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema)

    def wide(self, entity_type: str) -> WideTable:
        """Return the flattened raw table for ``clan`` or ``member`` rows."""
        return WideTable(self.spark, f"{self.path}/wide/{entity_type}")

    def mart(self, name: str) -> Table:
        return self.table(f"marts/{name}")

    def report(self, name: str) -> Table:
        """Return the table of findings or quarantined records from a job's latest run."""
        return self.table(f"reports/{name}")

    def metrics(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/metrics/{name}", file_format="json")

    def export(self, name: str, compression: str | None = None) -> Table:
        """Return a JSON Lines table for downstream systems. ``compression`` only affects writes."""
        return Table(
            self.spark, f"{self.path}/exports/{name}", None, "json", compression
        )

    def objects(self, name: str) -> ObjectStore:
        return ObjectStore(self.spark, f"{self.path}/objects/{name}")

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.path}/streams/{name}"

    def superseded_folders(self) -> Iterator[str]:
        """Yield data directories that no store references, so that an operator can expire them."""
        fs_client = FileSystemClient(self.spark)
        editions = self.warehouse.editions

        def list_subdirs(folder: str, exclude: str | None = None) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in fs_client.subfolders(folder)
                if name != exclude
            ]

        pending = list_subdirs(self.path, exclude="objects")
        if editions.folders():
            yield from list_subdirs(self.warehouse.path, exclude="editions")
            pending.remove(self.warehouse.path)
            pending += [editions.path, *editions.folders()]
        while pending:
            manifest_log = ManifestLog(self.spark, pending.pop())
            if fs_client.exists(manifest_log.manifest_folder):
                yield from manifest_log.superseded()
            else:
                pending += list_subdirs(manifest_log.path)
