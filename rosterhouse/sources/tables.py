"""Versioned tables that can be replaced atomically while they are being read.

Spark's overwrite mode deletes a table before writing the new one, so a failed job loses the data
and a job cannot read the table it overwrites. Here every write goes to a new directory and is then
committed with a small manifest that lists the table's directories. Partial writes are never
visible. Nothing is deleted; ``ManifestLog.superseded`` lists the directories that can be expired.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterhouse.operators.dedup import keep_first
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.files import FileSystemClient

# Appended directories are compacted into one when this many of the same generation accumulate.
_FOLDERS_PER_GENERATION = 32


@dataclass(frozen=True)
class Manifest:
    """Metadata for a commit: its version number, data directories and schema.

    ``label`` is an idempotency key, such as a micro-batch ID, that lets a retry detect that its
    write is already committed. Version 0 means nothing has been committed.
    """

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    label: str | None = None


class ManifestLog:
    """Commit log under a path. If two writers commit from the same version, the second fails."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.manifest_folder = f"{self.path}/published"
        self._files = FileSystemClient(spark)
        self._seen = Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest. Versions start at 1, so the file count locates it."""
        cached = self._seen
        version = cached.version or self._files.count(
            self.manifest_folder, "[0-9]*.json"
        )
        while self._files.exists(self._manifest_path(version + 1)):
            version += 1
        if version > cached.version:
            cached = self._seen = self.numbered(version)
        return cached

    def numbered(self, version: int) -> Manifest:
        return Manifest(
            **json.loads(self._files.read_text(self._manifest_path(version)))
        )

    def folders(self) -> list[str]:
        """Return the paths of the latest version's data directories, oldest first."""
        return [f"{self.path}/{name}" for name in self.latest().folders]

    def new_folder(self, base: Manifest) -> str:
        """Generate a unique data directory name for the version after ``base``."""
        return f"v{base.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def publish(
        self,
        base: Manifest,
        folders: list[str],
        schema: StructType | None = None,
        label: str | None = None,
    ) -> None:
        """Commit ``folders`` as the version after ``base``."""
        schema_json = None if schema is None else schema.toNullable().jsonValue()
        manifest = Manifest(base.version + 1, folders, schema_json, label)
        self._files.create_text(
            self._manifest_path(manifest.version), json.dumps(asdict(manifest))
        )

    def superseded(self) -> list[str]:
        """List data directories the latest version no longer uses, for an operator to expire."""
        latest = self.latest()
        in_use = {folder.split("/")[0] for folder in latest.folders}
        return [
            f"{self.path}/{name}"
            for name in self._files.subfolders(self.path)
            if "v" < name < f"v{latest.version + 1:08d}" and name not in in_use
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.manifest_folder}/{version:08d}.json"


class StoredTable:
    """Read interface for a table. Until its first commit, it is empty with the given ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: str = "parquet",
        compression: str | None = None,
    ) -> None:
        self.spark = spark
        self.versions = ManifestLog(spark, path)
        self.path = self.versions.path
        self._schema = schema
        self._format = file_format
        self._write_options = {"compression": compression} if compression else {}

    def exists(self) -> bool:
        return self.versions.latest().version > 0

    def create(self, schema: StructType | None = None) -> None:
        """Create an empty table if it does not already exist."""
        latest = self.versions.latest()
        if not latest.version:
            self.versions.publish(
                latest, [], self._layout(latest) if schema is None else schema
            )

    def schema(self) -> StructType:
        return self._layout(self.versions.latest())

    def read(self) -> DataFrame:
        """Read the latest version. Later writes do not affect the returned DataFrame."""
        latest = self.versions.latest()
        return self._scan(latest, latest.folders)

    def _layout(self, manifest: Manifest) -> StructType:
        if manifest.schema is not None:
            return StructType.fromJson(manifest.schema)
        if self._schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._schema

    def _scan(self, manifest: Manifest, folders: list[str]) -> DataFrame:
        schema = self._layout(manifest)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = [f"{self.path}/{name}" for name in folders]
        return self.spark.read.load(paths, self._format, schema)


class Table(StoredTable):
    """A table that supports full overwrites and appends.

    A write with the ``label`` of the latest version is skipped, which makes retries idempotent.
    """

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        base = self.versions.latest()
        if label is None or base.label != label:
            self.versions.publish(base, [self._save(base, rows)], rows.schema, label)
        return self.read()

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, which must have the table's columns."""
        base = self.versions.latest()
        if label is None or base.label != label:
            rows = rows.to(self._layout(base)) if base.version else rows
            folders = [*self._gathered(base, base.folders), self._save(base, rows)]
            self.versions.publish(base, folders, rows.schema, label)

    def parts(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per data directory, newest first."""
        latest = self.versions.latest()
        return (self._scan(latest, [folder]) for folder in reversed(latest.folders))

    def _save(self, base: Manifest, rows: DataFrame, suffix: str = "") -> str:
        folder = self.versions.new_folder(base) + suffix
        rows.write.format(self._format).options(**self._write_options).save(
            f"{self.path}/{folder}"
        )
        return folder

    def _gathered(self, base: Manifest, folders: list[str]) -> list[str]:
        """Return ``folders`` with each full trailing generation compacted into one directory.

        The new directory belongs to the next generation, so the directory count and the write
        amplification both grow logarithmically with the number of writes.
        """
        while len(folders) >= _FOLDERS_PER_GENERATION:
            older, latest = (
                folders[:-_FOLDERS_PER_GENERATION],
                folders[-_FOLDERS_PER_GENERATION:],
            )
            suffixes = {
                re.search(r"(?:-g(\d+))?(-closed)?$", name).groups("")
                for name in latest
            }
            if len(suffixes) > 1:
                break
            ((generation, closed_suffix),) = suffixes
            suffix = f"-g{int(generation or 0) + 1}{closed_suffix}"
            folders = [*older, self._save(base, self._scan(base, latest), suffix)]
        return folders


class HistoryTable(Table):
    """A table that stores closed row versions separately, so merges need not rewrite them."""

    def read_active(self, last_closed: int = 0) -> DataFrame:
        """Read the active rows, plus at least the latest ``last_closed`` batches of closed rows."""
        latest = self.versions.latest()
        return self._scan(
            latest, latest.folders[max(len(_closed(latest)) - last_closed, 0) :]
        )

    def replace_active(
        self,
        active_df: DataFrame,
        closed_df: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Replace the active rows and append ``closed_df``, if given, in a single commit."""
        base = self.versions.latest()
        if label is None or base.label != label:
            parts = (
                [(active_df, "")]
                if closed_df is None
                else [(closed_df, "-closed"), (active_df, "")]
            )
            new_folders = map_concurrently(
                self.spark, lambda part: self._save(base, *part), parts
            )
            folders = self._gathered(base, _closed(base)) + new_folders
            self.versions.publish(base, folders, active_df.schema, label)


def _closed(manifest: Manifest) -> list[str]:
    return [folder for folder in manifest.folders if folder.endswith("-closed")]


class TableSet:
    """Parquet tables committed together atomically, so readers never see a partial write."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType]
    ) -> None:
        self.spark = spark
        self.versions = ManifestLog(spark, path)
        self._schemas = schemas

    def read(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name. They are empty before the first write."""
        folders = self.versions.folders()
        return {
            name: (
                self.spark.read.schema(schema).parquet(f"{folders[0]}/{name}")
                if folders
                else create_literal_df(self.spark, [], schema)
            )
            for name, schema in self._schemas.items()
        }

    def replace(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        base = self.versions.latest()
        folder = self.versions.new_folder(base)

        def write_table(name: str) -> None:
            df = tables[name].to(self._schemas[name])
            df.write.parquet(f"{self.versions.path}/{folder}/{name}")

        map_concurrently(self.spark, write_table, self._schemas)
        self.versions.publish(base, [folder], label=label)


class UpsertTable:
    """A merge-on-read table that keeps the first row per key, sorted by ``order``.

    An upsert only appends its own rows and keys are deduplicated on read, so its cost scales with
    the batch, not the table. Every ``compact_every`` upserts, the table is rewritten deduplicated.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        order: Sequence[Column | str],
        compact_every: int = 24,
    ) -> None:
        self._table = table
        self._keys = keys
        self._order = order
        self._compact_every = compact_every

    def read(self) -> DataFrame:
        return self._settled(self._table.read())

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        if len(self._table.versions.folders()) < self._compact_every:
            self._table.append(self._settled(rows), label)
        else:
            self._table.replace(
                self._settled(self._table.read().unionByName(rows)), label
            )

    def _settled(self, rows: DataFrame) -> DataFrame:
        return keep_first(rows, self._keys, self._order)
