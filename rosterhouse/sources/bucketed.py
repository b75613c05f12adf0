"""Bucketed tables whose updates rewrite only the affected buckets.

Spark knows that all rows for a key are in the same bucket, so joins and aggregations on the bucket
key, alone or with other columns, do not shuffle the table.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.tables import Manifest, StoredTable

_BUCKET_DIR_PATTERN = re.compile(r"-of-(?P<count>\d+)/bucket=(?P<number>\d+)$")


class BucketedTable(StoredTable):
    """A table hash-bucketed by ``key``, with one directory per bucket, each sorted by ``order``.

    A full overwrite sets the bucket count to ``spark.sql.shuffle.partitions``. A write is skipped
    if its ``label`` matches that of the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: Sequence[str],
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self._order = order

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in ``rows`` hash to."""
        bucket_ids_df = rows.select(self._bucket(self._bucket_count())).distinct()
        return {bucket_id for (bucket_id,) in bucket_ids_df.collect()}

    def read_buckets(self, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets without listing files in the others."""
        manifest = self.versions.latest()
        return self._scan(
            manifest, [d for d in manifest.folders if _parse_bucket_id(d) in bucket_ids]
        )

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Co-partition ``rows`` with the table so that their union needs no further shuffle."""
        return rows.repartition(self._bucket_count(), self.key)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        num_buckets = self._fresh_count()
        self._write(rows.repartition(num_buckets, self.key), num_buckets, None, label)
        return self.read()

    def replace_buckets(
        self, rows: DataFrame, bucket_ids: Collection[int], label: str | None = None
    ) -> None:
        """Overwrite the given buckets. ``rows`` must come from this table or from ``aligned``."""
        self._write(rows, self._bucket_count(), bucket_ids, label)

    def _write(
        self,
        rows: DataFrame,
        num_buckets: int,
        bucket_ids: Collection[int] | None,
        label: str | None,
    ) -> None:
        """Commit ``rows``, overwriting ``bucket_ids``, or the entire table if that is ``None``."""
        base_manifest = self.versions.latest()
        if label is not None and base_manifest.label == label:
            return
        output_dir = f"{self.versions.new_folder(base_manifest)}-of-{num_buckets}"
        # Sorting is only fast with a high-cardinality leading column. ``sortBy`` would lead with
        # the bucket ID, which is constant within a task.
        sorted_df = rows.sortWithinPartitions(*self._order)
        writer = sorted_df.withColumn(
            "bucket", self._bucket(num_buckets)
        ).write.partitionBy("bucket")
        with self._catalog_entry() as table_name:
            writer.bucketBy(num_buckets, self.key).saveAsTable(
                table_name, format="parquet", path=f"{self.path}/{output_dir}"
            )
        subdirs = FileSystemClient(self.spark).subfolders(f"{self.path}/{output_dir}")
        new_dirs = [
            f"{output_dir}/{name}" for name in subdirs if name.startswith("bucket=")
        ]
        retained_dirs = (
            []
            if bucket_ids is None
            else [
                d
                for d in base_manifest.folders
                if _parse_bucket_id(d) not in bucket_ids
            ]
        )
        self.versions.publish(
            base_manifest, retained_dirs + new_dirs, rows.schema, label
        )

    def _scan(self, manifest: Manifest, directories: list[str]) -> DataFrame:
        if not directories:
            return super()._scan(manifest, directories)
        location = re.sub(r"['\\]", r"\\\g<0>", f"{self.path}/{_pattern(directories)}")
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({self._layout(manifest).toDDL()}) USING parquet
                    CLUSTERED BY ({self.key}) INTO {_parse_bucket_count(directories[0])} BUCKETS
                    LOCATION '{location}'"""
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark reads bucketing only from the catalog.

        The table is dropped on exit. DataFrames keep the resolved metadata and no files are deleted.
        """
        table_name = f"rosterhouse_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(F.hash(self.key), lit(num_buckets))

    def _bucket_count(self) -> int:
        bucket_dirs = self.versions.latest().folders
        return (
            _parse_bucket_count(bucket_dirs[0]) if bucket_dirs else self._fresh_count()
        )

    def _fresh_count(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))


def _pattern(bucket_dirs: list[str]) -> str:
    """Build one glob for ``bucket_dirs``, costing a listing per write, not a lookup per bucket."""
    dirs_by_prefix = groupby(
        bucket_dirs, lambda bucket_dir: bucket_dir.rpartition("=")[0]
    )
    globs = (
        f"{prefix}={{{','.join(str(_parse_bucket_id(d)) for d in dirs)}}}"
        for prefix, dirs in dirs_by_prefix
    )
    return f"{{{','.join(globs)}}}"


def _parse_bucket_id(bucket_dir: str) -> int:
    return int(_BUCKET_DIR_PATTERN.search(bucket_dir)["number"])


def _parse_bucket_count(bucket_dir: str) -> int:
    return int(_BUCKET_DIR_PATTERN.search(bucket_dir)["count"])
