"""Read input tables from a landing directory with one file or dataset per table."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from rosterhouse.model import INPUT_SCHEMAS, Snapshots
from rosterhouse.operators.conform import conform_to_schema, union_all
from rosterhouse.runtime import create_literal_df
from rosterhouse.session import prepare
from rosterhouse.sources.files import FileSystemClient


class InputTables:
    """Reader for the ``model.INPUT_SCHEMAS`` tables at ``{folder}/{name}.parquet`` or ``.json``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare(spark)
        self.folder = str(folder).rstrip("/")
        self._files = FileSystemClient(spark)

    def path(self, name: str) -> str:
        """Return the path of a table, or raise ``FileNotFoundError`` if it is missing."""
        for path in (f"{self.folder}/{name}.parquet", f"{self.folder}/{name}.json"):
            if self._files.exists(path):
                return path
        raise FileNotFoundError(f"there is no table {name} in {self.folder}")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. A nonconforming JSON record fails the job."""
        path = self.path(name)
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        return (
            reader.json(path, mode="FAILFAST")
            if path.endswith("json")
            else reader.parquet(path)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if its Parquet splits would leave most cores idle.

        Use this for per-row processing of JSON, HTML or large arrays, where the compressed size
        understates the compute cost. Tables with enough splits are not repartitioned.
        """
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            self.path(name).endswith("json")
            or df.rdd.getNumPartitions() > parallelism / 2
        ):
            return df
        indexed_df = df.withColumn("_place", col("_metadata.row_index"))
        return indexed_df.repartition(parallelism, "_place").drop("_place")

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when any table file does. Reads only file metadata."""
        metadata_cols = (
            f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
        )
        hashes_df = self.read(name).select(xxhash64(*metadata_cols).alias("id"))
        return f"{name}-{hashes_df.distinct().agg(bit_xor('id')).first()[0]}"

    def read_if_present(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        try:
            return self.read(name)
        except FileNotFoundError:
            return create_literal_df(self.spark, [], INPUT_SCHEMAS[name])

    def snapshots(self, optional: bool = False) -> Snapshots:
        """Read the raw clan and member snapshots."""
        read = self.read_if_present if optional else self.read
        return Snapshots(read("clan_snapshots"), read("player_snapshots"))

    def histories(self, optional: bool = False) -> dict[str, DataFrame]:
        """Read the two history tables of an existing warehouse, keyed by warehouse table name."""
        read = self.read_if_present if optional else self.read
        return {"clan": read("stored_clans"), "player": read("stored_players")}


def read_with_schema_drift(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Union Parquet datasets with differing columns, order and types, conformed to ``schema``.

    Spark's schema merging fails on conflicting column types. Instead, datasets are grouped by
    source schema, and each group is read in a single scan and then conformed.
    """
    paths_by_schema = defaultdict(list)
    for path in paths:
        if spark.read.schema(schema).parquet(path).inputFiles():
            paths_by_schema[spark.read.parquet(path).schema].append(path)
    conformed_dfs = [
        conform_to_schema(
            spark.read.schema(source_schema).parquet(*source_paths), schema
        )
        for source_schema, source_paths in paths_by_schema.items()
    ]
    return (
        union_all(conformed_dfs)
        if conformed_dfs
        else create_literal_df(spark, [], schema)
    )
