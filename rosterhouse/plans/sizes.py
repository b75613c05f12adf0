"""Sizes and folder structure of an object store, from its listing of ``path`` and ``length``.

Raw objects are under ``raw-data/{clan}/{stamp}/...``, table files under ``warehouse/{table}/...``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, regexp_extract, split

from rosterhouse.functions.numbers import bytes_to_mib
from rosterhouse.functions.paths import segment, segment_count
from rosterhouse.operators.conform import union_all

RAW_PREFIX = "raw-data/"
WAREHOUSE_PREFIX = "warehouse/"


def snapshot_sizes(listing: DataFrame) -> DataFrame:
    """Count clans, objects, bytes and MiB per raw snapshot. MiB are rounded per clan, then summed."""
    per_clan = (
        listing.where(col("path").startswith(RAW_PREFIX) & (segment_count("path") >= 4))
        .groupBy(segment("path", 3).alias("stamp"), segment("path", 2))
        .agg(count("*").alias("objects"), F.sum("length").alias("bytes"))
    )
    return per_clan.groupBy("stamp").agg(
        count("*").alias("clan_count"),
        F.sum("objects").alias("object_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(bytes_to_mib(col("bytes"))).cast("double").alias("size_mib"),
    )


def table_sizes(listing: DataFrame) -> DataFrame:
    """Return ``table_name`` and ``size_mib`` for each warehouse table that has files."""
    return (
        listing.where(
            col("path").startswith(WAREHOUSE_PREFIX) & (segment_count("path") >= 3)
        )
        .groupBy(segment("path", 2).alias("table_name"))
        .agg(bytes_to_mib(F.sum("length")).cast("double").alias("size_mib"))
    )


def size_comparison(listing: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return one row with the latest raw snapshot's size and the warehouse's growth, in MiB.

    Tables with no size in ``baseline`` are treated as starting from zero.
    """
    return growth_over_baseline(baseline, table_sizes(listing), snapshot_sizes(listing))


def growth_over_baseline(
    baseline: DataFrame, warehouse_sizes: DataFrame, raw_sizes: DataFrame
) -> DataFrame:
    """Compute ``size_comparison`` from ``size_mib`` per ``table_name`` and per raw ``stamp``."""
    baseline_sizes = baseline.selectExpr("table_name", "size_mib AS earlier_mib")
    joined = warehouse_sizes.join(baseline_sizes, "table_name", "left")
    growth = joined.selectExpr("size_mib - coalesce(earlier_mib, 0) AS growth")
    return union_all([raw_sizes.select("stamp", "size_mib"), growth]).selectExpr(
        "max(stamp) AS stamp",
        "coalesce(max_by(size_mib, stamp), 0) AS before_norm",
        "coalesce(sum(growth), 0) AS after_norm",
    )


def folder_tree(listing: DataFrame) -> DataFrame:
    """Return every folder with its direct subfolder count and recursive object count and size.

    Objects are pre-aggregated by parent folder, so only those totals are rolled up to ancestors.
    """
    folder_totals = (
        listing.where(col("path").contains("/"))
        .groupBy(regexp_extract("path", "(?s)^(.*)/", 1).alias("own_folder"))
        .agg(count("*").alias("objects"), F.sum("length").alias("bytes"))
        .withColumn("segments", split("own_folder", "/"))
    )
    per_child = (
        folder_totals.withColumn("depth", expr("explode(sequence(1, size(segments)))"))
        .groupBy(
            expr("substring_index(own_folder, '/', depth) AS folder"),
            "depth",
            get("segments", "depth").alias("child"),
        )
        .agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))
    )
    return per_child.groupBy("folder", "depth").agg(
        count("child").alias("child_folders"),
        F.max("child").alias("last_child"),
        F.sum("objects").alias("object_count"),
        F.sum("bytes").alias("total_bytes"),
    )


def child_folders(listing: DataFrame, folder: str) -> DataFrame:
    """Return the sorted names (``child``) of the direct subfolders of ``folder``."""
    depth = folder.count("/") + 1
    nested_objects = listing.where(
        col("path").startswith(f"{folder}/") & (segment_count("path") > depth + 1)
    )
    return (
        nested_objects.select(segment("path", depth + 1).alias("child"))
        .distinct()
        .orderBy("child")
    )
