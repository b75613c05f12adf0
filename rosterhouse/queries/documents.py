"""Queries over the schemaless document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rosterhouse.functions.paths import segment
from rosterhouse.jobs import ingest
from rosterhouse.plans import documents, snapshots
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake


def document_latest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clan's latest member documents as a single typed table."""
    return documents.latest_members(InputTables(spark, data_dir).read("raw_documents"))


def top_player_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member with the most trophies in each clan's latest documents."""
    return documents.top_players(InputTables(spark, data_dir).read("raw_documents"))


def document_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag, name and league of every deputy in documents under a clan tag prefix."""
    return documents.find(
        InputTables(spark, data_dir).read("raw_documents"),
        documents.build_document_filter(prefix="#", equals={"role": "deputy"}),
        projection={"tag": "tag", "name": "name", "league_name": "league.name"},
    )


def document_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete documents of members who opted out of raids and report counts per top-level folder."""
    collection = Lake.scratch(spark).documents
    collection.restore(InputTables(spark, data_dir).read_spread("raw_documents"))
    prefix = segment("path", 1).alias("prefix")
    counts_before = collection.read().groupBy(prefix).count()
    collection.delete(documents.build_document_filter(equals={"raidOptIn": False}))
    counts_after = (
        collection.read()
        .groupBy(prefix)
        .agg(
            count("*").alias("remaining_count"),
            F.max("write_seq").alias("last_write_seq"),
        )
    )
    return (
        counts_before.join(counts_after, "prefix", "left")
        .fillna({"remaining_count": 0})
        .withColumn("deleted_count", col("count") - col("remaining_count"))
        .select("prefix", "deleted_count", "remaining_count", "last_write_seq")
    )


def wide_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty wide tables with schemas inferred from all documents, and list their columns."""
    payloads = documents.extract_payloads(
        InputTables(spark, data_dir).read_spread("raw_documents")
    )
    return ingest.create_wide_tables(payloads, Lake.scratch(spark)).drop("mixed")


def snapshots_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the collection into the nested raw store and list the stored clans and members."""
    lake = Lake.scratch(spark)
    ingest.import_documents(InputTables(spark, data_dir).read("raw_documents"), lake)
    return snapshots.inventory(lake.raw.read())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members that differ between the documents and nested snapshots of the same crawl."""
    inputs = InputTables(spark, data_dir)
    return documents.find_member_mismatches(
        inputs.read_spread("raw_documents"), inputs.read("player_snapshots")
    )
