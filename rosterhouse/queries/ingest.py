"""Queries that parse, validate and load landed API responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, map_keys, sort_array

from rosterhouse.functions import json_values as js
from rosterhouse.jobs import ingest
from rosterhouse.operators.flatten import payload_value
from rosterhouse.plans import crawl, snapshots
from rosterhouse.runtime import checkpoint
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return the validation result for every response."""
    responses = ingest.validate_responses(
        _read_responses(spark, data_dir), Lake.scratch(spark)
    )
    return crawl.with_answer_flag(responses).select(
        "response_id", "endpoint", "verdict", "entry_count", "is_answer"
    )


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each crawl's country code to a location."""
    return crawl.locations(InputTables(spark, data_dir).read("api_responses"))


def top_ranked_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 clans in each fetched ranking."""
    return crawl.ranked_clans(InputTables(spark, data_dir).read("api_responses"))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clan and player details missing from each crawl, with their request URLs."""
    return crawl.find_missing_details(
        crawl.inspect_responses(_read_responses(spark, data_dir))
    )


def failed_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawls that load no data, each with its first failed request and the reason."""
    responses = checkpoint(
        crawl.inspect_responses(_read_responses(spark, data_dir)).drop("payload")
    )
    return crawl.find_failed_crawls(crawl.build_crawl_routes(responses))


def ingest_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete crawls as nested snapshots and list the stored clans and members."""
    lake = _ingest_into_lake(spark, data_dir, ingest.load_raw_store)
    return snapshots.inventory(lake.raw.read())


def ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete crawls as documents and return each document's id, top-level keys and name."""
    lake = _ingest_into_lake(spark, data_dir, ingest.load_documents)
    return (
        lake.documents.parsed()
        .withColumn("fields", js.fields("document"))
        .select(
            "path",
            col("write_seq").cast("string").alias("document_id"),
            array_join(sort_array(map_keys("fields")), ",").alias("field_names"),
            js.as_string(col("fields")["name"]).alias("name"),
        )
    )


def ingest_wide_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete crawls into wide tables and read back the main member attributes."""
    lake = _ingest_into_lake(spark, data_dir, ingest.load_wide_tables)
    members = lake.wide("member").read()
    name, townhall_level, trophies, league, troops = (
        payload_value(members, column)
        for column in ("name", "townhalllevel", "trophies", "league", "troops")
    )
    return members.select(
        "clan_tag",
        "member_tag",
        "run_date",
        js.as_string(name).alias("name"),
        js.as_integer(townhall_level).alias("townhalllevel"),
        js.as_integer(trophies).alias("trophies"),
        js.as_integer(js.field(league, "id"), "bigint").alias("league_id"),
        array_size(js.as_array(troops)).alias("troop_count"),
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read_spread("api_responses")


def _ingest_into_lake(
    spark: SparkSession, data_dir: str, loader: Callable[[DataFrame, Lake], object]
) -> Lake:
    lake = Lake.scratch(spark)
    ingest.load_responses(_read_responses(spark, data_dir), lake, loader)
    return lake
