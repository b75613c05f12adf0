"""Find the member with the most trophies in each clan, from any of the lake's raw stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterhouse.functions import json_values
from rosterhouse.jobs.staging import read_recent_snapshots
from rosterhouse.model import SNAPSHOT_KEY, Snapshots
from rosterhouse.operators.flatten import payload_value
from rosterhouse.plans import documents, snapshots
from rosterhouse.sources.lake import Lake


def from_nested_files(lake: Lake) -> DataFrame:
    """Return each top player's ``clan_tag``, ``name`` and ``trophies`` from the nested snapshots."""
    return snapshots.top_players(read_recent_snapshots(lake)).drop("snapshot_ts")


def from_documents(lake: Lake) -> DataFrame:
    """Return each clan's top player from the document collection."""
    return documents.top_players(lake.documents.parsed())


def from_flat_tables(lake: Lake) -> DataFrame:
    """Return each clan's top player from the flat tables, regardless of inferred column types."""
    raw_members = lake.wide("member").read()
    members = raw_members.select(
        *SNAPSHOT_KEY,
        col("member_tag" if "member_tag" in raw_members.columns else "tag").alias(
            "tag"
        ),
        json_values.as_string(payload_value(raw_members, "name")).alias("name"),
        json_values.as_integer(payload_value(raw_members, "trophies")).alias(
            "trophies"
        ),
    )
    return snapshots.top_players(Snapshots(lake.wide("clan").read(), members)).drop(
        "snapshot_ts"
    )
