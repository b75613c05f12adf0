"""Player movement between clans. Uses raw snapshots because the warehouse records no departures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from rosterhouse.model import SNAPSHOT_KEY, Snapshots
from rosterhouse.operators import graph
from rosterhouse.operators.conform import union_all
from rosterhouse.operators.dedup import keep_first
from rosterhouse.operators.joins import join_summary
from rosterhouse.operators.ordering import with_neighbours
from rosterhouse.plans.snapshots import roster_spans
from rosterhouse.runtime import checkpoint


def detect_transfers(members: DataFrame) -> DataFrame:
    """Return one row per clan change between consecutive observations of a player.

    A player on two rosters in the same run is assigned to the clan with the smaller tag.
    """
    observations = keep_first(
        members, ["tag", "snapshot_ts"], ["clan_tag"], keep=["clan_tag", "trophies"]
    )
    return (
        with_neighbours(observations, ["tag"], "snapshot_ts", ["clan_tag"])
        .where("previous.clan_tag != clan_tag")
        .selectExpr(
            "tag",
            "snapshot_ts AS seen_at",
            "previous.clan_tag AS from_clan",
            "clan_tag AS to_clan",
            "previous.snapshot_ts AS last_seen_at",
            "trophies",
        )
    )


def compute_turnover(snapshots: Snapshots) -> DataFrame:
    """Count players who ``joined``, ``departed`` and ``stayed`` since a clan's previous snapshot.

    To avoid collecting and comparing rosters as arrays, each member row is emitted as a current
    member of its own snapshot and a previous member of the next, and the rows are then aggregated.
    """
    spans = roster_spans(snapshots.clans)
    stacked_members = snapshots.members.join(spans, SNAPSHOT_KEY).selectExpr(
        "clan_tag",
        "tag",
        "stack(2, snapshot_ts, true, held_until, false) AS (snapshot_ts, own)",
    )
    membership_flags = stacked_members.groupBy(*SNAPSHOT_KEY, "tag").agg(
        expr("any(own) AS is_member"), expr("any(NOT own) AS was_member")
    )
    return (
        union_all([membership_flags, spans])
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max("previous_ts").alias("previous_ts"),
            expr("count_if(NOT was_member) AS joined"),
            expr("count_if(NOT is_member) AS departed"),
            expr("count_if(is_member AND was_member) AS stayed"),
        )
        .where("previous_ts IS NOT NULL")
    )


def find_clan_families(members: DataFrame) -> DataFrame:
    """Return each clan's ``family`` (connected component via shared players) and the family's size.

    A player's clans are each linked to the one with the smallest tag (the anchor), not pairwise.
    """
    memberships = checkpoint(members.select("tag", "clan_tag").distinct())
    anchors = memberships.groupBy("tag").agg(F.min("clan_tag").alias("anchor"))
    with_anchors = join_summary(memberships, anchors, ["tag"], "left")
    edges = with_anchors.selectExpr("clan_tag AS src", "anchor AS dst")
    components = graph.connected_components(edges).toDF("clan_tag", "family")
    # A player's clans are all in one family, so count only at the anchor to avoid double counting.
    clans = checkpoint(
        edges.groupBy(col("src").alias("clan_tag"))
        .agg(expr("count_if(src = dst) AS players"))
        .join(components, "clan_tag", "left")
        .withColumn("family", coalesce("family", "clan_tag"))
    )
    sizes = clans.groupBy("family").agg(
        count("*").alias("family_clans"), F.sum("players").alias("family_players")
    )
    return join_summary(clans, sizes, ["family"], "left").select(
        "clan_tag", *sizes.columns
    )


def compute_clan_page_rank(members: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each clan's ``moves_in``, ``moves_out`` and PageRank ``score`` over all transfers."""
    edges = checkpoint(
        detect_transfers(members)
        .groupBy("from_clan", "to_clan")
        .count()
        .toDF("src", "dst", "weight")
    )
    nodes = members.select(col("clan_tag").alias("node")).distinct()
    scores = graph.page_rank(nodes, edges, damping)
    flows = edges.selectExpr(
        "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, came, went)"
    )
    return (
        union_all([scores, flows])
        .groupBy(col("node").alias("clan_tag"))
        .agg(
            expr("coalesce(sum(came), 0) AS moves_in"),
            expr("coalesce(sum(went), 0) AS moves_out"),
            F.max("score").alias("score"),
        )
    )
