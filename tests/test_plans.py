"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, timestamp_seconds

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.model import Snapshots
from rosterhouse.operators import graph, joins
from rosterhouse.operators.intervals import join_overlapping
from rosterhouse.operators.joins import join_summary
from rosterhouse.plans.snapshots import newest_members
from rosterhouse.queries import (
    analytics,
    documents,
    marts,
    normalized,
    run_log,
    snapshots,
)
from tests.builders import ts_at, make_df, settings

# Simulate cluster-scale data: disable automatic broadcasts and lower the AQE skew thresholds.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a members DataFrame in which one clan has a third of the rows."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(0, 30000, 1, 8).select(
            expr("string(if(id % 3 = 0, 0, id % 1000)) AS clan_tag"),
            lit(ts_at(0)).alias("snapshot_ts"),
            md5(col("id").cast("string")).alias("tag"),
        )


def test_top_player_prunes_array_columns_and_sorts_only_latest_rosters(
    spark, tiny_dir, plan_of
):
    plan = plan_of(snapshots.top_player_per_clan(spark, tiny_dir), "simple")
    assert "array" not in plan and plan.rindex("Sort [") < plan.index("LeftSemi")


def test_interval_join_generates_no_extra_candidates_for_open_versions(
    spark, monkeypatch
):
    schema = "clan_tag string, start_date timestamp, end_date timestamp"
    players = make_df(
        spark, schema, [("#A", ts_at(2000 + n), OPEN_END_DATE) for n in range(2000)]
    )
    closed_versions = [("#A", ts_at(n), ts_at(n + 1)) for n in range(2000)]
    clans = make_df(
        spark, schema, [*closed_versions, ("#A", ts_at(2000), OPEN_END_DATE)]
    )
    join_results = []
    original_join = type(players).join

    def record_join(*args: object) -> DataFrame:
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(type(players), "join", record_join)
    assert (
        join_overlapping(players, clans, ["clan_tag"]).count()
        == join_results[-1].count()
        == 2000
    )


def test_filters_are_pushed_down_to_file_scans(spark, tiny_dir, plan_of):
    assert "EqualNullSafe(end_date,9999" in plan_of(
        marts.dash_war_wins(spark, tiny_dir)
    )
    assert "StringStartsWith(path,#)" in plan_of(
        documents.document_find(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query", [documents.document_find, documents.document_latest_members]
)
def test_document_json_is_parsed_once(spark, tiny_dir, plan_of, query):
    assert plan_of(query(spark, tiny_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        normalized.norm_player_camp,
        analytics.camp_upgrades,
        analytics.most_active_players,
        analytics.roster_turnover,
        run_log.task_percentiles_daily,
    ],
)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def summarized(members: DataFrame) -> DataFrame:
    return join_summary(
        members, members.groupBy("clan_tag").count(), ["clan_tag"], "left"
    )


def newest(members: DataFrame) -> DataFrame:
    return newest_members(Snapshots(members.drop("tag"), members))


def overlapping(members: DataFrame) -> DataFrame:
    start = timestamp_seconds(col("clan_tag").cast("int"))
    versions = members.withColumns(
        {"snapshot_ts": start, "end_date": start + timedelta(seconds=1)}
    )
    return join_overlapping(
        versions, versions.drop("tag").distinct(), ["clan_tag"], "snapshot_ts"
    )


def passed_on_by_a_hub(members: DataFrame) -> DataFrame:
    edges = members.selectExpr("clan_tag AS src", "tag AS dst", "1D AS share")
    state = edges.groupBy(col("src").alias("node")).agg(
        F.sum("share").alias("pending_0")
    )
    return graph._propagate_residuals(state, edges, 0)


@pytest.mark.parametrize("join", [summarized, newest, overlapping, passed_on_by_a_hub])
def test_aqe_splits_skewed_join_partition(skewed, plan_of, join):
    joined = join(skewed)
    assert joined.toArrow().num_rows == 30000
    assert "skew=true" in plan_of(joined, "simple")


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHash"), (10, "SortMerge")]
)
def test_broadcasts_only_within_size_limit(
    spark, plan_of, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined = spark.range(1000).join(joins.broadcast_if_small(spark.range(10)), "id")
    assert strategy in plan_of(joined) and joined.count() == 10
