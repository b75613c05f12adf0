"""Tests that the task count scales with the input while task size stays bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rosterhouse.model import LEAGUE
from rosterhouse.operators import partitions
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import normalize, snapshots
from rosterhouse.runtime import checkpoint, create_literal_df
from tests.builders import clan, item, member, make_snapshots
from tests.compare import sort_rows, rows


@pytest.fixture
def task_counts(spark, monkeypatch) -> list[int]:
    """Record the partition counts passed to ``repartition``, with a 10,000-byte task size."""
    counts, df_class = [], type(spark.range(0))
    repartition = df_class.repartition

    def record_repartition(df, num_partitions, *keys):
        counts.append(num_partitions)
        return repartition(df, num_partitions, *keys)

    monkeypatch.setattr(partitions, "TASK_BYTES", 10_000)
    monkeypatch.setattr(df_class, "repartition", record_repartition)
    return counts


def test_merge_key_validation_uses_bounded_partitions(spark, lake, task_counts):
    leagues = create_literal_df(
        spark, [(n % 249, "League") for n in range(250)], LEAGUE.schema
    )
    with pytest.raises(QualityError) as exc_info:
        lake.warehouse.merge("league", leagues)
    assert exc_info.value.counts == {"primary_key": 1} and task_counts == [5]


def test_player_camp_avoids_shuffle_for_players_on_one_roster(spark):
    players = [member("#A", 0, f"#{n}", troops=[item("Hog", 1)] * 2) for n in range(30)]
    members = checkpoint(make_snapshots(spark, players).members.repartition(3))
    camps = normalize.player_camp(members)
    partition_id = spark_partition_id()
    assert rows(camps.select("player_id", partition_id)) == rows(
        members.select("tag", partition_id)
    )


@pytest.mark.parametrize("longest", [2, 500])
def test_player_camp_keeps_first_entry_within_row_and_across_rosters(
    spark, monkeypatch, longest
):
    monkeypatch.setattr(normalize, "_LONGEST_SEARCHED", longest)
    troops = [None, item(None, 1), item("Hog", None), item("Hog", 2)]
    players = [
        member("#A", 0, "#P", troops=troops, spells=[item("Hog", 3), item("Bow", 4)]),
        member("#B", 0, "#Q", troops=[item("Hog", 5), item("Bow", 6)]),
        member("#A", 0, "#Q", spells=[None, item("Hog", 7)]),
        member("#A", 0, "#R"),
    ]
    camps = normalize.player_camp(make_snapshots(spark, players).members)
    expected = [("#P", None), ("#P", 4), ("#Q", 6), ("#Q", 7)]
    assert rows(camps.select("player_id", "level")) == sort_rows(expected)


def test_latest_snapshots_are_deduplicated_in_bounded_partitions(spark, task_counts):
    raw = make_snapshots(
        spark, [clan("#A", 0), *(member("#A", 0, f"#{n % 9}") for n in range(10))]
    )
    assert snapshots.newest(raw).members.count() == 9 and task_counts == [5]


def test_latest_rosters_are_stored_in_bounded_partitions(spark, task_counts):
    raw = make_snapshots(
        spark, [clan("#A", 0), *(member("#A", 0, f"#{n % 9}") for n in range(10))]
    )
    rosters = snapshots.latest_rosters(raw, "troops")
    assert rosters.count() == 9 and rosters.rdd.getNumPartitions() == 5
