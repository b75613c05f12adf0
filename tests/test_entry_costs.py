"""Per-entry computation, sorting and shuffling stay minimal, as a player has dozens of entries."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rosterhouse.jobs import staging
from rosterhouse.model import PLAYER_CAMP, TABLES
from rosterhouse.operators import joins
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import marts, normalize
from rosterhouse.runtime import create_literal_df, materialize
from rosterhouse.sources import warehouse
from tests.builders import clan, item, member, make_snapshots
from tests.compare import rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_normalization_does_not_shuffle_by_name_and_clan(spark, monkeypatch):
    def make_member(n: int) -> dict:
        return member(
            f"#{n:02}", 0, "#P", troops=[item(f"Hog {k}", 1, n) for k in range(n // 10)]
        )

    monkeypatch.setattr(joins, "checkpoint", lambda df: df)
    members = make_snapshots(spark, [make_member(n) for n in range(39, -1, -1)]).members
    items = normalize.item(materialize(members.repartition(3)))
    assert rows(items.select("name", "max_level")) == [
        (f"Hog {k}", 10 * k + 10) for k in range(3)
    ]
    assert not re.search(
        r"hashpartitioning\(name#\d+, clan_tag", get_executed_plan(items)
    )


def test_merge_counts_key_hashes_and_reports_every_key_violation(
    spark, lake, monkeypatch
):
    shuffled_cols = []
    monkeypatch.setattr(
        warehouse, "spread", lambda df, *_: shuffled_cols.extend(df.columns) or df
    )
    keys = [("#P", "hog")] * 3 + [
        ("#P", "bow"),
        ("same", None),
        (None, "same"),
        (None, "same"),
    ]
    camps = create_literal_df(
        spark, [(*key, 1, None) for key in keys], PLAYER_CAMP.schema
    )
    with pytest.raises(QualityError) as exc_info:
        lake.warehouse.merge("player_camp", camps)
    expected = {"primary_key": 2, "not_null_player_id": 1, "not_null_item_id": 1}
    assert (
        exc_info.value.counts == expected
        and shuffled_cols
        and "item_id" not in shuffled_cols
    )


def test_buckets_are_sorted_by_key_columns_only(spark, lake, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "sortBy")
    camps = [(f"#{n % 7}", f"item {n}", 1, None) for n in range(70, 0, -1)]
    table = lake.warehouse.stored("player_camp")
    for path in table.replace(
        create_literal_df(spark, camps, PLAYER_CAMP.schema)
    ).inputFiles():
        file_rows = spark.read.parquet(path).collect()
        assert file_rows == sorted(file_rows)
    assert rows(table.read()) == sorted(camps)


def test_clan_stats_does_not_sort_or_group_levels_before_partitioning_by_clan(spark):
    names = "player_camp", "item", "player", "clan"
    tables = [
        materialize(create_literal_df(spark, [], TABLES[name].stored_schema))
        for name in names
    ]
    plan = get_executed_plan(marts.clan_stats(*tables))
    assert re.search(
        r"partial_max\(level.*\n.*Exchange hashpartitioning\(clan_tag", plan
    )
    assert "ShuffledHashJoin [player_id" in plan


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_staging_does_not_shuffle_camps_when_many_players_change(
    spark, lake, monkeypatch, words
):
    def make_batch(hour: int):
        troops = {f"#{n}": [item("Hog", hour * (n % 2))] for n in range(60)}
        players = (
            member("#A", hour, tag, troops=entries) for tag, entries in troops.items()
        )
        return make_snapshots(spark, [clan("#A", hour), *players])

    staging.write_staging_tables(make_batch(0), lake)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    monkeypatch.setattr(lake.staging, "write", lambda _, tables: tables["player_camp"])
    next_batch = make_batch(1)
    camps = staging.write_staging_tables(
        next_batch, lake, next_batch.members.where("troops[0].level = 1").select("tag")
    )
    assert "SortMergeJoin" not in get_executed_plan(camps)
    assert rows(camps.select("player_id", "level")) == sorted(
        (f"#{n}", n % 2) for n in range(60)
    )
