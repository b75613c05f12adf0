"""Decoded nested member rows are large, so jobs minimize shuffling, sorting and copying them."""

import json
import re

import pytest
from pyspark.sql.functions import spark_partition_id, struct

from rosterhouse.functions import json_values
from rosterhouse.jobs import merge, metrics
from rosterhouse.model import SNAPSHOT_KEY
from rosterhouse.operators import joins
from rosterhouse.operators.dedup import deduplicate_rows
from rosterhouse.plans import history, snapshots
from rosterhouse.queries.snapshots import wide_table_find
from rosterhouse.runtime import checkpoint
from rosterhouse.sources.wide_tables import WideTable
from tests.builders import clan, make_df, item, member, make_snapshots, write_inputs
from tests.compare import sort_rows, rows


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_dedup_drops_only_duplicates_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    unique_rows = [
        (None, "a", 1),
        ("a", None, 2),
        *((f"#{n}", "a", n) for n in range(200)),
    ]
    input_df = make_df(
        spark, "tag string, name string, level int", unique_rows + unique_rows[:40] * 2
    )
    assert rows(deduplicate_rows(input_df, ["tag", "name"])) == sort_rows(unique_rows)


def test_dedup_keeps_unique_members_in_their_partition(spark):
    raw = make_snapshots(spark, [member("#A", 0, f"#{n % 50}") for n in range(51)])
    members_df = checkpoint(
        raw.members.repartition(3).withColumn("task", spark_partition_id())
    )
    deduped_df = snapshots.deduplicate_snapshots(
        raw._replace(members=members_df)
    ).members
    result = deduped_df.select("tag", "task", spark_partition_id()).collect()
    assert len(result) == 50 and {
        tag for tag, before, after in result if before != after
    } <= {"#0"}


def test_benchmark_documents_are_complete_and_stored_once(spark, lake):
    player = member(
        "#A", 0, "#P", name="123", trophies=7, troops=[item("Hog", None), None]
    )
    raw = make_snapshots(spark, [clan("#A", 0), player, player])
    benchmark_df = metrics.benchmark_storage_formats(raw, lake)
    assert rows(benchmark_df.select("clans", "top_trophies")) == [(1, 7)] * 3
    assert lake.documents.table.read().where("data IS NOT NULL").isEmpty()
    stored = lake.documents.read().where("path LIKE '%member%'").first().data
    expected = (
        raw.members.drop(*SNAPSHOT_KEY)
        .select(json_values.encode(struct("*")))
        .first()[0]
    )
    assert json.loads(stored) == json.loads(expected)


def test_only_latest_row_with_same_item_keys_is_exploded(spark):
    records = [clan("#A", hour) for hour in range(4)]
    for hour in range(5):
        troops = [item("Hog", hour), *([item("Bow", 9)] if hour == 1 else [])]
        records.append(
            member("#A", hour, "#P", troops=troops, league={"id": hour, "name": "L"})
        )
    raw = make_snapshots(spark, records)
    inputs = (
        raw.members,
        make_df(spark, "tag string", [("#P",)]),
        snapshots.roster_spans(raw.clans),
    )
    assert rows(history.select_candidate_members(*inputs).select("league.id")) == [
        (1,),
        (3,),
    ]
    tables = history.rebuild_type1_tables(*inputs)
    assert rows(tables["player_camp"].select("level")) == [(3,), (9,)]
    assert rows(tables["league"].select("id")) == [(0,), (1,), (2,), (3,)]


def test_lake_writes_date_partitions_without_sorting(lake):
    sql, path = lake.spark.sql, lake.path
    sql(
        f"CREATE TABLE dated (id long) USING parquet PARTITIONED BY (day int) LOCATION '{path}'"
    )
    try:
        (plan,) = sql(
            "EXPLAIN INSERT INTO dated SELECT id, int(id % 4) FROM range(9)"
        ).first()
    finally:
        sql("DROP TABLE dated")
    assert "InsertInto" in plan and "Sort [" not in plan


def test_wide_table_load_does_not_hash_partition_by_arrays(
    spark, tmp_path, monkeypatch
):
    plans, replace_dates = [], WideTable.replace_dates

    def capture_plan(table: WideTable, flat_df) -> None:
        plans.append(flat_df._jdf.queryExecution().executedPlan().toString())
        replace_dates(table, flat_df)

    monkeypatch.setattr(WideTable, "replace_dates", capture_plan)
    players = [member("#A", 0, tag, trophies=3000) for tag in ("#P", "#P", "#Q")]
    result_df = wide_table_find(spark, write_inputs(tmp_path, player_snapshots=players))
    assert rows(result_df.select("tag")) == [("#P",), ("#Q",)]
    assert not re.search(r"hashpartitioning\(.*troops", plans[0])


@pytest.mark.parametrize(("most", "files"), [(60, 2), (59, 6)])
def test_large_history_is_written_without_repartitioning(
    spark, lake, monkeypatch, most, files
):
    monkeypatch.setattr("rosterhouse.sources.snapshots._MOST_GATHERED_ROWS", most)
    players = [member("#A", n % 2, f"#{n}", trophies=n) for n in range(60)]
    raw = make_snapshots(spark, [clan("#A", 0), clan("#A", 1), *players])
    lake.raw.copy(raw._replace(members=checkpoint(raw.members.repartition(3, "tag"))))
    stored_df = lake.raw.read().members
    columns = [*SNAPSHOT_KEY, "tag", "trophies"]
    assert len(stored_df.inputFiles()) == files
    assert rows(stored_df.select(columns)) == rows(raw.members.select(columns))


def test_daily_load_deduplicates_without_comparing_arrays(spark, lake, monkeypatch):
    players = [
        member("#A", hour, "#P", troops=[item("Hog", hour)]) for hour in (0, 24, 24)
    ]
    raw = make_snapshots(spark, [clan("#A", 0), clan("#A", 24), *players])
    compared_columns = set()
    distinct = type(raw.members).distinct

    def capture_columns(df):
        compared_columns.update(df.columns)
        return distinct(df)

    monkeypatch.setattr(type(raw.members), "distinct", capture_columns)
    assert rows(merge.load_camps_daily(raw, lake).select("player_id", "level")) == [
        ("#P", 24)
    ]
    assert "troops" not in compared_columns
