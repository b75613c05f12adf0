"""Tests that a small compressed file size alone does not trigger a broadcast join."""

from pyspark.sql import DataFrame

from rosterhouse.model import PLAYER_CAMP
from rosterhouse.operators import joins, readmission
from rosterhouse.runtime import materialize
from tests.compare import rows


def make_stored_camps(spark, num_rows: int, level: int = 1) -> DataFrame:
    camps_df = spark.range(num_rows).selectExpr(
        "string(id div 50)", "sha2(string(id % 50), 256)", f"{level}", "'link'"
    )
    return materialize(camps_df.toDF(*PLAYER_CAMP.schema.names))


def uses_broadcast(df: DataFrame) -> bool:
    return "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def test_compressible_keys_over_size_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10**6)
    camps_df = make_stored_camps(spark, 20000)
    keys_df = joins.broadcast_if_small(camps_df.select(*PLAYER_CAMP.keys))
    assert not uses_broadcast(camps_df.join(keys_df, keys_df.columns, "left_anti"))


def test_changes_to_bucketed_table_are_not_broadcast(spark, lake):
    lake.warehouse.restore("player_camp", make_stored_camps(spark, 100))
    merged_df = lake.warehouse.with_changes(
        "player_camp", make_stored_camps(spark, 30, level=2)
    )
    assert not uses_broadcast(merged_df)
    assert dict(rows(merged_df.groupBy("level").count())) == {1: 70, 2: 30}


def test_orphan_classification_does_not_broadcast_published_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    orphans_df = make_stored_camps(spark, 100)
    published_df = make_stored_camps(spark, 30)
    classified_df = readmission.classify_orphans(
        orphans_df, published_df, PLAYER_CAMP, [], None
    )
    assert not uses_broadcast(classified_df)
    assert dict(rows(classified_df.groupBy("outcome").count())) == {
        "released": 70,
        "redundant": 30,
    }
