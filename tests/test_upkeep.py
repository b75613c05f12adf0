"""Tests that merges and mart updates are incremental and match a full rebuild."""

import random
import re

import pytest
from pyspark.sql import DataFrame

from rosterhouse import cli
from rosterhouse.jobs.check_upkeep import update_history_reports
from rosterhouse.jobs.mart_upkeep import update_marts
from rosterhouse.jobs.marts import MARTS
from rosterhouse.jobs.reference_upkeep import update_reference_reports
from rosterhouse.model import TABLES
from rosterhouse.operators import scd
from rosterhouse.plans import quality
from rosterhouse.runtime import map_concurrently, create_literal_df, run_concurrently
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import ManifestLog
from tests.builders import ts_at, settings
from tests.compare import sort_rows, rows

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Twenty clans, with three players per clan and two items per player.
FIRST_LOAD = {
    "clan": [(f"#C{n}", None, 3, 0, 1, 0) for n in range(20)],
    "player": [(f"#P{n}", None, 1, f"#C{n % 20}", None) for n in range(60)],
    "item": [(name, name.title(), "troops", "home", 9) for name in ("bow", "hog")],
    "player_camp": [
        (f"#P{n}", name, n % 7, None) for n in range(60) for name in ("bow", "hog")
    ],
    "achievement": [("raid", "Raid", 3)],
    "player_achievement": [("raid", f"#P{n}", n % 4) for n in range(60)],
}


def merge(lake: Lake, hours: int, **tables: list[tuple]) -> None:
    def merge_table(name: str) -> None:
        incoming = create_literal_df(lake.spark, tables[name], TABLES[name].schema)
        lake.warehouse.merge(name, incoming, ts_at(hours))

    map_concurrently(lake.spark, merge_table, tables)


def assert_marts_match_full_rebuild(lake: Lake) -> None:
    def assert_mart_matches(name: str) -> None:
        rebuilt = MARTS[name].build(*map(lake.warehouse.read, MARTS[name].sources))
        assert rows(lake.mart(name).read()) == rows(rebuilt), name

    map_concurrently(lake.spark, assert_mart_matches, MARTS)


def get_plan_path_to_scan(df: DataFrame) -> list[str]:
    """Return the physical plan's node names from the root to its single file scan."""
    path = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        node = re.search(r"[A-Z]\w+", line)
        path = [
            *(ancestor for ancestor in path if ancestor.start() < node.start()),
            node,
        ]
        if node[0] == "FileScan":
            return [ancestor[0] for ancestor in path]
    raise AssertionError("the plan reads no files")


@pytest.fixture
def standing(lake) -> Lake:
    merge(lake, 0, **FIRST_LOAD)
    assert all(update.redone is None for update in update_marts(lake).values())
    return lake


def test_merge_avoids_shuffling_target_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "the clans' lake, 100%"))
    merge(lake, 0, player_camp=FIRST_LOAD["player_camp"])
    spec = TABLES["player_camp"]
    table = lake.warehouse.stored("player_camp")
    load = [
        ("#P1", "bow", None, None),
        ("#P1", "hog", 1, None),
        ("#P1", "new", 2, None),
    ]
    incoming = create_literal_df(spark, load, spec.schema)
    folders = set(table.versions.folders())

    with settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": "13"}
    ):
        changes = lake.warehouse.find_changes(spec.name, incoming)
        upserted = scd.upsert_aligned(table.read(), table.aligned(incoming), spec.keys)
        assert "Exchange" not in get_plan_path_to_scan(changes)
        assert "Exchange" not in get_plan_path_to_scan(upserted)
        assert rows(changes) == rows(scd.diff(incoming, table.read(), spec.keys))
        expected_by_key = {row[:2]: row for row in FIRST_LOAD[spec.name] + load}
        assert rows(upserted) == sort_rows(expected_by_key.values())
        lake.warehouse.merge(spec.name, incoming, within=incoming.select("player_id"))

    assert rows(table.read()) == rows(upserted)
    assert len(folders) == 8 and len(folders - set(table.versions.folders())) == 1
    player_items = lake.warehouse.read_within(spec.name, incoming.select("player_id"))
    assert len(player_items.inputFiles()) == 1 and player_items.count() == 3
    assert not [
        entry for entry in spark.catalog.listTables() if "rosterhouse" in entry.name
    ]


def test_player_transfer_recomputes_only_old_and_new_clans(standing):
    folders = set(standing.mart("clan_stats").versions.folders())
    merge(standing, 1, player=[("#P1", None, 1, "#C2", None)])
    updates = update_marts(standing)

    assert {name: rows(update.redone) for name, update in updates.items()} == {
        "clan_activity": [],
        "clan_stats": [("#C1",), ("#C2",)],
        "player_activity": [("#P1",)],
    }
    assert (
        len(folders - set(standing.mart("clan_stats").versions.folders()))
        <= 2
        < len(folders)
    )
    assert_marts_match_full_rebuild(standing)


def test_description_or_link_change_does_not_recompute_aggregates(spark, standing):
    row_with_link = ("#P0", "bow", 0, "bow/0/x.png")
    merge(
        standing,
        1,
        item=[("bow", "Bow", "spells", None, 9)],
        player_camp=[row_with_link],
    )
    update = update_marts(standing)["clan_stats"]
    changes = scd.row_changes(update.before, update.after, MARTS["clan_stats"].order)
    counts = changes.groupBy(
        "troop_name", "change_type", "troop_type", "village"
    ).count()
    assert rows(update.redone) == [] and rows(counts) == [
        ("Bow", "update", "spells", None, 20)
    ]
    assert_marts_match_full_rebuild(standing)


def test_interrupted_update_applies_same_changes_on_retry(spark, standing, monkeypatch):
    transfers = [(f"#P{n}", None, 1, "#NEW", None) for n in (3, 23, 43)]
    load = {"player": transfers, "clan": [("#NEW", None, 3, 0, 1, 0)]}
    before = rows(standing.mart("clan_stats").read())
    merge(standing, 1, **load)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ManifestLog, "publish")
        update_marts(standing)
    assert rows(standing.mart("clan_stats").read()) == before

    merge(standing, 1, **load)
    assert cli.main(["update-marts", standing.path], spark) == 0
    changes = (
        standing.report("clan_stats_changes").read().groupBy("clan_tag", "change_type")
    )
    assert rows(changes.count()) == [("#C3", "delete", 2), ("#NEW", "insert", 2)]
    assert any(
        "/v00000001" in folder
        for folder in standing.mart("clan_stats").versions.folders()
    )


def test_marts_and_quality_reports_process_multiple_merges_in_one_update(
    spark, standing
):
    def update_reports() -> list:
        return run_concurrently(
            spark,
            lambda: update_history_reports(standing),
            lambda: update_reference_reports(standing),
        )

    update_reports()
    loads = [
        [("#P1", None, 1, "#C2", None)],
        [("#P1", None, -1, "#C3", None), ("#NEW", None, 1, "#NOWHERE", None)],
        [("#P4", None, 1, "#C5", None), ("#NEW", None, 2, "#NOWHERE", None)],
    ]
    for hours, players in enumerate(loads, 1):
        merge(
            standing,
            hours,
            player=players,
            item=[("bow", "Bow", f"type {-hours}", "home", 9)],
        )
    updates, (history, references) = run_concurrently(
        spark, lambda: update_marts(standing), update_reports
    )

    assert rows(updates["clan_stats"].redone) == [
        *((f"#C{n}",) for n in "12345"),
        ("#NOWHERE",),
    ]
    assert_marts_match_full_rebuild(standing)
    tables = standing.warehouse.read_all()
    assert set(rows(history.checked["player"].select("tag"))) == {
        ("#NEW",),
        ("#P1",),
        ("#P4",),
    }
    assert rows(history.reports["anomalies"]) == rows(quality.anomalies(tables)) != []
    assert ("player", "clan_id", "#NOWHERE", 2) in rows(references.ledger)
    assert rows(references.orphans) == rows(quality.orphans(tables))


def test_change_feed_is_unavailable_across_non_merge_writes(lake):
    warehouse = lake.warehouse
    merge(lake, 0, league=[(1, "Gold")])
    before_restore = warehouse.state("league")
    warehouse.restore("league", warehouse.read("league").limit(0))
    after_restore = warehouse.state("league")
    merge(lake, 1, league=[(2, "Silver")])
    assert warehouse.changes_since("league", before_restore) is None
    assert rows(warehouse.changes_since("league", after_restore).select("id")) == [(2,)]


def test_marts_are_rebuilt_when_change_feed_is_unavailable(standing):
    for hours in (1, 2):
        merge(standing, hours, player_camp=[(f"#P{hours}", "bow", 9, None)])
    standing.warehouse.restore(
        "clan", standing.warehouse.read("clan").where("tag != '#C5'")
    )
    updates = update_marts(standing)
    assert [update.redone is None for update in updates.values()] == [True, True, False]
    assert_marts_match_full_rebuild(standing)


def test_incremental_updates_match_full_rebuild_for_random_changes(spark, standing):
    rng = random.Random(4)
    ids = ["bow", "hog", "orb", "raid", "gem"]

    def sample_tags(prefix: str, count: int) -> list[str]:
        return [f"#{prefix}{n}" for n in rng.sample(range(15, 25), count)]

    def sample_level() -> int | None:
        return rng.choice([None, 1, 2])

    for hours in (1, 1, 2):
        players = [
            (tag, None, sample_level(), *sample_tags("C", 1), None)
            for tag in sample_tags("P", 2)
        ]
        merge(
            standing,
            hours,
            clan=[(tag, None, 3, sample_level(), 1, 0) for tag in sample_tags("C", 3)],
            player=players,
            item=[
                (key, f"{key} {hours}", "spells", None, 9)
                for key in rng.sample(ids[1:], 1)
            ],
            achievement=[(key, f"{key} {hours}", 3) for key in rng.sample(ids, 2)],
            player_camp=[
                (tag, rng.choice(ids), sample_level(), None)
                for tag in sample_tags("P", 4)
            ],
            player_achievement=[
                (rng.choice(ids), tag, sample_level()) for tag in sample_tags("P", 4)
            ],
        )
        with settings(spark, NO_BROADCAST_SETTINGS if hours == 2 else {}):
            assert all(
                update.redone is not None for update in update_marts(standing).values()
            )
        assert_marts_match_full_rebuild(standing)
