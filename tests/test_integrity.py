"""Test constraints on write: hand-computed cascading violations, strict mode and later merges."""

from graphlib import CycleError

import pytest

from rosterhouse import cli
from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.constrained import RULES, merge_constrained
from rosterhouse.jobs.merge import merge_staged
from rosterhouse.jobs.staging import write_staging_tables
from rosterhouse.model import TABLES
from rosterhouse.operators.constraints import QualityError
from rosterhouse.operators.integrity import (
    NotNull,
    ForeignKey,
    Unique,
    enforce_constraints,
    topological_levels,
)
from rosterhouse.plans import quality
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.lake import Lake
from tests.builders import ts_at, clan, item, member, make_snapshots
from tests.compare import sort_rows, rows

STORED_ROWS = {
    "clan": [
        (1, "#A", "First", None, None, None, None, ts_at(0), OPEN_END_DATE),
        (2, "#A", "Same start", None, None, None, None, ts_at(0), ts_at(1)),
        (3, "#OLD", "Closed", None, None, None, None, ts_at(0), ts_at(1)),
    ],
    "league": [(1, "Gold"), (1, None), (2, None)],
    "player": [
        (1, "#KEPT", None, None, "#OLD", 1, ts_at(0), OPEN_END_DATE),
        (2, "#LOST", None, None, "#GONE", 2, ts_at(0), OPEN_END_DATE),
        (3, "#UNRANKED", None, None, "#A", 2, ts_at(0), OPEN_END_DATE),
        # The unique constraint keeps the later version, which then fails the clan foreign key.
        (4, "#TWICE", None, None, "#A", None, ts_at(0), OPEN_END_DATE),
        (5, "#TWICE", None, None, "#GONE", None, ts_at(1), OPEN_END_DATE),
        (6, "#ENDLESS", None, None, None, None, ts_at(0), None),
        (7, "#ENDLESS", None, None, None, None, ts_at(1), None),
    ],
    "item": [("bow", "Bow", None, None, None)],
    "player_camp": [
        ("#KEPT", "bow", 1, None),
        ("#KEPT", "bow", 1, None),
        ("#KEPT", "lost", 2, None),
        ("#UNRANKED", "bow", 3, None),
        ("#TWICE", "lost", 4, None),
        (None, "bow", 5, None),
    ],
}
EXPECTED_VIOLATIONS = {
    "clan": {0: "unique_tag_start"},
    "league": {1: "not_null", 2: "not_null"},
    "player": {
        1: "unknown_clan",
        2: "unknown_league",
        3: "unique_tag_end",
        4: "unknown_clan",
    },
    "player_camp": {
        1: "primary_key",
        2: "unknown_item",
        3: "unknown_player",
        4: "unknown_player",
        5: "not_null",
    },
}


def make_new_member_rows(hours: int, name: str = "New") -> list[dict]:
    return [
        clan("#B", hours),
        member("#B", hours, "#NEW", name=name, troops=[item("Hog", hours)]),
    ]


def collect_warehouse_tables(lake: Lake) -> dict:
    def collect_table(name: str) -> tuple:
        return rows(lake.warehouse.read(name)), rows(
            lake.warehouse.quarantine(name).read()
        )

    return dict(zip(TABLES, map_concurrently(lake.spark, collect_table, TABLES)))


@pytest.fixture
def damaged(spark, lake) -> Lake:
    def seed_table(name: str) -> None:
        lake.warehouse.restore(
            name,
            create_literal_df(spark, STORED_ROWS[name], TABLES[name].stored_schema),
        )

    map_concurrently(spark, seed_table, STORED_ROWS)
    write_staging_tables(make_snapshots(spark, make_new_member_rows(5)), lake)
    return lake


def test_every_row_is_published_or_quarantined_exactly_once(spark, damaged):
    warehouse = damaged.warehouse
    initial_path = damaged.warehouse.stored("player").path
    merge_constrained(damaged)
    after = collect_warehouse_tables(damaged)
    for name, input_rows in STORED_ROWS.items():
        (published, quarantined), violations = after[name], EXPECTED_VIOLATIONS.get(
            name, {}
        )
        assert quarantined == sort_rows(
            (*input_rows[i], rule) for i, rule in violations.items()
        )
        valid_rows = [row for i, row in enumerate(input_rows) if i not in violations]
        assert [row for row in published if row in input_rows] == sort_rows(valid_rows)
        assert len(published) == len(valid_rows) + (name != "league")
    assert quality.broken_constraints(warehouse.read_all()).isEmpty()
    assert quality.orphans(warehouse.read_all()).where("orphan_rows > 0").isEmpty()

    merge_constrained(damaged)
    assert warehouse.editions.latest().version == 1
    superseded = tuple(damaged.superseded_folders())
    live_paths = [
        folder
        for name in TABLES
        for folder in warehouse.stored(name).versions.folders()
    ]
    assert initial_path in superseded and not any(
        path.startswith(superseded) for path in live_paths
    )

    write_staging_tables(
        make_snapshots(spark, make_new_member_rows(6, "Renamed")), damaged
    )
    merge_staged(damaged)
    write_staging_tables(
        make_snapshots(spark, make_new_member_rows(7, "Again")), damaged
    )
    assert cli.main(["merge", damaged.path, "--on-violation", "fail"], spark) == 0
    versions = warehouse.read("player").where("tag = '#NEW'").select("id", "name")
    assert [name for _, name in rows(versions)] == ["New", "Renamed", "Again"]
    assert rows(warehouse.quarantine("player").read()) == after["player"][1]


def test_strict_mode_reports_all_violations_and_leaves_tables_unchanged(damaged):
    before = collect_warehouse_tables(damaged)
    with pytest.raises(QualityError) as exc_info:
        merge_constrained(damaged, strict=True)
    violations = [
        f"{name}.{rule}"
        for name, rules in EXPECTED_VIOLATIONS.items()
        for rule in rules.values()
    ]
    assert exc_info.value.counts == {
        rule: violations.count(rule) for rule in violations
    }
    assert collect_warehouse_tables(damaged) == before


def test_unique_constraint_keeps_one_row_for_heavily_duplicated_key(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 2 AS rank"
    )
    valid_df, rejected_df = enforce_constraints(
        df, [NotNull(("key",)), Unique("one", ("key",), ("rank",))], None
    )
    assert valid_df.count() == 60_001 and rows(valid_df.where("key = 0")) == [(0, 1)]
    counts = rejected_df.groupBy("rank", "rule").count()
    assert rows(counts) == [(0, "one", 15_000), (1, "one", 14_999)]


def test_topological_levels_orders_parents_first_and_rejects_cycles():
    assert list(topological_levels(RULES)) == [
        ["achievement", "clan", "item", "league"],
        ["player"],
        ["player_achievement", "player_camp"],
    ]
    with pytest.raises(CycleError):
        list(topological_levels({"a": [ForeignKey("up", "parent", "a", "id")]}))
