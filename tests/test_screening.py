"""Tests that screened merges quarantine invalid changes and their dependants and apply the rest."""

import pytest

from rosterhouse import cli
from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.screening import merge_screened, build_screening_report
from rosterhouse.model import TABLES
from rosterhouse.operators.conform import union_named
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import quality
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import Warehouse
from tests.builders import ts_at
from tests.compare import sort_rows, rows

STORED_ROWS = {
    "clan": [(1, "#CLOSED", None, None, None, None, None, ts_at(0), ts_at(1))],
    "player": [
        (1, "#MOVES", None, 1, "#CLOSED", None, ts_at(0), OPEN_END_DATE),
        (2, "#OPEN_TWICE", None, 1, None, None, ts_at(0), OPEN_END_DATE),
        (3, "#OPEN_TWICE", None, 1, None, None, ts_at(1), OPEN_END_DATE),
        (4, "#STARTED", None, 1, None, None, ts_at(5), ts_at(6)),
        (5, "#FUTURE", None, 1, None, None, ts_at(9), OPEN_END_DATE),
        (6, "#OLD_ORPHAN", None, 1, "#NEVER", None, ts_at(0), OPEN_END_DATE),
    ],
    "player_camp": [("#MOVES", "bow", 1, None)],
    "item": [("bow", "Bow", None, None, None)],
}
STAGED_ROWS = {
    "clan": [("#NEW", None, None, None, None, None)],
    "league": [(1, "Gold"), (2, None)],
    "player": [
        ("#FINE", None, 1, "#NEW", 1),
        ("#OF_CLOSED", None, 1, "#CLOSED", None),
        ("#MOVES", None, 1, "#LATE", None),
        ("#WAITS", None, 1, "#LATE", None),
        ("#UNRANKED", None, 1, "#NEW", 2),
        ("#OPEN_TWICE", None, 2, None, None),
        ("#STARTED", None, 2, None, None),
        ("#FUTURE", None, 2, "#NEVER", None),
        (None, None, 1, None, None),
    ],
    "player_camp": [
        ("#FINE", "bow", 1, None),
        ("#FINE", "lost", 1, None),
        ("#MOVES", "bow", 2, None),
        ("#WAITS", "bow", 3, None),
        ("#UNRANKED", "bow", 4, None),
    ],
}
EXPECTED_OUTCOMES = [
    ("clan", "#NEW", "new", None),
    ("league", "1/Gold", "new", None),
    ("league", "2", "new", "not_null"),
    ("player", "", "new", "not_null"),
    ("player", "#FINE", "new", None),
    ("player", "#FUTURE", "rejected", None),
    ("player", "#MOVES", "changed", "unknown_clan"),
    ("player", "#OF_CLOSED", "new", None),
    ("player", "#OPEN_TWICE", "changed", "unique_tag_end"),
    ("player", "#STARTED", "new", "unique_tag_start"),
    ("player", "#UNRANKED", "new", "unknown_league"),
    ("player", "#WAITS", "new", "unknown_clan"),
    ("player_camp", "#FINE/bow", "new", None),
    ("player_camp", "#FINE/lost", "new", "unknown_item"),
    # The player's change is quarantined, but their stored version satisfies the foreign key.
    ("player_camp", "#MOVES/bow", "changed", None),
    ("player_camp", "#UNRANKED/bow", "new", "unknown_player"),
    ("player_camp", "#WAITS/bow", "new", "unknown_player"),
]


@pytest.fixture
def staged(spark, lake) -> Lake:
    def seed_table(name: str) -> None:
        lake.warehouse.restore(
            name,
            create_literal_df(spark, STORED_ROWS[name], TABLES[name].stored_schema),
        )

    map_concurrently(spark, seed_table, STORED_ROWS)
    tables = {
        n: create_literal_df(spark, STAGED_ROWS.get(n, []), spec.schema)
        for n, spec in TABLES.items()
    }
    lake.staging.write(ts_at(5), tables)
    return lake


def orphan_rows(warehouse: Warehouse) -> int:
    return sum(
        row.orphan_rows for row in quality.orphans(warehouse.read_all()).collect()
    )


def test_quarantined_change_leaves_version_open_until_parent_arrives(spark, staged):
    warehouse = staged.warehouse
    before = warehouse.state("player")
    closed_folders = warehouse.stored("player").versions.folders()

    def get_membership_history() -> list[tuple]:
        return rows(
            warehouse.read("player")
            .where("tag = '#MOVES'")
            .select("clan_id", "end_date")
        )

    assert cli.main(["merge", staged.path, "--on-violation", "hold"], spark) == 0
    assert rows(build_screening_report(warehouse)) == sort_rows(EXPECTED_OUTCOMES)
    assert get_membership_history() == [("#CLOSED", OPEN_END_DATE)]
    assert warehouse.stored("player").versions.folders()[0] == closed_folders[0]
    assert warehouse.changes_since("player", before).count() == 2

    late_clan = create_literal_df(
        spark, [("#LATE", *[None] * 5)], TABLES["clan"].schema
    )
    warehouse.merge("clan", late_clan, ts_at(5))
    merge_screened(staged, players=late_clan.select("tag").limit(0))
    assert get_membership_history() == [("#CLOSED", ts_at(5)), ("#LATE", OPEN_END_DATE)]
    camps = rows(warehouse.read("player_camp").select("player_id", "level"))
    assert camps == [("#FINE", 1), ("#MOVES", 2), ("#WAITS", 3)]
    still_quarantined = rows(
        warehouse.held("player_camp").read().select("player_id", "rule")
    )
    assert still_quarantined == [
        ("#FINE", "unknown_item"),
        ("#UNRANKED", "unknown_player"),
    ]


def test_strict_mode_writes_nothing(staged):
    before = [staged.warehouse.state(name) for name in TABLES]
    with pytest.raises(QualityError) as exc_info:
        merge_screened(staged, strict=True)
    violations = [f"{name}.{rule}" for name, _, _, rule in EXPECTED_OUTCOMES if rule]
    assert exc_info.value.counts == {
        rule: violations.count(rule) for rule in violations
    }
    assert [staged.warehouse.state(name) for name in TABLES] == before


def test_interrupted_merge_adds_no_orphans_and_completes_on_retry(staged, monkeypatch):
    warehouse = staged.warehouse
    apply_changes = staged.warehouse.apply_changes

    def fail_on_player_table(name, changes) -> None:
        if name == "player":
            raise InterruptedError
        apply_changes(name, changes)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "apply_changes", fail_on_player_table)
        merge_screened(staged)
    assert orphan_rows(warehouse) == 1

    merge_screened(staged)
    quarantined = union_named(
        {name: warehouse.held(name).read().select("rule") for name in TABLES}
    )
    assert rows(quarantined) == sort_rows(
        (name, rule) for name, _, _, rule in EXPECTED_OUTCOMES if rule
    )
    assert [
        warehouse.read(name).count() for name in ("clan", "player", "player_camp")
    ] == [2, 8, 2]
