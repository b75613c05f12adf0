"""Tests for a hand-computed cascading quarantine release, including a retry after a partial run."""

import pytest

from rosterhouse import cli
from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.release import missing_parents, release_quarantined
from rosterhouse.model import TABLES
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.lake import Lake
from tests.builders import ts_at
from tests.compare import sort_rows, rows

PUBLISHED_ROWS = {
    "clan": [(1, "#LATE", None, None, None, None, None, ts_at(7), OPEN_END_DATE)],
    "league": [(1, "Gold")],
    "item": [("bow", "Bow", None, None, None), ("hog", "Hog", None, None, None)],
    "player": [
        (1, "#BACK", "Third", None, "#LATE", None, ts_at(7), OPEN_END_DATE),
        (2, "#SHUT", None, None, None, None, ts_at(1), ts_at(2)),
    ],
    "player_camp": [("#BACK", "bow", 7, None), ("#BACK", "hog", None, None)],
}
# Each case is (quarantined row, violated rule, expected outcome, expected rule after the release).
QUARANTINE_CASES = {
    "player": [
        # This row's surrogate ID has since been reused.
        (
            (1, "#GONE", None, None, "#LATE", 1, ts_at(0), OPEN_END_DATE),
            "unknown_clan",
            "released",
            None,
        ),
        # This player was rejected by two merges, then published by a third.
        (
            (3, "#BACK", "A", None, "#LATE", None, ts_at(5), OPEN_END_DATE),
            "unknown_clan",
            "released",
            None,
        ),
        (
            (4, "#BACK", "B", None, "#LATE", None, ts_at(6), OPEN_END_DATE),
            "unknown_clan",
            "released",
            None,
        ),
        (
            (5, "#BACK", "Rival", None, "#LATE", None, ts_at(7), OPEN_END_DATE),
            "unknown_clan",
            "superseded",
            "unique_tag_start",
        ),
        (
            (6, "#SHUT", None, None, "#LATE", None, ts_at(0), ts_at(2)),
            "unknown_clan",
            "superseded",
            "unique_tag_end",
        ),
        (
            (7, "#SHUT", None, None, "#LATE", None, ts_at(3), None),
            "unknown_clan",
            "released",
            None,
        ),
        (
            (8, "#UNRANKED", None, None, "#LATE", 2, ts_at(0), OPEN_END_DATE),
            "unknown_clan",
            "waiting",
            "unknown_league",
        ),
        (
            (9, "#TWIN", *[None] * 4, ts_at(0), OPEN_END_DATE),
            "unique_tag_end",
            None,
            "unique_tag_end",
        ),
    ],
    "player_camp": [
        (("#GONE", "bow", 2, None), "unknown_player", "released", None),
        (("#GONE", "bow", 1, None), "unknown_player", "superseded", "primary_key"),
        (("#GONE", "lost", 1, None), "unknown_player", "waiting", "unknown_item"),
        (("#BACK", "bow", 9, None), "unknown_player", "superseded", "primary_key"),
        (("#BACK", "hog", None, None), "unknown_player", "redundant", None),
        (("#UNRANKED", "bow", 1, None), "unknown_player", "waiting", "unknown_player"),
        (("#UNRANKED", "hog", 1, None), "unknown_player", "waiting", "unknown_player"),
    ],
}


def hold(lake: Lake, name: str) -> None:
    table = lake.warehouse.quarantine(name)
    quarantined_rows = [(*row, rule) for row, rule, *_ in QUARANTINE_CASES[name]]
    table.replace(create_literal_df(lake.spark, quarantined_rows, table.schema()))


def assert_release_cascaded(lake: Lake) -> None:
    warehouse = lake.warehouse
    for name, cases in QUARANTINE_CASES.items():
        expected_quarantined = [(*row, rule) for row, _, _, rule in cases if rule]
        assert rows(warehouse.quarantine(name).read()) == sort_rows(
            expected_quarantined
        )
    versions = rows(warehouse.read("player"))
    assert (
        versions[:2] == PUBLISHED_ROWS["player"]
        and len({row[0] for row in versions}) == 6
    )
    assert sort_rows((row[1], *row[-2:]) for row in versions[2:]) == [
        ("#BACK", ts_at(5), ts_at(6)),
        ("#BACK", ts_at(6), ts_at(7)),
        ("#GONE", ts_at(0), OPEN_END_DATE),
        ("#SHUT", ts_at(3), None),
    ]
    expected_camps = [*PUBLISHED_ROWS["player_camp"], ("#GONE", "bow", 2, None)]
    assert rows(warehouse.read("player_camp")) == expected_camps


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory) -> tuple[Lake, dict, list[tuple]]:
    """Run the release and return the lake, its pre-release table states and the report rows."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))

    def seed_table(name: str) -> None:
        stored_df = create_literal_df(
            spark, PUBLISHED_ROWS[name], TABLES[name].stored_schema
        )
        lake.warehouse.restore(name, stored_df)
        if name in QUARANTINE_CASES:
            hold(lake, name)

    map_concurrently(spark, seed_table, PUBLISHED_ROWS)
    states_before = {name: lake.warehouse.state(name) for name in TABLES}
    return lake, states_before, rows(release_quarantined(lake))


def test_late_arriving_clan_releases_its_players_and_their_camps(released):
    lake, _, report = released
    player_rows = [
        ("player", row[1], row[-2], None, *expected)
        for row, _, *expected in QUARANTINE_CASES["player"]
    ]
    camp_rows = [
        ("player_camp", row[0], None, row[1], *expected)
        for row, _, *expected in QUARANTINE_CASES["player_camp"]
    ]
    assert report == sort_rows(
        report_row for report_row in player_rows + camp_rows if report_row[-2]
    )
    assert_release_cascaded(lake)
    expected_missing = [
        ("item", "lost", 1),
        ("league", "2", 1),
        ("player", "#UNRANKED", 2),
    ]
    assert rows(missing_parents(lake.warehouse)) == expected_missing


def test_released_rows_appear_in_change_feed(released):
    lake, states_before, _ = released
    counts = {
        name: lake.warehouse.changes_since(name, states_before[name]).count()
        for name in PUBLISHED_ROWS
    }
    assert counts == {"clan": 0, "league": 0, "item": 0, "player": 4, "player_camp": 1}


def test_retry_is_idempotent_when_quarantine_was_not_cleared(spark, released):
    lake, _, _ = released
    states_before = [lake.warehouse.state(name) for name in TABLES]
    map_concurrently(spark, lambda name: hold(lake, name), QUARANTINE_CASES)
    assert cli.main(["release", lake.path], spark) == 0
    assert [lake.warehouse.state(name) for name in TABLES] == states_before
    assert_release_cascaded(lake)


def test_lake_without_quarantine_returns_empty_reports(lake):
    assert (
        release_quarantined(lake).isEmpty()
        and missing_parents(lake.warehouse).isEmpty()
    )
