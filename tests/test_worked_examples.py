"""Test the analytics and quality queries against hand-computed results on small synthetic data."""

from datetime import date

import pytest

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.queries import analytics, quality
from tests.builders import ts_at, clan, item, member, stars, write_inputs
from tests.compare import assert_same_rows, rows

FIRST_DAY = date(2025, 12, 9)
SECOND_DAY = date(2025, 12, 10)
MIB = 1024 * 1024


def version(
    row_id: int, tag: str, start: int, end: int | str | None, **values: object
) -> dict:
    end_date = (
        {"open": OPEN_END_DATE, None: None}[end]
        if end in ("open", None)
        else ts_at(end)
    )
    return {
        "id": row_id,
        "tag": tag,
        "start_date": ts_at(start),
        "end_date": end_date,
        **values,
    }


# Ann moves from #A to #B on the second day, Bob stays, and #C has a member but no clan snapshot.
BOB_LATER_SNAPSHOT = member(
    "#A",
    25,
    "#BOB",
    troops=[item("Hog", 4), item("Hog", 9)],
    achievements=stars(Raider=1),
)
INPUT_TABLES = {
    "clan_snapshots": [
        clan("#A", 0, members=2, war_wins=3, clan_points=100),
        clan("#A", 25, members=3, war_wins=5, clan_points=90),
        clan("#B", 1, members=None, war_wins=1, clan_points=None),
        clan("#B", 26, members=0, war_wins=1, clan_points=90),
    ],
    "player_snapshots": [
        member(
            "#A",
            0,
            "#ANN",
            troops=[item("Hog", 2)],
            achievements=stars(Raider=1, Builder=0),
        ),
        member("#A", 0, "#BOB", troops=[item("Hog", 3)], achievements=stars(Raider=2)),
        BOB_LATER_SNAPSHOT,
        BOB_LATER_SNAPSHOT,
        member(
            "#B",
            26,
            "#ANN",
            trophies=7,
            league={"id": 1, "name": "Gold"},
            troops=[item("Hog", 5), item("Hog", 6, 20, "builderBase")],
            achievements=stars(Raider=3, Builder=1),
        ),
        member("#C", 0, "#CY"),
    ],
    "stored_clans": [
        version(1, "#A", 0, 1, members_count=-1, war_wins=-2),
        version(2, "#A", 2, "open", members_count=0),
        version(3, "#B", 5, 5),
    ],
    "stored_players": [
        version(1, "#ANN", 0, "open", clan_id="#A", league_id=1),
        version(2, "#ANN", 0, "open", clan_id="#GONE", townhall_level=-3),
        version(3, "#DEE", 0, None, clan_id="#GONE", league_id=9),
    ],
    "store_objects": [
        {"path": "raw-data/#A/1/old", "length": 9 * MIB},
        {"path": "raw-data/#A/2/a", "length": MIB},
        {"path": "raw-data/#B/2/deep/b", "length": MIB // 16},
        {"path": "warehouse/clan/a", "length": 3 * MIB},
        {"path": "warehouse/item/a", "length": MIB // 2},
        {"path": "warehouse/stray", "length": MIB},
    ],
    "size_baseline": [
        {"table_name": "clan", "size_mib": 1},
        {"table_name": "old", "size_mib": 8},
    ],
}

EXPECTED_ROWS = {
    analytics.clan_transfers: [("#ANN", ts_at(26), "#A", "#B", ts_at(0), 7)],
    analytics.roster_turnover: [
        ("#A", ts_at(25), ts_at(0), 0, 1, 1),
        ("#B", ts_at(26), ts_at(1), 1, 0, 0),
    ],
    analytics.clan_families: [
        ("#A", "#A", 2, 2),
        ("#B", "#A", 2, 2),
        ("#C", "#C", 1, 1),
    ],
    analytics.clan_daily_trend: [
        ("#A", FIRST_DAY, 3, 100, None, None, 1),
        ("#A", SECOND_DAY, 5, 90, 2, -10, 1),
        ("#B", FIRST_DAY, 1, None, None, None, None),
        ("#B", SECOND_DAY, 1, 90, 0, None, 1),
    ],
    analytics.most_active_players: [("#ANN", 3, 2, 1), ("#BOB", -1, 0, 2)],
    analytics.camp_upgrades: [(SECOND_DAY, "troops", "home", "Hog", 2, 4, 2)],
    analytics.clan_strength_ranking: [
        ("builderBase", "#B", 1, 6, 0.3, 1),
        ("home", "#A", 1, 4, 0.4, 2),
        ("home", "#B", 1, 5, 0.5, 1),
    ],
    analytics.item_name_collisions: [
        ("Hog", "troops", "builderBase", 2, 1, 20),
        ("Hog", "troops", "home", 2, 2, 10),
    ],
    quality.dq_anomalies: [
        ("clan", 1, "#A", "members_count", -1),
        ("clan", 1, "#A", "war_wins", -2),
        ("player", 2, "#ANN", "townhall_level", -3),
    ],
    quality.dq_scd2_intervals: [
        ("clan", 1, "#A", "gap"),
        ("clan", 3, "#B", "bad_dates"),
        ("clan", 3, "#B", "last_not_open"),
        ("player", 1, "#ANN", "overlap"),
        ("player", 3, "#DEE", "null_end"),
    ],
    quality.dq_key_constraints: [
        ("player", "unique_tag_end", "#ANN", 1, 2, 2),
        ("player", "unique_tag_start", "#ANN", 1, 2, 2),
    ],
    quality.dq_foreign_keys: [
        ("player", "clan_id", 3, 2, 1),
        ("player", "league_id", 2, 1, 1),
        ("player_achievement", "achievement_id", 3, 0, 0),
        ("player_achievement", "player_id", 3, 1, 1),
        ("player_camp", "item_id", 2, 0, 0),
        ("player_camp", "player_id", 2, 1, 1),
    ],
    quality.dq_roster_counts: [
        ("#A", ts_at(25), 3, 1, "too_few"),
        ("#B", ts_at(1), None, 0, "no_count"),
        ("#B", ts_at(26), 0, 1, "too_many"),
        ("#C", ts_at(0), None, 1, "no_clan_record"),
    ],
    quality.dq_size_compare: [("2", 1.062, 2.5)],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("examples"), **INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, example_dir, query):
    assert_same_rows(rows(query(spark, example_dir)), EXPECTED_ROWS[query])
