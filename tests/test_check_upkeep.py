"""Quality reports updated incrementally after a merge match a full check of the history."""

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.check_upkeep import update_history_reports
from rosterhouse.model import TABLES
from rosterhouse.plans import quality
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.lake import Lake
from tests.builders import ts_at
from tests.compare import rows

STORED_ROWS = {
    # This clan shares its tag with a player that the merge updates.
    "clan": [(1, "#TWICE", None, -1, None, None, None, ts_at(0), ts_at(1))],
    "player": [
        # The merge closes both versions, which fixes one overlap but gives them the same end date.
        (1, "#TWICE", None, -3, None, None, ts_at(0), OPEN_END_DATE),
        (2, "#TWICE", None, 1, None, None, ts_at(1), OPEN_END_DATE),
        # Duplicate id, shared by a changed and an unchanged player.
        (2, "#UNSEEN", None, -1, None, None, ts_at(0), None),
        # The missing open version becomes a history gap after the merge.
        (3, "#SHUT", None, 1, None, None, ts_at(0), ts_at(1)),
        (4, "#SAME", None, 1, None, None, ts_at(0), OPEN_END_DATE),
    ],
}
TOWN_HALL_LEVELS = {"#TWICE": 2, "#SHUT": 1, "#SAME": 1, "#NEW": -2}


def update_and_verify_findings(lake: Lake) -> dict[str, set[str]]:
    """Update the reports, assert they match a full check, and return the checked tags per table."""
    reports, checked = update_history_reports(lake)
    tables = lake.warehouse.read_all()

    def assert_matches_full_check(name: str) -> None:
        assert rows(reports[name]) == rows(getattr(quality, name)(tables)) != []

    map_concurrently(lake.spark, assert_matches_full_check, reports)
    return {
        name: {tag for (tag,) in rows(df.select("tag"))} for name, df in checked.items()
    }


def test_only_changed_tags_are_checked_unless_a_report_is_out_of_sync(spark, lake):
    def seed_table(name: str) -> None:
        lake.warehouse.restore(
            name,
            create_literal_df(spark, STORED_ROWS[name], TABLES[name].stored_schema),
        )

    map_concurrently(spark, seed_table, STORED_ROWS)
    update_history_reports(lake)
    incoming = [
        (tag, None, level, None, None) for tag, level in TOWN_HALL_LEVELS.items()
    ]
    lake.warehouse.merge(
        "player", create_literal_df(spark, incoming, TABLES["player"].schema), ts_at(5)
    )
    assert update_and_verify_findings(lake) == {
        "clan": set(),
        "player": {"#TWICE", "#SHUT", "#NEW"},
    }

    lake.report("anomalies").replace(lake.report("anomalies").read().limit(0))
    assert update_and_verify_findings(lake) == {
        "clan": {"#TWICE"},
        "player": {*TOWN_HALL_LEVELS, "#UNSEEN"},
    }

    seed_table("player")
    assert update_and_verify_findings(lake)["player"] == {
        tag for _, tag, *_ in STORED_ROWS["player"]
    }
