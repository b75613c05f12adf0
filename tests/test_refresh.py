"""End-to-end tests of two hourly runs, from API responses to hand-computed dashboard metrics.

The second run omits clan #B, is interrupted mid-merge and is then retried.
"""

from decimal import Decimal

import pytest

from rosterhouse import cli
from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs import merge, quality, staging, top_players
from rosterhouse.jobs.refresh import refresh
from rosterhouse.model import TABLES
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import marts, normalize, snapshots
from rosterhouse.queries.normalized import normalize_snapshot
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.tables import ManifestLog
from tests.builders import (
    ts_at,
    clan,
    make_crawl,
    make_df,
    local_path,
    member,
    make_snapshots,
    stars,
    write_inputs,
)
from tests.compare import rows


def make_unit(name: str, level: int, limit: int, village: str = "home") -> dict:
    return {"name": name, "level": level, "maxLevel": limit, "village": village}


def player(
    name: str,
    town_hall_level: int,
    trophies: int,
    archer_level: int,
    **extra_fields: object
) -> dict:
    troops = [
        make_unit("Archer", archer_level, 10),
        *extra_fields.pop("other_troops", []),
    ]
    return {
        "name": name,
        "townHallLevel": town_hall_level,
        "trophies": trophies,
        "troops": troops,
        **extra_fields,
    }


def ann(trophies: int, archer_level: int, builder_stars: int) -> dict:
    return player(
        "Ann",
        12,
        trophies,
        archer_level,
        league={"id": 1, "name": "Gold"},
        achievements=stars(Raider=3, Builder=builder_stars),
        other_troops=[
            make_unit("Dragon", 4, 9),
            make_unit("Dragon", 15, 20, "builderBase"),
        ],
        heroes=[make_unit("King", 40, 80)],
    )


def bob(town_hall_level: int) -> dict:
    return player(
        "Bob",
        town_hall_level,
        5000,
        5,
        achievements=stars(Raider=1),
        spells=[make_unit("Heal", 3, 8)],
    )


SILVER = {"id": 2, "name": "Silver"}
FIRST_RUN = {
    "#A": {"#P1": ann(5000, 8, 1), "#P2": bob(9)},
    "#B": {
        "#P3": player("Вера", 10, 3000, 6, league=SILVER, achievements=stars(Raider=2))
    },
}
SECOND_RUN = {
    "#A": {
        "#P1": ann(5100, 9, 2),
        "#P2": bob(10),
        "#P4": player("123", 7, 900, 3, league=SILVER),
    }
}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Lake:
    base_dir = tmp_path_factory.mktemp("refresh")
    first_run_dir = write_inputs(
        base_dir / "first", api_responses=make_crawl(0, FIRST_RUN)
    )
    second_run_dir = write_inputs(
        base_dir / "second", api_responses=make_crawl(1, SECOND_RUN)
    )
    lake_dir = str(base_dir / "lake")
    original_publish = ManifestLog.publish

    def fail_on_player_publish(
        manifest_log: ManifestLog, *args: object, **kwargs: object
    ) -> None:
        if manifest_log.path.endswith("warehouse/player"):
            raise InterruptedError
        original_publish(manifest_log, *args, **kwargs)

    assert cli.main(["refresh", first_run_dir, lake_dir], spark) == 0
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManifestLog, "publish", fail_on_player_publish)
        refresh(spark, second_run_dir, lake_dir)
    return refresh(spark, second_run_dir, lake_dir)


def test_only_tracked_changes_create_player_versions(refreshed):
    assert rows(refreshed.warehouse.read("player").drop("id")) == [
        ("#P1", "Ann", 12, "#A", 1, ts_at(0), OPEN_END_DATE),
        ("#P2", "Bob", 9, "#A", None, ts_at(0), ts_at(1)),
        ("#P2", "Bob", 10, "#A", None, ts_at(1), OPEN_END_DATE),
        ("#P3", "Вера", 10, "#B", 2, ts_at(0), OPEN_END_DATE),
        ("#P4", "123", 7, "#A", 2, ts_at(1), OPEN_END_DATE),
    ]


def test_clan_missing_from_crawl_is_unchanged(refreshed):
    current_clans = refreshed.warehouse.current("clan").select("tag", "members_count")
    assert rows(current_clans) == [("#A", 3), ("#B", 1)]
    top_players_df = snapshots.top_players(refreshed.raw.read())
    assert rows(top_players_df) == [
        ("#A", ts_at(1), "Ann", 5100),
        ("#B", ts_at(0), "Вера", 3000),
    ]


def test_second_run_normalizes_only_changed_players_but_stages_all(refreshed):
    assert rows(staging.get_changed_players_since(refreshed, 1)) == [
        ("#P1",),
        ("#P2",),
        ("#P4",),
    ]
    assert staging.get_changed_players_since(refreshed, 0) is None
    full_rebuild = normalize.player_camp(
        staging.update_latest_snapshots(refreshed).members
    )
    assert rows(refreshed.staging.newest().tables["player_camp"]) == rows(full_rebuild)


def test_changed_players_include_departures_from_crawled_clans(spark, lake):
    rosters = [
        clan("#A", 0),
        member("#A", 0, "#LEAVES"),
        clan("#B", 0),
        member("#B", 0, "#IDLE"),
    ]
    lake.raw.write(make_snapshots(spark, rosters))
    staging.update_latest_snapshots(lake)
    lake.raw.write(make_snapshots(spark, [clan("#A", 1), member("#A", 1, "#JOINS")]))
    assert rows(staging.get_changed_players_since(lake, 1)) == [
        ("#JOINS",),
        ("#LEAVES",),
    ]


def test_rerun_publishes_nothing(spark, refreshed, monkeypatch):
    assert refreshed.raw.last_load() == 2
    monkeypatch.delattr(ManifestLog, "publish")
    refresh(spark, refreshed.path.removesuffix("lake") + "second", refreshed.path)


def test_top_players_skips_raw_loads_already_merged(refreshed):
    top_players_df = top_players.from_nested_files(refreshed)
    assert rows(top_players_df) == [("#A", "Ann", 5100), ("#B", "Вера", 3000)]
    assert not any("/raw/" in path for path in top_players_df.inputFiles())


def test_external_snapshots_are_imported_only_once(spark, lake):
    for tag in ("#FIRST", "#NEVER_READ"):
        latest = staging.update_latest_snapshots(
            lake, make_snapshots(spark, [clan(tag, 0)])
        )
    assert rows(latest.clans.select("clan_tag")) == [("#FIRST",)]


@pytest.mark.parametrize(
    "given",
    [
        {},
        {"clan_snapshots": [clan("#A", 0)]},
        {"player_snapshots": [member("#A", 0, "#P")]},
    ],
)
def test_missing_input_is_normalized_as_empty(spark, tmp_path, given):
    report = normalize_snapshot(spark, write_inputs(tmp_path, **given))
    expected = dict.fromkeys(TABLES, 0) | {"clan": len(given.get("clan_snapshots", []))}
    assert dict(rows(report.select("table_name", "rows_written"))) == expected


def test_repeated_merge_is_a_noop(refreshed):
    def get_latest_manifests() -> list:
        return [refreshed.warehouse.stored(name).versions.latest() for name in TABLES]

    manifests_before = get_latest_manifests()
    report = merge.build_merge_report(
        merge.merge_staged(refreshed), refreshed.warehouse
    )
    assert get_latest_manifests() == manifests_before
    assert rows(report) == [
        ("achievement", 0, 0, 0, 2, 2),
        ("clan", 0, 0, 0, 2, 3),
        ("item", 0, 0, 0, 4, 4),
        ("league", 0, 0, 0, 2, 2),
        ("player", 0, 0, 0, 4, 5),
        ("player_achievement", 0, 0, 0, 4, 4),
        ("player_camp", 0, 0, 0, 7, 7),
    ]


def test_marts_contain_expected_aggregates(refreshed):
    assert rows(refreshed.mart("clan_stats").read()) == [
        ("#A", "Archer", "troops", "home", Decimal("5.67"), 9, 3, 3),
        ("#A", "Dragon", "troops", "home", Decimal("4.00"), 4, 4, 1),
        ("#A", "Heal", "spells", "home", Decimal("3.00"), 3, 3, 1),
        ("#A", "King", "heroes", "home", Decimal("40.00"), 40, 40, 1),
        ("#B", "Archer", "troops", "home", Decimal("6.00"), 6, 6, 1),
    ]
    progress = marts.achievement_progress(refreshed.mart("player_activity").read())
    assert rows(progress) == [("Builder", 2.0, 1), ("Raider", 2.0, 3)]
    heroes = marts.mean_strength(
        refreshed.mart("clan_stats").read(), troop_type="heroes"
    )
    assert rows(heroes) == [("heroes", 40.0, 1)]


def test_sql_command_can_query_marts(spark, refreshed, capsys):
    statement = "SELECT clan_name FROM mart_clan_activity WHERE clan_tag = :tag"
    assert (
        cli.main(["sql", refreshed.path, statement, "--param", "tag", "#B"], spark) == 0
    )
    stdout = capsys.readouterr().out
    assert "Clan #B" in stdout and "Clan #A" not in stdout


def test_registered_views_match_stored_tables(spark, refreshed):
    assert cli.main(["register", refreshed.path, "game"], spark) == 0
    assert rows(spark.table("game.player")) == rows(refreshed.warehouse.read("player"))
    assert spark.table("game.mart_clan_stats").count() == 5


def test_quality_checks_find_no_violations(refreshed):
    quality.require_passed(refreshed.report("quality").read())
    for report_name in ("anomalies", "broken_intervals", "broken_constraints"):
        assert refreshed.report(report_name).read().isEmpty()


def test_quality_report_includes_load_size_and_warehouse_growth(refreshed):
    metrics = dict(rows(refreshed.report("quality").read().drop("passed")))
    baseline_mib = sum(
        size for (size,) in rows(refreshed.size_baseline.read().select("size_mib"))
    )

    def get_size_mib(directories: list[str]) -> float:
        files = (
            file
            for directory in directories
            for file in local_path(directory).rglob("*.parquet")
        )
        return round(sum(file.stat().st_size for file in files) / 2**20, 3)

    current_mib = sum(
        get_size_mib(refreshed.warehouse.stored(name).versions.folders())
        for name in TABLES
    )
    assert metrics["before_norm"] == get_size_mib(refreshed.raw.versions.folders()[-1:])
    assert 0 < baseline_mib < current_mib and metrics["after_norm"] == pytest.approx(
        current_mib - baseline_mib
    )


def test_quality_check_raises_for_missing_warehouse(lake):
    with pytest.raises(FileNotFoundError):
        quality.check_warehouse(lake)


def test_quality_error_lists_all_failed_checks(spark):
    checks = [("a", 2.0, False), ("b", 0.0, True), ("c", 1.0, False)]
    report = make_df(spark, "check_name string, measure double, passed boolean", checks)
    with pytest.raises(QualityError, match=r"a \(2\), c \(1\)$"):
        quality.require_passed(report)
