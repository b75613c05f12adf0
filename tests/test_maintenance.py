"""Tests for the maintenance jobs, run through the CLI against a lake with existing data."""

import json

import pytest

from rosterhouse import cli
from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs import ingest, maintenance, merge, staging
from rosterhouse.plans import snapshots
from rosterhouse.sources.inputs import InputTables
from tests.builders import (
    ts_at,
    clan,
    make_crawl,
    make_input_df,
    item,
    local_path,
    member,
    make_snapshots,
    write_inputs,
)
from tests.compare import rows


def test_backfill_prefers_lake_loads_over_external_snapshots(spark, lake, tmp_path):
    input_dir = write_inputs(
        tmp_path / "adopted",
        clan_snapshots=[clan("#A", 0), clan("#A", 1)],
        player_snapshots=[
            member("#A", 0, "#P", name="Ann"),
            member("#A", 1, "#REPLACED"),
        ],
    )
    lake.raw.write(
        make_snapshots(spark, [clan("#A", 1), member("#A", 1, "#P", name="Anne")])
    )
    assert cli.main(["backfill", input_dir, lake.path], spark) == 0
    versions = lake.warehouse.read("player").select("name", "start_date", "end_date")
    assert rows(versions) == [
        ("Ann", ts_at(0), ts_at(1)),
        ("Anne", ts_at(1), OPEN_END_DATE),
    ]


def test_backfill_without_snapshots_fails_before_writing(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(["backfill", str(tmp_path / "mistyped"), lake.path], spark)
    assert not lake.warehouse.stored("clan").exists()


def test_check_passes_after_repair_is_published(spark, lake, capsys):
    duplicates = [
        {"id": n, "tag": "#A", "start_date": ts_at(0), "end_date": OPEN_END_DATE}
        for n in (1, 2)
    ]
    lake.warehouse.stored("clan").replace(
        make_input_df(spark, "stored_clans", duplicates)
    )
    commands = [["check"], ["repair", "--publish"], ["check"], ["profile"]]
    assert [cli.main([*command, lake.path], spark) for command in commands] == [
        1,
        0,
        0,
        0,
    ]
    assert "clan_duplicate_starts (1)" in capsys.readouterr().err
    assert rows(lake.size_baseline.read().drop("size_mib")) == [
        ("clan", 1),
        ("player", 0),
    ]


@pytest.mark.parametrize(
    ("second", "failed"),
    [
        ({"id": 2, "tag": "#P"}, "broken_constraints (1), broken_intervals (1)"),
        ({"id": 1, "tag": "#Q"}, "broken_constraints (1)"),
        ({"id": 2, "tag": "#Q", "clan_id": "#GONE"}, "orphan_player_clan_id (1)"),
    ],
)
def test_check_fails_on_any_violation(spark, lake, capsys, second, failed):
    first = {"id": 1, "tag": "#P", "start_date": ts_at(0), "end_date": OPEN_END_DATE}
    versions = [first, first | {"start_date": ts_at(1)} | second]
    lake.warehouse.stored("player").replace(
        make_input_df(spark, "stored_players", versions)
    )
    assert cli.main(["check", lake.path], spark) == 1
    assert capsys.readouterr().err.endswith(f"checks: {failed}\n")


def test_downsampling_preserves_fields_outside_the_schema(spark, lake, tmp_path):
    responses = make_input_df(
        spark, "api_responses", make_crawl(0, {"#A": {"#P": {"motto": "Hi"}}})
    )
    ingest.load_raw_store(ingest.extract_crawled_entities(responses, lake), lake)
    downsampled = maintenance.thin(
        maintenance.read_all_snapshots(InputTables(spark, str(tmp_path)), lake), lake
    )
    assert rows(downsampled.members.select("payload")) == [
        ('{"motto":"Hi","tag":"#P"}',)
    ]


def test_downsampling_preserves_latest_rosters(spark, lake, awkward_dir):
    raw = InputTables(spark, awkward_dir).snapshots()
    before, after = (
        snapshots.newest(dataset) for dataset in (raw, maintenance.thin(raw, lake))
    )
    assert list(map(rows, before)) == list(map(rows, after))


def test_departed_player_is_closed_at_first_complete_snapshot_without_them(
    spark, lake, tmp_path
):
    def load_and_merge(*records: dict) -> None:
        lake.raw.write(make_snapshots(spark, list(records)))
        staged = staging.write_staging_tables(
            staging.update_latest_snapshots(lake), lake
        )
        lake.warehouse.merge("player", staged.tables["player"], staged.snapshot_ts)

    roster_without_count = [clan("#B", 0), member("#B", 0, "#LOST")]
    load_and_merge(
        clan("#A", 0, members=1), member("#A", 0, "#LEFT"), *roster_without_count
    )
    empty_rosters = [clan("#A", hours, members=0) for hours in (2, 3)]
    load_and_merge(clan("#A", 1, members=1), *empty_rosters, clan("#B", 1))
    for _ in range(2):
        assert cli.main(["close-departed", str(tmp_path), lake.path], spark) == 0
        assert lake.warehouse.state("player").version == 2
    load_and_merge(clan("#A", 4, members=1), member("#A", 4, "#LEFT"))

    versions = lake.warehouse.read("player")
    assert rows(versions.select("tag", "start_date", "end_date")) == [
        ("#LEFT", ts_at(0), ts_at(2)),
        ("#LEFT", ts_at(4), OPEN_END_DATE),
        ("#LOST", ts_at(0), OPEN_END_DATE),
    ]
    assert versions.select("id").distinct().count() == 3


def test_profile_is_exported_as_one_nested_json_line(spark, lake):
    player_fields = {
        "troops": [item("bow", None), item("Hog", 10)],
        "league": {"id": 7, "name": "Gold"},
    }
    roster = [clan("#A", 0, name="A"), member("#A", 0, "#P", **player_fields)]
    staging.write_staging_tables(make_snapshots(spark, roster), lake)
    merge.merge_staged(lake)
    assert cli.main(["export-profiles", lake.path], spark) == 0
    (export_dir,) = lake.export("player_profiles").versions.folders()
    profile = json.loads(
        "".join(file.read_text() for file in local_path(export_dir).glob("*.json"))
    )
    assert (profile["clan"]["name"], profile["league"]) == (
        "A",
        player_fields["league"],
    )
    assert [
        (camp_item["name"], camp_item.get("level")) for camp_item in profile["camp"]
    ] == [
        ("Hog", 10),
        ("bow", None),
    ]
    assert profile["achievements"] == []
