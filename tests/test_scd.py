"""Tests for SCD change detection, merges and history table constraints."""

import random

import pytest

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.quality import validate_and_publish
from rosterhouse.model import LEAGUE, PLAYER
from rosterhouse.operators import scd
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import normalize, quality
from tests.builders import ts_at, make_df, make_input_df, item, member
from tests.compare import assert_same_rows, rows

HISTORY_SCHEMA = (
    "id bigint, k string, v string, start_date timestamp, end_date timestamp"
)


def test_diff_matches_on_key_and_uses_null_safe_equality(spark):
    stored = [
        ("same", None),
        ("filled", None),
        ("emptied", "1"),
        ("marker", None),
        ("gone", "x"),
    ]
    incoming = [
        ("same", None),
        ("filled", "1"),
        ("emptied", None),
        ("marker", "__NA__"),
    ]
    changes = scd.diff(
        make_df(spark, "k string, v string", [*incoming, ("fresh", None)]),
        make_df(spark, "k string, v string", stored),
        ["k"],
    )
    assert rows(changes) == [
        ("emptied", None, "changed", "v"),
        ("filled", "1", "changed", "v"),
        ("fresh", None, "new", None),
        ("marker", "__NA__", "changed", "v"),
    ]


def test_change_closes_all_open_versions_unless_it_is_not_newer(spark):
    unchanged = [
        (3, "future", "a", ts_at(5), OPEN_END_DATE),
        (4, "doubled", "z", ts_at(-9), None),
    ]
    overlapping = [
        (1, "doubled", "b", ts_at(0), OPEN_END_DATE),
        (2, "doubled", "a", ts_at(1), OPEN_END_DATE),
    ]
    history = make_df(spark, HISTORY_SCHEMA, overlapping + unchanged)
    incoming = make_df(spark, "k string, v string", [("doubled", "b"), ("future", "b")])

    changes = scd.history_changes(history, incoming, ["k"], ts_at(5))
    outcomes = rows(changes.select("k", "change_type"))
    *existing, inserted = rows(
        scd.apply_history_changes(history, changes, ["k"], after_id=4)
    )

    assert outcomes == [("doubled", "changed"), ("future", "rejected")]
    assert existing == [(*row[:4], ts_at(5)) for row in overlapping] + unchanged
    assert inserted[1:] == ("doubled", "b", ts_at(5), OPEN_END_DATE)


def test_bulk_snapshot_merge_matches_sequential_merges(spark):
    rng = random.Random(2)
    keys, values = "abcdefghijkl", ["x", "y", None]
    stored = [
        [k, rng.choice(values), ts_at(rng.randint(-1, 3)), OPEN_END_DATE]
        for k in keys[:8]
    ]
    observed = [
        (k, rng.choice(values), ts_at(n / 4))
        for n in range(20)
        for k in rng.sample(keys, 6)
    ]
    history = make_df(
        spark, HISTORY_SCHEMA, [(row_id, *row) for row_id, row in enumerate(stored)]
    )

    changes = scd.observed_changes(
        history,
        make_df(spark, "k string, v string, start_date timestamp", observed),
        ["k"],
    )
    merged = rows(
        scd.apply_history_changes(history, changes, ["k"], after_id=len(stored))
    )

    current = {version[0]: version for version in stored}
    for key, value, observed_at in observed:
        version = current.get(key)
        if version is None or (version[1] != value and version[2] < observed_at):
            if version:
                version[3] = observed_at
            current[key] = [key, value, observed_at, OPEN_END_DATE]
            stored.append(current[key])
    assert_same_rows([row[1:] for row in merged], map(tuple, stored))
    assert len({row[0] for row in merged}) == len(merged)


def test_repair_history_is_idempotent(spark):
    corrupt = [
        (1, "k", "a", ts_at(0), None),
        (2, "k", "b", ts_at(0), ts_at(0)),
        (3, "k", "b", ts_at(1), ts_at(9)),
    ]
    corrupt += [(4, "k", "a", ts_at(2), ts_at(1))]
    repaired = [
        (2, "k", "b", ts_at(0), ts_at(2)),
        (4, "k", "a", ts_at(2), OPEN_END_DATE),
    ]
    for input_rows in (corrupt, repaired):
        assert (
            rows(scd.repair_history(make_df(spark, HISTORY_SCHEMA, input_rows), ["k"]))
            == repaired
        )


def test_table_with_constraint_violations_is_not_published(spark, lake):
    version = {"id": 1, "tag": "#P", "start_date": ts_at(0), "end_date": OPEN_END_DATE}
    versions = [version, {**version, "id": 2}, {**version, "tag": None}]
    invalid_df = make_input_df(spark, "stored_players", versions)
    with pytest.raises(QualityError) as exc_info:
        validate_and_publish(invalid_df, PLAYER, lake.table("players"))
    rules = [
        "primary_key",
        "not_null_tag",
        "unique_tag_start",
        "unique_tag_end",
        "overlap",
    ]
    assert exc_info.value.counts == dict.fromkeys(rules, 1)
    assert not lake.table("players").exists()


def test_league_key_allows_null_name_but_not_duplicates(spark):
    leagues = make_df(
        spark, "id bigint, name string", [(1, None), (1, None), (2, None), (None, "x")]
    )
    findings = quality.constraint_findings(leagues, LEAGUE)
    assert rows(findings) == [("not_null_id", 1), ("primary_key", 2)]


def test_merge_reports_rejected_rows_and_appends_only_new_rows(spark, lake):
    def merge_players(hours: int, **names: str) -> list[str]:
        incoming = make_df(spark, "tag string, name string", list(names.items()))
        lake.warehouse.merge("player", incoming, ts_at(hours))
        return lake.warehouse.stored("player").versions.folders()

    before = merge_players(5, P="Ann")
    after = merge_players(4, P="Earlier Ann", Q="Bob")
    assert rows(lake.warehouse.rejected("player").select("name")) == [("Earlier Ann",)]
    assert [name for _, _, name, *_ in rows(lake.warehouse.read("player"))] == [
        "Ann",
        "Bob",
    ]
    assert after[:-1] == before
    rejected = scd.rejected_values(
        lake.warehouse.changes("player"), PLAYER.keys, PLAYER.values
    )
    assert rows(rejected.drop("stored_id")) == [
        ("P", "name", ts_at(5), ts_at(4), "Ann", "Earlier Ann")
    ]


def test_items_are_deduplicated_by_identity_columns(spark):
    camp = [item("Dragon", 4), item("Dragon", 15, village="builderBase")]
    members = make_input_df(
        spark, "player_snapshots", [member("#A", 0, "#P", troops=camp)]
    )
    for identity, levels in ((["name"], [4]), (["name", "village"], [4, 15])):
        items = normalize.item(members, identity=identity).withColumnRenamed(
            "id", "item_id"
        )
        player_items = normalize.player_camp(members, identity=identity).join(
            items, "item_id"
        )
        assert [level for (level,) in rows(player_items.select("level"))] == levels
