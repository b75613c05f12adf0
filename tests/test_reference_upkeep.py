"""Tests that the incrementally maintained ledger of missing parent keys matches a full recount."""

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.jobs.reference_upkeep import update_reference_reports
from rosterhouse.model import TABLES
from rosterhouse.plans import quality, references
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.bucketed import BucketedTable
from rosterhouse.sources.lake import Lake
from tests.builders import ts_at
from tests.compare import rows

STORED_ROWS = {
    "clan": [
        (1, "#CLOSED", None, None, None, None, None, ts_at(0), ts_at(1)),
        (2, "#OPEN", None, None, None, None, None, ts_at(0), OPEN_END_DATE),
    ],
    "player": [
        (1, "#MENDED", None, 1, "#LATE", 7, ts_at(0), OPEN_END_DATE),
        (2, "#LOST", None, 1, "#NEVER", 8, ts_at(0), OPEN_END_DATE),
    ],
    "player_camp": [("#LOST", "axe", 1, None), ("#COMING", "bow", 1, None)],
}
INCOMING_ROWS = {
    "clan": [("#LATE", None, None, None, None, None)],
    "league": [(7, "Gold")],
    "item": [("bow", "Bow", None, None, None)],
    "player": [("#LOST", None, 2, "#NEVER", None), ("#COMING", None, 1, "#CLOSED", 9)],
    "player_camp": [("#LOST", "axe", 2, None), ("#STRANGER", "axe", 1, None)],
}


def restore(lake: Lake, *table_names: str) -> None:
    def restore_table(name: str) -> None:
        stored_df = create_literal_df(
            lake.spark, STORED_ROWS.get(name, []), TABLES[name].stored_schema
        )
        lake.warehouse.restore(name, stored_df)

    map_concurrently(lake.spark, restore_table, table_names)


def test_ledger_updates_after_merge_without_scanning_large_tables(
    spark, lake, monkeypatch
):
    def merge_table(name: str) -> None:
        lake.warehouse.merge(
            name,
            create_literal_df(spark, INCOMING_ROWS[name], TABLES[name].schema),
            ts_at(5),
        )

    restore(lake, *TABLES)
    update_reference_reports(lake)
    map_concurrently(spark, merge_table, INCOMING_ROWS)
    with monkeypatch.context() as patch:
        patch.setattr(BucketedTable, "_scan", None)
        ledger, orphans = update_reference_reports(lake)
        update_reference_reports(lake)
    assert lake.report("references").versions.latest().version == 2
    assert rows(references.missing_parents(ledger)) == [
        # A new SCD2 version adds a row to the count; an in-place level update does not.
        ("player", "clan_id", "#NEVER", 2),
        ("player", "league_id", "8", 1),
        ("player", "league_id", "9", 1),
        ("player_camp", "item_id", "axe", 2),
        ("player_camp", "player_id", "#STRANGER", 1),
    ]
    assert rows(orphans) == rows(quality.orphans(lake.warehouse.read_all()))

    # Unlike a merge, this restore removes a parent key.
    restore(lake, "clan")
    assert ("player", "clan_id", "#LATE", 1) in rows(
        update_reference_reports(lake).ledger
    )


def test_closed_versions_are_scanned_only_for_keys_without_active_rows(spark, lake):
    def look_up_keys(*tags: str) -> tuple[list, bool]:
        lookup_df = spark.createDataFrame(zip(tags), "tag string")
        matched_df = lake.warehouse.known_keys("clan", lookup_df)
        return rows(matched_df), any(
            "-closed/" in path for path in matched_df.inputFiles()
        )

    restore(lake, "clan")
    assert look_up_keys("#OPEN", "#OPEN") == ([("#OPEN",)], False)
    assert look_up_keys("#OPEN", "#CLOSED", "#NEVER") == (
        [("#CLOSED",), ("#OPEN",)],
        True,
    )
