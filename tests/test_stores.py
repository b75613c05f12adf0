"""Read/write tests for tables, snapshot stores, document stores and object storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rosterhouse import cli
from rosterhouse.jobs import ingest, staging, top_players
from rosterhouse.model import INT, PLAYER, PLAYER_SNAPSHOT, TABLES, struct_type
from rosterhouse.operators.constraints import QualityError
from rosterhouse.plans import documents, sizes
from rosterhouse.runtime import create_literal_df, get_shared_dir
from rosterhouse.sources import objects, tables
from rosterhouse.sources.inputs import InputTables, read_with_schema_drift
from rosterhouse.sources.tables import UpsertTable
from tests.builders import ts_at, clan, make_df, local_path, member, make_snapshots
from tests.compare import rows

FIRST_DAY = date(2025, 12, 9)
SECOND_DAY = date(2025, 12, 10)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_json_lines_inputs_are_read_with_schema_enforcement(spark, tmp_path):
    (tmp_path / "size_baseline.json").write_text(
        '{"table_name": "clan", "size_mib": 1}\n'
    )
    (tmp_path / "store_objects.json").write_text('{"path": "a", "length": "long"}\n')
    inputs = InputTables(spark, str(tmp_path))
    assert rows(inputs.read_spread("size_baseline")) == [("clan", 1.0)]
    assert rows(inputs.read_if_present("wiki_pages")) == []
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        inputs.read("store_objects").collect()


def test_table_supports_self_overwrite_and_survives_failed_write(spark, lake):
    table = lake.table("numbers", struct_type(n=INT))
    assert rows(table.read()) == [] and not table.exists()

    original = table.replace(make_df(spark, "n int", [(1,)]))
    replaced_folders = table.versions.folders()
    table.replace(original.selectExpr("n + 1 AS n"))
    with pytest.raises(PySparkException):
        table.replace(original.selectExpr("int(raise_error('stopped')) AS n"))

    assert (rows(original), rows(table.read())) == ([(1,)], [(2,)])
    assert list(lake.superseded_folders()) == replaced_folders


def test_retried_write_is_idempotent_and_stale_writer_fails(spark, lake):
    table = lake.table("numbers")
    stale_version = table.versions.latest()
    for label in ("first", "first", "second"):
        table.append(make_df(spark, "n int", [(1,)]), label)
    assert rows(table.read()) == [(1,), (1,)]
    with pytest.raises(FileExistsError):
        table.versions.publish(stale_version, [])


def test_appended_folders_are_compacted_by_generation(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_GENERATION", 3)
    table, folder_counts = lake.table("log"), []
    for number in range(11):
        table.append(make_df(spark, "n int", [(number,)]))
        folder_counts.append(len(table.versions.folders()))
    assert folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert rows(table.read()) == [(number,) for number in range(11)]


def test_merge_does_not_rewrite_closed_version_files(spark, lake):
    table = lake.warehouse.stored("player")
    closed_folders = []
    for hours in range(4):
        players = [(f"#P{n}", f"Name {hours * n}", 1, "#A", None) for n in range(3)]
        lake.warehouse.merge(
            "player", create_literal_df(spark, players, PLAYER.schema), ts_at(hours)
        )
        assert table.versions.folders()[: len(closed_folders)] == closed_folders
        closed_folders = table.versions.folders()[:-1]
    assert len(closed_folders) == 3 and table.read_active().count() == 3
    assert table.read().count() == table.read().select("id").distinct().count() == 9


def test_merge_rejects_null_and_duplicate_keys(spark, lake):
    leagues = make_df(
        spark, "id long, name string", [(1, None), (1, None), (None, "A"), (2, None)]
    )
    with pytest.raises(QualityError, match=r"not_null_id \(1\), primary_key \(1\)"):
        lake.warehouse.merge("league", leagues)
    assert not lake.warehouse.stored("league").exists()


def test_upserts_are_deduplicated_before_and_after_compaction(spark, lake):
    table = lake.table("scores")
    scores = UpsertTable(table, ["k"], [-col("n")], compact_every=2)
    for batch in ([("a", 1), ("b", 5)], [("a", 3)], [("a", 2), (None, 0)], [("b", 4)]):
        scores.upsert(make_df(spark, "k string, n int", batch))
    assert rows(scores.read()) == [(None, 0), ("a", 3), ("b", 5)]
    assert len(table.versions.folders()) == 2


def test_rewriting_raw_snapshot_replaces_only_that_snapshot(spark, lake):
    first_load = [
        clan("#A", 0),
        member("#A", 0, "#OLD"),
        clan("#B", 0),
        member("#B", 0, "#KEPT"),
    ]
    lake.raw.write(make_snapshots(spark, first_load))
    lake.raw.write(
        make_snapshots(spark, [clan("#A", 0, name="New"), member("#A", 0, "#NEW")])
    )
    stored = lake.raw.read()
    assert rows(stored.clans.select("clan_tag", "name")) == [
        ("#A", "New"),
        ("#B", None),
    ]
    assert rows(stored.members.select("tag")) == [("#KEPT",), ("#NEW",)]


def test_runs_without_a_latest_clan_snapshot_are_not_scanned(spark, lake):
    for start in (0, 10):
        tag_by_hour = {
            hour: "#STALE" if hour < 4 else "#A" for hour in range(start, start + 10)
        }
        runs = [
            (clan(tag, n), member(tag, n, "#P", trophies=n))
            for n, tag in tag_by_hour.items()
        ]
        lake.raw.write(make_snapshots(spark, [row for run in runs for row in run]))
    files = local_path(lake.raw.versions.path).glob("*/members*/*/*.parquet")
    for hour, file in enumerate(sorted(files, key=lambda file: file.parent.name)):
        if hour not in (3, 19):
            # Corrupt the file so that the query fails if it is scanned.
            file.write_bytes(b"no Parquet")
    assert hour == 19
    assert rows(top_players.from_nested_files(lake)) == [
        ("#A", None, 19),
        ("#STALE", None, 3),
    ]
    assert rows(staging.update_latest_snapshots(lake).members.select("trophies")) == [
        (3,),
        (19,),
    ]


def test_withdrawing_a_run_falls_back_to_previous_run(spark, lake):
    runs = [
        clan("#A", 0),
        member("#A", 0, "#OLD"),
        clan("#A", 1),
        member("#A", 1, "#NEW"),
    ]
    lake.raw.write(make_snapshots(spark, runs))
    staging.update_latest_snapshots(lake)
    invalid_runs = make_df(spark, "snapshot_ts timestamp", [(ts_at(1),)])
    lake.raw.write(make_snapshots(spark, []), withdraw=invalid_runs)
    for remaining in (
        lake.raw.read(),
        staging.read_recent_snapshots(lake),
        staging.update_latest_snapshots(lake),
    ):
        assert rows(remaining.members.select("tag")) == [("#OLD",)]
    assert rows(lake.raw.last_run_size().select("snapshot_ts")) == [(ts_at(0),)]


def test_uncommitted_staged_run_is_ignored(lake):
    local_path(lake.staging.path, "5", "v00000001-unfinished", "clan").mkdir(
        parents=True
    )
    staged = lake.staging.newest()
    assert staged.snapshot_ts is None
    for name, spec in TABLES.items():
        assert (
            staged.tables[name].schema == spec.schema and staged.tables[name].isEmpty()
        )


def test_documents_get_increasing_ids_and_can_be_deleted_individually(spark, lake):
    def append(*records: tuple) -> list[tuple]:
        return rows(
            lake.documents.append(make_df(spark, "path string, data string", records))
        )

    # The malformed documents are synthetic test data.
    first = append(
        ("a/1", '{"n": {"m": 1}}'), ("a/2", '{"n": '), ("b/1", '{"n": {"m": 1}}')
    )
    first += append(("a/3", '{"n": {"m": 1}},"x":1'), ("a/4", '{"n": {"m": 1}}}] junk'))
    (second,) = append(("a/1", '{"n": {"m": "1"}}'))
    assert second[0] > max(row[0] for row in first)

    condition = documents.build_document_filter("a/", {"n.m": 1})
    matches = documents.find(lake.documents.read(), condition, {"m": "n.m"}, {"m": INT})
    assert rows(matches.drop("document_id")) == [("a/1", 1)]
    assert [lake.documents.delete(condition) for _ in range(2)] == [1, 0]
    assert rows(lake.documents.read()) == [row for row in first if row[1] != "a/1"] + [
        second
    ]


def test_stored_documents_round_trip_and_are_queried_without_parsing(
    spark, lake, capsys
):
    # The malformed documents are synthetic test data.
    payloads = [
        '{"n":1}',
        '{"n":1.0}',
        '{"n":0.5}',
        '{ "z": 0, "n": 1 }',
        '{"n":',
        "null",
        "",
        None,
    ]
    input_df = make_df(
        spark, "path string, data string", [("a", payload) for payload in payloads]
    )
    stored = lake.documents.append(input_df)
    assert [data for *_, data in rows(stored)] == payloads
    assert lake.documents.table.read().where("data IS NULL").count() == 4

    matches = documents.find(
        lake.documents.parsed(), documents.build_document_filter(equals={"n": 1})
    )
    assert sorted(data for *_, data in rows(matches)) == [payloads[3], payloads[0]]
    assert "parseJson" not in matches._jdf.queryExecution().executedPlan().toString()
    assert cli.main(["find", lake.path, "--equals", "n", "0.5"], spark) == 0
    assert capsys.readouterr().out.count('{"n"') == 1


def test_flat_table_round_trips_nested_values(spark, lake, awkward_dir):
    members = InputTables(spark, awkward_dir).read("player_snapshots")
    table = lake.wide("member")
    table.replace_dates(ingest.flatten_snapshots(members))
    assert dict(table.read().dtypes)["troops"] == "string"
    assert rows(table.find().select(PLAYER_SNAPSHOT.names)) == rows(members)


def test_flat_table_delete_rewrites_only_matching_date_partitions(spark, lake):
    table = lake.wide("member")
    input_rows = [(FIRST_DAY, "{x}"), (FIRST_DAY, None), (SECOND_DAY, "y")]
    table.replace_dates(make_df(spark, "run_date date, name string", input_rows))
    second_day_folder = table.versions.folders()[1]

    deleted = table.delete(
        condition="name IN ('{x}', :name)", params={"name": "' OR true"}
    )
    assert deleted == {FIRST_DAY: 1}
    assert rows(table.read()) == input_rows[1:]
    assert second_day_folder in table.versions.folders()
    assert table.delete() == {FIRST_DAY: 1, SECOND_DAY: 1}
    assert table.dates() == [] and rows(table.find()) == []


def test_flat_table_keeps_latest_daily_snapshot_across_loads(spark, lake):
    first = [
        clan("#A", 5),
        member("#A", 5, "#STAYS"),
        clan("#B", 30),
        member("#B", 30, "#LEAVES"),
    ]
    second = [clan("#A", 1), member("#A", 1, "#OLDER"), clan("#B", 31)]
    for load in (first, second):
        ingest.copy_to_wide_tables(make_snapshots(spark, load), lake)
    assert rows(lake.wide("member").read().select("tag")) == [("#STAYS",)]
    assert lake.wide("clan").row_counts() == {FIRST_DAY: 1, SECOND_DAY: 1}


def test_schema_drift_is_resolved_by_name_including_nested_fields(spark, tmp_path):
    datasets = {
        "old": make_df(spark, "n string, extra int", [("7", 1), ("seven", 1)]),
        "new": make_df(
            spark,
            "list array<struct<b string, c int>>",
            [([{"b": "2", "c": 3}, None],)],
        ),
        "empty": make_df(spark, "n double", []),
    }
    for name, df in datasets.items():
        df.write.parquet(str(tmp_path / name))
    (tmp_path / "no_files").mkdir()
    schema = StructType.fromDDL("n int, list array<struct<a int, b int>>")
    result = read_with_schema_drift(spark, map(str, tmp_path.iterdir()), schema)
    assert rows(result) == [
        (None, None),
        (None, [{"a": None, "b": 2}, None]),
        (7, None),
    ]


def test_objects_round_trip_by_key(spark, tmp_path):
    folder = str(tmp_path / "icon store")
    blobs = [
        ("a/1/x y%20.png?c=1", b"\x00\xff"),
        ("a/2/z.gz", b"plain"),
        ("ab", b"1"),
        ("c", b"1"),
    ]
    blobs = [(".hidden", b"1"), ("_slug/1/_x", b"2"), *blobs, ("empty", b"")]
    assert (
        objects.write_objects(
            make_df(spark, "key string, content binary", blobs), folder
        )
        == 7
    )
    assert rows(objects.read_objects(spark, folder).drop("length")) == blobs
    assert rows(objects.list_objects(spark, folder, "a/2")) == [("a/2/z.gz", 5)]
    assert rows(objects.list_objects(spark, folder, "missing/")) == []
    with pytest.raises(PySparkException, match="not a key below"):
        objects.write_objects(
            make_df(spark, "key string, content binary", [("../x", b"1")]), folder
        )


def test_child_folders_excludes_files_and_partial_prefix_matches(spark):
    paths = [
        "raw/#B/1/f",
        "raw/#A/2/f",
        "raw/#A/3/f",
        "raw/#C/",
        "raw/file",
        "rawer/#D/f",
    ]
    listing = make_df(spark, "path string", [(path,) for path in paths])
    assert sizes.child_folders(listing, "raw").collect() == [("#A",), ("#B",), ("#C",)]
