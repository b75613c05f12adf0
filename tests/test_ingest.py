"""Test which records ingestion stores, rejects and reports."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterhouse import cli
from rosterhouse.functions.json_values import encode
from rosterhouse.jobs import ingest
from rosterhouse.operators.flatten import TYPE_MISMATCH_COLUMN, payload_value
from rosterhouse.plans.snapshots import inventory
from rosterhouse.queries import ingest_sql
from rosterhouse.queries.documents import wide_schema_inference
from rosterhouse.queries.ingest import ingest_documents
from rosterhouse.sources.lake import Lake
from tests.builders import ts_at, make_crawl, make_input_df, make_response, write_inputs
from tests.compare import assert_matches_sql, rows

ANN = {
    "name": "123",
    "trophies": "many",
    "Motto ": "Hi",
    "league": {"id": 1, "icon": [1]},
}
BOB = {"name": "Bob", "trophies": 5, "winRate": 0.5}


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory):
    """Return (entities, lake) for two crawls; the second has a synthetic truncated response."""
    responses = make_crawl(0, {"#A": {"#ANN": ANN, "#BOB": BOB}}) + make_crawl(
        1, {"#B": {"#C": {}}}, 100
    )
    responses.append(make_response(200, 1, "player", "#C", '{"tag": "#C'))
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    return (
        ingest.extract_crawled_entities(
            make_input_df(spark, "api_responses", responses), lake
        ),
        lake,
    )


def test_rejected_responses_and_failed_crawls_are_reported(crawled):
    _, lake = crawled
    rejected_df = (
        lake.report("rejected_responses")
        .read()
        .select("response_id", "verdict", "body")
    )
    assert rows(rejected_df) == [(200, "not_object", '{"tag": "#C')]
    assert rows(lake.report("failed_crawls").read()) == [
        (ts_at(1), "player", "#C", "not_object")
    ]


def test_raw_snapshots_preserve_all_unpruned_fields(crawled):
    entities, lake = crawled
    ingest.load_raw_store(entities, lake)
    members = lake.raw.read(payloads=True).members.select("tag", "trophies", "payload")
    assert [
        (trophies, json.loads(payload)) for _, trophies, payload in rows(members)
    ] == [
        (None, {"tag": "#ANN", **ANN}),
        (5, {"tag": "#BOB", **BOB}),
    ]


def test_wide_schema_is_inferred_from_all_payloads_and_fixed_after_first_load(crawled):
    entities, lake = crawled
    ingest.load_wide_tables(entities, lake)
    table = lake.wide("member")
    assert table.read().dtypes[:6] == [
        *((name, "string") for name in ("league", "motto", "name", "tag", "trophies")),
        ("winrate", "double"),
    ]

    fields_expr = "map('novel', parse_json('1'), 'NAME', parse_json('\"Z\"')) AS fields"
    next_batch = entities.selectExpr(
        "kind", "'#Z' AS clan_tag", "snapshot_ts", "tag", fields_expr
    )
    ingest.load_wide_tables(next_batch, lake)
    assert "novel" not in table.schema().names
    assert rows(table.read().select("name", "motto", "trophies")) == [
        ("123", "Hi", '"many"'),
        ("Bob", None, "5"),
        ("Z", None, None),
        ("Z", None, None),
    ]


def test_wide_load_preserves_values_of_known_keys_when_types_change(spark, lake):
    first = {
        "#P1": {"winRate": 1, "league": None, "trophies": 9000.0},
        "#P2": {"trophies": 5},
    }
    second = {"#P3": {"winRate": 0.5, "league": {"id": 7}, "trophies": 2**62 + 1}}
    for hours, players in ((0, first), (30, second)):
        responses = make_input_df(
            spark, "api_responses", make_crawl(hours, {"#A": players})
        )
        ingest.load_wide_tables(ingest.extract_crawled_entities(responses, lake), lake)
    wide_df = lake.wide("member").read()
    values = (
        encode(payload_value(wide_df, name))
        for name in ("winrate", "league", "trophies")
    )
    assert rows(wide_df.select("member_tag", *values)) == [
        ("#P1", "1", None, "9000.0"),
        ("#P2", None, None, "5"),
        ("#P3", "0.5", '{"id":7}', str(2**62 + 1)),
    ]
    assert rows(
        wide_df.where("member_tag = '#P1'").select("winrate", TYPE_MISMATCH_COLUMN)
    ) == [(1, [])]


def test_schema_inference_has_no_column_limit(spark, tmp_path):
    data = json.dumps({f"key{i}": i for i in range(2001)})
    folder = write_inputs(tmp_path, raw_documents=[{"path": "member", "data": data}])
    assert (
        wide_schema_inference(spark, folder).where("sql_type = 'INTEGER'").count()
        == 2001
    )


@pytest.mark.parametrize("store", ["nested", "documents", "flat"])
def test_all_stores_return_the_same_top_players(spark, lake, tmp_path, store):
    players = {"#P2": BOB, "#P1": {"name": "123", "trophies": 5}, "#P0": ANN}
    players["#P9"] = {"name": "No integer", "trophies": 9000.0}
    first_crawl = make_crawl(
        0, {"#A": {"#OLD": {"trophies": 9}}, "#B": {"#P3": BOB}, "#C": {"#P4": BOB}}
    )
    folder = write_inputs(
        tmp_path,
        api_responses=first_crawl + make_crawl(1, {"#A": players, "#C": {}}, 100),
    )
    assert cli.main(["ingest", folder, lake.path, "--store", store], spark) == 0
    assert cli.main(["top-players", lake.path, "--store", store], spark) == 0
    assert rows(lake.report("top_players").read()) == [
        ("#A", "123", 5),
        ("#B", "Bob", 5),
    ]


def test_ingested_documents_have_unique_ids(spark, awkward_dir):
    documents = ingest_documents(spark, awkward_dir)
    assert_matches_sql(
        documents.drop("document_id"), awkward_dir, ingest_sql.INGESTED_DOCUMENTS
    )
    ids = rows(documents.select("document_id"))
    assert len(set(ids)) == len(ids) > 20


def test_imports_entity_files_with_different_schemas(spark, lake, tmp_path):
    run_dir = tmp_path / "files" / "#A" / "2025-12-09 01:00:00+00:00"
    run_dir.mkdir(parents=True)
    payloads = {
        "clan_info": {"name": "Alpha", "clanPoints": 9},
        "member_#P1_info": {"name": None, "trophies": 5, "troops": []},
        "member_#P2_info": {
            "name": "Bob",
            "troops": [{"name": "Archer", "maxLevel": 3}],
        },
    }
    for name, payload in payloads.items():
        pq.write_table(pa.Table.from_pylist([payload]), run_dir / f"{name}.parquet")
    assert (
        cli.main(
            ["import", "--entity-files", str(tmp_path / "files"), lake.path], spark
        )
        == 0
    )
    assert rows(inventory(lake.raw.read())) == [
        (ts_at(1), "#A", "clan", "#A", "Alpha", 9, None),
        (ts_at(1), "#A", "member", "#P1", None, 5, 0),
        (ts_at(1), "#A", "member", "#P2", "Bob", None, 1),
    ]
