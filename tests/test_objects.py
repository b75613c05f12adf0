"""Tests for object stores: key encoding, all-or-nothing writes, listing and raw object imports."""

import io
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from rosterhouse import cli
from rosterhouse.functions.paths import encode_object_key, object_key
from rosterhouse.jobs import raw_objects
from rosterhouse.sources import objects
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.locations import StorageLocation, resolve_location
from rosterhouse.sources.objects import ObjectStore
from tests.builders import ts_at, clan, make_df, make_snapshots
from tests.compare import sort_rows, rows

OBJECT_SCHEMA = "key string, content binary"
EDGE_CASE_KEYS = [
    "",
    "/",
    "a",
    "a/b",
    "a.x",
    "a.x/b.y",
    "..",
    "../up",
    "_a//.b/",
    "x._COPYING_",
    "~!@/*",
]
EDGE_CASE_KEYS += [
    "#Ж/12:00+00:00/a b?c=%2F&d",
    "line\nbreak\0",
    "é" * 300,
    "x." * 400,
    "[a]{b}\\",
]


def stored(store: ObjectStore) -> list[tuple]:
    return rows(store.read().drop("length"))


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS root that only Spark can open, with ``tmp_path`` mounted at ``/data``."""
    mount_table = f"table{abs(hash(tmp_path))}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./root/data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/root"


def test_key_encoding_leaves_safe_keys_unchanged(spark):
    keys = make_df(spark, "key string", [("hog_rider/3/Hog-3.png",), ("_x/a b",)])
    names = keys.select(encode_object_key("key").alias("name")).withColumn(
        "key", object_key("name")
    )
    assert rows(names) == [("hog_rider/3/Hog-3.png",) * 2, ("~_x/a+b!", "_x/a b")]


def test_keys_round_trip_and_put_is_idempotent(spark, tmp_path):
    input_rows = [(key, key.encode()) for key in EDGE_CASE_KEYS]
    store = ObjectStore(spark, str(tmp_path))

    def get_inodes() -> dict:
        return {path: path.stat().st_ino for path in tmp_path.rglob("*")}

    assert store.put(make_df(spark, OBJECT_SCHEMA, input_rows)) == len(input_rows)
    inodes_before = get_inodes()
    store.put(make_df(spark, OBJECT_SCHEMA, input_rows))
    assert get_inodes() == inodes_before and not list(tmp_path.glob(".*"))
    with ThreadPoolExecutor() as pool:
        pool.submit(store.put, make_df(spark, OBJECT_SCHEMA, [("a", b"b")])).result()
    assert stored(store) == sort_rows((dict(input_rows) | {"a": b"b"}).items())


def test_failed_write_leaves_objects_unchanged(spark, tmp_path):
    store = ObjectStore(spark, str(tmp_path))
    store.put(make_df(spark, OBJECT_SCHEMA, [("0", b"old")]))
    content = expr("if(id = 5, raise_error('stopped'), X'00')").alias("content")
    with pytest.raises(PySparkException, match="stopped"):
        store.put(
            spark.range(0, 6, 1, 3).select(
                col("id").cast("string").alias("key"), content
            )
        )
    assert stored(store) == [("0", b"old")]
    assert store.put(make_df(spark, OBJECT_SCHEMA, [])) == 0


def test_store_supports_spark_only_file_system(spark, mounted, monkeypatch):
    input_rows = sort_rows((key, key.encode()) for key in EDGE_CASE_KEYS)
    mounted_store = ObjectStore(spark, f"{mounted}/data/icons")
    mounted_store.put(make_df(spark, OBJECT_SCHEMA, input_rows))
    assert stored(mounted_store) == input_rows

    # The mount point's parent resolves to no backing store, so Spark lists and reads it directly.
    monkeypatch.setattr(objects, "_PAGE_ENTRIES", 7)
    monkeypatch.delattr(objects, "_children")
    assert stored(ObjectStore(spark, mounted)) == [
        (f"data/icons/{k}", v) for k, v in input_rows
    ]
    assert rows(objects.list_objects(spark, mounted, "data/icons/a/")) == [
        ("data/icons/a/b!", 3)
    ]
    assert objects.read_objects(spark, f"{mounted}/data/missing").isEmpty()


def test_large_directory_is_listed_in_pages_and_partitioned_by_size(
    spark, tmp_path, monkeypatch
):
    for index in range(250):
        (tmp_path / str(index)).write_bytes(bytes(4096))
    assert objects.list_objects(spark, str(tmp_path), paged=True).count() == 250
    for is_mounted in (False, True):
        monkeypatch.setattr(StorageLocation, "is_mounted", is_mounted)
        root_batches = [pa.record_batch({"key": [""]})]
        pages = objects._children(
            resolve_location(spark, str(tmp_path)), 100, root_batches
        )
        assert list(map(len, pages)) == [100, 100, 50]
    monkeypatch.setattr(objects, "_TASK_BYTES", 25 * (4096 + objects._OPENING_BYTES))
    objects_df = objects.read_objects(spark, str(tmp_path))
    assert objects_df.rdd.getNumPartitions() == 10 and objects_df.count() == 250


def test_session_storage_config_is_passed_to_executors(spark, monkeypatch):
    # These addresses are placeholders; the test never connects to them.
    monkeypatch.setattr(FileSystemClient, "resolved", lambda _, path: path)
    spark._jsc.hadoopConfiguration().set("fs.s3a.endpoint", "store.example")
    spark._jsc.hadoopConfiguration().set("dfs.nameservices", "main")
    assert (
        resolve_location(spark, "s3a://icons/all").settings["endpoint_override"]
        == "store.example"
    )
    assert (
        resolve_location(spark, "hdfs://main/icons").settings["dfs.nameservices"]
        == "main"
    )


def parquet(*payloads: dict) -> bytes:
    pq.write_table(pa.Table.from_pylist(payloads), sink := io.BytesIO())
    return sink.getvalue()


def test_import_reports_every_object_and_is_idempotent(spark, lake):
    run_prefix, member_only_prefix = (
        "#A/2025-12-09 01:00:00+00:00",
        "#B/2025-12-09 02:00:00+00:00",
    )
    # The corrupt object is synthetic test data.
    content_by_key = {
        f"{run_prefix}/clan_info.parquet": parquet({"name": "Alpha", "clanPoints": 9}),
        f"{run_prefix}/member_#P_info.parquet": parquet(
            {"trophies": "5", "luck": float("nan"), "x": [1]}
        ),
        f"{run_prefix}/member_#CORRUPT_info.parquet": parquet({"name": "Cut"})[:-9],
        f"{run_prefix}/member_#EMPTY_info.parquet": b"",
        f"{run_prefix}/old/clan_info.parquet": parquet({"name": "Too deep"}),
        "#A/2025-12-09 01:00:00.000000+00:00/clan_info.parquet": b"",
        f"{member_only_prefix}/member_#Q_info.parquet": parquet(
            {"trophies": 5, "troops": [None]}
        ),
    }
    for _ in range(2):
        report = raw_objects.import_objects(
            make_df(spark, OBJECT_SCHEMA, list(content_by_key.items())), lake
        )
        lake.raw.write(make_snapshots(spark, [clan("#OTHER", 0)]))

    report_by_key = {
        key: values
        for key, *values in rows(raw_objects.with_stored_values(report, lake))
    }
    assert list(map(report_by_key.get, content_by_key)) == [
        ["clan", "#A", ts_at(1), "#A", "Alpha", 9, None],
        ["member", "#A", ts_at(1), "#P", None, None, 0],
        *[["unreadable", *[None] * 6]] * 2,
        *[["bad_path", *[None] * 6]] * 2,
        ["member", "#B", ts_at(2), "#Q", None, 5, 1],
    ]
    payloads = rows(lake.raw.read(payloads=True).members.select("tag", "payload"))
    assert len(payloads) == 2
    assert json.loads(payloads[0][1]) == {"trophies": "5", "luck": None, "x": [1]}


def test_documents_round_trip_through_object_export_and_import(spark, lake, tmp_path):
    member_path = "#A/2025-12-09 01:00:00+00:00/member_{}_info.json".format
    # The malformed documents are synthetic test data.
    malformed = [None, "{", "[1]", "{}", '{"a": NaN}', '{"a": [1, "b"]}', '{"a": {}}']
    first_batch = [
        (member_path("#P"), '{"name": "Old"}'),
        *((member_path(n), data) for n, data in enumerate(malformed)),
    ]
    for documents in (
        first_batch,
        [(member_path("#P"), '{"league": {"id": 3}}'), ("notes.txt", "{}")],
    ):
        lake.documents.append(make_df(spark, "path string, data string", documents))
    export_dir = str(tmp_path / "objects")
    assert cli.main(["export-objects", lake.path, export_dir], spark) == 0
    for _ in range(2):
        assert (
            cli.main(["import", "--exported-objects", export_dir, lake.path], spark)
            == 0
        )

    status_counts = lake.report("imported_objects").read().groupBy("status").count()
    assert rows(status_counts) == [("member", 1), ("unreadable", len(malformed))]
    assert rows(lake.raw.read().members.select("name", "league.id")) == [(None, 3)]
    assert lake.raw.last_load() == 1
