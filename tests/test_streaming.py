"""Tests that streaming jobs match batch results despite out-of-order rows and failed batches."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from rosterhouse.functions.times import OPEN_END_DATE, format_utc_timestamp
from rosterhouse.queries import streams_sql
from rosterhouse.sources.tables import StoredTable, ManifestLog
from rosterhouse.streaming import crawls, documents, loads, run_log, snapshots
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    ts_at,
    clan,
    make_crawl,
    item,
    local_path,
    member,
    make_response,
    make_snapshots,
    write_file,
)
from tests.compare import assert_matches_sql, rows


@contextmanager
def stopped_after_publishing(table: str) -> Iterator[None]:
    """Fail the stream right after it publishes a table whose path contains ``table``."""
    publish = ManifestLog.publish

    def publish_and_fail(
        manifest_log: ManifestLog, *args: object, **kwargs: object
    ) -> None:
        publish(manifest_log, *args, **kwargs)
        if table in manifest_log.path:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ManifestLog, "publish", publish_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


INBOX_JOBS = {
    snapshots.ClanHistory: (streams_sql.STREAM_LATE_CLAN_HISTORY, "/state/"),
    snapshots.AchievementProgress: (streams_sql.STREAM_ACHIEVEMENT_UPSERT, "/live/"),
    snapshots.TopPlayers: (streams_sql.STREAM_TOP_PLAYER, "/live/"),
    snapshots.SnapshotCompleteness: (
        streams_sql.STREAM_SNAPSHOT_COMPLETENESS,
        "/state/",
    ),
    documents.DocumentLanding: (
        streams_sql.STREAM_DOCUMENT_LANDING,
        "/live/documents/clan",
    ),
    crawls.CrawlAssembly: (streams_sql.STREAM_CRAWL_ASSEMBLY, "/raw"),
    run_log.TaskDurations: (streams_sql.STREAM_TASK_DURATIONS, "/live/"),
}


@pytest.mark.parametrize("job_type", INBOX_JOBS, ids=lambda job_type: job_type.name)
def test_interrupted_job_resumes_without_loss_or_duplicates(
    lake, tmp_path, awkward_dir, job_type
):
    reference_sql, fail_after = INBOX_JOBS[job_type]
    tables = {name: generate_edge_case_tables()[name] for name in job_type.reads}
    if job_type is not documents.DocumentLanding:
        for table in tables.values():
            random.Random(3).shuffle(table)

    def write_batch_and_create_job(batch_id: int):
        for name, table in tables.items():
            batches = table[: len(table) // 2], table[len(table) // 2 :]
            write_file(
                tmp_path / "inbox" / name / f"{batch_id}.parquet",
                name,
                batches[batch_id],
            )
        return job_type(lake, str(tmp_path / "inbox"))

    with stopped_after_publishing(fail_after):
        write_batch_and_create_job(0).catch_up()
    job = write_batch_and_create_job(1)
    job.catch_up()

    result = job.result()
    if "end_date" in result.columns:
        result = result.withColumn("end_date", format_utc_timestamp("end_date"))
    assert_matches_sql(result, awkward_dir, reference_sql)


def test_late_record_does_not_rewrite_versions_closed_on_earlier_days(lake, tmp_path):
    job = snapshots.ClanHistory(lake, str(tmp_path))
    files_by_batch = []
    for batch_id, hours in enumerate([(0, 1, 50), (30,)]):
        records = [clan("#A", hour, war_wins=hour) for hour in hours]
        write_file(
            tmp_path / "clan_snapshots" / f"{batch_id}.parquet",
            "clan_snapshots",
            records,
        )
        job.catch_up()
        files_by_batch.append(
            {path for path in job.result().inputFiles() if "=2025-12-09" in path}
        )
    assert files_by_batch[0] == files_by_batch[1] != set()
    expected = [(0, ts_at(1)), (1, ts_at(30)), (30, ts_at(50)), (50, OPEN_END_DATE)]
    assert rows(job.result().select("war_wins", "end_date")) == expected


def test_document_landing_does_not_read_its_own_output(lake, tmp_path):
    # The malformed document is synthetic test data.
    batches = [
        [("a/b/member1", "{}"), ("a/b/member2", '{},"x":1')],
        [("a/b/member2", "{}")],
    ]
    job = documents.DocumentLanding(lake, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(StoredTable, "read")
        for batch_id, batch in enumerate(batches):
            records = [
                {"write_seq": batch_id, "path": path, "data": data}
                for path, data in batch
            ]
            write_file(
                tmp_path / "raw_documents" / f"{batch_id}.parquet",
                "raw_documents",
                records,
            )
            job.catch_up()
    assert rows(job.result()) == [
        ("a/b/member1", 0, "member"),
        ("a/b/member2", 0, "bad_data"),
    ]


def test_api_response_completes_updates_or_withdraws_crawl(lake, tmp_path):
    *listings, detail = make_crawl(0, {"#A": {"#P": {"trophies": 1}}})
    *_, refetched = make_crawl(0, {"#A": {"#P": {"trophies": 2}}}, first_id=10)
    # The truncated response body is synthetic test data.
    truncated = make_response(20, 0, "ranking", "7", '{"items": [')
    batches = [
        [detail],
        listings,
        [refetched],
        [detail | {"response_id": 5}],
        [truncated],
    ]
    job = crawls.CrawlAssembly(lake, str(tmp_path))
    observed = []
    for batch_id, batch in enumerate(batches):
        write_file(
            tmp_path / "api_responses" / f"{batch_id}.parquet", "api_responses", batch
        )
        job.catch_up()
        (status,) = rows(
            job.result().select("response_count", "complete", "trophy_sum")
        )
        stored = rows(lake.raw.read().members.select("trophies"))
        observed.append((*status, stored, lake.raw.last_load()))
    assert observed == [
        (1, False, None, [], 0),
        (4, True, 1, [(1,)], 1),
        (5, True, 2, [(2,)], 2),
        (6, True, 2, [(2,)], 2),
        (7, False, None, [], 3),
    ]


def test_uncommitted_load_is_not_staged(spark, lake):
    lake.raw.write(make_snapshots(spark, [clan("#A", 0), member("#A", 0, "#P")]))
    uncommitted = local_path(
        lake.raw.versions.path, "v00000002-unfinished", "clans", "0.parquet"
    )
    write_file(uncommitted, "clan_snapshots", [clan("#A", 1)])
    loads.Normalizer(lake).catch_up()
    staged = lake.staging.newest()
    assert (staged.snapshot_ts, rows(staged.tables["player"].select("tag"))) == (
        ts_at(0),
        [("#P",)],
    )


def test_warehouse_loader_applies_runs_in_order_and_rejects_late_runs(spark, lake):
    def make_run(clan_tag: str, hours: int, level: int) -> list[dict]:
        return [
            clan(clan_tag, hours),
            member(clan_tag, hours, "#P", troops=[item("Hog", level)]),
        ]

    lake.raw.write(
        make_snapshots(spark, make_run("#B", 0, level=1) + make_run("#A", 2, level=2))
    )
    with stopped_after_publishing("/warehouse/player_camp"):
        loads.WarehouseLoader(lake).catch_up()
    # A duplicate run, a late run, and one where #P leaves #A and falls back to #B's stale roster.
    lake.raw.write(
        make_snapshots(spark, make_run("#A", 2, level=2) + make_run("#0", 1, level=9))
    )
    lake.raw.write(make_snapshots(spark, [clan("#A", 3)]))
    job = loads.WarehouseLoader(lake)
    job.catch_up()

    assert rows(
        lake.warehouse.read("player").select("start_date", "end_date", "clan_id")
    ) == [
        (ts_at(0), ts_at(2), "#B"),
        (ts_at(2), ts_at(3), "#A"),
        (ts_at(3), OPEN_END_DATE, "#B"),
    ]
    assert rows(lake.mart("clan_stats").read().select("clan_tag", "max_level")) == [
        ("#B", 1)
    ]
    assert rows(job.runs.read()) == [(ts_at(hours), hours != 1) for hours in range(4)]
