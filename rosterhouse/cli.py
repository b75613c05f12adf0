"""Run a warehouse job. INPUT is a folder of landed tables; LAKE is where the results are kept."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from rosterhouse.jobs import (
    audit,
    exports,
    icons,
    ingest,
    maintenance,
    mart_upkeep,
    marts,
    merge,
    metrics,
    quality,
    raw_objects,
    release,
    top_players,
)
from rosterhouse.jobs.refresh import MERGE_STRATEGIES, refresh
from rosterhouse.model import CLAN, PLAYER
from rosterhouse.operators.constraints import QualityError
from rosterhouse.operators.scd import row_changes
from rosterhouse.plans.crawl import TOP_CLANS
from rosterhouse.plans.documents import find, build_document_filter
from rosterhouse.session import build_session
from rosterhouse.sources.inputs import InputTables
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.objects import ObjectStore, read_objects
from rosterhouse.streaming import crawls, documents, loads, run_log, snapshots

_LOADERS = {
    "nested": ingest.load_raw_store,
    "documents": ingest.load_documents,
    "flat": ingest.load_wide_tables,
}
_TOP_PLAYER_READERS = {
    "nested": top_players.from_nested_files,
    "documents": top_players.from_documents,
    "flat": top_players.from_flat_tables,
}
_RAW_STORE_JOBS = {job.name: job for job in (loads.Normalizer, loads.WarehouseLoader)}
_INBOX_JOBS = {
    job.name: job
    for job in (
        crawls.CrawlAssembly,
        snapshots.ClanHistory,
        snapshots.AchievementProgress,
        snapshots.TopPlayers,
        snapshots.SnapshotCompleteness,
        documents.DocumentLanding,
        run_log.TaskDurations,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return its exit code: 1 if data quality checks failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(spark or build_session(), options)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full pipeline from landed API responses to refreshed marts."""
    lake = refresh(spark, options.input, options.lake, options.on_violation)
    lake.report("quality").read().show(truncate=False)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the latest staged snapshot and report changes rejected as too early."""
    lake = Lake(spark, options.lake)
    MERGE_STRATEGIES[options.on_violation](lake)
    lake.report("rejected_changes").replace(
        merge.rejected_changes(lake.warehouse)
    ).show()


def _run_release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish quarantined rows whose parent rows now exist and list the parents still missing."""
    lake = Lake(spark, options.lake)
    release.release_quarantined(lake).groupBy("table_name", "outcome").count().show()
    missing = lake.report("missing_parents").replace(
        release.missing_parents(lake.warehouse)
    )
    missing.orderBy("waiting", ascending=False).show(truncate=False)


def _run_update_marts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the marts with the warehouse and report changes in clan stats."""
    lake = Lake(spark, options.lake)
    update = mart_upkeep.update_marts(lake)["clan_stats"]
    changes = row_changes(update.before, update.after, marts.MARTS["clan_stats"].order)
    lake.report("clan_stats_changes").replace(changes).groupBy(
        "change_type"
    ).count().show()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed API responses into a raw store."""
    lake = Lake(spark, options.lake)
    responses = InputTables(spark, options.input).read_spread("api_responses")
    ingest.load_responses(responses, lake, _LOADERS[options.store], options.top_clans)
    lake.report("failed_crawls").read().groupBy("endpoint", "reason").count().show()


def _run_top_players(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the member with the most trophies in each clan, reading from a raw store."""
    lake = Lake(spark, options.lake)
    lake.report("top_players").replace(_TOP_PLAYER_READERS[options.store](lake)).show()


def _run_find(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search the document collection by path prefix and field values."""
    condition = build_document_filter(
        options.prefix, {path: json.loads(text) for path, text in options.equals}
    )
    matches = find(
        Lake(spark, options.lake).documents.parsed(), condition, dict(options.field)
    )
    matches.show(options.rows, truncate=False)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import snapshots stored as documents or per-entity files into the raw store."""
    lake = Lake(spark, options.lake)
    if options.entity_files:
        objects = read_objects(spark, options.input)
    elif options.exported_objects:
        objects = ObjectStore(spark, options.input).read()
    else:
        ingest.import_documents(
            InputTables(spark, options.input).read("raw_documents"), lake
        )
        return
    raw_objects.import_objects(objects, lake).groupBy("status").count().show()


def _run_export_objects(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the document collection as one Parquet object per clan and member."""
    collection = Lake(spark, options.lake).documents.read()
    print(
        raw_objects.export_documents(collection, ObjectStore(spark, options.folder)),
        "objects",
    )


def _run_export_profiles(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each current player as a nested JSON document and print the output folder."""
    lake = Lake(spark, options.lake)
    exports.export_profiles(lake, options.compression)
    print(*lake.export("player_profiles").versions.folders())


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the clan and player history from all raw snapshots."""
    lake = Lake(spark, options.lake)
    raw = maintenance.read_all_snapshots(InputTables(spark, options.input), lake)
    maintenance.backfill_clans(raw.clans, lake)
    maintenance.backfill_players(raw, lake)


def _run_close_departed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Close the history records of players missing from a complete snapshot of their clan."""
    lake = Lake(spark, options.lake)
    raw = maintenance.read_all_snapshots(InputTables(spark, options.input), lake)
    print(maintenance.close_departed(raw, lake).count(), "versions ended")


def _run_downsample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the raw snapshots with older ones downsampled to daily."""
    lake = Lake(spark, options.lake)
    raw = maintenance.read_all_snapshots(InputTables(spark, options.input), lake)
    downsampled = maintenance.thin(raw, lake, timedelta(hours=options.hours))
    maintenance.build_downsampling_report(raw, downsampled).groupBy(
        "table_name"
    ).sum().show()


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write repaired copies of the clan and player history."""
    lake = Lake(spark, options.lake)
    for spec in (CLAN, PLAYER):
        repaired = maintenance.repair(lake.warehouse.read(spec.name), spec, lake)
        if options.publish:
            lake.warehouse.stored(spec.name).replace(repaired)


def _run_publish_icons(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish icons from fetched wiki pages as objects and link the camps to them."""
    icons.publish_icons(
        InputTables(spark, options.input), Lake(spark, options.lake), options.files
    )


def _run_task_metrics(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save duration percentiles for scheduler tasks."""
    pages = InputTables(spark, options.input).read("task_log_pages")
    lake = Lake(spark, options.lake)
    metrics.save_task_percentiles(
        pages, lake, options.as_of, timedelta(hours=options.hours)
    )


def _run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run data quality checks on the warehouse and fail on any finding."""
    report = quality.check_warehouse(Lake(spark, options.lake))
    report.orderBy("check_name").show(truncate=False)
    quality.require_passed(report)


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Audit each table, report the size of the latest load and fail on any finding."""
    report = (audit.audited_merge if options.merge else audit.audit)(
        Lake(spark, options.lake)
    )
    report.show(truncate=False)
    audit.require_passed(report)


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show and save the row count and size of every warehouse table and mart."""
    lake = Lake(spark, options.lake)
    tables = marts.get_published_tables(lake)
    locations = {name: table.versions.folders() for name, table in tables.items()}
    quality.profile_tables(locations, lake).show(truncate=False)


def _run_register_views(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the warehouse tables and marts as views in the cluster's catalog."""
    marts.register_views(Lake(spark, options.lake), options.database)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables and marts."""
    published = marts.get_published_tables(Lake(spark, options.lake))
    tables = {name: table.read() for name, table in published.items()}
    result = marts.run_sql(spark, tables, options.statement, dict(options.param))
    result.show(options.rows, truncate=False)


def _run_stream_loads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new loads from the raw store into staging or the warehouse."""
    job = _RAW_STORE_JOBS[options.job](Lake(spark, options.lake))
    job.start(options.every).awaitTermination()


def _run_stream_inbox(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream the files that land in an inbox into a live table."""
    job = _INBOX_JOBS[options.job](Lake(spark, options.lake), options.inbox)
    job.start(options.every).awaitTermination()


def _run_list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the data folders superseded by newer versions."""
    for folder in Lake(spark, options.lake).superseded_folders():
        print(folder)


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for positional in positionals:
            sub.add_argument(positional, metavar=positional.upper())
        return sub

    for sub in (
        add_command("refresh", _run_refresh, "input", "lake"),
        add_command("merge", _merge, "lake"),
    ):
        sub.add_argument(
            "--on-violation",
            choices=MERGE_STRATEGIES,
            default="report",
            help="of a constraint",
        )
    add_command("release", _run_release, "lake")
    add_command("update-marts", _run_update_marts, "lake")
    sub = add_command("ingest", _run_ingest, "input", "lake")
    sub.add_argument("--store", choices=_LOADERS, default="nested")
    sub.add_argument(
        "--top-clans", type=int, default=TOP_CLANS, help="clans per ranking"
    )
    sub = add_command("top-players", _run_top_players, "lake")
    sub.add_argument("--store", choices=_TOP_PLAYER_READERS, default="nested")
    sub = add_command("find", _run_find, "lake")
    sub.add_argument("--prefix", default="", help="how the paths begin")
    sub.add_argument(
        "--equals", nargs=2, action="append", default=[], metavar=("FIELD", "JSON")
    )
    sub.add_argument(
        "--field", nargs=2, action="append", default=[], metavar=("NAME", "FIELD")
    )
    sub.add_argument("--rows", type=int, default=50, help="how many rows to print")
    sub = add_command("import", _run_import, "input", "lake")
    sub.add_argument(
        "--entity-files", action="store_true", help="INPUT is a tree of such files"
    )
    sub.add_argument(
        "--exported-objects", action="store_true", help="INPUT is from export-objects"
    )
    add_command("export-objects", _run_export_objects, "lake", "folder")
    sub = add_command("export-profiles", _run_export_profiles, "lake")
    sub.add_argument("--compression", choices=["none", "gzip"], default="none")
    add_command("backfill", _run_backfill, "input", "lake")
    add_command("close-departed", _run_close_departed, "input", "lake")
    sub = add_command("thin", _run_downsample, "input", "lake")
    sub.add_argument(
        "--hours", type=float, default=24, help="how long every snapshot is kept"
    )
    sub = add_command("repair", _run_repair, "lake")
    sub.add_argument(
        "--publish", action="store_true", help="make the copies the warehouse's own"
    )
    sub = add_command("icons", _run_publish_icons, "input", "lake")
    sub.add_argument(
        "--files", metavar="FOLDER", help="put the objects there, not in the lake"
    )
    sub = add_command("task-metrics", _run_task_metrics, "input", "lake")
    sub.add_argument(
        "--as-of",
        type=_parse_datetime,
        help="ISO 8601; by default the log's last fetch",
    )
    sub.add_argument("--hours", type=float, default=24, help="how far to look back")
    add_command("check", _run_check, "lake")
    sub = add_command("audit", _run_audit, "lake")
    sub.add_argument(
        "--merge", action="store_true", help="first merge the newest staged snapshot"
    )
    add_command("profile", _run_profile, "lake")
    add_command("register", _run_register_views, "lake", "database")
    sub = add_command("sql", _sql, "lake", "statement")
    sub.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    sub.add_argument("--rows", type=int, default=50, help="how many rows to print")
    for sub, jobs in (
        (add_command("follow-loads", _run_stream_loads, "lake"), _RAW_STORE_JOBS),
        (add_command("follow-inbox", _run_stream_inbox, "inbox", "lake"), _INBOX_JOBS),
    ):
        sub.add_argument("--job", choices=jobs, required=True)
        sub.add_argument(
            "--every", help="such as '5 minutes'; without it, catch up and stop"
        )
    add_command("superseded", _run_list_superseded, "lake")
    return parser
