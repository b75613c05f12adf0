"""Operational metrics: task durations and benchmarks of the raw storage formats."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from time import perf_counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    lit,
    struct,
    to_variant_object,
)

from rosterhouse.functions.numbers import bytes_to_mib
from rosterhouse.functions.paths import build_document_path
from rosterhouse.functions.times import EPOCH
from rosterhouse.jobs import top_players
from rosterhouse.jobs.ingest import flatten_snapshots
from rosterhouse.model import (
    BIGINT,
    DOUBLE,
    SNAPSHOT_KEY,
    STRING,
    Snapshots,
    struct_type,
)
from rosterhouse.operators.dedup import max_timestamp
from rosterhouse.plans import run_log, snapshots
from rosterhouse.runtime import checkpoint, create_literal_df, materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.objects import scan_files

_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_COMPARISON_SCHEMA = struct_type(
    storage_form=STRING,
    size_mib=DOUBLE,
    load_seconds=DOUBLE,
    read_seconds=DOUBLE,
    clans=BIGINT,
    top_trophies=BIGINT,
)


def save_task_percentiles(
    pages_df: DataFrame,
    lake: Lake,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return duration percentiles for the tasks started within ``lookback`` of ``as_of``.

    ``as_of`` defaults to the latest page's fetch time. Non-empty results are saved as JSON under
    ``metrics/task_durations_{as_of}``.
    """
    as_of = as_of or max_timestamp(pages_df, "fetched_at") or EPOCH
    percentiles_df = checkpoint(
        run_log.duration_percentiles(run_log.finished_runs(pages_df), as_of - lookback)
    )
    if not percentiles_df.isEmpty():
        lake.metrics(f"task_durations_{as_of.astimezone(UTC):%Y%m%dT%H%M%SZ}").replace(
            percentiles_df
        )
    return percentiles_df


class _StorageFormat(NamedTuple):
    """A snapshot format's loader, which returns its output folders, and its top-players query."""

    load: Callable[[Snapshots, Lake], list[str]]
    read: Callable[[Lake], DataFrame]


def benchmark_storage_formats(raw: Snapshots, lake: Lake) -> DataFrame:
    """Load the same snapshots into an empty lake in each format and time the top-players query.

    ``clans`` and ``top_trophies`` summarize each query result and must match across formats. The
    formats are timed sequentially from one materialized copy of the input.
    """
    matched = Snapshots(raw.clans, snapshots.members_of(raw.members, raw.clans))
    prepared = Snapshots(*map(materialize, snapshots.deduplicate_snapshots(matched)))
    results = []
    for name, storage_format in _STORAGE_FORMATS.items():
        load_start = perf_counter()
        folders = storage_format.load(prepared, lake)
        load_end = perf_counter()
        summary = storage_format.read(lake).agg(count("*"), F.sum("trophies")).first()
        read_end = perf_counter()
        size_mib = (
            scan_files(lake.spark, folders)
            .agg(bytes_to_mib(F.sum("length")))
            .first()[0]
        )
        results.append(
            (
                name,
                float(size_mib or 0),
                load_end - load_start,
                read_end - load_end,
                *summary,
            )
        )
    return create_literal_df(lake.spark, results, _COMPARISON_SCHEMA)


def _load_nested(prepared: Snapshots, lake: Lake) -> list[str]:
    lake.raw.copy(prepared)
    return lake.raw.versions.folders()


def _load_documents(prepared: Snapshots, lake: Lake) -> list[str]:
    def to_documents(df: DataFrame, member_tag: Column) -> DataFrame:
        # JSON has no timestamp type.
        df = df.withColumn(
            "landed_at", date_format("landed_at", _JSON_TIMESTAMP_FORMAT)
        )
        document = to_variant_object(struct(*df.drop(*SNAPSHOT_KEY).columns))
        path = build_document_path(*SNAPSHOT_KEY, member_tag)
        return df.select(path, document).toDF("path", "document")

    clans_df = to_documents(prepared.clans, lit(None))
    lake.documents.append(
        clans_df.unionByName(to_documents(prepared.members, col("tag")))
    )
    return lake.documents.table.versions.folders()


def _load_flat(prepared: Snapshots, lake: Lake) -> list[str]:
    tables = [lake.wide("clan"), lake.wide("member")]
    for table, df in zip(tables, prepared):
        table.replace_dates(flatten_snapshots(df))
    return [folder for table in tables for folder in table.versions.folders()]


_STORAGE_FORMATS = {
    "nested_files": _StorageFormat(_load_nested, top_players.from_nested_files),
    "documents": _StorageFormat(_load_documents, top_players.from_documents),
    "flat_tables": _StorageFormat(_load_flat, top_players.from_flat_tables),
}
