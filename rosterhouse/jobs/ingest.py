"""Load landed API responses into any of the three raw stores.

Every load writes two reports to the lake: ``rejected_responses`` lists invalid responses with their
bodies, and ``failed_crawls`` lists crawls that stored no data, with the reason.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterhouse.functions.times import to_utc_date
from rosterhouse.model import DATE, STRING, TIMESTAMP, Snapshots, struct_type
from rosterhouse.operators import flatten
from rosterhouse.operators.conform import conform_to_schema
from rosterhouse.plans import crawl, documents, snapshots
from rosterhouse.runtime import (
    checkpoint,
    map_concurrently,
    create_literal_df,
    materialize,
    run_concurrently,
)
from rosterhouse.sources.lake import Lake

# Metadata columns that each flat table has in addition to its payload columns.
_METADATA_SCHEMAS = {
    "clan": struct_type(clan_tag=STRING, snapshot_ts=TIMESTAMP, run_date=DATE),
    "member": struct_type(
        clan_tag=STRING, member_tag=STRING, snapshot_ts=TIMESTAMP, run_date=DATE
    ),
}


def validate_responses(
    responses_df: DataFrame, lake: Lake, top_clans: int = crawl.TOP_CLANS
) -> DataFrame:
    """Validate every response, report the rejected ones, and return all validation results."""
    inspected_df = checkpoint(
        crawl.inspect_responses(responses_df, top_clans).drop("payload")
    )
    _write_rejected_responses(inspected_df, lake)
    return inspected_df


def extract_crawled_entities(
    responses_df: DataFrame, lake: Lake, top_clans: int = crawl.TOP_CLANS
) -> DataFrame:
    """Write the failure reports and return the clans and members of the complete crawls."""
    return load_responses(responses_df, lake, lambda entities, _: entities, top_clans)


def load_responses[R](
    responses_df: DataFrame,
    lake: Lake,
    load_fn: Callable[[DataFrame, Lake], R],
    top_clans: int = crawl.TOP_CLANS,
) -> R:
    """Run one of the ``load_`` jobs on the complete crawls and report failed ones concurrently."""
    inspected_df = materialize(crawl.inspect_responses(responses_df, top_clans))
    routes, _ = run_concurrently(
        lake.spark,
        lambda: crawl.build_crawl_routes(inspected_df),
        lambda: _write_rejected_responses(inspected_df, lake),
    )
    result, _ = run_concurrently(
        lake.spark,
        lambda: load_fn(crawl.entities(inspected_df, routes), lake),
        lambda: lake.report("failed_crawls").replace(crawl.find_failed_crawls(routes)),
    )
    return result


def load_raw_store(entities: DataFrame, lake: Lake, label: str | None = None) -> None:
    """Write crawled entities as one load of nested snapshots; ``label`` identifies their source."""
    lake.raw.write(crawl.to_snapshots(entities), label)


def import_documents(collection_df: DataFrame, lake: Lake) -> None:
    """Write the clans and members of a document collection as one load of nested snapshots."""
    load_raw_store(documents.entities(collection_df), lake)


def load_documents(entities: DataFrame, lake: Lake) -> DataFrame:
    """Append crawled entities to the document collection and return them with their ids."""
    return lake.documents.append(crawl.to_documents(entities))


def create_wide_tables(payloads_df: DataFrame, lake: Lake) -> DataFrame:
    """Infer the columns for each ``kind``, create missing flat tables, and return the columns."""
    inferred_df = flatten.infer_columns(payloads_df, ["kind"])
    columns = inferred_df.collect()
    for kind, metadata_schema in _METADATA_SCHEMAS.items():
        lake.wide(kind).create(
            flatten.table_schema(
                (c for c in columns if c.kind == kind), metadata_schema
            )
        )
    return create_literal_df(lake.spark, columns, inferred_df.schema)


def load_wide_tables(entities: DataFrame, lake: Lake) -> None:
    """Load crawled entities into the flat tables, inferring their schemas on the first load."""
    dated_df = entities.withColumns(
        {"member_tag": col("tag"), "run_date": to_utc_date("snapshot_ts")}
    )

    def select_daily_snapshots() -> _LatestDailySnapshots:
        cells_df = flatten.with_cells(dated_df)
        return _LatestDailySnapshots(
            Snapshots(*(cells_df.where(f"kind = '{k}'") for k in _METADATA_SCHEMAS)),
            lake,
        )

    def create_if_missing() -> None:
        if not all(lake.wide(kind).exists() for kind in _METADATA_SCHEMAS):
            create_wide_tables(dated_df, lake)

    def flatten_payloads(cells_df: DataFrame, kind: str) -> DataFrame:
        return flatten.payload_rows(
            cells_df, lake.wide(kind).schema(), _METADATA_SCHEMAS[kind].names
        )

    daily_snapshots, _ = run_concurrently(
        lake.spark, select_daily_snapshots, create_if_missing
    )
    daily_snapshots.write(daily_snapshots.incoming, flatten_payloads)


def flatten_snapshots(nested_df: DataFrame) -> DataFrame:
    """Serialize the nested columns of typed snapshot rows to JSON and add ``run_date``."""
    return flatten.encode_columns(nested_df).withColumn(
        "run_date", to_utc_date("snapshot_ts")
    )


def copy_to_wide_tables(nested: Snapshots, lake: Lake) -> None:
    """Load snapshots that are already typed into the flat tables."""
    dated = Snapshots(
        *(df.withColumn("run_date", to_utc_date("snapshot_ts")) for df in nested)
    )
    daily_snapshots = _LatestDailySnapshots(dated, lake)
    daily_snapshots.write(
        snapshots.deduplicate_snapshots(daily_snapshots.incoming),
        lambda df, _: flatten.encode_columns(df),
    )


def _write_rejected_responses(inspected_df: DataFrame, lake: Lake) -> None:
    lake.report("rejected_responses").replace(crawl.rejected(inspected_df))


class _LatestDailySnapshots:
    """The latest snapshot, stored or ``incoming``, per clan and date of a flat table load.

    Selection uses only timestamps, so superseded snapshots never need to be flattened.
    """

    def __init__(self, incoming: Snapshots, lake: Lake) -> None:
        self._lake, self._dates, stored = lake, [], []
        tables = [lake.wide(kind) for kind in _METADATA_SCHEMAS]
        if all(table.exists() for table in tables) and any(
            table.dates() for table in tables
        ):
            self._dates = snapshots.run_dates(incoming.clans)
            stored.append(
                Snapshots(*(table.read_dates(self._dates) for table in tables))
            )
        latest = snapshots.latest_by_source(*stored, incoming, per=["run_date"])
        *self._stored, self.incoming = latest

    def write(
        self, incoming: Snapshots, flatten_fn: Callable[[DataFrame, str], DataFrame]
    ) -> None:
        """Overwrite the date partitions, applying ``flatten_fn`` to each kind's incoming rows."""
        dfs_by_kind = dict(zip(_METADATA_SCHEMAS, zip(incoming, *self._stored)))

        def write_table(kind: str) -> None:
            table, (df, *stored_dfs) = self._lake.wide(kind), dfs_by_kind[kind]
            df = flatten_fn(df, kind)
            if stored_dfs:
                df = conform_to_schema(df, table.schema()).unionByName(*stored_dfs)
            table.replace_dates(df, self._dates)

        map_concurrently(self._lake.spark, write_table, dfs_by_kind)
