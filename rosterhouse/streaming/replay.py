"""Replay stored tables through a streaming job in their original arrival order.

This backfills a new job with historical data. The job is restarted for each batch, so it resumes
from its persisted state, as it would after any restart.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from rosterhouse.model import Snapshots
from rosterhouse.operators.conform import union_all
from rosterhouse.plans import snapshots
from rosterhouse.runtime import map_concurrently
from rosterhouse.streaming.job import InboxJob
from rosterhouse.streaming.loads import RawStoreJob


def replay_rows(
    job: InboxJob,
    tables: Mapping[str, DataFrame],
    arrival_column: str,
    num_batches: int = 3,
) -> DataFrame:
    """Replay ``tables`` into the job's inbox in ``arrival_column`` order and return its result."""

    def write_batch(batch_filter: Column) -> None:
        def write_table(name: str) -> None:
            rows = tables[name].where(batch_filter).select(*job.reads[name])
            rows.write.mode("append").parquet(f"{job.inbox}/{name}")

        map_concurrently(job.spark, write_table, tables)

    arrivals = union_all(rows.select(arrival_column) for rows in tables.values())
    for batch_filter in _build_range_filters(arrivals, arrival_column, num_batches):
        write_batch(batch_filter)
        job.catch_up()
    return job.result()


def replay_runs(job: RawStoreJob, raw: Snapshots, num_batches: int = 2) -> None:
    """Replay ``raw`` into the job's raw store chronologically, in loads of complete runs."""
    for batch_filter in _build_range_filters(raw.clans, "snapshot_ts", num_batches):
        job.lake.raw.copy(snapshots.where(raw, batch_filter))
        job.catch_up()


def _build_range_filters(
    rows: DataFrame, column_name: str, num_ranges: int
) -> list[Column]:
    """Return up to ``num_ranges`` ascending range predicates that split the rows about evenly."""
    column = col(column_name)
    fractions = [i / num_ranges for i in range(num_ranges)]
    quantiles = (
        rows.agg(percentile_approx(column.cast("bigint"), fractions)).first()[0] or []
    )
    bounds = [
        lit(q).cast(rows.schema[column_name].dataType)
        for q in sorted(set(quantiles))[1:]
    ]
    bound_filters = [lit(True), *(column >= bound for bound in bounds), lit(False)]
    return [ge_lower & ~ge_upper for ge_lower, ge_upper in pairwise(bound_filters)]
