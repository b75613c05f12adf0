"""Deduplication operators that select one row per key.

These use aggregations rather than window functions: partial aggregation reduces each task's input
to one row per key before the shuffle, so a heavily skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct, unix_micros

from rosterhouse.functions.times import from_micros
from rosterhouse.operators.joins import split_by_bloom_filter

Order = Sequence[Column | str]


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``. Nulls sort first, and null keys are equal.

    The result contains the keys and the columns listed in ``keep`` (all columns by default).
    """
    return _select_row_per_key(min_by, rows, keys, order_by, keep)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``. See ``keep_first`` for details."""
    return _select_row_per_key(max_by, rows, keys, order_by, keep)


def split_candidate_duplicates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is guaranteed to be unique."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return split_by_bloom_filter(rows, key_counts.where("_rows > 1").select(*keys))


def deduplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows, assuming that rows with equal ``keys`` are identical.

    Only the keys and the candidate duplicates are shuffled. ``rows`` is read several times, so it
    should be materialized.
    """
    candidates, unique_rows = split_candidate_duplicates(rows, keys)
    return unique_rows.unionByName(candidates.dropDuplicates(list(keys)))


def max_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the latest value of a timestamp column in UTC, or ``None`` if there are no rows."""
    return _collect_timestamp(rows, F.max(column))


def min_timestamp(rows: DataFrame, column: str) -> datetime | None:
    """Return the earliest value of a timestamp column in UTC, or ``None`` if there are no rows."""
    return _collect_timestamp(rows, F.min(column))


def _collect_timestamp(rows: DataFrame, aggregate: Column) -> datetime | None:
    micros = rows.agg(unix_micros(aggregate)).first()[0]
    return None if micros is None else from_micros(micros)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    keep: Sequence[str] | None,
) -> DataFrame:
    columns = [
        name for name in rows.columns if keep is None or name in keys or name in keep
    ]
    values = struct(*(name for name in columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_chosen")
    )
    return selected.select(
        *(name if name in keys else f"_chosen.{name}" for name in columns)
    )
