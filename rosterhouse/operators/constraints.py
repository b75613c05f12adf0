"""Checks for database constraints that file storage does not enforce. Each returns violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.operators.joins import join_null_safe
from rosterhouse.operators.ordering import with_neighbours


class QualityError(RuntimeError):
    """Data quality checks failed. ``counts`` maps each failed check to its violation count."""

    def __init__(self, subject: str, counts: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{name} ({count})" for name, count in sorted(counts.items())
        )
        super().__init__(f"{subject} failed its checks: {summary}")
        self.counts = dict(counts)


def raise_on_violations(
    violations: DataFrame, subject: str, check_column: str = "rule"
) -> None:
    """Raise ``QualityError`` if there are violations, listing their counts by ``check_column``."""
    counts = dict(violations.groupBy(check_column).count().collect())
    if counts:
        raise QualityError(subject, counts)


def find_negative_values(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a violation (``column_name``, ``bad_value``) per negative value. Nulls pass."""
    invalid_rows = rows.where(" OR ".join(f"`{name}` < 0" for name in columns))
    unpivoted = invalid_rows.unpivot(
        list(id_columns), list(columns), "column_name", "bad_value"
    )
    return unpivoted.where("bad_value < 0")


def find_duplicates(
    rows: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return groups of duplicates on ``columns``, with ``row_count`` and any ``extra_aggs``.

    As with a SQL UNIQUE constraint, a row with a null in any of these columns is never a duplicate.
    """
    groups = rows.dropna(subset=list(columns)).groupBy(*columns)
    return groups.agg(*extra_aggs, F.count("*").alias("row_count")).where(
        "row_count > 1"
    )


def find_key_violations(
    rows: DataFrame,
    primary_key: Sequence[str],
    not_null: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return primary key and NOT NULL violations as ``rule``, any ``extra_aggs`` and ``row_count``.

    There is one ``primary_key`` violation per duplicate key, treating nulls as equal, and one
    ``not_null_{column}`` violation per column that contains nulls.
    """
    aggs = [*extra_aggs, F.count("*").alias("row_count")]
    key_counts = rows.groupBy(lit("primary_key").alias("rule"), *primary_key).agg(*aggs)
    null_rule = _explode_matching_names(
        {f"not_null_{name}": isnull(name) for name in not_null}
    )
    null_counts = rows.withColumn("rule", null_rule).groupBy("rule").agg(*aggs)
    return key_counts.where("row_count > 1").drop(*primary_key).unionByName(null_counts)


def has_invalid_interval() -> Column:
    """Return whether a version ends at or before its start."""
    return col("end_date") <= col("start_date")


def find_interval_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row (``id``, keys, ``problem``) per validity interval violation in ``history``.

    Each key's versions are ordered by start date, then id. The problems are ``null_end``,
    ``bad_dates``, a ``gap`` before or an ``overlap`` with the next version, and ``last_not_open``.
    """
    versions = history.select("id", *keys, "start_date", "end_date")
    # Versions with the same start date succeed each other at that instant, so only distinct start
    # dates need sorting, regardless of how many duplicates were inserted.
    starts = versions.groupBy(*keys, "start_date").agg(F.max("id").alias("_last_id"))
    versions_with_next = join_null_safe(
        versions,
        with_neighbours(starts, keys, "start_date"),
        [*keys, "start_date"],
        "left",
    )
    end = col("end_date")
    next_start = expr("if(id < _last_id, start_date, following.start_date)")
    problem = _explode_matching_names(
        {
            "null_end": end.isNull(),
            "bad_dates": has_invalid_interval(),
            "gap": end < next_start,
            "overlap": end > next_start,
            "last_not_open": next_start.isNull() & (end != lit(OPEN_END_DATE)),
        }
    )
    return versions_with_next.select("id", *keys, problem.alias("problem"))


def count_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Check referential integrity and return one row of counts.

    ``checked_rows`` counts non-null foreign keys, ``orphan_rows`` those without a parent, and
    ``missing_keys`` their distinct values. Both sides are reduced to distinct keys before the join,
    so a heavily referenced parent causes no skew.
    """
    child_counts = (
        child.select(col(foreign_key).alias("key")).dropna().groupBy("key").count()
    )
    parent_keys = parent.select(
        col(parent_key).alias("key"), lit(True).alias("known")
    ).distinct()
    return child_counts.join(parent_keys, "key", "left").selectExpr(
        "coalesce(sum(count), 0) AS checked_rows",
        "coalesce(sum(count) FILTER (WHERE known IS NULL), 0) AS orphan_rows",
        "count_if(known IS NULL) AS missing_keys",
    )


def _explode_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row per name whose condition is true."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return explode(array_compact(names))
