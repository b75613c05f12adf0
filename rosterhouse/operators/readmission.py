"""Revalidation of quarantined rows whose missing parents may have arrived late.

Readmission is insert-only. Rows published in the meantime are newer, so they are never replaced
or updated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rosterhouse.functions.times import OPEN_END_DATE
from rosterhouse.model import TableSpec
from rosterhouse.operators.conform import union_all, union_named
from rosterhouse.operators.integrity import (
    ParentLookup,
    ForeignKey,
    ValidationSplit,
    Unique,
    NoExistingKey,
    enforce_constraints,
)
from rosterhouse.operators.joins import join_null_safe
from rosterhouse.operators.ordering import with_neighbours
from rosterhouse.runtime import checkpoint

# Values of the ``outcome`` column.
RELEASED = "released"
REDUNDANT = "redundant"
SUPERSEDED = "superseded"
WAITING = "waiting"


def classify_orphans(
    orphans: DataFrame,
    published: DataFrame,
    spec: TableSpec,
    foreign_keys: Sequence[ForeignKey],
    parent_lookup: ParentLookup,
) -> DataFrame:
    """Return each orphan once, unchanged, with its ``outcome`` and any ``rule`` it violates.

    A row is ``redundant`` if it is already published, ignoring id and end date. Otherwise it is
    ``waiting`` if a parent is still missing, ``superseded`` if a published row or a higher-ranked
    orphan has the same key, and ``released`` if none of these apply. Released history versions
    have their end date in ``ends_at``; an open version is closed at the start of its key's next one.

    ``published`` only needs the rows that share a key with an orphan. Both inputs are read several
    times, so they should be materialized.
    """
    match_columns = [
        *spec.schema.names,
        *(["start_date"] if spec.keeps_history else []),
    ]
    # Force a sort-merge join: this side grows with the quarantine, even if its files look small.
    existing = published.select(match_columns).hint("merge")
    unpublished, redundant = (
        join_null_safe(orphans, existing, match_columns, how)
        for how in ("left_anti", "left_semi")
    )
    eligible, waiting = enforce_constraints(
        checkpoint(unpublished), foreign_keys, parent_lookup
    )
    if spec.keeps_history:
        released, superseded = _resolve_version_conflicts(
            eligible, published, spec.keys
        )
    else:
        released, superseded = _resolve_key_conflicts(
            eligible, published, "primary_key", spec.keys
        )
    outcomes = {
        RELEASED: released,
        REDUNDANT: redundant,
        SUPERSEDED: superseded,
        WAITING: waiting,
    }
    return union_named(outcomes, "outcome")


def _resolve_version_conflicts(
    versions: DataFrame, published: DataFrame, keys: Sequence[str]
) -> ValidationSplit:
    """Derive ``ends_at`` for each version and enforce unique start and end dates per key."""
    start_keys = [*keys, "start_date"]
    end_keys = [*keys, "ends_at"]
    candidates, start_conflicts = _resolve_key_conflicts(
        versions, published, "unique_tag_start", start_keys, "id"
    )
    timeline = (
        candidates.select(start_keys).union(published.select(start_keys)).distinct()
    )
    next_starts = with_neighbours(timeline, keys, "start_date").drop("previous")
    closing_date = when(
        col("end_date") == lit(OPEN_END_DATE), col("following.start_date")
    )
    end_dated = join_null_safe(candidates, next_starts, start_keys, "inner").select(
        *versions.columns, coalesce(closing_date, "end_date").alias("ends_at")
    )
    existing = published.withColumnRenamed("end_date", "ends_at")
    valid, end_conflicts = _resolve_key_conflicts(
        checkpoint(end_dated), existing, "unique_tag_end", end_keys, "id"
    )
    return ValidationSplit(
        valid, union_all([start_conflicts, end_conflicts.drop("ends_at")])
    )


def _resolve_key_conflicts(
    rows: DataFrame,
    existing: DataFrame,
    rule_name: str,
    keys: Sequence[str],
    *tiebreakers: str
) -> ValidationSplit:
    """Keep one row for each key that is not already in ``existing``, and reject the rest."""
    return enforce_constraints(
        rows,
        [
            NoExistingKey(rule_name, tuple(keys), existing),
            Unique(rule_name, tuple(keys), tiebreakers),
        ],
        None,
    )
