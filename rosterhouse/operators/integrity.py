"""Integrity constraints, enforced by rules that split rows into valid and rejected sets.

Rules run in order, each on the rows that passed the previous ones. Parent tables are processed
first, so a row is also rejected when all of its matching parent rows are rejected.

A rule first finds the violating keys using only its own columns. These are usually few enough to
broadcast, so the full rows are not shuffled. A rule with no violations skips the join.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, isnull, lit, struct

from rosterhouse.operators.conform import union_all
from rosterhouse.operators.joins import broadcast_if_small, join_summary
from rosterhouse.operators.ranges import explode_range
from rosterhouse.runtime import checkpoint

# Returns the valid rows of a table, given its name.
ParentLookup = Callable[[str], DataFrame]


class ValidationSplit(NamedTuple):
    """Valid and rejected rows. Every input row is in exactly one of the two."""

    kept: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class NotNull:
    """Rejects rows with a null in any of ``columns``."""

    columns: tuple[str, ...]
    name: str = "not_null"

    def split(self, rows: DataFrame, parent_lookup: ParentLookup) -> ValidationSplit:
        has_null = array_contains(array(*map(isnull, self.columns)), True)
        return ValidationSplit(rows.where(~has_null), rows.where(has_null))


@dataclass(frozen=True)
class Unique:
    """Rejects duplicates on ``columns``, keeping the row with the highest ``prefer`` values.

    Ties go to the greatest row across all columns, and one copy of identical rows is kept. As in
    SQL, a row with a null in ``columns`` is never a duplicate.
    """

    name: str
    columns: tuple[str, ...]
    prefer: tuple[str, ...] = ()

    def split(self, rows: DataFrame, parent_lookup: ParentLookup) -> ValidationSplit:
        keys = list(self.columns)
        key_counts = (
            rows.dropna(subset=keys).groupBy(keys).agg(count("*").alias("_rows"))
        )
        duplicate_keys = checkpoint(key_counts.where("_rows > 1").select(keys))
        if duplicate_keys.isEmpty():
            return ValidationSplit(rows, rows.limit(0))

        unique_rows, duplicates = _split_violations(rows, duplicate_keys)
        sort_key = struct(*self.prefer, struct(*rows.columns).alias("_row"))
        candidates = duplicates.groupBy(rows.columns).agg(count("*").alias("_copies"))
        max_per_key = candidates.groupBy(keys).agg(F.max(sort_key).alias("_best"))
        joined = join_summary(candidates, max_per_key, keys, "inner")
        copies = explode_range(joined, lit(1), col("_copies"), "_copy")
        is_retained = (sort_key == col("_best")) & (col("_copy") == 1)
        flagged = checkpoint(copies.select(*rows.columns, is_retained.alias("_stays")))
        retained, rejected = (
            flagged.where(predicate).drop("_stays")
            for predicate in ("_stays", "NOT _stays")
        )
        return ValidationSplit(unique_rows.unionByName(retained), rejected)


@dataclass(frozen=True)
class NoExistingKey:
    """Rejects rows that match a row of ``taken`` on ``columns``. Nulls never match."""

    name: str
    columns: tuple[str, ...]
    taken: DataFrame

    def split(self, rows: DataFrame, parent_lookup: ParentLookup) -> ValidationSplit:
        return _split_violations(rows, self.taken.select(*self.columns).distinct())


@dataclass(frozen=True)
class ForeignKey:
    """Rejects rows whose non-null ``column`` has no match in ``parent_column`` of ``parent``."""

    name: str
    column: str
    parent: str
    parent_column: str

    def split(self, rows: DataFrame, parent_lookup: ParentLookup) -> ValidationSplit:
        child_keys = rows.select(self.column).dropna().distinct()
        parent_keys = (
            parent_lookup(self.parent)
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        # Force a sort-merge join: a table's full key set can be large even if its files are small.
        parent_keys = parent_keys.withColumn("_known", lit(True)).hint("merge")
        # An anti-join would be pushed below the distinct and shuffle every child row.
        joined = child_keys.join(parent_keys, self.column, "left")
        orphan_keys = checkpoint(joined.where("_known IS NULL").select(self.column))
        return (
            ValidationSplit(rows, rows.limit(0))
            if orphan_keys.isEmpty()
            else _split_violations(rows, orphan_keys)
        )


Rule = NotNull | Unique | NoExistingKey | ForeignKey


def enforce_constraints(
    rows: DataFrame, rules: Sequence[Rule], parent_lookup: ParentLookup
) -> ValidationSplit:
    """Split ``rows`` into valid rows and rejected rows tagged with the first ``rule`` violated.

    Each rule reads ``rows`` again, so it should be materialized.
    """
    rejected_dfs = [rows.limit(0).withColumn("rule", lit(""))]
    for rule in rules:
        rows, rejected = rule.split(rows, parent_lookup)
        rejected_dfs.append(rejected.withColumn("rule", lit(rule.name)))
    return ValidationSplit(rows, union_all(rejected_dfs))


def topological_levels(
    rules_by_table: Mapping[str, Sequence[Rule]],
) -> Iterator[list[str]]:
    """Yield tables in levels that reference only earlier levels. A cycle raises ``CycleError``."""
    sorter = TopologicalSorter(
        {
            table: [rule.parent for rule in rules if isinstance(rule, ForeignKey)]
            for table, rules in rules_by_table.items()
        }
    )
    sorter.prepare()
    while level := sorted(sorter.get_ready()):
        yield level
        sorter.done(*level)


def _split_violations(rows: DataFrame, violating_keys: DataFrame) -> ValidationSplit:
    hinted_keys = broadcast_if_small(violating_keys)
    splits = (
        rows.join(hinted_keys, violating_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return ValidationSplit(*(df.select(rows.columns) for df in splits))
