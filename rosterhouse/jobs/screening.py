"""A merge that validates only incoming changes and holds back those that violate a constraint.

As with database constraints, existing rows are not revalidated, and a rejected change leaves the
current version open. Cost scales with the number of changes, as does the later refresh of marts and
checks. Use ``jobs.constrained`` to clean a whole warehouse; this job prevents new violations.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from rosterhouse.functions.times import EPOCH, OPEN_END_DATE
from rosterhouse.jobs.constrained import RULES, count_rejections
from rosterhouse.jobs.merge import prepare_merge_sources, filter_merge_candidates
from rosterhouse.model import TABLES, TableSpec
from rosterhouse.operators import scd
from rosterhouse.operators.conform import union_all, union_named
from rosterhouse.operators.constraints import QualityError
from rosterhouse.operators.integrity import (
    NotNull,
    ParentLookup,
    ForeignKey,
    Rule,
    ValidationSplit,
    Unique,
    NoExistingKey,
    enforce_constraints,
    topological_levels,
)
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.runtime import map_concurrently, materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import Warehouse


def merge_screened(
    lake: Lake, players: DataFrame | None = None, strict: bool = False
) -> None:
    """Merge the changes from the latest staged snapshot that satisfy the constraints.

    Rejected changes, and those that depend on them, go to ``warehouse.held`` with the first rule
    they violated. Every merge retries them for as long as they remain in the staged snapshot.
    ``players`` limits the comparison, as in ``merge_staged``.

    All tables are validated before any is written, so with ``strict``, a rejection raises
    ``QualityError`` and leaves them unchanged. Tables are then published individually, parents
    first, so an interrupted job writes no orphans and is safe to rerun.
    """
    staged = lake.staging.newest()
    warehouse = lake.warehouse
    incoming = prepare_merge_sources(staged, lake)
    snapshot_ts = staged.snapshot_ts or EPOCH
    results: dict[str, ValidationSplit] = {}

    def validate_changes(name: str) -> ValidationSplit:
        candidates, scope = filter_merge_candidates(
            name, incoming[name], players, warehouse
        )
        changes = materialize(
            warehouse.find_changes(name, candidates, snapshot_ts, scope)
        )
        accepted = scd.accepted_changes(changes)
        rules = _build_change_rules(accepted, TABLES[name], warehouse, snapshot_ts)
        valid, rejected = enforce_constraints(
            accepted, rules, _get_parent_keys(accepted, name, results, warehouse)
        )
        out_of_order = changes.where(col("change_type") == scd.REJECTED)
        return ValidationSplit(valid.unionByName(out_of_order), rejected)

    def publish(name: str) -> None:
        # Apply changes first, so a player stays listed as held until their rows are written.
        warehouse.apply_changes(name, results[name].kept)
        warehouse.held(name).replace(
            results[name].refused.to(warehouse.held(name).schema())
        )

    for level in topological_levels(RULES):
        results |= zip(level, map_concurrently(lake.spark, validate_changes, level))
    if strict and (
        counts := count_rejections({n: result.refused for n, result in results.items()})
    ):
        raise QualityError("the staged snapshot", counts)
    for level in topological_levels(RULES):
        map_concurrently(lake.spark, publish, level)


def build_screening_report(warehouse: Warehouse) -> DataFrame:
    """List each change found by the screened merge just run, with any ``rule`` that rejected it.

    ``row_key`` contains the row's non-null key values, joined by ``/``.
    """

    def build_table_report(spec: TableSpec) -> DataFrame:
        changes = union_all(
            [warehouse.changes(spec.name), warehouse.held(spec.name).read()]
        )
        return changes.select(
            concat_ws("/", *spec.keys).alias("row_key"), "change_type", "rule"
        )

    return union_named(
        {name: build_table_report(spec) for name, spec in TABLES.items()}
    )


def _build_change_rules(
    changes: DataFrame, spec: TableSpec, warehouse: Warehouse, snapshot_ts: datetime
) -> list[Rule]:
    """Convert a table's constraints into rules on ``changes``, which has at most one row per key."""
    if not spec.keeps_history:
        return [rule for rule in RULES[spec.name] if not isinstance(rule, Unique)]
    # The timestamp filters let the scan use Parquet statistics to skip versions closed earlier.
    versions = warehouse.read(spec.name)
    keys = list(spec.keys)
    end = col("end_date")
    starting = versions.where(col("start_date") == lit(snapshot_ts))
    changed_keys = broadcast_if_small(
        changes.where(col("change_type") == scd.CHANGED).select(keys)
    )
    ending = versions.where(end.isin(lit(snapshot_ts), lit(OPEN_END_DATE))).join(
        changed_keys, keys, "left_semi"
    )
    return [
        NotNull(spec.keys),
        NoExistingKey("unique_tag_start", spec.keys, starting),
        NoExistingKey(
            "unique_tag_end", spec.keys, ending.groupBy(keys).count().where("count > 1")
        ),
        *(rule for rule in RULES[spec.name] if isinstance(rule, ForeignKey)),
    ]


def _get_parent_keys(
    changes: DataFrame,
    name: str,
    results: Mapping[str, ValidationSplit],
    warehouse: Warehouse,
) -> ParentLookup:
    """Return a lookup of each parent's incoming keys and the stored keys ``changes`` references."""
    foreign_keys = {
        rule.parent: rule for rule in RULES[name] if isinstance(rule, ForeignKey)
    }

    def lookup_keys(parent: str) -> DataFrame:
        key = foreign_keys[parent].parent_column
        referenced_keys = (
            changes.select(col(foreign_keys[parent].column).alias(key))
            .dropna()
            .distinct()
        )
        incoming_keys = scd.accepted_changes(results[parent].kept).select(key)
        return incoming_keys.union(
            warehouse.known_keys(parent, referenced_keys.exceptAll(incoming_keys))
        )

    return lookup_keys
