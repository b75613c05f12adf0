"""Merge job that enforces warehouse constraints and publishes all seven tables atomically."""

from pyspark.sql import DataFrame

from rosterhouse.functions.times import EPOCH
from rosterhouse.jobs.merge import prepare_merge_sources
from rosterhouse.model import FOREIGN_KEYS, TABLES, TableSpec
from rosterhouse.operators.constraints import QualityError
from rosterhouse.operators.integrity import (
    NotNull,
    ForeignKey,
    Rule,
    Unique,
    enforce_constraints,
    topological_levels,
)
from rosterhouse.runtime import map_concurrently, materialize, run_concurrently
from rosterhouse.sources.lake import Lake


def build_constraint_rules(spec: TableSpec) -> list[Rule]:
    """Return a table's constraint rules in evaluation order.

    When versions of a key share a start or end date, the most recently inserted one is kept. A
    closed version still satisfies foreign keys that reference its tag.
    """
    if spec.keeps_history:
        table_rules = [
            NotNull(("id", *spec.keys, "start_date")),
            Unique("primary_key", ("id",)),
            Unique("unique_tag_start", (*spec.keys, "start_date"), prefer=("id",)),
            Unique("unique_tag_end", (*spec.keys, "end_date"), prefer=("id",)),
        ]
    else:
        required_columns = tuple(
            name for name in spec.schema.names if name in (*spec.keys, "name")
        )
        table_rules = [NotNull(required_columns), Unique("primary_key", spec.keys)]
    return table_rules + [
        ForeignKey(f"unknown_{parent}", column, parent, parent_column)
        for child, column, parent, parent_column in FOREIGN_KEYS
        if child == spec.name
    ]


RULES = {name: build_constraint_rules(spec) for name, spec in TABLES.items()}


def merge_constrained(lake: Lake, strict: bool = False) -> None:
    """Merge the latest staged snapshot and publish the rows that satisfy ``RULES``.

    Every row of the merged tables is validated, including existing rows. Invalid rows are written
    in full to the table's quarantine with the rule they violated, unless an earlier run already
    quarantined them. Tables and quarantines are published atomically as a new warehouse edition.

    With ``strict``, any rejected row raises ``QualityError`` instead. The warehouse is unchanged if
    the job fails or is interrupted. Rerunning a completed job is a no-op.
    """
    staged = lake.staging.newest()
    warehouse = lake.warehouse
    if staged.label and staged.label == warehouse.editions.latest().label:
        return
    incoming = prepare_merge_sources(staged, lake)
    rejected_by_table = {}

    with warehouse.next_edition(staged.label) as edition:

        def merge_and_validate(name: str) -> DataFrame:
            detected_df = warehouse.find_changes(
                name, incoming[name], staged.snapshot_ts or EPOCH
            )
            changes_df = edition.change_log(name).replace(detected_df)
            candidates_df = materialize(warehouse.with_changes(name, changes_df))
            valid_df, rejected_df = enforce_constraints(
                candidates_df, RULES[name], edition.read
            )
            previous_quarantine_df = warehouse.quarantine(name).read()
            quarantine_df = previous_quarantine_df.exceptAll(rejected_df).unionByName(
                rejected_df
            )
            run_concurrently(
                lake.spark,
                lambda: edition.restore(name, valid_df),
                lambda: edition.quarantine(name).replace(quarantine_df),
            )
            return rejected_df

        for level in topological_levels(RULES):
            rejected_by_table |= zip(
                level, map_concurrently(lake.spark, merge_and_validate, level)
            )
        if strict and (counts := count_rejections(rejected_by_table)):
            raise QualityError("the merged warehouse", counts)


def count_rejections(rejected_by_table: dict[str, DataFrame]) -> dict[str, int]:
    """Return the number of rejected rows per rule, keyed by ``{table}.{rule}``."""
    return {
        f"{name}.{rule}": count
        for name, rejected_df in rejected_by_table.items()
        for rule, count in rejected_df.groupBy("rule").count().collect()
    }
