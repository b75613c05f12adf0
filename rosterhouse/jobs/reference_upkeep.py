"""Incrementally maintain orphan counts from each merge, without rescanning the child tables.

A merge never deletes rows or updates a stored foreign key: the foreign key is either part of the
row's key or is written to a new version. A missing parent can therefore only appear in the merge's
changes, and only inserted rows can be new orphans. The large camp and achievement tables are not read.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterhouse.model import FOREIGN_KEYS, TABLES
from rosterhouse.operators import scd
from rosterhouse.plans import references
from rosterhouse.runtime import map_concurrently, materialize
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import Warehouse


class ReferenceFindings(NamedTuple):
    """The persisted ``ledger`` from ``plans.references`` and its ``orphans`` summary."""

    ledger: DataFrame
    orphans: DataFrame


def update_reference_reports(lake: Lake) -> ReferenceFindings:
    """Update the ``references`` and ``orphans`` reports to match the current warehouse state.

    The result equals a full recompute, provided that non-history tables have one row per key.
    Falls back to a full scan if the ledger is new or the changes since its last update are unknown.
    """
    warehouse = lake.warehouse
    report = lake.report("references")
    states = {name: warehouse.state(name) for name in TABLES}
    # An adopted table has no version, so changes to it cannot be detected.
    label = (
        json.dumps(states) if all(state.version for state in states.values()) else None
    )
    previous_label = report.versions.latest().label
    if label is None or label != previous_label:
        if backlog := warehouse.backlog(previous_label):
            entries = _update_reference_counts(
                report.read(), backlog.changes, warehouse
            )
        else:
            entries = _count_references(warehouse.read_all())
        report.replace(references.ledger(dict(zip(FOREIGN_KEYS, entries))), label)
    ledger = report.read()
    orphans = lake.report("orphans").replace(references.orphan_summary(ledger), label)
    return ReferenceFindings(ledger, orphans)


def _count_references(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        references.reconcile_references(
            references.count_references(tables[child], column),
            tables[parent].select(key),
        )
        for child, column, parent, key in FOREIGN_KEYS
    ]


def _update_reference_counts(
    ledger: DataFrame, changes: Mapping[str, DataFrame], warehouse: Warehouse
) -> list[DataFrame]:
    def update_counts(foreign_key: tuple[str, str, str, str]) -> DataFrame:
        child, column, parent, key = foreign_key
        inserted = changes[child]
        if not TABLES[child].keeps_history:
            inserted = inserted.where(col("change_type") == scd.NEW)
        new_counts = materialize(references.count_references(inserted, column))
        entries = ledger.where(
            (col("child_table") == child) & (col("child_column") == column)
        )
        missing_key = col("missing_key").cast(new_counts.schema["key"].dataType)
        previous_counts = entries.select(missing_key.alias("key"), "child_rows")
        lookup_keys = new_counts.join(previous_counts, "key", "left_anti").select(
            col("key").alias(key)
        )
        parent_keys = warehouse.known_keys(parent, lookup_keys).union(
            changes[parent].select(key)
        )
        return references.reconcile_references(
            previous_counts.unionByName(new_counts), parent_keys
        )

    return map_concurrently(warehouse.spark, update_counts, FOREIGN_KEYS)
