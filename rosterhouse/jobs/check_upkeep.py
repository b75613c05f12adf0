"""Incremental data quality checks on the history tables, avoiding a full recheck after each merge.

History grows every hour, but a merge changes only a few tags. Each report records the warehouse
state it was computed from. A single scan of each table selects the versions of tags changed since
then; all checks share that subset, and nothing else is shuffled.
"""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterhouse.model import CLAN, PLAYER
from rosterhouse.operators.conform import union_named
from rosterhouse.operators.joins import broadcast_if_small
from rosterhouse.plans import quality
from rosterhouse.runtime import map_concurrently, materialize
from rosterhouse.sources.lake import Lake

# Each check is paired with a SQL predicate selecting the findings that depend on a single tag. The
# rest concern duplicate ids and null keys, which a merge can neither introduce nor fix.
_CHECKS = {
    "anomalies": (quality.anomalies, "true"),
    "broken_intervals": (quality.broken_intervals, "true"),
    "broken_constraints": (
        quality.broken_constraints,
        "startswith(rule, 'unique_tag')",
    ),
}


class HistoryFindings(NamedTuple):
    """The saved ``reports`` keyed by name, and the ``checked`` row versions keyed by table."""

    reports: dict[str, DataFrame]
    checked: dict[str, DataFrame]


def update_history_reports(lake: Lake) -> HistoryFindings:
    """Incrementally update the value, interval and key reports for clans and players.

    The result matches a full check of all versions. Falls back to a full check if the reports are
    new, the changes since the last run are unknown, or a run stopped between report writes.
    """
    warehouse = lake.warehouse
    reports = {name: lake.report(name) for name in _CHECKS}
    states = {spec.name: warehouse.state(spec.name) for spec in (CLAN, PLAYER)}
    # An adopted table is unversioned, so changes to it cannot be detected.
    label = (
        json.dumps(states) if all(state.version for state in states.values()) else None
    )
    previous_label, *other_labels = {
        report.versions.latest().label for report in reports.values()
    }
    backlog = None if other_labels else warehouse.backlog(previous_label)
    changed_tags = (
        {name: changes.select("tag") for name, changes in backlog.changes.items()}
        if backlog
        else {}
    )

    def read_rows_to_check(name: str) -> DataFrame:
        if not changed_tags:
            return warehouse.read(name)
        tags = broadcast_if_small(changed_tags[name])
        return materialize(warehouse.read(name).join(tags, "tag", "left_semi"))

    def update_report(name: str) -> DataFrame:
        check, per_tag_filter = _CHECKS[name]
        findings = check(rows_to_check)
        if changed_tags:
            findings = _merge_previous_findings(
                findings, reports[name].read(), changed_tags, per_tag_filter
            )
        return reports[name].replace(findings, label)

    rows_to_check = dict(
        zip(states, map_concurrently(lake.spark, read_rows_to_check, states))
    )
    return HistoryFindings(
        dict(zip(_CHECKS, map_concurrently(lake.spark, update_report, _CHECKS))),
        rows_to_check,
    )


def _merge_previous_findings(
    new_findings: DataFrame,
    previous_findings: DataFrame,
    changed_tags: Mapping[str, DataFrame],
    per_tag_filter: str,
) -> DataFrame:
    unchanged_findings = previous_findings.where(per_tag_filter).join(
        union_named(changed_tags), ["table_name", "tag"], "left_anti"
    )
    cross_tag_findings = previous_findings.where(f"NOT {per_tag_filter}")
    return (
        new_findings.where(per_tag_filter)
        .unionByName(unchanged_findings)
        .unionByName(cross_tag_findings)
    )
