"""Load auditing: data quality findings for the merged tables and the load's storage size."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from rosterhouse.functions.numbers import bytes_to_mib
from rosterhouse.jobs.merge import merge_staged
from rosterhouse.jobs.quality import save_size_baseline, get_table_sizes
from rosterhouse.model import (
    BIGINT,
    BOOLEAN,
    CLAN,
    FOREIGN_KEYS,
    PLAYER,
    STRING,
    TableSpec,
    struct_type,
)
from rosterhouse.operators import constraints
from rosterhouse.operators.conform import union_all
from rosterhouse.plans import quality, sizes
from rosterhouse.runtime import map_concurrently, create_literal_df
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.warehouse import Warehouse

_CHECK_RESULT_SCHEMA = struct_type(
    table_name=STRING, check_name=STRING, findings=BIGINT, passed=BOOLEAN
)

_log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A quality check: ``find`` returns violations, and the SQL aggregate ``count`` totals them."""

    find: Callable[[Warehouse], DataFrame]
    count: str = "count(*)"


def _find_anomalies(spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    key_columns = ["id", *spec.keys]
    non_negative_columns = quality.NON_NEGATIVE[spec.name]
    return constraints.find_negative_values(
        warehouse.read(spec.name), key_columns, non_negative_columns
    )


def _find_invalid_intervals(spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    return constraints.find_interval_violations(warehouse.read(spec.name), spec.keys)


def _keys(spec: TableSpec, warehouse: Warehouse) -> DataFrame:
    return quality.constraint_findings(warehouse.read(spec.name), spec)


def _find_orphans(child: str, warehouse: Warehouse) -> DataFrame:
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk[0] == child]
    table_names = {child, *(parent for _, _, parent, _ in foreign_keys)}
    return quality.orphans(
        {name: warehouse.read(name) for name in table_names}, foreign_keys
    )


# Keyed by (table name, check name).
CHECKS = {
    (spec.name, name): Check(partial(find, spec))
    for spec in (CLAN, PLAYER)
    for name, find in (
        ("anomalies", _find_anomalies),
        ("intervals", _find_invalid_intervals),
        ("keys", _keys),
    )
} | {
    (child, "orphans"): Check(partial(_find_orphans, child), "sum(orphan_rows)")
    for child, *_ in FOREIGN_KEYS
}


def audited_merge(lake: Lake) -> DataFrame:
    """Save a table size baseline, merge the latest staged snapshot and return the audit report.

    Findings do not block publishing. A rerun keeps the baseline saved by the first run.
    """
    save_size_baseline(lake, lake.staging.newest().label)
    merge_staged(lake)
    return audit(lake)


def audit(lake: Lake, checks: Mapping[tuple[str, str], Check] = CHECKS) -> DataFrame:
    """Run ``checks`` concurrently, then save and return the ``audit`` report.

    Each check's findings are saved as the report ``findings/{table}_{check}`` and counted during
    the write. A check that fails to run does not stop the others; it gets null ``findings`` and
    ``passed`` set to false. Two extra rows, which always pass, give the ``size_mib`` of the latest
    raw run and of table growth since the baseline.
    """

    def run_check(check_key: tuple[str, str]) -> tuple:
        check = checks[check_key]
        observation = Observation()
        try:
            findings = check.find(lake.warehouse).observe(
                observation, expr(check.count).alias("n")
            )
            lake.report(f"findings/{'_'.join(check_key)}").replace(findings)
        except (PySparkException, Py4JError, OSError):
            _log.exception("the check of %s for %s could not run", *check_key)
            return *check_key, None, False
        return *check_key, observation.get["n"], observation.get["n"] == 0

    results = create_literal_df(
        lake.spark,
        map_concurrently(lake.spark, run_check, checks),
        _CHECK_RESULT_SCHEMA,
    )
    report = union_all([results, _build_size_report(lake)])
    columns = ["table_name", "check_name", "findings", "size_mib", "passed"]
    return lake.report("audit").replace(report.select(columns).coalesce(1))


def require_passed(report: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed checks in an audit report, if there are any."""
    failed = report.where("NOT passed").selectExpr(
        "table_name || '.' || check_name", "findings"
    )
    if counts := dict(failed.collect()):
        raise constraints.QualityError("the warehouse", counts)


def _build_size_report(lake: Lake) -> DataFrame:
    raw_size = lake.raw.last_run_size().select(
        col("snapshot_ts").alias("stamp"),
        bytes_to_mib(col("length")).cast("double").alias("size_mib"),
    )
    comparison = sizes.growth_over_baseline(
        lake.size_baseline.read(), get_table_sizes(lake), raw_size
    )
    return quality.as_checks(comparison.drop("stamp")).selectExpr(
        "'all' AS table_name",
        "check_name",
        "round(measure, 3) AS size_mib",
        "true AS passed",
    )
