"""Warehouse data quality checks. ``tables`` always maps warehouse table names to DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from rosterhouse.model import (
    CLAN,
    FOREIGN_KEYS,
    PLAYER,
    SNAPSHOT_KEY,
    Snapshots,
    TableSpec,
)
from rosterhouse.operators import constraints
from rosterhouse.operators.conform import union_all, union_named
from rosterhouse.runtime import create_literal_df

# Count and level columns that must be non-negative.
NON_NEGATIVE = {"clan": ("members_count", "war_wins"), "player": ("townhall_level",)}

_MARK = StructType().add("check_name", "string").add("weight", "double")


def anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find open or closed versions with a negative value in a ``NON_NEGATIVE`` column."""
    return _check_history_tables(
        tables,
        lambda rows, spec: constraints.find_negative_values(
            rows, ["id", *spec.keys], NON_NEGATIVE[spec.name]
        ),
    )


def broken_intervals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find validity intervals that are empty, reversed, unbounded or not adjacent to the next."""
    return _check_history_tables(
        tables, lambda rows, spec: constraints.find_interval_violations(rows, spec.keys)
    )


def broken_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``constraint_findings`` on both history tables."""
    return _check_history_tables(tables, constraint_findings)


def constraint_findings(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a ``rule`` and ``row_count`` for each key, not-null or unique constraint violation.

    Versions of a tag must have unique start dates and unique end dates, which rules out two open
    versions. Findings for history tables also include the tag and the first and last id involved.
    """
    if not spec.keeps_history:
        required = [key for key in spec.keys if key not in spec.nullable_keys]
        return constraints.find_key_violations(rows, spec.keys, required)
    id_aggs = (F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    duplicates_by_rule = {
        rule: constraints.find_duplicates(rows, [*spec.keys, date_col], *id_aggs).drop(
            date_col
        )
        for rule, date_col in (
            ("unique_tag_start", "start_date"),
            ("unique_tag_end", "end_date"),
        )
    }
    key_aggs = (F.min(key).alias(key) for key in spec.keys)
    key_violations = constraints.find_key_violations(
        rows, ["id"], ["id", *spec.keys, "start_date"], *key_aggs, *id_aggs
    )
    return union_named(duplicates_by_rule, "rule").unionByName(key_violations)


def orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, ...]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the child rows with no matching parent for each foreign key."""
    return union_all(
        constraints.count_orphans(
            tables[child], column, tables[parent], parent_column
        ).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent, parent_column in foreign_keys
    )


def history_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``check_name``, ``measure`` and ``passed`` for each value and history check.

    Every check runs, even if others fail.
    """

    def count_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
        row_checks = rows.agg(
            *(
                count_if(col(c) < 0).alias(f"negative_{c}")
                for c in NON_NEGATIVE[spec.name]
            ),
            count_if(constraints.has_invalid_interval()).alias(
                f"{spec.name}_bad_dates"
            ),
        )
        duplicate_starts = constraints.find_duplicates(
            rows, [*spec.keys, "start_date"]
        ).agg(count("*").alias(f"{spec.name}_duplicate_starts"))
        return union_all(map(as_checks, (row_checks, duplicate_starts)))

    counts = _check_history_tables(tables, count_violations)
    return counts.selectExpr("check_name", "measure", "measure = 0 AS passed")


def findings_report(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Report on all checks, including those in ``history_report``, from stored ``findings``.

    ``findings`` holds the results of ``anomalies``, ``broken_intervals``, ``broken_constraints``
    and ``orphans``, keyed by name. The warehouse tables are not rescanned.
    """
    check_names = [
        *(
            f"negative_{column}"
            for columns in NON_NEGATIVE.values()
            for column in columns
        ),
        *map("_".join, product(NON_NEGATIVE, ("bad_dates", "duplicate_starts"))),
        "broken_intervals",
        "broken_constraints",
    ]
    bad_dates = findings["broken_intervals"].where("problem = 'bad_dates'")
    duplicate_starts = findings["broken_constraints"].where("rule = 'unique_tag_start'")
    orphan_check = "concat_ws('_', 'orphan', child_table, child_column)"
    violation_counts = [
        create_literal_df(
            bad_dates.sparkSession, [(name, 0.0) for name in check_names], _MARK
        ),
        findings["anomalies"].selectExpr("'negative_' || column_name", "1"),
        bad_dates.selectExpr("table_name || '_bad_dates'", "1"),
        duplicate_starts.selectExpr("table_name || '_duplicate_starts'", "1"),
        findings["broken_intervals"].selectExpr("'broken_intervals'", "1"),
        findings["broken_constraints"].selectExpr("'broken_constraints'", "1"),
        findings["orphans"].selectExpr(orphan_check, "orphan_rows"),
    ]
    checks = union_all(df.toDF(*_MARK.names) for df in violation_counts).groupBy(
        "check_name"
    )
    return checks.agg(
        F.expr("sum(weight) AS measure"), F.expr("sum(weight) = 0 AS passed")
    )


def findings_by_tag(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``findings`` by ``problem`` for each clan or player, to show what needs fixing.

    Uses the results of ``anomalies``, ``broken_intervals`` and ``broken_constraints``.
    """
    problem_exprs = {
        "anomalies": "'negative_' || column_name",
        "broken_intervals": "problem",
        "broken_constraints": "rule",
    }
    all_findings = union_all(
        findings[name].selectExpr("table_name", "tag", f"{expr} AS problem")
        for name, expr in problem_exprs.items()
    )
    return all_findings.groupBy(all_findings.columns).agg(count("*").alias("findings"))


def as_checks(figures: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into one (``check_name``, ``measure``) row per column."""
    checks = figures.unpivot([], figures.columns, "check_name", "measure")
    return checks.withColumn("measure", col("measure").cast("double"))


def incomplete_snapshots(snapshots: Snapshots) -> DataFrame:
    """Find snapshots whose ``landed`` member count does not match the ``declared`` count."""
    declared = snapshots.clans.groupBy(SNAPSHOT_KEY).agg(
        F.max("members").alias("declared"), count("*").alias("records")
    )
    landed = snapshots.members.groupBy(SNAPSHOT_KEY).agg(
        count_distinct("tag").alias("landed")
    )
    problem_expr = """CASE
        WHEN records IS NULL THEN 'no_clan_record'
        WHEN declared IS NULL THEN 'no_count'
        WHEN landed < declared THEN 'too_few'
        WHEN landed > declared THEN 'too_many' END AS problem"""
    return (
        declared.join(landed, SNAPSHOT_KEY, "full")
        .fillna({"landed": 0})
        .selectExpr(*SNAPSHOT_KEY, "declared", "landed", problem_expr)
        .where("problem IS NOT NULL")
    )


def _check_history_tables(
    tables: Mapping[str, DataFrame], check: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_named(
        {spec.name: check(tables[spec.name], spec) for spec in (CLAN, PLAYER)}
    )
