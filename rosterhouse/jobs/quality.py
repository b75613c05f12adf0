"""Run data quality checks, validate tables before publishing, and track sizes across runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rosterhouse.functions.numbers import bytes_to_mib
from rosterhouse.jobs.check_upkeep import update_history_reports
from rosterhouse.jobs.reference_upkeep import update_reference_reports
from rosterhouse.model import BIGINT, STRING, TABLES, TableSpec, struct_type
from rosterhouse.operators import constraints
from rosterhouse.operators.conform import row_counts, union_all, union_named
from rosterhouse.plans import quality, sizes
from rosterhouse.runtime import create_literal_df, materialize, run_concurrently
from rosterhouse.sources.files import FileSystemClient
from rosterhouse.sources.lake import Lake
from rosterhouse.sources.objects import scan_files
from rosterhouse.sources.tables import Table


def check_warehouse(lake: Lake) -> DataFrame:
    """Run all checks, save their findings as reports, and return the ``quality`` summary report.

    The summary has one row per value, history, key and referential integrity check. It also gives
    the size of the latest raw load and the warehouse's growth in MiB; these rows always pass.

    Raises ``FileNotFoundError`` for a missing warehouse, which would otherwise pass every check.
    """
    if not any(lake.warehouse.stored(name).exists() for name in TABLES):
        raise FileNotFoundError(f"there is no warehouse at {lake.path}")
    history, orphans_df = run_concurrently(
        lake.spark,
        lambda: update_history_reports(lake),
        lambda: update_reference_reports(lake).orphans,
    )
    findings = history.reports | {"orphans": orphans_df}
    raw_size_df = _measure_folder_sizes(
        lake, {str(lake.raw.last_load()): lake.raw.versions.folders()[-1:]}, "stamp"
    )
    comparison_df = sizes.growth_over_baseline(
        lake.size_baseline.read(), get_table_sizes(lake), raw_size_df
    )
    summary_dfs = [quality.findings_report(findings), _to_passing_checks(comparison_df)]
    return lake.report("quality").replace(union_all(summary_dfs))


def get_table_sizes(lake: Lake) -> DataFrame:
    """Return ``table_name`` and ``size_mib`` for each warehouse table's current files."""
    folders = {name: lake.warehouse.stored(name).versions.folders() for name in TABLES}
    return _measure_folder_sizes(lake, folders, "table_name")


def save_size_baseline(lake: Lake, label: str | None = None) -> None:
    """Save the warehouse table sizes as the baseline, once per ``label``. Call before a merge."""
    lake.size_baseline.replace(get_table_sizes(lake).coalesce(1), label)


def build_quality_report(
    tables: Mapping[str, DataFrame], listing_df: DataFrame, baseline_df: DataFrame
) -> DataFrame:
    """Return the value and history check results, plus the sizes before and after normalization.

    The sizes have no threshold, so they always pass.
    """
    size_checks_df = _to_passing_checks(sizes.size_comparison(listing_df, baseline_df))
    return quality.history_report(tables).unionByName(size_checks_df)


def require_passed(report_df: DataFrame) -> None:
    """Raise ``QualityError`` listing the failed checks in ``report_df``, if there are any."""
    failed_checks = (
        report_df.where("NOT passed")
        .selectExpr("check_name", "bigint(measure)")
        .collect()
    )
    if failed_checks:
        raise constraints.QualityError("the warehouse", dict(failed_checks))


def validate_and_publish(rows: DataFrame, spec: TableSpec, table: Table) -> DataFrame:
    """Validate ``rows`` against ``spec``, then overwrite ``table`` with them and return it.

    Any constraint violation raises ``QualityError`` and leaves the table unchanged.
    """
    rows = materialize(rows)
    violations_df = quality.constraint_findings(rows, spec).select("rule")
    if spec.keeps_history:
        interval_violations_df = constraints.find_interval_violations(rows, spec.keys)
        violations_df = violations_df.unionByName(
            interval_violations_df.selectExpr("problem AS rule")
        )
    constraints.raise_on_violations(violations_df, spec.name)
    return table.replace(rows)


def compare_sizes(listing_df: DataFrame, lake: Lake) -> DataFrame:
    """Measure growth over the lake's size baseline, then save current sizes as the new baseline."""
    comparison_df = sizes.size_comparison(listing_df, lake.size_baseline.read())
    lake.size_baseline.replace(sizes.table_sizes(listing_df))
    return comparison_df


def profile_tables(locations: Mapping[str, Sequence[str]], lake: Lake) -> DataFrame:
    """Compute ``row_count`` and ``size_mib`` of Parquet tables and save them as the size baseline.

    ``locations`` maps each table to its files or folders. Only file listings and footers are read.
    """
    spark = lake.spark
    # Counting reads no columns, so use a placeholder schema to skip schema inference.
    reader = spark.read.schema("unused int")
    counts_df = row_counts(
        row_count={name: reader.parquet(*paths) for name, paths in locations.items()}
    )
    sizes_df = (
        union_named(
            {name: scan_files(spark, paths) for name, paths in locations.items()}
        )
        .groupBy("table_name")
        .agg(bytes_to_mib(F.sum("length")).cast("double").alias("size_mib"))
    )
    profile_df = counts_df.join(sizes_df, "table_name", "left").fillna(
        {"size_mib": 0.0}
    )
    return lake.size_baseline.replace(profile_df)


def _to_passing_checks(comparison_df: DataFrame) -> DataFrame:
    return quality.as_checks(comparison_df.drop("stamp")).withColumn(
        "passed", lit(True)
    )


def _measure_folder_sizes(
    lake: Lake, folders: Mapping[str, Sequence[str]], name_column: str
) -> DataFrame:
    """Return each name in ``name_column`` with the total ``size_mib`` of its folders."""
    fs = FileSystemClient(lake.spark)
    totals = [(name, sum(map(fs.size, paths))) for name, paths in folders.items()]
    sizes_df = create_literal_df(
        lake.spark, totals, struct_type(**{name_column: STRING}, length=BIGINT)
    )
    return sizes_df.select(
        name_column, bytes_to_mib(col("length")).cast("double").alias("size_mib")
    )
