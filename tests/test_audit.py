"""Tests for the load audit: finding counts, size metrics and failure isolation between checks."""

import pytest
from pyspark.sql.functions import raise_error

from rosterhouse import cli
from rosterhouse.jobs import audit, staging
from rosterhouse.model import TABLES
from rosterhouse.operators.constraints import QualityError
from rosterhouse.sources.lake import Lake
from tests.builders import clan, item, local_path, member, make_snapshots
from tests.compare import rows


def total_size_mib(folders: list[str], pattern: str = "*.parquet") -> float:
    files = (file for folder in folders for file in local_path(folder).rglob(pattern))
    return round(sum(file.stat().st_size for file in files) / 2**20, 3)


def warehouse_size_mib(lake: Lake) -> float:
    return sum(
        total_size_mib(lake.warehouse.stored(name).versions.folders())
        for name in TABLES
    )


@pytest.fixture(scope="module")
def audited(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    invalid_member = member("#A", 1, "#P", town_hall_level=-1, troops=[item("Hog", 1)])
    snapshots = [
        clan("#A", 0),
        member("#A", 0, "#GONE"),
        clan("#A", 1, members=-1, war_wins=-2),
    ]
    lake.raw.write(make_snapshots(spark, [*snapshots, invalid_member]))
    staging.write_staging_tables(staging.update_latest_snapshots(lake), lake)
    audit.audited_merge(lake)
    return lake


def test_findings_are_counted_and_saved_without_rejecting_rows(audited):
    report = audited.report("audit").read()
    assert rows(report.where("NOT passed")) == [
        ("clan", "anomalies", 2, None, False),
        ("player", "anomalies", 1, None, False),
    ]
    assert report.where("findings = 0").count() == 7
    findings = audited.report("findings/clan_anomalies").read().select("column_name")
    assert rows(findings) == [("members_count",), ("war_wins",)]
    assert audited.warehouse.read("player").count() == 1


def test_rerun_reports_sizes_of_latest_run_and_active_files(spark, audited, capsys):
    assert cli.main(["audit", "--merge", audited.path], spark) == 1
    assert capsys.readouterr().err.endswith(
        "clan.anomalies (2), player.anomalies (1)\n"
    )
    (load_dir,) = audited.raw.versions.folders()
    latest_partition = max(
        folder.name for folder in local_path(load_dir).glob("*/run_hour=*")
    )
    sizes = audited.report("audit").read().where("table_name = 'all' AND passed")
    assert dict(rows(sizes.select("check_name", "size_mib"))) == {
        "before_norm": total_size_mib([load_dir], f"{latest_partition}/*.parquet"),
        "after_norm": pytest.approx(warehouse_size_mib(audited)),
    }


def test_error_in_one_check_does_not_stop_other_checks(audited):
    broken_check = audit.Check(
        lambda tables: tables.read("clan").where(raise_error("x").isNull())
    )
    checks = {
        ("clan", "broken"): broken_check,
        ("clan", "keys"): audit.CHECKS["clan", "keys"],
    }
    report = audit.audit(audited, checks)
    clan_results = report.where("table_name = 'clan'").select(
        "check_name", "findings", "passed"
    )
    assert rows(clan_results) == [("broken", None, False), ("keys", 0, True)]
    with pytest.raises(QualityError, match="clan.broken"):
        audit.require_passed(report)
