"""Test approximations, ML models and measurements against exact results and held-out rows."""

import json
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rosterhouse.jobs import metrics
from rosterhouse.jobs.quality import compare_sizes
from rosterhouse.plans import models
from rosterhouse.plans.run_log import PERCENTILES
from rosterhouse.queries import (
    analytics,
    analytics_sql,
    quality,
    run_log,
    run_log_sql,
    snapshots,
)
from rosterhouse.queries.snapshots_sql import TOP_PLAYER_PER_CLAN
from rosterhouse.sources.inputs import InputTables
from tests.builders import (
    ts_at,
    clan,
    make_df,
    make_input_df,
    item,
    local_path,
    member,
    make_snapshots,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows, run_sql

LATEST_ROWS = """(
    SELECT *, sha256(tag) < '4' AS held_out FROM player_snapshots
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY snapshot_ts DESC, clan_tag) = 1)"""


@pytest.fixture(params=["small_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""SELECT dag_id, task_id, list(duration ORDER BY duration)
                FROM {run_log_sql.FINISHED_RUNS} GROUP BY ALL"""
    durations = {
        (dag, task): values for dag, task, values in rows(run_sql(folder, exact_sql))
    }
    actual = rows(run_log.approx_task_percentiles(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        k: len(v) for k, v in durations.items()
    }
    for dag, task, count, *estimates in actual:
        values, max_rank = durations[dag, task], count - 1
        for quantile, estimate in zip(PERCENTILES.values(), estimates):
            low = math.floor((quantile - 0.005) * max_rank)
            high = math.ceil((quantile + 0.005) * max_rank)
            assert values[low] <= estimate <= values[high]


def test_approx_item_player_counts_are_within_five_percent(spark, folder):
    exact = rows(run_sql(folder, analytics_sql.EXACT_ITEM_PLAYERS))
    approx = rows(analytics.approx_item_players(spark, folder))
    for (*key, estimate, level), (*exact_key, count, max_level) in zip(
        approx, exact, strict=True
    ):
        assert (key, level) == (exact_key, max_level)
        assert abs(estimate - count) <= max(2, 0.05 * count)


def test_clan_transfer_rank_matches_exact_pagerank(spark, folder):
    actual = rows(analytics.clan_transfer_rank(spark, folder))
    clans = rows(run_sql(folder, "SELECT DISTINCT clan_tag FROM player_snapshots"))
    clan_index = {tag: i for i, (tag,) in enumerate(clans)}
    transfers = np.zeros((len(clan_index), len(clan_index)))
    for _, _, source, target, _, _ in rows(
        run_sql(folder, analytics_sql.CLAN_TRANSFERS)
    ):
        transfers[clan_index[target], clan_index[source]] += 1
    weights = np.where(transfers.any(axis=0), transfers, 1)
    coefficients = np.eye(len(clan_index)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(clan_index), 0.15 / len(clan_index))
    )
    assert_same_rows(
        actual,
        zip(clan_index, map(int, transfers.sum(1)), map(int, transfers.sum(0)), scores),
    )


def test_player_segments_have_compact_clusters_and_exact_shares(spark, small_dir):
    def share_sql(entries: str, village: str) -> str:
        clause = f"FOR e IN {entries} IF e.village = '{village}' AND e.level + e.max_level NOTNULL"
        return f"coalesce(list_sum([e.level {clause}]) / list_sum([e.max_level {clause}]), 0)"

    actual = analytics.player_segments(spark, small_dir)
    expected_sql = f"""
        SELECT tag, {share_sql("troops", "home")} AS troop_share,
               {share_sql("heroes", "home")} AS hero_share, {share_sql("spells", "home")} AS spell_share,
               {share_sql("list_concat(troops, heroes, spells)", "builderBase")} AS builder_share
        FROM {LATEST_ROWS}"""
    assert_matches_sql(actual.drop("segment"), small_dir, expected_sql)

    players = (
        actual.toArrow().to_pandas().set_index("segment")[list(models.SHARE_COLUMNS)]
    )
    centroids = players.groupby("segment").mean()
    distances = ((players.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert set(centroids.index) <= set(range(6))
    assert (centroids.index[distances.argmin(axis=1)] == players.index).mean() >= 0.9
    within_cluster_sse = (
        (players - centroids.loc[players.index].values) ** 2
    ).values.sum()
    assert within_cluster_sse <= 0.3 * ((players - players.mean()) ** 2).values.sum()


def test_trophy_model_beats_town_hall_mean_without_label_leakage(spark, small_dir):
    members = InputTables(spark, small_dir).read("player_snapshots")
    actual = rows(models.predict_trophies(members))
    baseline_sql = f"""SELECT tag, trophies, coalesce(
                    avg(trophies) FILTER (WHERE NOT held_out AND town_hall_level IS NOT NULL)
                        OVER (PARTITION BY town_hall_level),
                    avg(trophies) FILTER (WHERE NOT held_out) OVER ())
                FROM {LATEST_ROWS} QUALIFY held_out"""
    baseline = rows(run_sql(small_dir, baseline_sql))

    def l2_error(predictions: list[tuple]) -> float:
        return math.hypot(
            *(label - pred for _, label, pred in predictions if label is not None)
        )

    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    assert l2_error(actual) <= 0.9 * l2_error(baseline)

    masked_df = members.withColumn(
        "trophies", expr("if(sha2(tag, 256) < '4', 0, trophies)")
    )
    masked_predictions = models.predict_trophies(masked_df).drop("trophies")
    assert_same_rows(rows(masked_predictions), [(tag, pred) for tag, _, pred in actual])


def test_churned_players_have_higher_risk_scores(spark, small_dir):
    actual = analytics.leave_risk_model(spark, small_dir)
    labels_sql = """
        SELECT clan_tag, tag, NOT bool_or(snapshot_ts = last_ts) AS has_left
        FROM player_snapshots JOIN (
            SELECT clan_tag, min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts
            FROM clan_snapshots GROUP BY ALL) USING (clan_tag)
        WHERE first_ts < last_ts AND sha256(tag) < '4'
        GROUP BY ALL HAVING bool_or(snapshot_ts = first_ts)"""
    assert_matches_sql(actual.drop("risk"), small_dir, labels_sql)
    scores = actual.toArrow().to_pandas()
    churned = scores.risk[scores.has_left].values
    retained = scores.risk[~scores.has_left].values
    assert scores.risk.between(0, 1).all()
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 >= 0.65


def test_models_recover_synthetic_patterns_despite_missing_features(spark):
    rng, records = random.Random(1), [clan("#A", 0), clan("#A", 9)]
    for i in range(400):
        level = rng.choice([1, 5, 9])
        is_donor = rng.random() < 0.5
        values = {
            "troops": [item("Hog", level)],
            "trophies": 300 * level,
            "donations": 99 * is_donor,
        }
        is_blank = i % 20 == 0
        hours = (0, 9) if is_donor and not is_blank else (0,)
        records += (
            member("#A", h, f"#P{i}", **({} if is_blank else values)) for h in hours
        )
    dataset = make_snapshots(spark, records)

    segments = rows(
        models.segments(dataset.members).select("troop_share", "segment").distinct()
    )
    assert len(segments) == len({segment for _, segment in segments}) == 4
    trophies = rows(models.predict_trophies(dataset.members).dropna())
    assert trophies and all(abs(label - pred) < 10 for _, label, pred in trophies)
    risks = rows(models.predict_churn_risk(dataset))
    assert risks and all(has_left == (risk > 0.5) for *_, has_left, risk in risks)


def test_models_handle_extreme_and_missing_inputs(spark, awkward_dir):
    for query in (
        analytics.player_segments,
        analytics.trophy_model,
        analytics.leave_risk_model,
    ):
        predictions = [row[-1] for row in rows(query(spark, awkward_dir))]
        assert predictions and all(map(math.isfinite, predictions))


def test_models_handle_degenerate_training_data(spark):
    tags = [f"#P{i}" for i in range(12)]
    dataset = make_snapshots(
        spark, [clan("#A", 0), clan("#A", 1), *(member("#A", 0, t) for t in tags)]
    )
    assert {row[-1] for row in rows(models.predict_trophies(dataset.members))} == {0.0}
    assert {row[-1] for row in rows(models.predict_churn_risk(dataset))} == {1.0}
    assert Counter(row[-1] for row in rows(models.segments(dataset.members))) == {0: 12}


def test_all_storage_formats_return_the_same_result(spark, folder):
    totals_sql = f"SELECT count(*), sum(trophies) FROM ({TOP_PLAYER_PER_CLAN})"
    (expected,) = rows(run_sql(folder, totals_sql))
    results = rows(snapshots.storage_form_benchmark(spark, folder))
    assert [row[0] for row in results] == ["documents", "flat_tables", "nested_files"]
    assert all(min(row[1:4]) > 0 and row[4:] == expected for row in results)


def test_table_profile_reports_row_counts_and_file_sizes(spark, folder):
    actual = rows(quality.table_profile(spark, folder))
    assert [row[0] for row in actual] == list(quality.PROFILED_TABLES)
    for name, count, size_mib in actual:
        assert [(count,)] == rows(run_sql(folder, f"SELECT count(*) FROM {name}"))
        assert size_mib == round(
            Path(folder, f"{name}.parquet").stat().st_size / 2**20, 3
        )


def test_size_comparison_uses_previous_run_as_baseline(spark, lake):
    for mib, growth in ((2, 2.0), (5, 3.0)):
        listing = make_df(
            spark, "path string, length bigint", [("warehouse/clan/f", mib * 2**20)]
        )
        assert rows(compare_sizes(listing, lake)) == [(None, 0.0, growth)]


def test_percentiles_are_saved_as_json_unless_empty(spark, lake):
    run = {
        "dag_id": "d",
        "task_id": "t",
        "start_date": "2025-12-09T01:00:00Z",
        "end_date": "",
    }
    entries = [{**run, "duration": seconds} for seconds in (1, 2, 3, 10)]
    pages = make_input_df(spark, "task_log_pages", [{"task_instances": entries}])
    for as_of in (ts_at(2), ts_at(25)):
        metrics.save_task_percentiles(pages, lake, as_of)

    (output_dir,) = local_path(lake.path, "metrics").iterdir()
    (record,) = (
        line
        for file in output_dir.glob("v*/*.json")
        for line in file.read_text().splitlines()
    )
    assert output_dir.name == "task_durations_20251209T020000Z"
    percentiles = [json.loads(record)[name] for name in PERCENTILES]
    assert percentiles == pytest.approx([1.75, 2.5, 4.75, 7.9, 8.95, 9.79])
